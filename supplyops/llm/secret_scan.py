"""Detect and redact credentials using only native DataFrame operations.

A high-recall regex extracts candidates: long unbroken tokens, and values after ``=`` or ``:``. Most are
false positives: long words, checksums, identifiers, placeholders. A random forest trained on labelled
findings filters these out using the candidate's length, character class transitions and dictionary
coverage, along with the document path and the surrounding words.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from supplyops.llm.documents import text_or_empty
from supplyops.llm.forest import Forest
from supplyops.sources.scratch import scratch_tables

ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!/)[^\s"'=:,;&<>()\[\]{}]{8,}(?<!\.)"""
)
LONG_TOKEN_PATTERN = r"[\w+/-]{16,}+(?:\.[\w+/-]{8,}+){0,2}+(?!\p{L})"
CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\d_+/-])(?:{ASSIGNED_VALUE_PATTERN}|{LONG_TOKEN_PATTERN})"
)
CONTEXT_CHARS = 48
REDACTION_PLACEHOLDER = "[SECRET]"
FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

# Context keywords that indicate a credential or a harmless identifier, and markers of dummy values.
SECRET_WORDS_PATTERN = "password|passwd|pwd|passphrase|secret|token|key|apikey|auth|authorization|bearer|credentials?"
NON_SECRET_WORDS_PATTERN = "commit|revision|sha|md|hash|checksum|digest|integrity|etag|id|uuid|version|order|name|file|url"
DUMMY_VALUE_PATTERN = (
    r"example|sample|dummy|changeme|your|placeholder|redacted|xxxx|\*\*\*\*|^\$"
)
# Key prefixes used by well-known services.
KEY_PREFIX_PATTERN = (
    "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)"
)
# Path patterns for examples, config files and generated files.
PATH_CATEGORY_PATTERNS = (
    "test|fixture|example|sample|mock|docs?/|readme",
    r"\.env|config|settings|secret|deploy",
    r"lock|\.sum$",
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the character trigrams of its dictionary words."""

    forest: Forest
    trigrams: list[str]


def train(
    findings: DataFrame,
    sample_size: int = 20_000,
    dictionary_size: int = 2000,
    num_trees: int = 25,
    max_depth: int = 8,
) -> SecretModel:
    """Train on at most ``sample_size`` findings matching `FINDING_SCHEMA`. Both classes must be present.

    The dictionary holds the most frequent context words. Unlabelled findings are ignored; other nulls are treated as empty.
    """
    text_cols = [
        text_or_empty(name).alias(name) for name in ("path", "before", "value", "after")
    ]
    labelled_df = findings.select(
        *text_cols, col("is_secret").cast("double").alias("label")
    ).filter(isnotnull("label"))
    class_counts = dict(labelled_df.groupBy("label").count().collect())
    if class_counts.keys() != {0, 1}:
        raise ValueError(
            "training needs findings that are secrets and findings that are not"
        )
    sample_key = pmod(xxhash64(*labelled_df.columns), sum(class_counts.values()))
    with scratch_tables(findings.sparkSession) as materialize:
        sample_df = materialize(
            labelled_df.filter(sample_key < 2 * sample_size)
            .orderBy(sample_key, *labelled_df.columns)
            .limit(sample_size)
        )
        trigrams = _build_dictionary_trigrams(sample_df, dictionary_size)
        features = _extract_features(
            struct("before", "value", "after"), col("path"), trigrams
        )
        training_df = materialize(sample_df.select(features.alias("features"), "label"))
        return SecretModel(Forest.fit(training_df, num_trees, max_depth), trigrams)


def scan(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_candidates``, ``n_secrets`` and ``secrets``.

    Each secret has a zero-based ``start`` and a ``length`` in code points, plus the model's ``score``; its value
    is never included. ``path_col`` names the source path column. Null texts and paths are treated as
    empty. Rows with the same id, text and path are deduplicated, even if the id is null.
    """
    path = _path(path_col)
    pieces_df = docs.select(
        "doc_id",
        xxhash64(text_or_empty(), path).alias("content"),
        posexplode_outer(
            transform(_score_candidates(path, model), _candidate_metrics)
        ).alias("place", "piece"),
    )
    pieces_df = pieces_df.distinct().select("doc_id", "content", "place", "piece.*")
    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc_id", "content").orderBy("place")
    )
    secret = when(col("score") >= threshold, struct("start", "length", "score"))
    summary_df = (
        pieces_df.withColumn("start", end_offset - col("length"))
        .groupBy("doc_id", "content")
        .agg(
            count("score").alias("n_candidates"),
            count(secret).alias("n_secrets"),
            sort_array(collect_list(secret)).alias("secrets"),
        )
    )
    return summary_df.drop("content")


def redact(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace secrets in ``text`` with `REDACTION_PLACEHOLDER` without a shuffle, preserving all rows, columns and nulls."""

    def redact_piece(piece: Column) -> Column:
        return concat_ws(
            "",
            piece["gap"],
            when(piece["score"] >= threshold, REDACTION_PLACEHOLDER).otherwise(
                piece["value"]
            ),
        )

    redacted = array_join(
        transform(_score_candidates(_path(path_col), model), redact_piece), ""
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def extract_candidates(text: Column) -> Column:
    """Split text into pieces, each with a candidate ``value``, the preceding ``gap`` and ``before``/``after`` context.

    The last piece holds the trailing text and has a null value. Returns null if there are no candidates.
    """

    def build_pieces(values: Column, gaps: Column) -> Column:
        def build_piece(gap: Column, index: Column) -> Column:
            before = concat_ws("", get(gaps, index - 1), get(values, index - 1), gap)
            return struct(
                gap.alias("gap"),
                substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                get(values, index).alias("value"),
                substring(get(gaps, index + 1), 1, CONTEXT_CHARS).alias("after"),
            )

        return transform(gaps, build_piece)

    def split_text(values: Column) -> Column:
        return when(
            F.size(values) > 0,
            _evaluate_once(
                split(text, CANDIDATE_PATTERN), lambda gaps: build_pieces(values, gaps)
            ),
        )

    return _evaluate_once(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), split_text
    )


def _score_candidates(path: Column, model: SecretModel) -> Column:
    """Apply `extract_candidates` to the ``text`` column and add a ``score`` to each candidate."""

    def score_piece(piece: Column) -> Column:
        score = when(
            isnotnull(piece["value"]),
            _evaluate_once(
                _extract_features(piece, path, model.trigrams), model.forest.votes
            ),
        )
        return struct(
            piece["gap"].alias("gap"),
            piece["value"].alias("value"),
            score.alias("score"),
        )

    return transform(extract_candidates(text_or_empty()), score_piece)


def _candidate_metrics(piece: Column) -> Column:
    return struct(
        length(piece["gap"]).alias("gap"),
        length(piece["value"]).alias("length"),
        piece["score"].alias("score"),
    )


def _extract_features(finding: Column, path: Column, trigrams: list[str]) -> Column:
    value = finding["value"]
    before = finding["before"]

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / greatest(length(value), lit(1))

    def is_preceded_by(keywords: str, max_words_between: int) -> Column:
        word_start = "(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
        return before.rlike(
            rf"{word_start}(?i:{keywords})(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+\z"
        )

    value_trigrams = regexp_extract_all(lower(value), lit("(?=([a-z]{3}))"), 1)
    dictionary_hits = F.size(
        F.filter(value_trigrams, lambda trigram: trigram.isin(trigrams))
    )
    features = [
        length(value),
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio(r"\d(?=\d)"),
        match_ratio(r"(.)(?=\1)"),
        dictionary_hits / greatest(length(value) - 2, lit(1)),
        value.rlike(KEY_PREFIX_PATTERN),
        lower(value).rlike(DUMMY_VALUE_PATTERN),
        *(lower(path).rlike(pattern) for pattern in PATH_CATEGORY_PATTERNS),
        *(
            is_preceded_by(keywords, distance)
            for keywords in (SECRET_WORDS_PATTERN, NON_SECRET_WORDS_PATTERN)
            for distance in (0, 2)
        ),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"://[^\s:/]++:\z"),
        finding["after"].rlike(
            rf"^\P{{L}}*+(?:\p{{L}}++\P{{L}}++){{0,3}}(?i:{SECRET_WORDS_PATTERN})\b"
        ),
    ]
    return array(*(feature.cast("double") for feature in features))


def _build_dictionary_trigrams(sample_df: DataFrame, size: int) -> list[str]:
    words = regexp_extract_all(
        lower(concat_ws(" ", "before", "after")), lit("[a-z]{3,}"), 0
    )
    word_counts_df = (
        sample_df.select(explode(words).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
    )
    return sorted(
        {
            word[start : start + 3]
            for word, _ in word_counts_df.take(size)
            for start in range(len(word) - 2)
        }
    )


def _path(col_name: str | None) -> Column:
    return text_or_empty(col_name) if col_name else lit("")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]
