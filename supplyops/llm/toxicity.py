"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample. Spark then scores all labelled documents, and a logit
histogram per language determines the threshold that maximizes F1. Each text's language is predicted,
and its logit is shifted by that language's threshold, so 0.5 is the decision boundary in every language.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    when,
)

from supplyops.llm.batches import (
    limit_arrow_batch_size,
    map_batches,
    to_python_list,
    sanitize_utf8,
    select_sanitized_texts,
    broadcast_model,
    iter_with_memory_cleanup,
)
from supplyops.llm.convnet import ConvNet, Hyperparameters, sigmoid
from supplyops.llm.documents import filter_by_ids, lot, stored
from supplyops.llm.language import LanguageModel

# Logit histogram bins. The outermost bins are open-ended, which bounds the histogram size.
BIN_WIDTH, LAST_BIN = 0.1, 400
# Languages with fewer labelled documents in either class fall back to the global threshold.
MIN_CLASS_SIZE = 20
UNREACHABLE_THRESHOLD = 2 * LAST_BIN * BIN_WIDTH


@dataclass(frozen=True)
class ToxicityModel:
    network: ConvNet
    languages: LanguageModel
    thresholds: Mapping[str, float]
    common_threshold: float

    def predict(self, texts: pa.Array) -> dict:
        logits, (languages, _) = self.network.logits(texts), self.languages.predict(
            texts
        )
        thresholds = [
            self.thresholds.get(language, self.common_threshold)
            for language in to_python_list(languages)
        ]
        return {
            "lang_pred": languages,
            "logit": logits,
            "score": sigmoid(logits - thresholds),
        }


def train(
    docs: DataFrame,
    labels: DataFrame,
    language_model: LanguageModel,
    sample_size: int = 12_000,
    sample_bytes: int = 40 * 1024**2,
    settings: Hyperparameters = Hyperparameters(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The network is fitted on at most ``sample_size`` whole documents, roughly class-balanced and totalling at most
    ``sample_bytes`` of text. Thresholds are calibrated on all labelled documents. Null labels are
    ignored, and conflicting labels resolve to toxic. If either class is missing, nothing is classified as toxic.
    """
    valid_labels_df = labels.filter(
        col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id")
    )
    valid_labels_df = stored(
        valid_labels_df.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
    )
    sample_df = _sample_training_docs(docs, valid_labels_df, sample_size, sample_bytes)
    network = ConvNet(settings).fit(*_collect_examples(sample_df))
    model = ToxicityModel(network, language_model, {}, UNREACHABLE_THRESHOLD)
    return _calibrate_thresholds(
        model,
        score(filter_by_ids(docs, valid_labels_df), model).join(
            valid_labels_df, "doc_id"
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``logit``, ``score`` and ``predicted`` (1 if score >= 0.5) for each input row.

    Scoring uses only the text, without truncation, and needs no shuffle. Null text is treated as empty.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scores_df = map_batches(
        select_sanitized_texts(docs),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **model_broadcast.value.predict(batch["text"]),
        },
        "doc_id long, lang_pred string, logit double, score double",
    )
    return scores_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score` classifies as toxic, keeping all columns. Each row is scored on its own text."""
    limit_arrow_batch_size(docs.sparkSession)
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_cleanup(batches):
            yield pa.array(model_broadcast.value.predict(texts)["score"])

    return docs.filter(toxicity(sanitize_utf8()) < 0.5)


def find_best_threshold(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> float:
    """Return the logit threshold that maximizes F1 over two class histograms. Ties resolve to the middle one."""
    true_positives = np.cumsum(toxic_counts[::-1])[::-1]
    false_positives = np.cumsum(clean_counts[::-1])[::-1]
    f1 = 2 * true_positives / (true_positives + false_positives + toxic_counts.sum())
    best_bins = np.flatnonzero(f1 == f1.max())
    return float((best_bins[len(best_bins) // 2] - LAST_BIN) * BIN_WIDTH)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, size: int, max_bytes: int
) -> DataFrame:
    """Select the documents with the lowest sampling keys, scaling the keys by class size to balance the classes."""
    class_counts = dict(labels.groupBy("toxic").count().collect())
    sample_key = lot() * when(col("toxic") == 1, class_counts.get(1, 0)).otherwise(
        class_counts.get(0, 0)
    )
    sampled_labels_df = (
        labels.withColumn("turn", sample_key)
        .filter(col("turn") < size)
        .orderBy("turn")
        .limit(size)
    )
    sample_df = stored(
        select_sanitized_texts(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .filter(octet_length("text") <= max_bytes)
    )
    bytes_per_key = (
        sample_df.groupBy("turn")
        .agg(F.sum(octet_length("text") + 1).alias("bytes"))
        .toArrow()
        .sort_by("turn")
    )
    keys_within_limit = bytes_per_key["turn"].to_numpy()[
        np.cumsum(bytes_per_key["bytes"].to_numpy()) <= max_bytes
    ]
    return sample_df.filter(col("turn") <= float(keys_within_limit.max(initial=-1)))


def _collect_examples(sample_df: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Collect the sample's texts and labels to the driver, deduplicated and in deterministic order."""
    rows = sample_df.select("text", "toxic").toLocalIterator(prefetchPartitions=True)
    examples = sorted({(text.encode(), label) for text, label in rows})
    return [text for text, _ in examples], np.array(
        [label for _, label in examples], np.int64
    )


def _calibrate_thresholds(
    model: ToxicityModel, labelled_scores: DataFrame
) -> ToxicityModel:
    logit_bin = least(
        greatest(floor(col("logit") / BIN_WIDTH), lit(-LAST_BIN)), lit(LAST_BIN)
    )
    histograms: dict[str, np.ndarray] = {}
    for language, label, bin_index, count in (
        labelled_scores.groupBy("lang_pred", "toxic", logit_bin).count().collect()
    ):
        histograms.setdefault(language, np.zeros((2, 2 * LAST_BIN + 1)))[
            label, bin_index + LAST_BIN
        ] = count
    global_histogram = sum(histograms.values(), np.zeros((2, 2 * LAST_BIN + 1)))
    if not global_histogram.sum(axis=1).all():
        return model
    eligible_histograms = {
        name: counts
        for name, counts in histograms.items()
        if counts.sum(axis=1).min() >= MIN_CLASS_SIZE
    }
    thresholds = {
        language: find_best_threshold(*counts)
        for language, counts in eligible_histograms.items()
    }
    return replace(
        model,
        thresholds=thresholds,
        common_threshold=find_best_threshold(*global_histogram),
    )
