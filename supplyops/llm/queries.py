"""Queries that run each corpus operator on a directory's full ``documents`` table, replacing large outputs with hashes.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, regexp_replace, sha2, trim

from supplyops.llm import bpe, language, packing, secret_scan, toxicity
from supplyops.llm.documents import assign_fold, read_table
from supplyops.llm.exact_dedup import find_duplicates
from supplyops.llm.lattice import Vocabulary
from supplyops.llm.near_dedup import SimilarityConfig, find_near_duplicates
from supplyops.llm.secret_examples import generate_seed_findings
from supplyops.llm.substring_dedup import remove_duplicate_substrings
from supplyops.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from supplyops.sources.files import Folder

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir)
    held_out = assign_fold(3) == 1
    predictions = language.identify_languages(
        docs, _train_language_model(docs.filter(~held_out), tokenizer_dir)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of detected credentials and the candidate count for each document."""
    docs = read_table(spark, data_dir)
    return secret_scan.scan(docs, train_secret_model(docs, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    return find_duplicates(
        read_table(spark, data_dir), fold_case=True, keep_largest=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a hash of the remaining words."""
    normalised_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir), width=13)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    codec = bpe.BytePairCodec.load(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.decode(bpe.encode(read_table(spark, data_dir), codec), codec).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = train_toxicity_model(
        docs.filter(~held_out),
        read_table(spark, data_dir, "labels").filter(~held_out),
        tokenizer_dir,
    )
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "lang_pred"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 80% Jaccard similarity on word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one training sequence per document chunk, with a checksum in place of its token ids."""
    return build_training_sequences(read_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build sequences of up to 4096 tokens, with their ``ids``. Each holds a single chunk, so ``offset`` is 0."""
    return packing.pack(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
        "ids",
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, tokenizer_dir: str | None = None
) -> toxicity.ToxicityModel:
    return toxicity.train(docs, labels, _train_language_model(docs, tokenizer_dir))


def train_secret_model(docs: DataFrame, data_dir: str) -> secret_scan.SecretModel:
    """Train a model on synthetic seed findings, plus the reviewed ``secret_findings`` table if it exists."""
    findings = generate_seed_findings(docs)
    if Folder(docs.sparkSession, data_dir).exists("secret_findings.parquet"):
        findings = findings.union(
            read_table(docs.sparkSession, data_dir, "secret_findings").select(
                *findings.columns
            )
        )
    return secret_scan.train(findings)


def _train_language_model(
    docs: DataFrame, tokenizer_dir: str | None
) -> language.LanguageModel:
    return language.train(
        docs, Vocabulary.load(tokenizer_file(LANGUAGE_VOCABULARY, tokenizer_dir))
    )
