"""Build training sequences from raw documents: toxicity filtering, deduplication, secret redaction and packing.

Each stage takes the session, the previous stage's output and the input data directory. All stages except
packing preserve their input columns, including extra ones. Null text is treated as empty, empty input
produces empty output, and null or duplicate ids are resolved during exact deduplication.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from supplyops.llm import exact_dedup, near_dedup, secret_scan, toxicity
from supplyops.llm.documents import read_table, stored
from supplyops.llm.packing import write_buckets
from supplyops.llm.queries import (
    train_secret_model,
    train_toxicity_model,
    build_training_sequences,
)
from supplyops.llm.resuming import fingerprint_tables, write_if_absent
from supplyops.session import build_session, configure_shuffle_partitions
from supplyops.sources.files import Folder

INPUT_TABLES = ("documents", "labels", "secret_findings")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``documents`` and ``labels`` tables in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs,
        train_toxicity_model(
            read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, fold_case=True, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped."""
    return secret_scan.redact(docs, train_secret_model(docs, sf_dir)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into token sequences whose lengths are powers of two."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, data_dir: str, output: str) -> dict[str, str]:
    """Like `run`, but write each stage's result under ``output``, with the sequences partitioned by length.

    Returns each stage's output path. A rerun skips completed stages unless an input file has changed.
    Changes to code or vocabularies are not detected; use a different ``output`` for those.
    """
    source = f"{data_dir}/documents.parquet"
    fingerprint = fingerprint_tables(spark, data_dir, INPUT_TABLES)
    paths = {}
    configure_shuffle_partitions(spark, Folder(spark, source).size())
    for name, stage in STAGES:
        write_stage = partial(_run_and_write_stage, spark, stage, data_dir, source)
        source = paths[name] = write_if_absent(
            spark, f"{output}/{name}", fingerprint, write_stage
        )
        fingerprint = source.removeprefix(output)
    return paths


def _run_and_write_stage(
    spark: SparkSession,
    stage: Callable[..., DataFrame],
    data_dir: str,
    source: str,
    path: str,
) -> None:
    result = stage(spark, spark.read.parquet(source), data_dir)
    if stage is pack:
        write_buckets(result, path)
    else:
        result.write.parquet(path)


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; a stopped run goes on from them",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    for name, path in build(spark, args.data_dir, args.output).items():
        print(
            name, spark.read.schema("doc_id long").parquet(path).count(), path, sep="\t"
        )


if __name__ == "__main__":
    main()
