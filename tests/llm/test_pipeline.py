"""Tests for each stage of the corpus pipeline. The toxic word and the password are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supplyops.llm.documents import read_table, stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: f"{generate_text(n, 40)} {'grumblewit' * (n % 4 == 0)}" for n in range(200)
    }
    texts |= {
        200: f"{generate_text(200, 50_000)} grumblewit",
        201: generate_text(201, 90),
        202: generate_text(201, 90).upper(),
    }
    texts |= {
        203: generate_text(203, 200),
        204: generate_text(203, 195),
        205: "log in with password=3f9a1c77be02d4e6a1 now",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (n, text, "aa" if n < 200 else None, None, len(text) if text else None)
        for n, text in texts.items()
    ]
    rows += [rows[1], (None, "no id", None, None, None)]
    with_conflicting_columns(table(spark, rows, DOCS_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    docs, dropped_ids = read_table(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, data_dir))
        assert output_df.schema == docs.schema
        dropped_ids[name] = {
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        }
        docs = output_df
    expected = {
        "toxicity": set(range(0, 201, 4)),
        "exact_dedup": {1, 201, 300, None},
        "near_dedup": {204},
    }
    assert dropped_ids == expected | {"secret_scan": set()}
    redacted = docs.filter("doc_id = 205").first()
    assert (redacted.text, redacted.n_chars) == (
        "log in with password=[SECRET] now",
        33,
    )
    token_totals_df = (
        corpus_pipeline.pack(spark, docs, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("sum"))
    )
    assert token_totals_df.filter("sum = doc_tokens").count() == docs.count()


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences.count() == 0 and "ids" in sequences.columns
