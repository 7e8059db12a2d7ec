"""Tests for the corpus queries on the sample tables."""

from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, sha2, when
from tokenizers import Tokenizer

from supplyops.llm import queries
from supplyops.llm.documents import assign_fold, read_table
from supplyops.llm.tokens import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_near_dedup import brute_force


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.repeated_passages])
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    reference_sql = (
        Path(queries.__file__)
        .with_name("sql")
        .joinpath(f"{query.__name__}.sql")
        .read_text()
    )
    assert_same_rows(
        query(spark, data_dir), connection.sql(reference_sql).to_arrow_table()
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    assert list(
        map(tuple, collect_sorted_by_id(queries.near_copies(spark, sample_dir)))
    ) == brute_force(texts, 2)


def test_tokens_round_trip_and_counts_match_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.BYTE_TOKENIZER)))
    joined_df = queries.token_round_trip(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    matched_df = joined_df.filter(col("decoded_sha256") == sha2("text", 256))
    assert [row.n_tokens for row in collect_sorted_by_id(matched_df)] == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_chunk_checksums_match_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.PACKING_TOKENIZER)))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts
    ]
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids))
    assert all(
        chunk.ids_crc32 == crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    rows = (
        queries.document_languages(spark, data_dir)
        .join(read_table(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_detects_held_out_toxic_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs, labels = (
        read_table(spark, str(sample_tables / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = assign_fold(5) == 0
    masked_df = docs.withColumn(
        "lang", when(is_held_out, "hidden").otherwise(col("lang"))
    )
    masked_df.repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    f1 = (
        2
        * sum(row.predicted * row.toxic for row in rows)
        / sum(row.predicted + row.toxic for row in rows)
    )
    assert f1 > 0.95 and all(row.lang_pred != "hidden" for row in rows)


def test_secret_counts_match_password_and_token_assignments(spark, data_dir):
    assignment_count = regexp_count(
        "text", lit('(?i)(password=|token = ")[0-9a-f]{16}')
    )
    expected = read_table(spark, data_dir).select(
        "doc_id", assignment_count.cast("long").alias("n_secrets")
    )
    assert expected.filter("n_secrets > 0").count() > 5
    assert_same_rows(
        queries.document_secrets(spark, data_dir).select("doc_id", "n_secrets"),
        expected,
    )
