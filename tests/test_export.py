"""Tests for JDBC export, using an embedded database in place of an external one."""

from unittest.mock import patch

import pytest
from supplyops.sources import jdbc
from supplyops.sources.jdbc import Database
from tests.conditions import settings
from tests.rows import values


def test_reloads_table_when_task_retry_writes_duplicates(spark):
    database = Database.from_session(spark)
    original_write = Database._write
    attempts = []

    def write_duplicates_once(self, table_name, df):
        attempts.append(table_name)
        original_write(
            self, table_name, df.union(df.limit(2)) if len(attempts) == 1 else df
        )

    with patch.object(Database, "_write", write_duplicates_once):
        assert database.replace_table("numbers", spark.range(5)) == 5
    assert values(database.read(spark, "SELECT * FROM numbers"), "id") == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_non_finite_numbers_are_loaded_as_null(spark):
    database = Database.from_session(spark)
    amounts_df = spark.sql(
        "SELECT double(text) AS amount FROM VALUES 'NaN', 'Infinity', '-Infinity', '1.5' AS t(text)"
    )
    database.replace_table("amounts", amounts_df)
    assert values(database.read(spark, "SELECT * FROM amounts"), "amount") == [
        1.5,
        None,
        None,
        None,
    ]


def test_database_is_configured_from_session_settings(spark):
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://warehouse.example/supply",
        "password": "made-up",
        "numPartitions": "32",
    }
    with settings(
        spark, {jdbc.SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database(options["url"], {"password": "made-up"}, connections=32)
    assert "made-up" not in repr(database)


def test_jdbc_url_is_required_on_cluster(spark):
    with patch.object(jdbc, "is_local", return_value=False), pytest.raises(
        RuntimeError, match=jdbc.URL_SETTING
    ):
        Database.from_session(spark)
