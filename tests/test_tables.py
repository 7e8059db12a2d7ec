"""Tests for stored table contents after each type of write, including interrupted writes."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import desc, lit

from supplyops.operators.dedup import keep_first
from supplyops.operators.spines import create_local_df
from supplyops.schemas import DATE, INT, STRING, schema_of
from supplyops.sources import scratch
from supplyops.sources.files import Folder
from supplyops.sources.journal import Journal
from supplyops.sources.tables import IncompleteTableError, ParquetTable
from supplyops.sources.versioned import VersionedTable
from tests.conditions import killed_at
from tests.rows import list_data_files, nulls_last, values

SCHEMA = schema_of(id=STRING, day=DATE, units=INT)
APRIL = date(2024, 4, 2)
MAY = date(2024, 5, 2)
JUNE = date(2024, 6, 2)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA)


@pytest.fixture
def plain(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "plain"), SCHEMA, ("day", "id"))


@pytest.fixture
def versioned(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "a table"), ("id",), "day")


def content(table) -> list[tuple]:
    return values(table.read(), *SCHEMA.names)


class TestParquetTable:
    def test_preserves_partition_column_types(self, plain, rows):
        assert plain.replace(rows(("007", MAY, 1), (None, None, 2))) == 2
        assert content(plain) == [("007", MAY, 1), (None, None, 2)]

    def test_replace_removes_stale_partitions(self, plain, rows):
        plain.replace(rows(("a", MAY, 1)))
        assert plain.replace(rows()) == 0
        assert content(plain) == []

    def test_reading_missing_table_raises(self, plain):
        with pytest.raises(IncompleteTableError):
            plain.read()

    def test_replace_days_overwrites_only_target_partitions_and_clears_empty_ones(
        self, plain, rows
    ):
        plain.replace(
            rows(
                ("a", APRIL, 1),
                ("a", MAY, 2),
                ("b", MAY, 3),
                ("a", JUNE, 4),
                ("a", None, 5),
            )
        )
        april_files = list_data_files(f"{plain.path}/day={APRIL}")
        plain.replace_days(rows(("a", MAY, 20), ("a", JUNE, 40)), [MAY, JUNE, None])
        assert content(plain) == [("a", APRIL, 1), ("a", MAY, 20), ("a", JUNE, 40)]
        assert list_data_files(f"{plain.path}/day={APRIL}") == april_files

    def test_interrupted_overwrite_leaves_table_incomplete_until_rebuilt(
        self, plain, rows
    ):
        plain.replace(rows(("a", MAY, 1), ("b", JUNE, 2)))
        with killed_at(ParquetTable, "_overwrite_day"):
            plain.replace_days(rows(("a", MAY, 10)), [MAY, JUNE])
        assert not plain.is_complete()
        plain.replace(rows(("a", MAY, 10)))
        assert content(plain) == [("a", MAY, 10)]

    def test_merge_schema_includes_undeclared_columns(self, plain, rows):
        plain.replace(rows(("a", MAY, 1)))
        evolved_df = rows(("b", JUNE, 2)).withColumnRenamed("units", "boxes")
        evolved_df.write.mode("append").partitionBy(*plain.partition_by).parquet(
            plain.path
        )
        assert values(plain.read(merge_schema=True), "id", "units", "boxes") == [
            ("a", 1, None),
            ("b", None, 2),
        ]


class TestVersionedTable:
    def test_successive_upserts_match_in_memory_reference(self, versioned, rows):
        rng, expected = random.Random(2), []
        for batch_id in range(4):
            batch = [
                (
                    rng.choice([*"abcdefgh", "", None]),
                    rng.choice([APRIL, MAY, None]),
                    batch_id,
                )
                for _ in range(6)
            ]
            expected = [
                row for row in expected if row[0] not in {key for key, _, _ in batch}
            ] + batch
            versioned.upsert(rows(*batch))
            assert content(versioned) == sorted(expected, key=nulls_last)

    def test_upsert_rewrites_only_partitions_with_matching_keys(self, versioned, rows):
        versioned.replace(rows(("a", APRIL, 1), ("b", MAY, 2), ("c", MAY, 3)))
        april_partition, may_partition = versioned.version().folders
        versioned.upsert(rows(("b", JUNE, 20), ("d", APRIL, 4)))
        assert april_partition in versioned.version().folders
        assert versioned.unused_folders() == [f"{versioned.path}/data/{may_partition}"]
        assert (
            values(versioned.last_loaded(), "units"),
            values(versioned.read(), "units"),
        ) == ([4, 20], [1, 3, 4, 20])

    def test_interrupted_upsert_is_not_visible_and_can_be_retried(
        self, versioned, rows
    ):
        versioned.replace(rows(("a", MAY, 1), ("b", MAY, 2)))
        with killed_at(Folder, "create_text"):
            versioned.upsert(rows(("a", JUNE, 10)), "second")
        assert content(versioned) == [("a", MAY, 1), ("b", MAY, 2)]
        assert not versioned.has_loaded("second")
        versioned.upsert(rows(("a", JUNE, 10)), "second")
        assert content(versioned) == [("a", JUNE, 10), ("b", MAY, 2)]
        assert versioned.has_loaded("second")

    def test_reader_snapshot_is_isolated_from_later_upsert(self, versioned, rows):
        snapshot_df = versioned.publish(rows(("a", MAY, 1)))
        versioned.upsert(rows(("a", MAY, 2)))
        assert values(snapshot_df, "units") == [1]

    def test_journal_supports_updates_deletes_and_compaction(self, versioned, rows):
        journal = Journal(
            versioned,
            lambda df: keep_first(df, ["id"], [desc("units")]).filter("units < 9"),
        )
        versioned.append(rows(("a", MAY, 1), ("b", None, 2), ("c", MAY, 3)), "first")
        versioned.append(rows(("a", JUNE, 9), ("b", None, 7)), "second")
        assert [
            values(versioned.rivals_of_last_load(days), "units")
            for days in (None, [None])
        ] == [[1, 2], [2]]
        assert (
            content(journal) == [("b", None, 7), ("c", MAY, 3)]
            and not versioned.unused_folders()
        )
        journal.compact()
        assert content(journal) == content(versioned) == [("b", None, 7), ("c", MAY, 3)]
        assert versioned.has_loaded("second") and len(versioned.unused_folders()) == 4

    def test_read_period_prunes_partitions(self, versioned, rows):
        versioned.replace(
            rows(
                ("a", APRIL, 1),
                ("b", MAY, 2),
                ("c", date(2024, 5, 3), 3),
                ("d", JUNE, 4),
                ("e", None, 5),
            )
        )
        period_df = versioned.read_period(date(2024, 5, 1), MAY)
        assert values(period_df, "id") == ["b"] and all(
            "=202405/" in file for file in period_df.inputFiles()
        )

    def test_high_water_mark_decreases_when_latest_row_is_backdated(
        self, versioned, rows
    ):
        versioned.replace(rows())
        assert versioned.greatest_date() is None
        versioned.upsert(rows(("a", JUNE, 1), ("b", APRIL, 1), ("c", None, 1)))
        assert versioned.greatest_date() == JUNE
        assert versioned.greatest_date(up_to=date(2024, 6, 1)) == APRIL
        versioned.upsert(rows(("a", MAY, 1)))
        assert versioned.greatest_date() == MAY

    def test_columns_are_added_and_widened_without_rewriting(self, versioned, rows):
        versioned.replace(rows(("a", MAY, 1)))
        (may_partition,) = versioned.version().folders
        versioned.upsert(
            rows(("b", JUNE, 0)).withColumns({"units": lit(2**40), "note": lit("new")})
        )
        assert values(versioned.read(), "id", "units", "note") == [
            ("a", 1, None),
            ("b", 2**40, "new"),
        ]
        assert may_partition in versioned.version().folders

    def test_re_adding_dropped_column_does_not_restore_old_values(
        self, versioned, rows
    ):
        versioned.replace(rows(("a", APRIL, 1)))
        versioned.upsert(rows(("b", MAY, 2)).drop("units"))
        assert versioned.read().columns == ["id", "day"]
        versioned.upsert(rows(("c", JUNE, 3)))
        assert values(versioned.read(), "id", "units") == [
            ("a", None),
            ("b", None),
            ("c", 3),
        ]

    def test_existing_values_are_cast_when_column_type_changes(self, versioned, rows):
        versioned.replace(rows(("a", MAY, 1)))
        versioned.upsert(rows(("b", JUNE, 0)).withColumn("units", lit("many")))
        assert values(versioned.read(), "units") == ["1", "many"]


def test_create_text_raises_if_file_exists(spark, tmp_path):
    directory = Folder(spark, str(tmp_path))
    directory.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "second")
    assert directory.read_text(directory.last("*.json")) == "first"


def test_scratch_tables_are_written_under_shared_root_and_cleaned_up(spark):
    with scratch.scratch_tables(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            scratch.shared_root(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster(spark):
    conf_patch = patch.object(spark.conf, "get", return_value=None)
    checkpoint_dir_patch = patch.object(
        spark.sparkContext, "getCheckpointDir", return_value=None
    )
    is_local_patch = patch.object(scratch, "is_local", return_value=False)
    with conf_patch, checkpoint_dir_patch, is_local_patch, pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        scratch.shared_root(spark)
