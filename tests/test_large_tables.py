"""Large tables: shuffles skip rows that need no join or deduplication, without changing the results.

All names and ids are synthetic.
"""

import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    date_sub,
    expr,
    lit,
    timestamp_seconds,
    when,
)

from supplyops.catalog import open_catalog
from supplyops.curation.feeds import FEEDS, INVENTORY, SHIPMENTS
from supplyops.dashboards.queries import executive_page_slices, viewer_dashboards
from supplyops.functions.keys import surrogate_key
from supplyops.kpis.measures import get_current_positions
from supplyops.kpis.queries import inventory_turnover
from supplyops.operators.joins import having_keys, lacking_keys
from supplyops.operators.layout import laid_out
from supplyops.operators.repeats import having_shared_keys, lacking_shared_keys
from supplyops.sources.scratch import _store, materialize
from supplyops.sources.versioned import VersionedTable
from supplyops.streaming.views import ChangeSet, ShortageBoard
from supplyops.warehouse import facts
from supplyops.warehouse.dimensions import counted_products
from supplyops.warehouse.reconcile import find_load_discrepancies
from supplyops.warehouse.snapshot import supplier_history
from supplyops.warehouse.staging import stage_inventory
from tests.comparison import assert_same_rows, plan_of, drop_audit_timestamps
from tests.conditions import settings
from tests.rows import (
    RUN_DATE,
    parse_utc,
    write_valid_inputs,
    count,
    make_raw_df,
    make_shipment,
    supplier,
)

ROWS, DAYS, NAME_BYTES = 8_000, 4, 256
# Lower bound on the shuffle bytes for the name column alone, regardless of compression.
ALL_NAMES = ROWS * NAME_BYTES // 2
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def raw(spark) -> DataFrame:
    """Raw inventory with one file per day and incompressible names. 1% of the records have a later duplicate."""
    overrides = {
        "item_id": expr(f"concat('ITM-', id % {ROWS // DAYS})"),
        "item_name": expr("concat(sha2(string(id), 512), sha2(string(-id), 512))"),
        "record_date": expr(f"concat('2024-06-0', 1 + id DIV {ROWS // DAYS})"),
    }
    template_df = broadcast(make_raw_df(spark, "inventory_raw", [count()]))
    inventory_df = (
        spark.range(ROWS, numPartitions=DAYS)
        .crossJoin(template_df)
        .withColumns(overrides)
    )
    duplicates_df = inventory_df.filter("id % 100 = 0").withColumn(
        "quantity_on_hand", lit(0)
    )
    return materialize(inventory_df.union(duplicates_df).drop("id"))


@pytest.fixture(scope="module")
def curated(raw) -> DataFrame:
    """Baseline curated inventory, built by passing every accepted row through deduplication."""
    return materialize(
        INVENTORY.finished(
            INVENTORY.survivors(INVENTORY.accepted(raw), with_hash=True), RUN_DATE
        )
    )


@pytest.fixture(autouse=True)
def scaled_down(spark, curated) -> Iterator[None]:
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "20k"}):
        yield


@contextmanager
def traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure the shuffle bytes written inside the block. The total is available as ``shuffled`` after it exits."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    bytes_before = get_total_shuffle_bytes()
    yield metrics
    metrics.shuffled = get_total_shuffle_bytes() - bytes_before


def test_curation_shuffles_only_rows_with_duplicate_keys(spark, raw, curated):
    with traffic(spark) as metrics:
        lazy_df = INVENTORY.curate(raw, RUN_DATE)
        result_df = materialize(lazy_df)
    assert 0 < metrics.shuffled < ALL_NAMES / 4
    assert "SortMergeJoin" not in plan_of(lazy_df)
    assert_same_rows(drop_audit_timestamps(result_df), drop_audit_timestamps(curated))


def test_current_positions_shuffle_only_latest_records(spark, curated):
    with traffic(spark) as metrics:
        result_df = materialize(get_current_positions(curated, RUN_DATE))
    assert metrics.shuffled < ALL_NAMES
    assert_same_rows(
        drop_audit_timestamps(result_df),
        drop_audit_timestamps(curated.filter("record_date = '2024-06-04'")),
    )


def test_partitioned_write_does_not_shuffle_clustered_rows(spark, raw, curated, lake):
    table = lake.curated(INVENTORY)
    with traffic(spark) as metrics:
        assert table.replace(INVENTORY.curate(raw, RUN_DATE)) == ROWS
    assert metrics.shuffled < ALL_NAMES / 3
    assert len(table.read().inputFiles()) <= 2 * DAYS
    assert_same_rows(
        drop_audit_timestamps(table.read()), drop_audit_timestamps(curated)
    )


def test_key_lookup_slightly_above_broadcast_threshold_does_not_shuffle_fact(
    spark, curated
):
    keys_df = (
        spark.range(2_000)
        .selectExpr("string(id) AS supplier_id", "md5(string(id)) AS supplier_key")
        .coalesce(1)
    )
    assert "hashpartitioning" not in plan_of(
        facts.with_surrogate_keys(curated, materialize(keys_df))
    )


def test_large_product_dimension_does_not_shuffle_inventory(spark, curated):
    product_key = when(col("product_id") == "ITM-2", "renamed").otherwise(
        surrogate_key(col("product_id"))
    )
    product_ids_df = spark.range(1, 20_000).selectExpr(
        "concat('ITM-', id) AS product_id"
    )
    products_df = materialize(product_ids_df.withColumn("product_key", product_key))
    other_dims = [
        spark.sql(f"SELECT 'X' AS {name}_id, 'x' AS {name}_key")
        for name in ("hospital", "supplier")
    ]
    staged_df = stage_inventory(curated).withColumn("inventory_id", col("product_name"))
    with traffic(spark) as metrics:
        result_df = materialize(
            facts.inventory_fact(staged_df, *other_dims, products_df).select(
                "inventory_id", "product_key"
            )
        )
    assert metrics.shuffled < ALL_NAMES * 1.5
    assert_same_rows(
        result_df,
        staged_df.join(products_df, "product_id", "left").select(*result_df.columns),
    )


def test_large_batch_is_appended_without_shuffle(spark, curated, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ("inventory_id",), "record_date")
    with traffic(spark) as metrics:
        table.append(curated)
    assert (metrics.shuffled, table.read().count()) == (0, ROWS)


def test_only_candidate_duplicates_of_last_batch_are_shuffled(spark, curated, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ("inventory_id",), "record_date")
    bucket = crc32("inventory_id") % 100
    table.append(curated.filter(bucket <= 50))
    table.append(curated.filter(bucket >= 50))
    with traffic(spark) as metrics:
        duplicates_df = materialize(table.rivals_of_last_load())
    assert metrics.shuffled < ALL_NAMES / 4
    assert_same_rows(
        drop_audit_timestamps(duplicates_df),
        drop_audit_timestamps(curated.filter(bucket == 50)),
    )


def test_shortage_board_shuffles_only_latest_records_in_batch(spark, curated, tmp_path):
    change_set = ChangeSet(materialize(curated.filter("product_id = 'ITM-1'")), curated)
    with traffic(spark) as metrics:
        entries_df = materialize(
            ShortageBoard(spark, str(tmp_path), RUN_DATE)._adjust(change_set, None, 2)
        )
    assert metrics.shuffled < ALL_NAMES * 1.2
    assert dict(entries_df.groupBy("stands").count().collect()) == {
        True: ROWS // DAYS,
        False: DAYS,
    }


def test_loads_are_reconciled_in_one_shuffle(curated):
    discrepancies_df = find_load_discrepancies(
        curated.filter("product_id != 'ITM-1'"),
        curated,
        "inventory_id",
        "record_date",
        ["stock_status"],
    )
    assert plan_of(discrepancies_df).count("Exchange") == 1
    assert [row.gap_type for row in discrepancies_df.collect()] == ["MISSING"] * DAYS


@pytest.mark.parametrize(
    "filtered, plain",
    [(having_shared_keys, having_keys), (lacking_shared_keys, lacking_keys)],
)
def test_shared_key_filters_handle_nulls_duplicates_and_narrower_types(
    spark, as_if_large, filtered, plain
):
    df = spark.range(300).selectExpr("nullif(id % 200, 7) AS key", "id")
    keys_df = spark.range(150, 400).selectExpr("nullif(int(id DIV 2), 80) AS key")
    assert_same_rows(filtered(df, keys_df), plain(df, keys_df))


def test_checkpoint_is_invalidated_when_processed_rows_rules_or_table_change(
    raw, curated, lake, monkeypatch
):
    table = lake.curated(INVENTORY)
    checkpoints = lake.curation_marks(INVENTORY)
    table.replace(curated)
    checkpoints.record(raw)
    assert lake.curation_marks(type(INVENTORY)()).additions(raw).isEmpty()
    assert checkpoints.additions(raw.replace("ITM-7", "ITM-X")) is None
    assert checkpoints.additions(raw.filter("item_id != 'ITM-7'")) is None
    monkeypatch.setattr("supplyops.config.OVERSTOCK_FACTOR", 17)
    assert lake.curation_marks(type(INVENTORY)()).additions(raw) is None
    table.replace_days(curated.limit(0), [date(2024, 6, 1)])
    assert checkpoints.additions(raw) is None


def test_partitioned_write_does_not_shuffle_unclustered_rows(spark, curated, lake):
    table = lake.curated(INVENTORY)
    unclustered_df = materialize(curated.repartition(24))
    with traffic(spark) as metrics:
        assert table.replace(unclustered_df) == ROWS
    assert metrics.shuffled < ALL_NAMES / 100
    assert len(table.read().inputFiles()) == DAYS
    assert_same_rows(
        drop_audit_timestamps(table.read()), drop_audit_timestamps(curated)
    )


@pytest.mark.parametrize(
    "column, task_bytes", [("product_id", 2**30), ("hospital_id", 2**16)]
)
def test_layout_uses_multiple_tasks_for_many_small_partitions_or_a_skewed_one(
    curated, monkeypatch, column, task_bytes
):
    monkeypatch.setattr("supplyops.operators.layout.COPIED_BYTES_PER_TASK", task_bytes)
    with laid_out(curated, [column]) as clustered_df:
        assert clustered_df.rdd.getNumPartitions() > 1
        assert clustered_df.count() == ROWS


def test_supplier_extracts_are_shuffled_only_once(spark):
    overrides = {
        "supplier_id": expr("concat('SUP-', id)"),
        "supplier_name": expr("concat(sha2(string(id), 512), sha2(string(-id), 512))"),
    }
    template_df = broadcast(make_raw_df(spark, "suppliers_raw", [supplier()]))
    suppliers_df = spark.range(ROWS).crossJoin(template_df).withColumns(overrides)
    duplicates_df = suppliers_df.filter("id % 100 = 0").withColumn(
        "supplier_name", lit("z")
    )
    extracts_df = materialize(suppliers_df.union(duplicates_df).drop("id"))
    with traffic(spark) as baseline:
        materialize(extracts_df.repartition("supplier_id"))
    with traffic(spark) as metrics:
        history_df = materialize(supplier_history(extracts_df))
    assert metrics.shuffled < 1.5 * baseline.shuffled
    assert_same_rows(history_df.select(*overrides), suppliers_df.select(*overrides))


@pytest.mark.parametrize("quantity, rejected_rows", [(-1, ROWS + ROWS // 100), (1, 0)])
def test_quarantine_is_written_to_one_file_without_shuffle(
    spark, raw, lake, quantity, rejected_rows
):
    table = lake.quarantine(INVENTORY, RUN_DATE)
    rejected_df = INVENTORY.rejected(raw.withColumn("quantity_on_hand", lit(quantity)))
    with traffic(spark) as metrics:
        assert table.replace(rejected_df) == rejected_rows
    assert metrics.shuffled < ALL_NAMES / 100
    assert [path.endswith(".zstd.parquet") for path in table.read().inputFiles()] == [
        True
    ]
    assert_same_rows(table.read(), rejected_df)


def test_loading_recent_shipments_does_not_shuffle_older_shipments(spark):
    overrides = {
        "id": expr("string(line DIV 2)"),
        "item_description": expr(
            "concat(sha2(string(line), 512), sha2(string(-line), 512))"
        ),
        "po_sent_to_vendor_date": expr("IF(line % 101 = 0, '6/5/2024', '1/5/2024')"),
        "landed_at": timestamp_seconds("line"),
    }
    template_df = broadcast(make_raw_df(spark, "shipments_raw", [make_shipment()]))
    raw_df = materialize(
        spark.range(ROWS)
        .toDF("line")
        .crossJoin(template_df)
        .withColumns(overrides)
        .drop("line")
    )
    with traffic(spark) as metrics:
        recent_df = materialize(
            SHIPMENTS.curate_period(raw_df, RUN_DATE, date(2024, 6, 1), date.max)
        )
    assert metrics.shuffled < ALL_NAMES / 4
    assert recent_df.count() == 40
    assert_same_rows(
        drop_audit_timestamps(recent_df),
        drop_audit_timestamps(
            SHIPMENTS.curate(raw_df, RUN_DATE).filter("ship_date >= '2024-06-01'")
        ),
    )


def test_shipments_materialized_for_reuse_are_zstd_compressed(spark, tmp_path):
    catalog = open_catalog(spark, write_valid_inputs(tmp_path)).keeping(
        "curated_shipments"
    )
    assert {
        path.endswith(".zstd.parquet")
        for path in catalog.curated_shipments.inputFiles()
    } == {True}


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    """Inputs whose inventory has incompressible supplier ids and two duplicates, one in a different date format."""
    rng = random.Random(0)
    days = [f"2024-{month:02d}-{day:02d}" for month in (5, 6) for day in range(1, 21)]
    records = [
        count(
            item_id=f"ITM-{item}",
            record_date=day,
            supplier_id=rng.randbytes(NAME_BYTES // 2).hex(),
        )
        for item in range(ROWS // len(days))
        for day in days
    ]
    records += [
        count(item_id="ITM-1", record_date=day, quantity_on_hand=0)
        for day in ("2024-06-20", "05/20/2024")
    ]
    return write_valid_inputs(tmp_path_factory.mktemp("large"), inventory_raw=records)


def assert_inventory_not_copied(
    spark: SparkSession, query: Callable, data_dir: str, scratch_dir: Path
) -> None:
    with patch("supplyops.sources.scratch.shared_root", return_value=str(scratch_dir)):
        result_df = query(spark, data_dir)
    assert (
        0
        < sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
        < ALL_NAMES / 2
    )
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "10m"}):
        assert_same_rows(result_df, query(spark, data_dir))


def test_executive_page_does_not_copy_inventory(spark, large_dir, tmp_path):
    assert_inventory_not_copied(spark, executive_page_slices, large_dir, tmp_path)


def test_turnover_does_not_copy_inventory(spark, large_dir, tmp_path):
    assert_inventory_not_copied(spark, inventory_turnover, large_dir, tmp_path)


def test_viewer_dashboards_do_not_copy_inventory(spark, large_dir, tmp_path):
    assert_inventory_not_copied(spark, viewer_dashboards, large_dir, tmp_path)


@pytest.fixture
def daily_files(spark, curated) -> Iterator[DataFrame]:
    """Daily snapshots of the same inventory up to the run date, with enough files for each core to scan eight."""
    num_days = 8 * spark.sparkContext.defaultParallelism
    snapshot_df = broadcast(curated.filter("record_date = '2024-06-01'"))
    daily_df = spark.range(num_days, numPartitions=num_days).crossJoin(snapshot_df)
    stored_df = materialize(
        daily_df.withColumn(
            "record_date", date_sub(lit(RUN_DATE), col("id").cast("int"))
        )
    )
    max_file_bytes = stored_df.agg(F.max("_metadata.file_size")).first()[0]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_file_bytes)}):
        yield stored_df.drop("id")


def test_products_are_not_shuffled_once_per_input_file(spark, curated, daily_files):
    with traffic(spark) as baseline:
        materialize(
            daily_files.select("product_id", "product_name", "category").distinct()
        )
    with traffic(spark) as metrics:
        products_df = materialize(counted_products(daily_files))
    assert metrics.shuffled < baseline.shuffled / 3
    assert_same_rows(
        products_df,
        curated.filter("record_date = '2024-06-01'").select(*products_df.columns),
    )


@contextmanager
def copied_rows() -> Iterator[list[int]]:
    """Record the row count of each scratch table written inside the block."""
    row_counts = []

    def store_and_count(*args, **kwargs) -> DataFrame:
        stored_df = _store(*args, **kwargs)
        row_counts.append(stored_df.count())
        return stored_df

    with patch("supplyops.sources.scratch._store", store_and_count):
        yield row_counts


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_each_curated_row_takes_exactly_one_write_path(
    spark, odd_dir, as_if_large, monkeypatch, feed
):
    monkeypatch.setattr("supplyops.curation.feed.MIN_ROWS_TOGETHER", 2)
    raw = open_catalog(spark, odd_dir).raw(feed.raw_name)
    unclustered_df, clustered_df = feed.curate_for_filing(raw, RUN_DATE)
    assert not unclustered_df.isEmpty() and not clustered_df.isEmpty()
    assert_same_rows(
        drop_audit_timestamps(unclustered_df.union(clustered_df)),
        drop_audit_timestamps(feed.curate(raw, RUN_DATE, feed.traced_columns)),
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_rejected_duplicate_and_unclustered_rows_share_one_scan(
    spark, odd_dir, as_if_large, monkeypatch, feed
):
    monkeypatch.setattr("supplyops.curation.feed.MIN_ROWS_TOGETHER", 2)
    monkeypatch.setattr("supplyops.curation.feed.MAX_SHARE_SET_ASIDE", 1)
    raw = open_catalog(spark, odd_dir).raw(feed.raw_name)
    triage = feed.triage(raw)
    unclustered_df, clustered_df = feed.curate_for_filing(raw, RUN_DATE, triage)
    assert set(raw.inputFiles()).isdisjoint(
        triage.rejected.inputFiles() + unclustered_df.inputFiles()
    )
    assert triage.raw_count == raw.count()
    assert_same_rows(triage.rejected, feed.rejected(raw))
    assert_same_rows(
        drop_audit_timestamps(unclustered_df.union(clustered_df)),
        drop_audit_timestamps(feed.curate(raw, RUN_DATE, feed.traced_columns)),
    )


def test_triage_does_not_copy_unclustered_feed(raw):
    with copied_rows() as row_counts:
        assert INVENTORY.triage(raw).raw_count == ROWS + ROWS // 100
    assert sum(row_counts) < ROWS / 10


@pytest.fixture(scope="module")
def many_shipments_dir(tmp_path_factory) -> str:
    """Inputs with many shipments, 1% of which have a duplicate with a different destination."""
    shipments = [make_shipment(id=str(shipment_id)) for shipment_id in range(ROWS)]
    shipments += [
        make_shipment(id=str(shipment_id), country="Abelia")
        for shipment_id in range(0, ROWS, 100)
    ]
    return write_valid_inputs(
        tmp_path_factory.mktemp("shipments"), shipments_raw=shipments
    )


def assert_shipments_not_copied(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    with copied_rows() as row_counts:
        result_df = query(spark, data_dir)
    assert 0 < max(row_counts) < ROWS / 10
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "10m"}):
        assert_same_rows(result_df, query(spark, data_dir))


def test_deduplicated_shipments_are_zstd_compressed(spark, many_shipments_dir):
    catalog = (
        open_catalog(spark, many_shipments_dir)
        .without_copy_of(SHIPMENTS)
        .keeping("curated_shipments")
    )
    deduped_files = [
        path
        for path in catalog.curated_shipments.inputFiles()
        if SHIPMENTS.key in spark.read.load(path).columns
    ]
    assert {path.endswith(".zstd.parquet") for path in deduped_files} == {True}


def test_executive_page_does_not_copy_shipments(spark, many_shipments_dir):
    assert_shipments_not_copied(spark, executive_page_slices, many_shipments_dir)


def test_turnover_does_not_copy_shipments(spark, many_shipments_dir):
    assert_shipments_not_copied(spark, inventory_turnover, many_shipments_dir)


def test_viewer_dashboards_do_not_copy_shipments(spark, many_shipments_dir):
    assert_shipments_not_copied(spark, viewer_dashboards, many_shipments_dir)


def test_latest_record_dates_are_not_shuffled_once_per_input_file(spark, daily_files):
    inventory_df = daily_files.selectExpr(
        "hospital_id", "product_name AS product_id", "record_date", "inventory_id"
    )
    with traffic(spark) as baseline:
        materialize(
            inventory_df.groupBy("hospital_id", "product_id").agg(
                F.max("record_date").alias("last_date")
            )
        )
    with traffic(spark) as metrics:
        positions_df = materialize(get_current_positions(inventory_df, RUN_DATE))
    assert metrics.shuffled < baseline.shuffled / 3
    assert_same_rows(positions_df, inventory_df.filter(col("record_date") == RUN_DATE))
