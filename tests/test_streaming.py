"""Tests that streaming results match the nightly batch run regardless of micro-batch boundaries or restarts."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from supplyops.curation.feed import SOURCE_ROW, Feed
from supplyops.curation.feeds import FEEDS, INVENTORY, PROCUREMENT, SHIPMENTS
from supplyops.dashboards.inventory import get_shortage_alerts
from supplyops.kpis.measures import get_current_positions
from supplyops.kpis.tables import (
    INVENTORY_KPIS,
    KPI_TABLES,
    PROCUREMENT_KPIS,
    SUPPLIER_KPIS,
)
from supplyops.lake import Lake
from supplyops.operators.layout import MAX_OPEN_FILES
from supplyops.sources.versioned import VersionedTable
from supplyops.streaming import views
from supplyops.streaming.curation import CurationStream
from supplyops.streaming.files import FileMonitor
from supplyops.streaming.jobs import (
    curation_stream,
    live_journals,
    live_kpis,
    shortage_board,
    build_live_views,
)
from supplyops.streaming.landing import Landing
from supplyops.streaming.monitor import FeedMonitor
from supplyops.streaming.views import LiveKpis
from supplyops.warehouse.staging import stage_inventory
from tests.comparison import assert_same_rows, plan_of, drop_audit_timestamps
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    RUN_DATE,
    parse_utc,
    count,
    list_data_files,
    make_raw_df,
    make_order,
    make_shipment,
    values,
    write_csv,
    write_table,
)

EARLIER = parse_utc("2024-06-20 01:00")
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_landing_files(landing: Landing, *files: list[dict]) -> None:
    landing_dir = Path(landing.path)
    for file_index, rows in enumerate(
        files, start=len(list(landing_dir.glob("*.parquet")))
    ):
        write_table(landing_dir / f"{file_index}.parquet", landing.feed.raw_name, rows)


def make_stream_with_views(landing: Landing, lake: Lake) -> CurationStream:
    return curation_stream(
        landing, lake, RUN_DATE, *build_live_views(landing.feed, lake, RUN_DATE)
    )


def assert_matches_nightly_run(
    stream: CurationStream, feed: Feed, rows: list[dict], lake: Lake
) -> None:
    raw_df = make_raw_df(lake.spark, feed.raw_name, rows)
    curated_df = feed.curate(raw_df, RUN_DATE)
    assert_same_rows(
        drop_audit_timestamps(stream.curated()), drop_audit_timestamps(curated_df)
    )
    assert_same_rows(stream.quarantined(), feed.rejected(raw_df))
    for kpi_table in KPI_TABLES:
        if kpi_table.feed is feed:
            assert_same_rows(
                live_kpis(kpi_table, lake, RUN_DATE).read(),
                kpi_table.compute(curated_df, RUN_DATE),
            )
    if feed is INVENTORY:
        alerts_df = get_shortage_alerts(
            get_current_positions(stage_inventory(curated_df), RUN_DATE)
        )
        assert_same_rows(shortage_board(lake, RUN_DATE).read(), alerts_df)


@pytest.fixture
def landing_of(tmp_path):
    return lambda feed, file_format="parquet": Landing(
        feed, str(tmp_path / feed.name), file_format, files_per_batch=1
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_out_of_order_edge_case_rows_match_nightly_run(lake, landing_of, feed):
    rows = generate_edge_case_tables()[feed.raw_name]
    landing = landing_of(feed)
    random.Random(4).shuffle(rows)
    write_landing_files(landing, rows[0::3], rows[1::3], rows[2::3])
    stream = make_stream_with_views(landing, lake)
    stream.catch_up()
    assert_matches_nightly_run(stream, feed, rows, lake)


def test_interrupted_batch_is_applied_exactly_once(lake, landing_of):
    first_batch = [
        make_shipment(vendor="Old", landed_at=EARLIER),
        make_shipment(id="S2"),
        make_shipment(id=None),
    ]
    second_batch = [
        make_shipment(vendor="New"),
        make_shipment(id="S2", delivered_to_client_date=None),
        make_shipment(vendor=None),
    ]
    landing = landing_of(SHIPMENTS)
    write_landing_files(landing, first_batch, second_batch)
    with patch.object(LiveKpis, "_adjust", side_effect=OSError("lost")), pytest.raises(
        StreamingQueryException
    ):
        make_stream_with_views(landing, lake).catch_up()
    for _ in range(2):
        make_stream_with_views(landing, lake).catch_up()
    assert_matches_nightly_run(
        make_stream_with_views(landing, lake),
        SHIPMENTS,
        first_batch + second_batch,
        lake,
    )
    assert values(live_kpis(SUPPLIER_KPIS, lake, RUN_DATE).read(), "supplier_name") == [
        "ABC",
        "NEW",
    ]


def test_view_catches_up_on_missed_batches(lake, landing_of):
    landing = landing_of(PROCUREMENT)
    files = [[make_order(order_id=order_id)] for order_id in range(3)]
    write_landing_files(landing, files[0])
    make_stream_with_views(landing, lake).catch_up()
    write_landing_files(landing, *files[1:])
    curation_stream(landing, lake, RUN_DATE).catch_up()
    make_stream_with_views(landing, lake).catch_up()
    assert values(
        live_kpis(PROCUREMENT_KPIS, lake, RUN_DATE).read(), "total_orders"
    ) == [3]


def test_sum_reverts_to_null_when_only_value_is_updated_to_null(
    spark, lake, landing_of
):
    stream = make_stream_with_views(landing_of(PROCUREMENT), lake)
    rows = [
        make_order(landed_at=EARLIER),
        make_order(order_item_total=None, order_item_quantity=None),
    ]
    for batch_id, batch in enumerate(([], rows[:1], rows[1:])):
        stream.apply(make_raw_df(spark, "procurement_raw", batch), str(batch_id))
    assert_matches_nightly_run(stream, PROCUREMENT, rows, lake)


def test_alerts_are_raised_cleared_and_not_reopened_by_late_data(
    spark, lake, landing_of
):
    board = shortage_board(lake, RUN_DATE)
    stream = curation_stream(landing_of(INVENTORY), lake, RUN_DATE, board)
    steps = {
        "raised": (count(record_date="2024-06-10", quantity_on_hand=0), [0]),
        "cleared": (
            count(
                record_date="2024-06-20", last_restocked_date=None, landed_at=EARLIER
            ),
            [],
        ),
        "late": (count(record_date="2024-06-15", quantity_on_hand=1), []),
        "clearing-count-replaced-by-an-undated-one": (
            count(record_date="20240620"),
            [1],
        ),
    }
    for step, (row, expected_quantities) in steps.items():
        stream.apply(make_raw_df(spark, "inventory_raw", [row]), step)
        assert values(board.read(), "quantity_on_hand") == expected_quantities, step


def test_small_batch_into_large_tables_has_bounded_write_amplification(
    spark, lake, landing_of
):
    stream = make_stream_with_views(landing_of(INVENTORY), lake)
    initial_rows = [
        count(item_id=str(item), category=str(item), landed_at=EARLIER)
        for item in range(2000)
    ]
    batch = [count(item_id=str(item), quantity_on_hand=0) for item in range(1990, 2010)]
    stream.apply(make_raw_df(spark, "inventory_raw", initial_rows), "large")
    initial_files = list_data_files(lake.root)
    stream.apply(make_raw_df(spark, "inventory_raw", batch), "small")
    assert sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(lake.root) - initial_files
    ) <= 4 * len(batch)
    for journal in live_journals(INVENTORY, lake, RUN_DATE):
        journal.compact()
    stream.apply(make_raw_df(spark, "inventory_raw", batch), "small")
    extreme_cost_rows = [
        count(
            item_id="1999",
            quantity_on_hand=1,
            unit_cost=2e18,
            last_restocked_date="2024-06-30",
        )
    ]
    stream.apply(make_raw_df(spark, "inventory_raw", extreme_cost_rows), "huge")
    assert_matches_nightly_run(
        stream, INVENTORY, initial_rows + batch + extreme_cost_rows, lake
    )


@pytest.mark.parametrize("months", [3, MAX_OPEN_FILES + 3])
def test_batch_is_partitioned_by_month_without_presorting(
    spark, lake, landing_of, as_if_large, months
):
    days = [
        None,
        "unreadable",
        *(f"{2022 + month // 12}-{1 + month % 12:02d}-15" for month in range(months)),
    ]
    rows = [
        count(item_id=item, record_date=day)
        for item in ("A", "B", "C", "C", None)
        for day in days
    ]
    write_landing_files(landing := landing_of(INVENTORY), rows)
    stream = curation_stream(landing, lake, RUN_DATE)
    with patch.object(
        DataFrameWriter,
        "partitionBy",
        autospec=True,
        side_effect=DataFrameWriter.partitionBy,
    ) as partition_by_spy:
        stream.catch_up()
    written_df = partition_by_spy.call_args.args[0]._df
    assert "Sort [_period" not in plan_of(written_df)
    assert [
        int(session.conf.get(MAX_WRITERS_SETTING))
        for session in (written_df.sparkSession, spark)
    ] == [MAX_OPEN_FILES, 0]
    assert (
        len({Path(file).parent for file in stream.curated().inputFiles()}) == months + 1
    )
    nightly_df = INVENTORY.curate(make_raw_df(spark, "inventory_raw", rows), RUN_DATE)
    assert_same_rows(
        drop_audit_timestamps(stream.curated()), drop_audit_timestamps(nightly_df)
    )


def test_batch_materialized_for_views_excludes_source_row_column(
    spark, lake, landing_of, as_if_large
):
    first_batch = [
        count(landed_at=EARLIER),
        count(record_date=None, category=None),
        count(item_id=None),
    ]
    second_batch = [
        count(category="Moved"),
        count(category="Moved"),
        count(record_date=None, quantity_on_hand=None),
    ]
    kpis = live_kpis(INVENTORY_KPIS, lake, RUN_DATE)
    original_adjust = LiveKpis._adjust
    materialized_columns = set()

    def adjust_spy(view, change, *args):
        materialized_columns.update(
            spark.read.parquet(*change.after.inputFiles()).columns
        )
        return original_adjust(view, change, *args)

    write_landing_files(landing := landing_of(INVENTORY), first_batch, second_batch)
    with patch.object(LiveKpis, "_adjust", adjust_spy):
        curation_stream(landing, lake, RUN_DATE, kpis).catch_up()
    assert (
        INVENTORY.key in materialized_columns and SOURCE_ROW not in materialized_columns
    )
    nightly_df = INVENTORY.curate(
        make_raw_df(spark, "inventory_raw", first_batch + second_batch), RUN_DATE
    )
    assert_same_rows(kpis.read(), INVENTORY_KPIS.compute(nightly_df, RUN_DATE))


def test_continuous_shortage_board_uses_current_date(spark, lake, landing_of):
    *_, board = build_live_views(INVENTORY, lake, RUN_DATE, continuous=True)
    stream = curation_stream(landing_of(INVENTORY), lake, RUN_DATE, board)
    with patch.object(views, "today", return_value=RUN_DATE) as mock_today:
        stream.apply(
            make_raw_df(
                spark,
                "inventory_raw",
                [count(), count(record_date="2024-07-01", quantity_on_hand=0)],
            ),
            "1",
        )
        assert board.read().isEmpty()
        mock_today.return_value = date(2024, 7, 1)
        stream.apply(
            make_raw_df(
                spark,
                "inventory_raw",
                [count(item_id="B", record_date="2024-07-01", quantity_on_hand=0)],
            ),
            "2",
        )
        assert values(board.read(), "product_id") == ["B", "ITM1"]


def test_file_monitor_reports_each_csv_exactly_once_after_restart(
    spark, lake, landing_of
):
    inventory_landing, orders_landing = landings = landing_of(
        INVENTORY, "csv"
    ), landing_of(PROCUREMENT, "csv")
    write_csv(
        Path(inventory_landing.path, "good.csv"),
        "inventory_raw",
        [count(item_name='a, "b"'), count(item_id=None)],
    )
    write_csv(Path(orders_landing.path, "header only.csv"), "procurement_raw", [])
    # The ragged and malformed rows are synthetic test data.
    Path(orders_landing.path, "bad [1].csv").write_text(
        'Product Name,Order Id\nSplint,2\n\nSplint\nSplint,3,\n,"4\n'
    )
    monitor = FileMonitor(spark, lake.live_path("files"))
    original_append = VersionedTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("lost")

    with patch.object(VersionedTable, "append", append_then_fail), pytest.raises(
        StreamingQueryException
    ):
        monitor.watch_folders(landings).awaitTermination()
    monitor.watch_folders(landings).awaitTermination()
    assert values(
        monitor.read(),
        "entity",
        "raw_count",
        "ragged_count",
        "rejected_count",
        "pass_rate",
    ) == [
        ("inventory", 2, 0, 1, 50.0),
        ("procurement", 0, 0, 0, None),
        ("procurement", 4, 2, 2, 50.0),
    ]


def test_stream_parses_each_csv_with_its_own_header(lake, landing_of):
    landing = landing_of(PROCUREMENT, "csv")
    write_csv(Path(landing.path, "first.csv"), "procurement_raw", [make_order()])
    Path(landing.path, "second [copy] 100%.csv").write_text(
        "Product Name,Order Id\nSplint,2\n,3\n"
    )
    stream = curation_stream(landing, lake, RUN_DATE)
    stream.catch_up()
    assert values(stream.curated(), "purchase_order_id", "product_name") == [
        ("PO-1", "GAUZE"),
        ("PO-2", "SPLINT"),
    ]
    assert values(stream.quarantined(), "order_id") == [3]


def test_feed_monitor_counts_late_rows_after_restart(spark, lake, landing_of):
    inventory_landing = landing_of(INVENTORY)
    orders_landing = landing_of(PROCUREMENT)
    monitor = FeedMonitor(
        spark, [inventory_landing, orders_landing], lake.live_path("monitor")
    )
    write_landing_files(inventory_landing, [count(), count(landed_at=EARLIER)])
    write_landing_files(orders_landing, [make_order(order_id=None)])
    monitor.catch_up()
    write_landing_files(
        inventory_landing,
        [count(item_id=None, landed_at=parse_utc("2024-06-20 23:59"))] * 3,
    )
    monitor.catch_up()
    assert values(
        monitor.read(), "entity", "last_landed_at", "raw_count", "pass_rate"
    ) == [
        ("inventory", parse_utc("2024-06-20 23:59"), 4, 25.0),
        ("inventory", parse_utc("2024-07-01 01:00"), 1, 100.0),
        ("procurement", parse_utc("2024-07-01 01:00"), 1, 0.0),
    ]
