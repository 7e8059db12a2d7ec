"""Supply-operations jobs and reports. A command exits with status 1 if a quality gate, rule or test fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from supplyops.catalog import Catalog, StoredCatalog, open_catalog
from supplyops.curation.feeds import FEEDS, FEEDS_BY_NAME, INVENTORY
from supplyops.curation.job import run_curation
from supplyops.curation.maintenance import (
    refresh_inventory_dates,
    replay_shipment_quarantine,
)
from supplyops.dashboards import queries as dashboards
from supplyops.dashboards.security import resolve_viewer_access, filter_visible_rows
from supplyops.kpis.job import publish_kpis
from supplyops.lake import Lake
from supplyops.operators.spines import create_local_df
from supplyops.plans.catch_up import run_night
from supplyops.plans.daily_run import DailyRun, RunFailed
from supplyops.plans.export import export_curated, write_load_files
from supplyops.plans.warehouse_build import build_warehouse
from supplyops.prediction.jobs import MODELS, score_with_stored_model, train_and_score
from supplyops.quality.jobs import (
    check_configured_rules,
    check_feed,
    check_freshness,
    check_models,
    quarantine_by_rules,
)
from supplyops.quality.outcome import ChecksFailed
from supplyops.quality.rules import load_rules
from supplyops.registry import get_all_queries
from supplyops.schemas import STRING, schema_of
from supplyops.session import build_session, configure_shuffle_partitions
from supplyops.sources.files import Folder
from supplyops.sources.jdbc import Database
from supplyops.sources.raw import read_input
from supplyops.sources.versioned import VersionedTable
from supplyops.streaming.files import FileMonitor
from supplyops.streaming.jobs import (
    curation_stream,
    live_journals,
    shortage_board,
    build_live_views,
)
from supplyops.streaming.landing import Landing
from supplyops.streaming.monitor import FeedMonitor
from supplyops.warehouse.tables import STORED_MODELS

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40

Result = DataFrame | dict[str, DataFrame] | None


def daily(
    data_dir: str,
    lake: Lake,
    run_date: date,
    lookback_days: int | None = None,
    again: bool = False,
) -> DataFrame:
    """Run the nightly pipeline, from source checks to model tests. Rerun to resume after an interruption."""
    return DailyRun(data_dir, lake, run_date, not again, lookback_days).run()


def catch_up(
    data_dir: str, lake: Lake, run_date: date, landed_before: datetime | None = None
) -> DataFrame:
    """Curate the feeds and update the warehouse, skipping quality gates and tests."""
    return run_night(data_dir, lake, run_date, landed_before)


def freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime | None = None
) -> DataFrame:
    """Fail if a feed has no curated rows, or none that landed in the last 49 hours. Warn after 25 hours."""
    checked_at = checked_at or datetime.now(timezone.utc)
    read_raw = Catalog(spark, data_dir, checked_at.date()).raw
    return check_freshness(
        {feed: read_raw(feed.raw_name) for feed in FEEDS}, checked_at
    )


def curate(
    feed: str, source: str, lake: Lake, run_date: date, check: bool = False
) -> None:
    """Validate and deduplicate one feed, then write its curated, quarantine and audit tables."""
    if check:
        quality(feed, source, lake, run_date, stages=("CURATED",))
    run_curation(FEEDS_BY_NAME[feed], source, lake, run_date)


def kpis(lake: Lake, run_date: date, kpi_lake: str | None = None) -> DataFrame:
    """Publish the four KPI tables from the curated tables."""
    return publish_kpis(
        _open_stored_catalog(lake, run_date), Lake(lake.spark, kpi_lake or lake.root)
    )


def warehouse(
    data_dir: str,
    lake: Lake,
    run_date: date,
    lookback_days: int | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the supplier history, dimensions, facts and summary from the curated tables and master data."""
    return build_warehouse(
        _open_stored_catalog(lake, run_date, data_dir), lookback_days, full_refresh
    )


def model_tests(lake: Lake, run_date: date) -> DataFrame:
    """Run the declared tests on the staging views and the stored warehouse."""
    return check_models(_open_stored_catalog(lake, run_date).model, lake, run_date)


def quality(
    feed: str,
    source: str,
    lake: Lake,
    run_date: date,
    stages: Sequence[str] = ("INCOMING", "CURATED"),
) -> DataFrame:
    """Run one feed's standard quality rules before and after curation."""
    selected_feed = FEEDS_BY_NAME[feed]
    return check_feed(
        selected_feed,
        read_input(lake.spark, source, selected_feed.raw_name),
        lake,
        run_date,
        stages,
    )


def rules(
    data_dir: str, lake: Lake, run_date: date, quarantine: bool = False
) -> DataFrame:
    """Run the rules from the quality_rules table on the raw feeds."""
    read_raw = Catalog(lake.spark, data_dir, run_date).raw
    rules_by_feed = load_rules(read_raw("quality_rules"))
    raw_dfs = {feed: read_raw(feed.raw_name) for feed in FEEDS}
    if quarantine:
        for feed, raw_df in raw_dfs.items():
            quarantine_by_rules(
                feed, raw_df, rules_by_feed.get(feed.name, ()), lake, run_date
            )
    return check_configured_rules(rules_by_feed, raw_dfs, lake, run_date)


def refresh(source: str, lake: Lake, run_date: date, landed_since: datetime) -> None:
    """Upsert newly landed stock counts into the curated table, rewriting only the affected date partitions."""
    raw_df = read_input(lake.spark, source, INVENTORY.raw_name)
    is_new = col("landed_at") >= landed_since
    affected_dates = refresh_inventory_dates(
        lake, raw_df.filter(~is_new), raw_df.filter(is_new), run_date
    )
    log.info("rewrote %d dates", len(affected_dates))


def replay(lake: Lake, run_date: date) -> None:
    """Recover the shipments that a run quarantined only for their date format."""
    replay_shipment_quarantine(lake, run_date)


def load_files(lake: Lake, run_date: date) -> None:
    """Write the curated tables as flat Parquet files for bulk loading into an external warehouse."""
    write_load_files(_open_stored_catalog(lake, run_date), lake)


def export(lake: Lake, run_date: date) -> DataFrame:
    """Load the curated tables into the database configured by spark.supplyops.jdbc.url."""
    return export_curated(
        _open_stored_catalog(lake, run_date), lake, Database.from_session(lake.spark)
    )


def stream(
    feed: str,
    source: str,
    lake: Lake,
    run_date: date,
    csv: bool = False,
    every: str | None = None,
) -> None:
    """Curate files as they land in a directory, and keep the feed's KPIs and alerts up to date."""
    landing_source = Landing(FEEDS_BY_NAME[feed], source, "csv" if csv else "parquet")
    views = build_live_views(
        landing_source.feed, lake, run_date, continuous=every is not None
    )
    curation_stream(landing_source, lake, run_date, *views).start(
        every
    ).awaitTermination()


def alerts(lake: Lake, run_date: date | None = None) -> DataFrame:
    """List the open alerts on the live shortage board, as of today unless a date is given."""
    return shortage_board(lake, run_date).read()


def compact(feed: str, lake: Lake, run_date: date) -> None:
    """Compact the micro-batches in a stopped stream's tables to speed up reads."""
    for journal in live_journals(FEEDS_BY_NAME[feed], lake, run_date):
        journal.compact()


def unused(lake: Lake, run_date: date) -> DataFrame:
    """List the superseded directories of warehouse and streaming tables, for a retention job to delete."""
    live_tables = (
        journal.entries
        for feed in FEEDS
        for journal in live_journals(feed, lake, run_date)
    )
    tables = [
        table
        for table in (*map(lake.warehouse.table, STORED_MODELS), *live_tables)
        if isinstance(table, VersionedTable)
    ]
    folders = [
        (folder,)
        for table in tables
        if table.is_complete()
        for folder in table.unused_folders()
    ]
    return create_local_df(lake.spark, folders, schema_of(folder=STRING))


def monitor(
    data_dir: str, lake: Lake, csv: bool = False, every: str | None = None
) -> DataFrame:
    """Count total and rejected rows as the three feeds land: per day for Parquet, per file for CSV."""
    sources = [
        Landing(feed, f"{data_dir}/{feed.raw_name}", "csv" if csv else "parquet")
        for feed in FEEDS
    ]
    if csv:
        ingestion_monitor = FileMonitor(lake.spark, lake.live_path("file_monitor"))
        ingestion_monitor.watch_folders(sources, every).awaitTermination()
    else:
        ingestion_monitor = FeedMonitor(
            lake.spark, sources, lake.live_path("feed_monitor")
        )
        ingestion_monitor.start(every).awaitTermination()
    return ingestion_monitor.read()


def predict(
    model: str, lake: Lake, run_date: date, cutoff: date, train: bool = False
) -> DataFrame:
    """Score the rows dated on or after the cutoff, with a stored model or a newly trained one."""
    return (train_and_score if train else score_with_stored_model)(
        model, _open_stored_catalog(lake, run_date), lake, cutoff
    )


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    run_date: date,
    lake: Lake | None = None,
) -> DataFrame:
    """Run one query, on the stored tables of a lake if one is given and otherwise on the raw inputs."""
    return get_all_queries()[name](spark, data_dir, run_date=run_date, lake=lake)


def dashboard(
    spark: SparkSession,
    page: str,
    data_dir: str,
    run_date: date,
    lake: Lake | None = None,
    viewer: str | None = None,
    month: date | None = None,
    region: str | None = None,
) -> dict[str, DataFrame]:
    """Query every visual on a dashboard page, optionally filtered by viewer access, month or region."""
    return dashboards.page(
        page,
        spark,
        data_dir,
        run_date=run_date,
        lake=lake,
        viewer=viewer,
        month=month,
        region=region,
    )


def sql(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    run_date: date,
    lake: Lake | None = None,
) -> DataFrame:
    """Run Spark SQL over the curated tables, staging views, dimensions, facts and summary."""
    return open_catalog(spark, data_dir, run_date, lake).sql(statement)


def view(
    fact: str, viewer: str, data_dir: str, lake: Lake, run_date: date
) -> DataFrame:
    """Read a fact table with row-level security applied for one dashboard viewer."""
    catalog = _open_stored_catalog(lake, run_date, data_dir)
    return filter_visible_rows(
        catalog.model(fact),
        resolve_viewer_access(catalog.raw("report_viewers"), catalog.dim_hospital),
        viewer,
    )


def _open_stored_catalog(
    lake: Lake, run_date: date, data_dir: str = ""
) -> StoredCatalog:
    return StoredCatalog(data_dir, run_date, lake)


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


COMMANDS = (
    daily,
    catch_up,
    freshness,
    curate,
    kpis,
    warehouse,
    model_tests,
    quality,
    rules,
    refresh,
    replay,
    load_files,
    export,
    stream,
    alerts,
    compact,
    unused,
    monitor,
    predict,
    query,
    dashboard,
    sql,
    view,
)

# argparse settings for each command parameter. Parameters without a default are required.
_POSITIONAL = ("feed", "model", "name", "statement", "fact", "page")
_ARGUMENTS = {
    "feed": {"choices": FEEDS_BY_NAME},
    "model": {"choices": MODELS},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a SELECT statement"},
    "fact": {"choices": ("fact_inventory", "fact_shipments")},
    "viewer": {"help": "a sign-in name from the report_viewers table"},
    "page": {"choices": dashboards.PAGES},
    "month": {
        "type": lambda text: date.fromisoformat(f"{text}-01"),
        "help": "as yyyy-mm",
    },
    "region": {"help": "a hospital region of the facility master"},
    "data_dir": {"help": "folder with the raw inputs"},
    "source": {"help": "the feed: a Parquet table or a folder of header CSV files"},
    "lake": {"help": "root folder of the stored tables"},
    "kpi_lake": {"help": "another root folder for the KPI tables"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day that is reported on, as yyyy-mm-dd",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the model learns from the time before this day",
    },
    "landed_since": {
        "type": _utc_time,
        "help": "rows landed from this UTC time on are new",
    },
    "landed_before": {
        "type": _utc_time,
        "help": "leave out the rows landed from this UTC time on",
    },
    "checked_at": {
        "type": _utc_time,
        "help": "the UTC time of the check, if it is not now",
    },
    "lookback_days": {
        "type": int,
        "help": "load facts only past their high-water mark, less so many days",
    },
    "stages": {
        "nargs": "+",
        "choices": ("INCOMING", "CURATED"),
        "help": "which rows to check",
    },
    "every": {
        "help": 'keep running at an interval such as "5 minutes", instead of stopping when caught up'
    },
    "again": {
        "action": "store_true",
        "help": "repeat curations that have already finished for the run date",
    },
    "check": {
        "action": "store_true",
        "help": "write nothing if the curated rows would fail a standard rule",
    },
    "quarantine": {
        "action": "store_true",
        "help": "also store the rows that break an ERROR rule",
    },
    "full_refresh": {
        "action": "store_true",
        "help": "rebuild the facts instead of adding to them",
    },
    "csv": {
        "action": "store_true",
        "help": "the files are header CSV instead of Parquet",
    },
    "train": {"action": "store_true", "help": "train and store the model first"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("supplyops", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command, lake=None)
        for name, parameter in inspect.signature(command).parameters.items():
            if name in _POSITIONAL:
                subparser.add_argument(name, **_ARGUMENTS[name])
            elif name != "spark":
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **_ARGUMENTS[name], **kwargs
                )
        subparser.add_argument(
            "--warehouse", help="folder of the warehouse, if it is not below the lake"
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--master", help='such as "local[8]"; leave it out under spark-submit'
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("supplyops").setLevel(logging.INFO)
    spark = build_session(f"supplyops {args.command.__name__}", args.master)
    configure_shuffle_partitions(spark, _get_input_size_bytes(spark, args))
    try:
        _write_or_show_result(_invoke_command(args.command, spark, args), args.output)
    except (ChecksFailed, RunFailed) as exc:
        _write_or_show_result(exc.results, args.output)
        log.error("%s", exc)
        return 1
    return 0


def _get_input_size_bytes(spark: SparkSession, args: argparse.Namespace) -> int:
    paths = (
        getattr(args, "source", None),
        getattr(args, "data_dir", None),
        args.lake and f"{args.lake}/curated",
    )
    return max(Folder(spark, path).size() for path in paths if path)


def _invoke_command(
    command: Callable, spark: SparkSession, args: argparse.Namespace
) -> Result:
    arg_values = vars(args) | {
        "spark": spark,
        "lake": args.lake and Lake(spark, args.lake, args.warehouse),
    }
    return command(
        **{name: arg_values[name] for name in inspect.signature(command).parameters}
    )


def _write_or_show_result(result: Result, output_path: str | None) -> None:
    if isinstance(result, dict):
        for name, df in result.items():
            print(name)
            _write_or_show_result(df, output_path and f"{output_path}/{name}")
    elif result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
