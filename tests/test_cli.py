"""Tests for the command-line interface, using valid input data."""

import shlex

import pytest

from supplyops.cli import main
from supplyops.curation.feeds import INVENTORY, SHIPMENTS
from supplyops.kpis.tables import SUPPLIER_KPIS
from supplyops.lake import Lake
from supplyops.streaming.jobs import live_kpis
from tests.rows import (
    RUN_DATE,
    write_valid_inputs,
    count,
    make_shipment,
    values,
    write_csv,
    write_table,
)

RULE = {
    "rule_id": "R1",
    "entity": "inventory",
    "rule_type": "RANGE",
    "column_name": "unit_cost",
    "max_value": 1.0,
    "severity": "ERROR",
    "is_active": True,
}


def run(command: str, lake: Lake) -> int:
    return main(
        [*shlex.split(command), "--lake", lake.root, "--run-date", RUN_DATE.isoformat()]
    )


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    viewers = [{"principal_name": "hosp-alph", "role_name": "HospitalOpsUser"}]
    return write_valid_inputs(
        tmp_path_factory.mktemp("inputs"), report_viewers=viewers, quality_rules=[RULE]
    )


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    assert run(f"daily --data-dir {inputs}", lake) == 0
    return lake


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("kpis", "supplier_kpis"),
        ("warehouse --data-dir {inputs} --lookback-days 3", "operational_summary"),
        ("model-tests", "PASS"),
        ("quality shipments --source {inputs}/shipments_raw.parquet", "SHP_008"),
        ("query supplier_kpi_cards --data-dir {inputs}", "100.0"),
        (
            "sql 'SELECT hospital_name FROM dim_hospital' --data-dir {inputs}",
            "Alpha General",
        ),
        ("view fact_shipments --viewer hosp-alph --data-dir {inputs}", "S1"),
        (
            "refresh --source {inputs}/inventory_raw.parquet --landed-since 2024-06-30T03:00",
            "",
        ),
        (
            "dashboard executive --viewer hosp-alph --month 2024-06 --region North --data-dir {inputs}",
            "DRESSINGS",
        ),
        ("catch-up --data-dir {inputs}", "fact_procurement"),
        ("unused", "fact_shipments/data"),
        ("replay", ""),
        ("load-files", ""),
    ],
)
def test_commands_succeed_after_daily_run(inputs, built, capsys, command, shown):
    assert run(command.format(inputs=inputs), built) == 0
    assert shown in capsys.readouterr().out


def test_failed_rule_writes_outputs_and_exits_with_code_1(
    spark, inputs, lake, tmp_path
):
    assert (
        run(f"rules --data-dir {inputs} --quarantine --output {tmp_path}/results", lake)
        == 1
    )
    assert values(spark.read.parquet(f"{tmp_path}/results"), "rule_id", "status") == [
        ("R1", "FAIL")
    ]
    assert lake.rule_quarantine(INVENTORY, RUN_DATE).read().count() == 1


def test_validates_and_curates_single_feed(lake, tmp_path):
    source = write_table(
        tmp_path / "counts.parquet", "inventory_raw", [count(), count()]
    )
    assert run(f"curate inventory --source {source} --check", lake) == 0
    assert lake.curated(INVENTORY).read().count() == 1


def test_stream_stops_after_processing_available_data(lake, tmp_path):
    write_csv(tmp_path / "drop" / "night.csv", SHIPMENTS.raw_name, [make_shipment()])
    assert run(f"stream shipments --csv --source {tmp_path}/drop", lake) == 0
    assert values(
        live_kpis(SUPPLIER_KPIS, lake, RUN_DATE).read(), "reliability_tier"
    ) == ["PLATINUM"]


def test_alerts_show_streamed_stockout_after_compaction(lake, tmp_path, capsys):
    write_table(
        tmp_path / "drop" / "night.parquet",
        INVENTORY.raw_name,
        [count(quantity_on_hand=0)],
    )
    for command in (
        f"stream inventory --source {tmp_path}/drop",
        "compact inventory",
        "alerts",
    ):
        assert run(command, lake) == 0
    assert "STOCKOUT" in capsys.readouterr().out


def test_freshness_logs_stale_sources_and_fails_on_errors_but_not_warnings(
    spark, inputs, caplog
):
    assert (
        main(["freshness", "--data-dir", inputs, "--checked-at", "2024-07-03T02:00"])
        == 0
    )
    assert (
        main(["freshness", "--data-dir", inputs, "--checked-at", "2024-07-03T02:01"])
        == 1
    )
    assert (
        "shipments is 49.0 hours old" in caplog.text
        and "shipments: ERROR" in caplog.text
    )


def test_missing_arguments_are_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["daily", "--lake", "anywhere"])
    assert "--data-dir, --run-date" in capsys.readouterr().err
