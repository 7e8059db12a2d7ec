"""Tests for supplier history, dimension keys, incremental loads and the warehouse build, using hand-written rows."""

import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import col

from supplyops.catalog import open_catalog
from supplyops.sources.files import Folder
from supplyops.warehouse.snapshot import merge_extracts, supplier_history
from tests.comparison import assert_same_rows
from tests.conditions import killed_at
from tests.rows import (
    parse_utc,
    write_valid_inputs,
    count,
    make_raw_df,
    hospital,
    make_shipment,
    supplier,
    values,
)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def catalog(spark, tmp_path_factory):
    return lambda **tables: open_catalog(
        spark, write_valid_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


class TestSupplierHistory:
    def test_incremental_merge_matches_full_rebuild(self, spark, odd_dir, lake):
        extracts_df = open_catalog(spark, odd_dir).raw("suppliers_raw")
        history = lake.warehouse.table("supplier_snapshot")
        landing_times = values(extracts_df.select("landed_at").distinct(), "landed_at")
        for landed_at in [*landing_times, landing_times[-1], landing_times[0]]:
            merge_extracts(history, extracts_df.filter(col("landed_at") == landed_at))
        assert_same_rows(history.read(), supplier_history(extracts_df))

    def test_interrupted_merge_preserves_existing_history(self, spark, lake):
        history = lake.warehouse.table("supplier_snapshot")
        merge_extracts(history, make_raw_df(spark, "suppliers_raw", [supplier()]))
        february_df = make_raw_df(
            spark,
            "suppliers_raw",
            [supplier(is_active=False, landed_at=parse_utc("2024-02-01 00:00"))],
        )
        with killed_at(Folder, "create_text"):
            merge_extracts(history, february_df)
        assert values(history.read(), "is_active", "valid_to") == [(True, None)]
        merge_extracts(history, february_df)
        assert values(history.read(), "is_active", "valid_to") == [
            (False, None),
            (True, parse_utc("2024-02-01 00:00")),
        ]


def test_unmatched_fact_rows_are_kept_with_null_dimension_keys(catalog):
    unmatched_row = count(
        item_id="B",
        hospital_id="HOSP-SHUT",
        supplier_id="SUP-0",
        record_date="2031-01-01",
    )
    hospitals = [hospital(), hospital(hospital_id="HOSP-SHUT", is_active=False)]
    fact_df = catalog(
        inventory_raw=[count(), unmatched_row], hospitals_raw=hospitals
    ).fact_inventory
    assert values(
        fact_df, "date_key", "hospital_key", "supplier_key", "product_key"
    ) == [
        (
            20240630,
            md5("HOSP-ALPH"),
            md5("SUP-757602-2024-01-01 00:00:00"),
            md5("ITM1"),
        ),
        (None, None, None, md5("B")),
    ]


def test_duplicate_product_names_do_not_fan_out_shipments(catalog):
    shipments = [make_shipment(), make_shipment(id="S2", item_description="Splint")]
    fact_df = catalog(
        inventory_raw=[count(item_id="B"), count(item_id="A")], shipments_raw=shipments
    ).fact_shipments
    assert values(fact_df, "shipment_id", "product_key") == [
        ("S1", md5("A")),
        ("S2", md5("prd-" + md5("SPLINT"))),
    ]


def test_summary_does_not_join_null_hospital_keys_and_scores_missing_side_as_zero(
    catalog,
):
    inventory = [count(), count(hospital_id="HOSP-NONE")]
    shipments = [make_shipment(po_sent_to_vendor_date="6/30/2024")]
    shipments.append(shipments[0] | {"id": "S2", "country": None})
    summary_df = catalog(
        inventory_raw=inventory, shipments_raw=shipments
    ).operational_summary
    scores = values(summary_df, "hospital_key", "operational_health_score")
    assert scores == [(md5("HOSP-ALPH"), 100.0), (None, 40.0), (None, 60.0)]


def test_sql_can_join_models_by_name(catalog):
    query = """
        SELECT hospital_name, day_name, sum(quantity_on_hand)
        FROM fact_inventory JOIN dim_hospital USING (hospital_key) JOIN DIM_DATE USING (date_key) GROUP BY ALL
    """
    assert catalog().sql(query).collect() == [("Alpha General", "Sunday", 20)]
