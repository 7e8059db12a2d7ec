"""Tests for reading a directory of CSV files with headers. The malformed lines are synthetic test data."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from supplyops.catalog import open_catalog
from supplyops.curation.feeds import FEEDS_BY_NAME
from supplyops.sources.csv import CsvFolder, LandedLines
from supplyops.sources.inference import infer_columns, read_inferred
from supplyops.sources.raw import bind_fields, has_rows, read_input
from tests.comparison import assert_same_rows
from tests.rows import make_raw_df, supplier, values, write_csv


def write_files(directory: Path, **contents: str) -> str:
    for name, text in contents.items():
        (directory / f"{name}.csv").write_text(text, "utf-8")
    return str(directory)


@pytest.mark.parametrize("entity", FEEDS_BY_NAME)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_csv_files_and_landed_lines_parse_to_same_rows(
    request, spark, tmp_path, tables, entity
):
    lines_df = (
        open_catalog(spark, request.getfixturevalue(tables))
        .raw("landing_lines")
        .filter(col("entity") == entity)
    )
    for file_name, _, line_text in values(
        lines_df, "file_name", "line_no", "line_text"
    ):
        with open(
            tmp_path / file_name.replace("/", "-"), "a", encoding="utf-8"
        ) as file:
            print(line_text, file=file)
    expected_df = bind_fields(LandedLines(lines_df), f"{entity}_raw").drop(
        "file_name", "landed_at"
    )
    assert_same_rows(
        read_input(spark, str(tmp_path), f"{entity}_raw").drop("landed_at"), expected_df
    )


def test_malformed_number_becomes_null_without_affecting_other_fields(spark, tmp_path):
    csv_dir = write_files(
        tmp_path,
        counts='any,header\nA,"Gauze, 5\\" wide",,H,S,12 boxes,7.5,4,NaN,2024-01-01\n',
    )
    (row,) = read_input(spark, csv_dir, "inventory_raw").drop("landed_at").collect()
    assert row == (
        "A",
        'Gauze, 5" wide',
        None,
        "H",
        "S",
        None,
        None,
        4,
        None,
        "2024-01-01",
        None,
    )


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, counts='item_id,item_name\nA,"never closed\nB,fine\n'
    )
    assert values(read_input(spark, csv_dir, "inventory_raw"), "item_id") == ["A", "B"]


def test_reads_very_wide_row(spark, tmp_path):
    csv_dir = write_files(tmp_path, counts="item_id\nA" + "," * 50_000)
    assert values(
        read_input(spark, csv_dir, "inventory_raw"), "item_id", "record_date"
    ) == [("A", None)]


def test_procurement_columns_are_mapped_by_header_per_file(spark, tmp_path):
    csv_dir = write_files(
        tmp_path,
        usual="Order Id,Sales,Order Status\r\n1,1.5,CLOSED\r\n",
        swapped="\nSALES,Remark,ORDER ID,Sales\n2.5,x,2,99\n",
        marked="\ufeffOrder Id\n3\n",
        header_only="Order Id\n",
        empty="",
    )
    orders = values(
        read_input(spark, csv_dir, "procurement_raw"),
        "order_id",
        "sales",
        "order_status",
    )
    assert orders == [(1, 1.5, "CLOSED"), (2, 2.5, None), (3, None, None)]


def test_reads_compressed_files_in_subdirectories(spark, tmp_path):
    (tmp_path / "2024" / "06").mkdir(parents=True)
    (tmp_path / "2024" / "06" / "orders.csv.gz").write_bytes(
        gzip.compress(b"Sales,Order Id\n1.5,7\n")
    )
    assert values(read_input(spark, str(tmp_path), "procurement_raw"), "order_id") == [
        7
    ]


def test_master_data_csv_round_trip_preserves_types(spark, tmp_path):
    write_csv(
        tmp_path / "extract.csv",
        "suppliers_raw",
        [supplier(), supplier(is_active=None)],
    )
    expected_df = make_raw_df(
        spark, "suppliers_raw", [supplier(), supplier(is_active=None)]
    )
    assert_same_rows(
        read_input(spark, str(tmp_path), "suppliers_raw").drop("landed_at"),
        expected_df.drop("landed_at"),
    )


def test_procurement_parquet_column_names_are_normalized(spark, tmp_path):
    pq.write_table(
        pa.table({"Order Id": [7], "Order Date (DateOrders)": ["2024-06-01"]}),
        tmp_path / "orders.parquet",
    )
    orders_df = read_input(spark, str(tmp_path), "procurement_raw")
    assert values(orders_df, "order_id", "order_date_dateorders", "sales") == [
        (7, "2024-06-01", None)
    ]


def test_infers_types_and_detects_schema_drift(spark, tmp_path):
    csv_dir = write_files(
        tmp_path,
        wide="N,Big,Real,Word\n1,1,1,1\n",
        swapped="Big,N,Real\n3000000000,-2,1e3\n",
        bare="N,Big,Real\n",
    )
    columns_df = infer_columns(CsvFolder(spark, csv_dir, "orders"))
    assert values(
        columns_df, "column_name", "file_count", "inferred_type", "has_drift"
    ) == [
        ("big", 3, "bigint", True),
        ("n", 3, "int", True),
        ("real", 3, "double", False),
        ("word", 1, "int", True),
    ]


def test_reads_files_with_inferred_schema(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, first="Unit Cost,Lot\n1,7\n", second="Lot,Unit Cost,Boxes\nA7,2.5,3\n"
    )
    df = read_inferred(CsvFolder(spark, csv_dir, "lots")).drop("file_name", "landed_at")
    assert df.dtypes == [("boxes", "int"), ("lot", "string"), ("unit_cost", "double")]
    assert values(df, *df.columns) == [(3, "A7", 2.5), (None, "7", 1.0)]


def test_missing_or_header_only_input_has_no_rows(spark, tmp_path):
    assert not has_rows(spark, str(tmp_path / "absent"), "inventory_raw")
    assert not has_rows(
        spark, write_files(tmp_path, counts="item_id\n"), "inventory_raw"
    )
    assert has_rows(spark, write_files(tmp_path, more="item_id\nA\n"), "inventory_raw")
