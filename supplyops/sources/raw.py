"""Readers for raw inputs, each stored as a Parquet table or a directory of CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from supplyops.functions.keys import rows_digest
from supplyops.schemas import RAW_SCHEMAS
from supplyops.sources.csv import CsvFiles, CsvFolder
from supplyops.sources.files import Folder

# These feeds have a fixed column order. All other inputs are mapped by column name.
POSITIONAL_INPUTS = ("inventory_raw", "shipments_raw")


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input's path under ``data_dir``: ``<name>.parquet`` if it exists, otherwise ``<name>``."""
    parquet_name = f"{name}.parquet"
    return f"{data_dir}/{parquet_name if Folder(spark, data_dir).exists(parquet_name) else name}"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named input with its declared schema. Files ending in .csv are read as CSV."""
    return (
        read_csv_input(spark, path, name)
        if is_csv(spark, path)
        else _read_parquet(spark, path, name)
    )


def is_csv(spark: SparkSession, path: str) -> bool:
    return ".csv" in (Folder(spark, path).first_data_file() or "").lower()


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when any input file is added, removed or rewritten. Reads only metadata."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.agg(rows_digest("path", "length", "modificationTime")).first()[0]


def read_csv_input(
    spark: SparkSession, paths: str | Sequence[str], name: str
) -> DataFrame:
    """Read CSV files with headers, or directories of them, using the named input's schema."""
    return bind_fields(CsvFolder(spark, paths, name), name).select(
        RAW_SCHEMAS[name].names
    )


def bind_fields(files: CsvFiles, name: str) -> DataFrame:
    """Parse CSV lines into the named input's schema, with ``file_name`` and ``landed_at`` columns."""
    schema = StructType(
        [field for field in RAW_SCHEMAS[name] if field.name != "landed_at"]
    )
    return (
        files.by_position(schema)
        if name in POSITIONAL_INPUTS
        else files.by_header(schema)
    )


def has_rows(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether an input exists and contains at least one row."""
    return (
        Folder(spark, path).first_data_file() is not None
        and not read_input(spark, path, name).isEmpty()
    )


def normalize_column_name(header: str) -> str:
    """Normalize a header to a column name, using the same rule as `functions.text.header_name`."""
    return header.lower().translate(str.maketrans(" /", "__", "()"))


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    if name != "procurement_raw":
        return spark.read.schema(schema).parquet(path)
    # Exports from the ordering system may use display names, such as "Order Id", even in Parquet.
    source_names = {
        normalize_column_name(column): column
        for column in reversed(spark.read.parquet(path).columns)
    }
    read_schema = StructType(
        [StructField(source_names.get(f.name, f.name), f.dataType) for f in schema]
    )
    return spark.read.schema(read_schema).parquet(path).toDF(*schema.names)
