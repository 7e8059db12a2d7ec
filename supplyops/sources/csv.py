"""Readers for CSV files with headers, from a directory or from a table of raw lines.

Spark's CSV parser splits each line into string fields, which are then cast individually. A
malformed number therefore nulls only that field, and a wrong field count does not fail the read.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from supplyops.functions.text import header_name
from supplyops.operators.joins import join_lookup
from supplyops.sources.scratch import materialize

FILE_KEY = ["entity", "file_name"]

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"

_FIELD_PATTERN = r'("(?:[^"\\]++|\\.)*+"|[^,]*+),'
# Even in permissive mode, the parser fails on a line with more than maxColumns fields.
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": "\\",
    "maxColumns": "1000000",
}


class CsvFiles(ABC):
    """Base class for a set of CSV files with headers. Subclasses provide the source of the lines."""

    _keep = staticmethod(materialize)

    @abstractmethod
    def _header_lines(self) -> DataFrame:
        """Return one row per file, with the file key and the ``header`` line."""

    @abstractmethod
    def _split_lines(self, schema_ddl: str) -> DataFrame:
        """Parse each data line into a row with the file key, ``landed_at`` and the schema's columns."""

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with its normalized column ``names`` as an array."""
        fields = regexp_extract_all(concat("header", lit(",")), lit(_FIELD_PATTERN))
        names = transform(fields, lambda field: header_name(_unquote(field)))
        return self._keep(self._header_lines().select(*FILE_KEY, names.alias("names")))

    def records(self, num_fields: int | None = None) -> DataFrame:
        """Return one row per data line, with a ``fields`` array of ``num_fields`` strings. Empty fields are null.

        ``num_fields`` defaults to the largest column count of any header.
        """
        num_fields = (
            num_fields or self.headers.agg(F.max(size("names"))).first()[0] or 1
        )
        columns = [f"_c{position}" for position in range(num_fields)]
        parsed_df = self._split_lines(
            ", ".join(f"{column} string" for column in columns)
        )
        return parsed_df.selectExpr(
            *FILE_KEY, "landed_at", f"array({', '.join(columns)}) AS fields"
        )

    def by_position(self, schema: StructType) -> DataFrame:
        """Map fields to the schema's columns by position, ignoring header names."""
        fields = col("fields")
        return _cast_records(
            self.records(len(schema)),
            schema,
            [fields[index] for index in range(len(schema))],
        )

    def by_header(self, schema: StructType) -> DataFrame:
        """Map fields to the schema's columns by each file's header names. Missing columns are null."""
        positions = array(
            *(array_position("names", name).cast("int") - 1 for name in schema.names)
        )
        records_df = join_lookup(
            self.records(),
            self.headers.select(*FILE_KEY, positions.alias("found_at")),
            FILE_KEY,
        )
        return _cast_records(
            records_df,
            schema,
            [expr(f"get(fields, found_at[{n}])") for n in range(len(schema))],
        )


class LandedLines(CsvFiles):
    """CSV files stored as rows of ``entity``, ``file_name``, ``line_no``, ``line_text`` and ``landed_at``.

    ``keep`` is the function used to materialize the header lines.
    """

    def __init__(
        self, lines_df: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize
    ):
        self.lines = lines_df
        self._keep = keep

    def of_entity(self, entity: str) -> "LandedLines":
        """Filter to one entity's files, reusing the materialized header lines."""
        entity_files = LandedLines(
            self.lines.filter(col("entity") == entity), self._keep
        )
        entity_files._first_lines = self._first_lines.filter(col("entity") == entity)
        return entity_files

    def shapes(self) -> DataFrame:
        """Return one row per data line, with ``is_ragged`` set if its field count differs from the header's."""
        return self._data_lines().select(
            *FILE_KEY, (_field_count("line_text") != col("width")).alias("is_ragged")
        )

    @cached_property
    def _first_lines(self) -> DataFrame:
        header = min_by("line_text", "line_no").alias("header")
        line_no = F.min("line_no").alias("header_no")
        return self._keep(
            self.lines.groupBy(FILE_KEY)
            .agg(header, line_no)
            .withColumn("width", _field_count("header"))
        )

    def _header_lines(self) -> DataFrame:
        return self._first_lines

    def _data_lines(self) -> DataFrame:
        return (
            self.lines.filter("trim(line_text) != ''")
            .join(self._first_lines, FILE_KEY)
            .filter("line_no > header_no")
        )

    def _split_lines(self, schema_ddl: str) -> DataFrame:
        parsed_df = self._data_lines().withColumn(
            "parsed", from_csv("line_text", schema_ddl, _PARSER_OPTIONS)
        )
        return parsed_df.select(*FILE_KEY, "landed_at", "parsed.*")


class CsvFolder(CsvFiles):
    """CSV files read recursively from the given paths. ``landed_at`` is the file's modification time."""

    def __init__(self, spark: SparkSession, paths: str | Sequence[str], entity: str):
        self._spark = spark
        self._paths = [paths] if isinstance(paths, str) else list(paths)
        self._file_key = [
            lit(entity).alias("entity"),
            col("_metadata.file_path").alias("file_name"),
        ]

    def _header_lines(self) -> DataFrame:
        return (
            self._spark.read.text(self._paths, recursiveFileLookup=True)
            .filter("_metadata.file_block_start = 0 AND trim(value) != ''")
            .select(
                *self._file_key, "value", monotonically_increasing_id().alias("line_no")
            )
            .groupBy(FILE_KEY)
            .agg(min_by("value", "line_no").alias("header"))
        )

    def _split_lines(self, schema_ddl: str) -> DataFrame:
        reader = self._spark.read.options(
            header=True, recursiveFileLookup=True, **_PARSER_OPTIONS
        )
        landed_at = col("_metadata.file_modification_time").alias("landed_at")
        return reader.csv(self._paths, schema_ddl).select(
            *self._file_key, landed_at, "*"
        )


def read_file_lines(
    spark: SparkSession, paths: Sequence[str], entity: str
) -> DataFrame:
    """Read text files for `LandedLines`. Materialize first: ``line_no`` is only a sort key and varies per scan."""
    return spark.read.text(list(paths)).select(
        lit(entity).alias("entity"),
        col("_metadata.file_path").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "line_no"
        ),
        col("value").alias("line_text"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )


def try_cast_field(column: Column, data_type: DataType) -> Column:
    """Cast a string column to the given type, returning null for invalid values."""
    if data_type == StringType():
        return column
    if isinstance(data_type, FractionalType):
        # A plain cast would also accept strings such as "NaN" and literals such as "12f".
        return when(trim(column).rlike(DECIMAL_PATTERN), column.try_cast(data_type))
    return column.try_cast(data_type)


def _cast_records(
    records_df: DataFrame, schema: StructType, raw_columns: Sequence[Column]
) -> DataFrame:
    columns = (
        try_cast_field(column, field.dataType).alias(field.name)
        for column, field in zip(raw_columns, schema)
    )
    return records_df.select("file_name", *columns, "landed_at")


def _field_count(line_column: str) -> Column:
    return regexp_count(concat(line_column, lit(",")), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_extract(field, '^"(.*)"$', 1), lit('\\"'), lit('"'))
    return when(field.rlike('^".*"$'), unquoted).otherwise(field)
