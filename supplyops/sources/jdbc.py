"""Bulk loads into an external database over JDBC."""

import logging
import math
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from supplyops.session import is_local
from supplyops.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.supplyops.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options``, such as user and password, are passed to Spark's JDBC data source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create an instance from ``spark.supplyops.jdbc.url``. Other settings with that prefix become options.

        If the URL is unset, a local session falls back to a new embedded Derby database for trial
        runs. It is only visible to this process, so the fallback is never used on a cluster.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if url := options.pop("url", None):
            return cls(url, options, int(options.pop("numPartitions", cls.connections)))
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        log.warning(
            "%s is not set; loading a trial database that ends with this application",
            URL_SETTING,
        )
        return cls(
            f"jdbc:derby:{create_scratch_dir(spark).removeprefix('file:')}/database;create=true"
        )

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Replace a table's rows in one transaction, creating the table if needed. Return its row count.

        Rows are first written to a staging table in parallel, so a failed load leaves the target unchanged.
        The target's keys and grants are preserved. NaN and infinite values, which SQL cannot store, are
        loaded as null and their count is logged.
        """
        spark = df.sparkSession
        staging_table = f"{name}_{uuid4().hex[:8]}"
        is_finite = {
            column: F.abs(column) < math.inf
            for column, dtype in df.dtypes
            if dtype == "double"
        }
        row_count, *nonfinite_counts = df.agg(
            F.count("*"), *(count_if(~cond) for cond in is_finite.values())
        ).first()
        if any(nonfinite_counts):
            log.warning(
                "%d numbers for %s are not finite and are loaded as null",
                sum(nonfinite_counts),
                name,
            )
        df = df.withColumns(
            {column: when(cond, col(column)) for column, cond in is_finite.items()}
        )
        for table in (name, staging_table):
            self._writer(table, df.limit(0)).mode("ignore").save()
        try:
            self._stage(staging_table, df, row_count)
            insert_sql = f"INSERT INTO {name} ({self._column_list(df)}) SELECT * FROM {staging_table}"
            self._execute(spark, f"DELETE FROM {name}", insert_sql)
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")
        return self.count(spark, name)

    def read(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self.options)
            .load()
        )

    def count(self, spark: SparkSession, name: str) -> int:
        return int(
            self.read(spark, f"SELECT COUNT(*) AS row_count FROM {name}").first()[0]
        )

    def _stage(self, name: str, df: DataFrame, expected_count: int) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A task inserts its rows twice if its executor is lost just after the commit.
        """
        for _ in range(_MAX_ATTEMPTS):
            self._write(name, df)
            if (loaded_count := self.count(df.sparkSession, name)) == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", name, loaded_count, expected_count
            )
        raise RuntimeError(
            f"{name} does not hold its {expected_count} rows after {_MAX_ATTEMPTS} loads"
        )

    def _write(self, name: str, df: DataFrame) -> None:
        # Repartition to keep the scan fully parallel; the writer's own coalesce would reduce its parallelism.
        self._writer(name, df.repartition(self.connections)).mode("overwrite").option(
            "truncate", True
        ).save()

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=name, batchsize=self.batch_size
        )
        return writer.options(**self.options)

    def _column_list(self, df: DataFrame) -> str:
        dialect = getattr(
            df.sparkSession._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        return ", ".join(map(dialect.quoteIdentifier, df.columns))

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
