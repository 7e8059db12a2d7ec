"""Load audit: raw, curated, rejected and duplicate row counts per feed and run."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from supplyops.curation.feed import Feed
from supplyops.operators.spines import create_local_df
from supplyops.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from supplyops.sources.files import Folder

_COUNTS_SCHEMA = schema_of(
    raw_count=BIGINT, rejected_count=BIGINT, curated_count=BIGINT
)
_AUDIT_SCHEMA = schema_of(
    entity=STRING,
    job_name=STRING,
    run_date=STRING,
    raw_count=BIGINT,
    curated_count=BIGINT,
    quarantine_count=BIGINT,
    rejected_count=BIGINT,
    dedup_count=BIGINT,
    status=STRING,
    error_message=STRING,
    input_state=STRING,
    created_at=TIMESTAMP,
)


class LoadCounts(NamedTuple):
    raw_count: int
    rejected_count: int
    curated_count: int


def count_outcomes(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Compute a single row of `LoadCounts` without curating the feed. Only the keys are shuffled."""
    accepted_key = when(feed.is_accepted, feed.key_value).alias("key")
    key_counts_df = raw_df.groupBy(accepted_key).count()
    return key_counts_df.agg(
        zeroifnull(F.sum("count")).alias("raw_count"),
        zeroifnull(F.sum(when(isnull("key"), col("count")))).alias("rejected_count"),
        count("key").alias("curated_count"),
    )


@dataclass(frozen=True)
class LoadAudit:
    """An append-only audit table, partitioned by run date and feed so jobs can write concurrently.

    ``quarantine_count`` counts every raw row that was not curated. It is the sum of ``rejected_count``
    (rows that failed validation) and ``dedup_count`` (rows dropped as duplicates).
    """

    spark: SparkSession
    path: str

    def append(
        self,
        feed: Feed,
        run_date: date,
        counts_df: DataFrame,
        input_state: str | None,
        error: str | None = None,
    ) -> None:
        """Append an audit record from a single row of `LoadCounts`. ``input_state`` identifies the run's input."""
        audit_df = counts_df.withColumns(
            {
                "job_name": lit(feed.job_name),
                "quarantine_count": expr("raw_count - curated_count"),
                "dedup_count": expr("raw_count - curated_count - rejected_count"),
                "status": lit("SUCCESS" if error is None else "FAILED"),
                "error_message": lit(error).cast("string"),
                "input_state": lit(input_state).cast("string"),
                "created_at": current_timestamp(),
            }
        )
        audit_df.write.mode("append").parquet(self._folder(feed, run_date))

    def record_success(
        self, feed: Feed, run_date: date, counts: LoadCounts, input_state: str
    ) -> None:
        self.append(
            feed,
            run_date,
            create_local_df(self.spark, [counts], _COUNTS_SCHEMA),
            input_state,
        )

    def record_failure(self, feed: Feed, run_date: date, error: Exception) -> None:
        null_counts_df = create_local_df(
            self.spark, [(None, None, None)], _COUNTS_SCHEMA
        )
        self.append(
            feed, run_date, null_counts_df, None, f"{type(error).__name__}: {error}"
        )

    def standing_load(
        self, feed: Feed, run_date: date, input_state: str
    ) -> LoadCounts | None:
        """Return the counts of the feed's latest successful load if its run date and input match, else None."""
        if not Folder(self.spark, self._folder(feed, run_date)).exists():
            return None
        success_df = self.read().filter(
            (col("entity") == feed.name) & (col("status") == "SUCCESS")
        )
        latest = (
            success_df.orderBy(desc("created_at"))
            .select("run_date", "input_state", *LoadCounts._fields)
            .first()
        )
        return (
            LoadCounts(*latest[2:])
            if latest and latest[:2] == (run_date.isoformat(), input_state)
            else None
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(_AUDIT_SCHEMA)
            .parquet(self.path)
            .select(_AUDIT_SCHEMA.names)
        )

    def _folder(self, feed: Feed, run_date: date) -> str:
        return f"{self.path}/run_date={run_date.isoformat()}/entity={feed.name}"


def summarize_rejections(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count quarantined rows and total violations for each of a feed's rejection reasons.

    A row is quarantined only under the first rule it fails, so the violation count shows the full
    extent of what needs fixing at the source.
    """

    def aggregate_violations(reason: str, is_violation: Column) -> Column:
        return struct(
            lit(reason).alias("quarantine_reason"),
            count_if(col("quarantine_reason") == reason).alias("quarantined_count"),
            count_if(is_violation).alias("violation_count"),
            F.min(when(is_violation, col("landed_at"))).alias("first_landed_at"),
            F.max(when(is_violation, col("landed_at"))).alias("last_landed_at"),
        )

    flagged_df = feed.rejected(raw_df).withColumns(feed.rejections)
    summary_df = flagged_df.agg(
        array(
            *(aggregate_violations(reason, col(reason)) for reason in feed.rejections)
        ).alias("tallies")
    )
    return summary_df.select(lit(feed.name).alias("entity"), inline("tallies"))
