"""Data lake layout: the paths of all outputs under a single root directory."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from supplyops.curation.audit import LoadAudit
from supplyops.curation.feed import Feed
from supplyops.curation.marks import CurationWatermarks
from supplyops.curation.table import CuratedTable
from supplyops.sources.files import Folder
from supplyops.sources.scratch import create_scratch_dir
from supplyops.sources.tables import ParquetTable
from supplyops.warehouse.tables import Warehouse


@dataclass(frozen=True)
class Lake:
    """Output locations for all jobs. Tables stored by run date have one partition directory per date.

    The warehouse is also stored under ``root``, unless ``warehouse_root`` overrides its location.
    """

    spark: SparkSession
    root: str
    warehouse_root: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create a temporary lake in the cluster's shared directory that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark))

    def curated(self, feed: Feed) -> CuratedTable:
        return CuratedTable(self.spark, f"{self.root}/curated/{feed.name}", feed)

    def curation_marks(self, feed: Feed) -> CurationWatermarks:
        return CurationWatermarks(
            self.curated(feed),
            Folder(self.spark, f"{self.root}/audit/curated_from/{feed.name}"),
        )

    def quarantine(self, feed: Feed, run_date: date) -> ParquetTable:
        """Return the quarantine table for rows that failed the feed's built-in validation."""
        return self._dated(f"quarantine/{feed.name}", run_date, sparse=True)

    def rule_quarantine(self, feed: Feed, run_date: date) -> ParquetTable:
        """Return the quarantine table for rows that violated a configured data quality rule."""
        return self._dated(f"quarantine/{feed.name}_by_rule", run_date, sparse=True)

    def kpis(self, name: str, run_date: date) -> ParquetTable:
        return self._dated(f"kpis/{name}", run_date)

    def load_files(self, feed: Feed, run_date: date) -> ParquetTable:
        """Return the unpartitioned export of a curated table, for loading into an external warehouse."""
        return self._dated(f"export/{feed.name}", run_date)

    def quality_audit(self, rule_set: str, feed: Feed, run_date: date) -> ParquetTable:
        return self._dated(f"audit/quality/{rule_set}/entity={feed.name}", run_date)

    def test_results(self, suite: str, run_date: date) -> ParquetTable:
        return self._dated(f"audit/model_tests/{suite}", run_date)

    def run_log(self, run_date: date) -> ParquetTable:
        return self._dated("audit/daily_run", run_date)

    def live_path(self, name: str) -> str:
        """Return the directory of a stream, or of a table updated by one."""
        return f"{self.root}/live/{name}"

    def model_path(self, name: str, trained_before: date) -> str:
        return f"{self.root}/models/{name}/trained_before={trained_before.isoformat()}"

    @property
    def load_audit(self) -> LoadAudit:
        return LoadAudit(self.spark, f"{self.root}/audit/loads")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse_root or f"{self.root}/warehouse")

    def _dated(self, subdir: str, run_date: date, sparse: bool = False) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.root}/{subdir}/run_date={run_date.isoformat()}",
            sparse=sparse,
        )
