"""Watermarks of the raw input behind a curated table, used by later runs to distinguish new rows from changed ones."""

import json
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from supplyops.curation.table import CuratedTable
from supplyops.functions.keys import rows_digest
from supplyops.sources.files import Folder
from supplyops.sources.raw import files_fingerprint


@dataclass(frozen=True)
class CurationWatermarks:
    """Tracks the latest ``landed_at`` and a digest of the raw rows for each version of a curated table.

    A watermark is keyed by a hash of the table's files and the feed's rules, so changing either invalidates it.
    """

    table: CuratedTable
    folder: Folder

    def record(self, raw_df: DataFrame) -> None:
        """Write a watermark recording that the current table version was curated from ``raw_df``."""
        max_landed_at, digest = raw_df.agg(
            unix_micros(F.max("landed_at")), rows_digest(*raw_df.columns)
        ).first()
        if max_landed_at is not None and not self.folder.exists(
            file_name := self._name()
        ):
            self.folder.create_text(
                file_name, json.dumps({"newest": max_landed_at, "digest": digest})
            )

    def additions(self, raw_df: DataFrame) -> DataFrame | None:
        """Return the rows that landed after the watermark, or None if it is missing or earlier rows have changed."""
        if not self.folder.exists(file_name := self._name()):
            return None
        watermark = json.loads(self.folder.read_text(file_name))
        is_new = (
            col("landed_at") > timestamp_micros(lit(watermark["newest"]))
        ).eqNullSafe(True)
        digest = raw_df.filter(~is_new).agg(rows_digest(*raw_df.columns)).first()[0]
        return raw_df.filter(is_new) if digest == watermark["digest"] else None

    def _name(self) -> str:
        feed = self.table.feed
        fingerprint = files_fingerprint(self.table.spark, self.table.path)
        rules = (
            feed.rejections,
            feed.key_value,
            feed.ranking_dates,
            feed.preference,
            feed.derivations,
        )
        return f"{sha256(repr((fingerprint, self.table.schema, rules)).encode()).hexdigest()}.json"
