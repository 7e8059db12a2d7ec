"""Storage layout of the materialized warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from supplyops.sources.tables import ParquetTable
from supplyops.sources.versioned import VersionedTable

# Materialized model -> warehouse layer.
STORED_MODELS = {
    "supplier_snapshot": "snapshots",
    "dim_date": "mart",
    "dim_hospital": "mart",
    "dim_product": "mart",
    "dim_supplier": "mart",
    "fact_inventory": "mart",
    "fact_shipments": "mart",
    "fact_procurement": "mart",
    "operational_summary": "kpi",
}

# Fact name -> (key columns, partition date column).
_FACT_LAYOUTS = {
    "fact_inventory": (("inventory_id",), "record_date"),
    "fact_shipments": (("shipment_id",), "ship_date"),
    "fact_procurement": (("purchase_order_id",), "order_date"),
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse root directory with one subdirectory per layer and one table per model."""

    spark: SparkSession
    root: str

    def table(self, model: str) -> ParquetTable | VersionedTable:
        """Return the model's table. Facts and supplier history support merges; other models are overwritten."""
        path = f"{self.root}/{STORED_MODELS[model]}/{model}"
        if model in _FACT_LAYOUTS:
            return VersionedTable(
                self.spark,
                path,
                *_FACT_LAYOUTS[model],
                by_day=True,
                sorted_by=("hospital_key",),
            )
        if model == "supplier_snapshot":
            return VersionedTable(
                self.spark, path, ("supplier_id", "valid_from"), "valid_to"
            )
        return ParquetTable(self.spark, path)
