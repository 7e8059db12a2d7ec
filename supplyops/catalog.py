"""Access to tables by name, either derived from the raw inputs or read from a lake built by a pipeline run.

The query functions in each package's ``queries`` module take ``(spark, data_dir, **options)`` and
pass all three to `open_catalog`.
"""

from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from supplyops.config import DEFAULT_RUN_DATE
from supplyops.curation.feed import SOURCE_ROW, Feed
from supplyops.curation.feeds import INVENTORY, PROCUREMENT, SHIPMENTS
from supplyops.functions.dates import is_in_date_range
from supplyops.kpis.measures import get_current_positions
from supplyops.kpis.tables import SUPPLIER_KPIS
from supplyops.lake import Lake
from supplyops.operators.layout import COMPRESSION, is_large
from supplyops.session import run_concurrently
from supplyops.sources.raw import resolve_input_path, is_csv, read_input
from supplyops.sources.scratch import materialize
from supplyops.warehouse import dimensions, facts, staging, summary
from supplyops.warehouse.snapshot import supplier_history
from supplyops.warehouse.tables import STORED_MODELS

CURATED_TABLES = ("curated_inventory", "curated_shipments", "curated_procurement")
STAGING_VIEWS = ("stg_inventory", "stg_shipments", "stg_procurement", "stg_suppliers")
# Tables worth materializing with `Catalog.keeping` before using the hospital, product and supplier dimensions together.
DIMENSION_SOURCES = ("curated_shipments", "counted_products", "supplier_keys")

_STAGING_FUNCTIONS = {
    INVENTORY: staging.stage_inventory,
    SHIPMENTS: staging.stage_shipments,
    PROCUREMENT: staging.stage_procurement,
}


class Catalog:
    """Expose tables as lazy DataFrames over the raw inputs in ``data_dir``. No prior build is required.

    With ``landed_before``, the feeds and the supplier master are read as of that timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_date: date,
        landed_before: datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_date = run_date
        self._landed_before = landed_before
        self._kept_names: set[str] = set()
        self._read_in_place: dict[str, Feed] = {}

    @cached_property
    def output(self) -> Lake:
        """The lake that queries write their tables to. Defaults to a scratch lake unless another is assigned."""
        return Lake.scratch(self.spark)

    def path(self, name: str) -> str:
        return resolve_input_path(self.spark, self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        df = read_input(self.spark, self.path(name), name)
        if self._landed_before and "landed_at" in df.columns:
            return df.filter(col("landed_at") < self._landed_before)
        return df

    def curated(self, feed: Feed) -> DataFrame:
        return self.model(f"curated_{feed.name}")

    def staged(
        self, feed: Feed, start_date: date, end_date: date = date.max
    ) -> DataFrame:
        """Return a feed's staged rows dated from ``start_date`` through ``end_date``."""
        if self._is_stored(feed):
            return _STAGING_FUNCTIONS[feed](
                self.curated(feed).filter(
                    is_in_date_range(col(feed.date_column), start_date, end_date)
                )
            )
        return _STAGING_FUNCTIONS[feed](
            feed.curate_period(
                self.raw(feed.raw_name), self.run_date, start_date, end_date
            )
        )

    def by_hospital(self, feed: Feed, start_date: date, end_date: date) -> DataFrame:
        """Return `inventory_by_hospital` or `journeys_by_hospital` rows dated from ``start_date`` through ``end_date``."""
        return facts.with_surrogate_keys(
            self.staged(feed, start_date, end_date), self.hospital_keys
        )

    def model(self, name: str) -> DataFrame:
        """Look up a catalog table by name."""
        return getattr(self, name)

    def create_view(self, name: str) -> DataFrame:
        """Register a table as a temporary view with the same name and return it."""
        self.model(name).createOrReplaceTempView(name)
        return self.spark.table(name)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the curated tables, staging views and warehouse models."""
        for name in (*CURATED_TABLES, *STAGING_VIEWS, *STORED_MODELS):
            if name in statement.lower():
                self.create_view(name)
        return self.spark.sql(statement)

    def keeping(self, *names: str) -> "Catalog":
        """Eagerly materialize the named tables in parallel so downstream consumers do not recompute them.

        Call this before using any table that is derived from them.
        """
        names = [name for name in names if name not in self._kept_names]
        materialized = run_concurrently(
            self.spark, (partial(self._kept, name) for name in names)
        )
        for name, df in zip(names, materialized):
            setattr(self, name, df)
        self._kept_names.update(names)
        return self

    def without_copy_of(self, *feeds: Feed) -> "Catalog":
        """Make `keeping` materialize only a large feed's resolved duplicates and read its other rows from the input.

        This suits consumers that read only a few columns. Each recomputes those columns, but none repeats a shuffle.
        """
        self._read_in_place |= {f"curated_{feed.name}": feed for feed in feeds}
        return self

    def _kept(self, name: str) -> DataFrame:
        feed = self._read_in_place.get(name)
        if (
            feed
            and not is_csv(self.spark, self.path(feed.raw_name))
            and is_large(raw := self.raw(feed.raw_name))
        ):
            return feed.curate(
                raw, self.run_date, keep=partial(materialize, compression=COMPRESSION)
            )
        return materialize(
            self.model(name),
            **({"compression": COMPRESSION} if name in CURATED_TABLES else {}),
        )

    def _curated(self, feed: Feed) -> DataFrame:
        return feed.curate(self.raw(feed.raw_name), self.run_date)

    def _is_stored(self, feed: Feed) -> bool:
        """Return whether the feed's curated table is already materialized, in which case partial curation saves nothing."""
        return f"curated_{feed.name}" in self._kept_names

    def _curated_journeys(self) -> DataFrame:
        """Return curated shipments. Only columns derived from raw fields up to ``vendor`` are safe to use."""
        if self._is_stored(SHIPMENTS):
            return self.curated_shipments
        return SHIPMENTS.curate(
            SHIPMENTS.cut_after(self.raw(SHIPMENTS.raw_name), "vendor"), self.run_date
        )

    @cached_property
    def curated_inventory(self) -> DataFrame:
        return self._curated(INVENTORY)

    @cached_property
    def curated_shipments(self) -> DataFrame:
        return self._curated(SHIPMENTS)

    @cached_property
    def curated_procurement(self) -> DataFrame:
        return self._curated(PROCUREMENT)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stage_inventory(self.curated_inventory)

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stage_shipments(self.curated_shipments)

    @cached_property
    def stg_procurement(self) -> DataFrame:
        return staging.stage_procurement(self.curated_procurement)

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return staging.stage_suppliers(self.raw("suppliers_raw"))

    @cached_property
    def journeys(self) -> DataFrame:
        """The transit columns of staged shipments, for consumers that need no product or amount columns."""
        return staging.stage_shipments(self._curated_journeys()).select(
            *staging.TRANSIT_COLUMNS
        )

    @cached_property
    def positions(self) -> DataFrame:
        """The latest staged stock count per hospital and product."""
        return get_current_positions(self.stg_inventory, self.run_date)

    @cached_property
    def counted_products(self) -> DataFrame:
        return dimensions.counted_products(self.curated_inventory)

    @cached_property
    def shipped_products(self) -> DataFrame:
        return dimensions.shipped_products(self.curated_shipments)

    @cached_property
    def supplier_snapshot(self) -> DataFrame:
        return supplier_history(self.raw("suppliers_raw"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.date_dimension(self.spark)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return dimensions.hospital_dimension(
            self.raw("hospitals_raw"), self._curated_journeys()
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.product_dimension(
            self.counted_products, self.shipped_products
        )

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return dimensions.supplier_dimension(self.supplier_snapshot)

    @cached_property
    def hospital_keys(self) -> DataFrame:
        return self.dim_hospital.filter("is_active").select(
            "hospital_id", "hospital_key"
        )

    @cached_property
    def supplier_keys(self) -> DataFrame:
        return dimensions.get_current_suppliers(self.dim_supplier).select(
            "supplier_id", "supplier_key"
        )

    @cached_property
    def product_keys(self) -> DataFrame:
        return self.dim_product.select("product_id", "product_key")

    @cached_property
    def named_products(self) -> DataFrame:
        """The product dimension with one row per name. Deduplicated before the join in case many products share a name."""
        return dimensions.product_dimension(
            dimensions.deduplicate_products_by_name(self.counted_products),
            self.shipped_products,
        )

    @cached_property
    def product_name_keys(self) -> DataFrame:
        return self.named_products.select("product_name", "product_key")

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.inventory_fact(
            self.stg_inventory, self.hospital_keys, self.supplier_keys
        )

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return facts.shipment_fact(
            self.stg_shipments,
            self.hospital_keys,
            self.supplier_keys,
            self.product_name_keys,
        )

    @cached_property
    def fact_procurement(self) -> DataFrame:
        staged = self.stg_procurement
        return facts.procurement_fact(
            staged, self.hospital_keys, self.supplier_keys, self.product_name_keys
        )

    @cached_property
    def operational_summary(self) -> DataFrame:
        shipments = facts.with_surrogate_keys(self.stg_shipments, self.hospital_keys)
        return summary.operational_summary(self.inventory_by_hospital, shipments)

    @cached_property
    def inventory_by_hospital(self) -> DataFrame:
        """The inventory fact table, for consumers that need only the hospital surrogate key."""
        return facts.with_surrogate_keys(self.stg_inventory, self.hospital_keys)

    @cached_property
    def journeys_by_hospital(self) -> DataFrame:
        """The shipment fact table, for consumers of `journeys` that need only the hospital surrogate key."""
        return facts.with_surrogate_keys(self.journeys, self.hospital_keys)

    @cached_property
    def supplier_scores(self) -> DataFrame:
        return SUPPLIER_KPIS.compute(self.curated_shipments, self.run_date)


def _stored_table_property(table_name: str) -> cached_property:
    return cached_property(lambda catalog: catalog.warehouse.table(table_name).read())


class StoredCatalog(Catalog):
    """A catalog that reads its tables from the output of a nightly run. Used by production reports."""

    supplier_snapshot = _stored_table_property("supplier_snapshot")
    dim_date = _stored_table_property("dim_date")
    dim_hospital = _stored_table_property("dim_hospital")
    dim_product = _stored_table_property("dim_product")
    dim_supplier = _stored_table_property("dim_supplier")
    fact_inventory = _stored_table_property("fact_inventory")
    fact_shipments = _stored_table_property("fact_shipments")
    fact_procurement = _stored_table_property("fact_procurement")
    operational_summary = _stored_table_property("operational_summary")
    inventory_by_hospital = _stored_table_property("fact_inventory")
    journeys_by_hospital = _stored_table_property("fact_shipments")

    def __init__(
        self,
        data_dir: str,
        run_date: date,
        lake: Lake,
        landed_before: datetime | None = None,
    ):
        super().__init__(lake.spark, data_dir, run_date, landed_before)
        self.lake = lake
        self.warehouse = lake.warehouse

    def by_hospital(self, feed: Feed, start_date: date, end_date: date) -> DataFrame:
        return self.warehouse.table(f"fact_{feed.name}").read_period(
            start_date, end_date
        )

    @cached_property
    def named_products(self) -> DataFrame:
        return dimensions.deduplicate_products_by_name(self.dim_product)

    @cached_property
    def supplier_scores(self) -> DataFrame:
        return self.lake.kpis(SUPPLIER_KPIS.name, self.run_date).read()

    def _kept(self, name: str) -> DataFrame:
        """Skip materialization for tables already stored in the lake."""
        return (
            self.model(name)
            if name in (*CURATED_TABLES, *STORED_MODELS)
            else super()._kept(name)
        )

    def _curated(self, feed: Feed) -> DataFrame:
        return self.lake.curated(feed).read().drop(SOURCE_ROW)

    def _is_stored(self, feed: Feed) -> bool:
        return True


def open_catalog(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    lake: Lake | None = None,
    output: Lake | None = None,
) -> Catalog:
    """Return a catalog for ``run_date``, backed by ``lake`` if provided and otherwise derived from ``data_dir``.

    Queries that persist tables write them to ``output``.
    """
    catalog = (
        Catalog(spark, data_dir, run_date)
        if lake is None
        else StoredCatalog(data_dir, run_date, lake)
    )
    if output is not None:
        catalog.output = output
    return catalog
