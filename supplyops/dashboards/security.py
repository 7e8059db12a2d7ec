"""Row-level security: executives see every fact row, and hospital staff see only their own hospital's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, grouping, lit, upper, when

from supplyops.functions.cases import first_match
from supplyops.kpis import measures
from supplyops.operators.joins import join_lookup

# The access level that each role grants, most permissive first.
ROLE_ACCESS = {"ExecutiveViewer": "ALL", "HospitalOpsUser": "HOSPITAL"}


def resolve_viewer_access(viewers: DataFrame, dim_hospital: DataFrame) -> DataFrame:
    """Return one row per viewer with their most permissive ``access_level`` and the ``hospital_key`` it covers.

    For hospital staff, the principal name is their hospital ID, matched case-insensitively.
    """
    grants = {
        level: bool_or(col("role_name") == role) for role, level in ROLE_ACCESS.items()
    }
    access = viewers.groupBy("principal_name").agg(
        first_match(grants, "NONE").alias("access_level")
    )
    hospital_id = when(col("access_level") == "HOSPITAL", upper("principal_name"))
    hospital_keys = dim_hospital.select("hospital_id", "hospital_key")
    return join_lookup(
        access.withColumn("hospital_id", hospital_id), hospital_keys, "hospital_id"
    ).drop("hospital_id")


def filter_visible_rows(
    fact_df: DataFrame, access: DataFrame, principal_name: str
) -> DataFrame:
    """Filter a fact table by a viewer's access from `resolve_viewer_access`. Unknown viewers get no rows.

    The restriction is a literal filter, so it is pushed down to the scan.
    """
    grant = access.filter(col("principal_name") == principal_name).first()
    if grant and grant.access_level == "ALL":
        return fact_df
    return fact_df.filter(col("hospital_key") == lit(grant and grant.hospital_key))


def build_visibility_report(
    access: DataFrame, fact_inventory: DataFrame, fact_shipments: DataFrame
) -> DataFrame:
    """Count the fact rows visible to each viewer. Facts are pre-aggregated by hospital to avoid per-viewer fan-out."""
    stock_counts = fact_inventory.groupBy("hospital_key").agg(
        count("*").alias("inventory_rows"), measures.critical_shortage_count()
    )
    shipment_counts = fact_shipments.groupBy("hospital_key").agg(
        count("*").alias("shipment_rows"), *measures.delivery_counts()
    )
    count_cols = (
        "inventory_rows",
        "critical_shortage_count",
        "shipment_rows",
        "delayed_count",
    )
    scope_totals = (
        stock_counts.unionByName(shipment_counts, allowMissingColumns=True)
        .rollup("hospital_key")
        .agg(
            (grouping("hospital_key") == 1).alias("everything"),
            *(F.sum(name).alias(name) for name in count_cols)
        )
        .selectExpr("IF(everything, 'ALL', hospital_key) AS scope", *count_cols)
    )
    viewers = access.withColumn(
        "scope", expr("IF(access_level = 'ALL', 'ALL', hospital_key)")
    )
    return (
        viewers.join(scope_totals, "scope", "left")
        .select("principal_name", "access_level", *count_cols)
        .fillna(0)
    )
