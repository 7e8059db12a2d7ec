"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink by a
constant factor per iteration, the number of edges never grows, and a node's adjacency list is
never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from supplyops.operators.joins import join_lookup
from supplyops.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map every non-root node in ``edges`` to its root, the smallest node in its connected component.

    Takes and returns the columns ``node`` and ``parent``, with ``parent < node`` in every row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = join_lookup(edges, grandparents_df, "parent")
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined_df = join_lookup(edges, _get_min_parents(edges), "node")
    return joined_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.unpivot([], ["node", "parent"], "role", "member")
    degrees_df = endpoints_df.groupBy("member").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("has_parent")
    )
    return degrees_df.filter("has_parent AND edges > 1").isEmpty()
