"""A random forest trained with Spark ML and evaluated as a column expression.

Unlike a fitted model's ``transform``, an expression can score array elements in place, which avoids
exploding and re-aggregating the rows.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, lit, when

NODES_SCHEMA = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)
# A tree's debug string lists its nodes in pre-order, with one matching line per node.
NODE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat node list. Leaves point to themselves, so every traversal takes ``depth`` steps."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
    ) -> "Forest":
        """Train a classifier to predict ``label`` (0 or 1) from ``features``, an array of doubles."""
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector(col("features")))
        )
        nodes: list[dict] = []
        roots = [
            _add_tree(NODE_LINE_PATTERN.finditer(tree.toDebugString), nodes)
            for tree in model.trees
        ]
        return cls(nodes, roots, max_depth)

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees that vote for label 1."""
        nodes = from_json(lit(json.dumps(self.nodes)), NODES_SCHEMA)

        def select_child(node: Column, _: Column) -> Column:
            return nodes[
                when(
                    features[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])
            ]

        def add_vote(votes: Column, root: Column) -> Column:
            return (
                votes
                + aggregate(lit(list(range(self.depth))), nodes[root], select_child)[
                    "vote"
                ]
            )

        return aggregate(lit(self.roots), lit(0.0), add_vote) / len(self.roots)


def _add_tree(matches: Iterator[re.Match], nodes: list[dict]) -> int:
    feature, threshold, vote = next(matches).groups()
    node_id = len(nodes)
    nodes.append(
        {
            "feature": 0,
            "threshold": 0.0,
            "low": node_id,
            "high": node_id,
            "vote": float(vote or 0),
        }
    )
    if vote is None:
        children = {"low": _add_tree(matches, nodes), "high": _add_tree(matches, nodes)}
        nodes[node_id].update(
            children, feature=int(feature), threshold=float(threshold)
        )
    return node_id
