"""Gradient-boosted trees trained with MLlib and evaluated as a column expression."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    from_json,
    lit,
    sequence,
    when,
)

_TREES_SCHEMA = "array<struct<features: array<int>, values: array<double>>>"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order, with a linear calibration from margin to log odds.

    A node's value is the split threshold for an internal node and the weighted prediction for a leaf.
    """

    trees: list[dict[str, list]]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        calibration_df: DataFrame,
        n_trees: int = 20,
        depth: int = 5,
    ) -> BoostedTrees:
        """Train the ensemble and calibrate it with Platt scaling. Both inputs need ``features`` (an array) and ``label``."""
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=1
        )
        gbt_model = classifier.fit(
            train_df.select(array_to_vector("features").alias("features"), "label")
        )
        weighted_trees = zip(gbt_model.trees, gbt_model.treeWeights)
        model = cls(
            [
                _parse_tree_to_heap(tree.toDebugString, weight, depth)
                for tree, weight in weighted_trees
            ],
            depth,
        )
        margins_df = calibration_df.select(
            array_to_vector(array(model.margin(col("features")))).alias("features"),
            "label",
        )
        calibrator = LogisticRegression(maxIter=15, regParam=1e-3).fit(margins_df)
        return replace(
            model,
            slope=float(calibrator.coefficients[0]),
            intercept=float(calibrator.intercept),
        )

    def margin(self, features: Column) -> Column:
        """Sum the tree predictions. The model is embedded as a single literal to keep the query plan small."""

        def add_prediction(acc: Column, tree: Column) -> Column:
            def select_child(node: Column, level: Column) -> Column:
                return 2 * node + when(
                    features[tree["features"][node]] <= tree["values"][node], 1
                ).otherwise(2)

            return (
                acc
                + tree["values"][
                    aggregate(sequence(lit(1), lit(self.depth)), lit(0), select_child)
                ]
            )

        return aggregate(
            from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA),
            lit(0.0),
            add_prediction,
        )

    def probability(self, features: Column) -> Column:
        return 1 / (1 + exp(-self.slope * self.margin(features) - self.intercept))


def _parse_tree_to_heap(
    debug_string: str, weight: float, depth: int
) -> dict[str, list]:
    """Parse an MLlib tree debug string into heap order, replicating shallow leaves down to the last level."""
    features = [0] * (2**depth - 1)
    values = [0.0] * (2 ** (depth + 1) - 1)
    matches = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def fill_subtree(node: int, leaf_match: re.Match | None) -> None:
        node_match = leaf_match or next(matches)
        if node >= len(features):
            values[node] = weight * float(node_match[3])
            return
        if not node_match[3]:
            features[node], values[node] = int(node_match[1]), float(node_match[2])
        for child in (2 * node + 1, 2 * node + 2):
            fill_subtree(child, node_match if node_match[3] else None)

    fill_subtree(0, None)
    return {"features": features, "values": values}
