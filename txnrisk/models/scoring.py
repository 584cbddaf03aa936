"""Vectorized scoring from a table of tree nodes, where node k has children 2k and 2k + 1.

Hundreds of trees do not fit in a core's cache, so scoring one row at a time through all of them is memory-bound.
Instead, batches of a few hundred rows are evaluated against a few trees at a time.
"""

import re
from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.stages import StageWithTable, param

ROWS_AT_ONCE, TREES_AT_ONCE = 512, 25

# Matches a split or a leaf in MLlib's toDebugString output, which lists nodes in preorder.
DEBUG_STRING_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

PLAIN_NODE_SCHEMA = pa.schema(
    {
        "tree_no": "int32",
        "node_no": "int32",
        "feature_name": "string",
        "split_value": "double",
        "missing_left": "bool",
        "leaf_value": "double",
    }
)


class PlainTreesModel(StageWithTable, Model):
    """Adds the same ``probability`` column as the ``GBTClassificationModel`` it was built from."""

    featureNames = param("featureNames", "the name of each element of the features")
    gainShares = param("gainShares", "each input's share of the trees' total gain")

    @classmethod
    def of(
        cls, spark: SparkSession, trees: GBTClassificationModel, names: Sequence[str]
    ) -> Self:
        weights = trees.treeWeights
        nodes = []
        tree_no = 0
        unvisited = []
        for feature, threshold, prediction in DEBUG_STRING_NODE_PATTERN.findall(
            trees.toDebugString
        ):
            if not unvisited:
                tree_no, unvisited = tree_no + 1, [1]
            node_no = unvisited.pop()
            if feature:
                unvisited += 2 * node_no + 1, 2 * node_no
                node_fields = {
                    "feature_name": names[int(feature)],
                    "split_value": float(threshold),
                    "missing_left": False,
                }
            else:
                # MLlib's margin is half the log-odds.
                node_fields = {
                    "leaf_value": 2 * weights[tree_no - 1] * float(prediction)
                }
            nodes.append({"tree_no": tree_no, "node_no": node_no, **node_fields})
        nodes_df = spark.createDataFrame(pa.Table.from_pylist(nodes, PLAIN_NODE_SCHEMA))
        return cls(
            nodes_df,
            featureNames=list(names),
            gainShares=trees.featureImportances.toArray().tolist(),
        )

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault("gainShares"))

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(
            "probability", fraud_score(self.table, self.getOrDefault("featureNames"))
        )
        return scored_df.withColumn(
            "probability",
            array_to_vector(F.array(1 - F.col("probability"), "probability")),
        )


def fraud_score(nodes_df: DataFrame, names: Sequence[str]) -> Column:
    """Return the sigmoid of the summed leaf values for the ``features`` vector. NaN is treated as missing."""
    feature_indices = {name: idx for idx, name in enumerate(names)}
    nodes = (
        nodes_df.toArrow()
        .sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        .to_pydict()
    )
    node_indices = {
        key: idx for idx, key in enumerate(zip(nodes["tree_no"], nodes["node_no"]))
    }
    roots = np.array([idx for (_, k), idx in node_indices.items() if k == 1])
    depth = max(nodes["node_no"]).bit_length() - 1
    # Leaves point to themselves so that every row can take the same number of traversal steps.
    children = np.array(
        [
            [node_indices.get((tree_no, 2 * k + i), idx) for i in (0, 1)]
            for (tree_no, k), idx in node_indices.items()
        ]
    )
    split_features = np.array(
        [feature_indices.get(name, 0) for name in nodes["feature_name"]]
    )
    thresholds, leaf_values = (
        np.array(nodes[name], float) for name in ("split_value", "leaf_value")
    )
    missing_right = ~np.array(nodes["missing_left"], bool)

    def compute_margins(features: pa.Array) -> pa.Array:
        matrix = features.flatten().to_numpy().reshape(len(features), len(names))
        margins = np.zeros(len(features))
        for row_start in range(0, len(matrix), ROWS_AT_ONCE):
            batch = matrix[row_start : row_start + ROWS_AT_ONCE]
            batch_margins = margins[row_start : row_start + ROWS_AT_ONCE]
            row_offsets = np.arange(len(batch)) * len(names)
            has_missing = np.isnan(batch).any()
            for tree_start in range(0, len(roots), TREES_AT_ONCE):
                current_nodes = roots[tree_start : tree_start + TREES_AT_ONCE, None]
                for _ in range(depth):
                    feature_values = batch.take(
                        row_offsets + split_features.take(current_nodes)
                    )
                    goes_right = feature_values > thresholds.take(current_nodes)
                    if has_missing:
                        goes_right |= np.isnan(feature_values) & missing_right.take(
                            current_nodes
                        )
                    current_nodes = children.take(
                        current_nodes + current_nodes + goes_right
                    )
                for tree_outputs in leaf_values.take(current_nodes):
                    batch_margins += tree_outputs
        return pa.array(margins)

    return 1 / (
        1 + F.exp(-F.arrow_udf(compute_margins, "double")(vector_to_array("features")))
    )
