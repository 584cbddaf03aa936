"""Cache of trained tree ensembles, keyed by a digest of their training data and hyperparameters.

Training takes thousands of Spark jobs and is deterministic, so a job that was interrupted after fitting, or that
needs the same trees as another job, loads them instead of retraining.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.functions.literals import records_to_df
from txnrisk.models.growing import Tree
from txnrisk.sources import files
from txnrisk.sources.scratch import get_application_folder, new_scratch_path

# Config key for the ensemble cache directory. Defaults to a separate directory per Spark application.
ENSEMBLE_DIR_SETTING = "spark.txnrisk.ensembleDir"

COMPLETION_MARKER = "_COMPLETE"

# Node schema of a saved MLlib ensemble.
SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def load_or_train(
    spark: SparkSession, cache_key: str, train_fn: Callable[[], GBTClassificationModel]
) -> GBTClassificationModel:
    """Load the model cached under ``cache_key``, or call ``train_fn`` and cache the result.

    The key must cover everything the model depends on. Each save attempt has its own directory, ignored until complete.
    """
    root = (
        spark.conf.get(ENSEMBLE_DIR_SETTING, None)
        or f"{get_application_folder(spark)}/ensembles"
    )
    digest = hashlib.sha256(f"{spark.version} {cache_key}".encode()).hexdigest()
    cache_dir = f"{root.rstrip('/')}/{digest}"
    for attempt in sorted(files.list_child_names(spark, cache_dir)):
        if files.exists(spark, f"{cache_dir}/{attempt}/{COMPLETION_MARKER}"):
            return GBTClassificationModel.load(f"{cache_dir}/{attempt}")

    model = train_fn()
    path = f"{cache_dir}/{uuid.uuid4().hex}"
    model.save(path)
    files.make_folder(spark, f"{path}/{COMPLETION_MARKER}")
    return model


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    n_features: int,
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model. It has no public constructor, so write its saved format and load that."""

    def build_metadata(class_name: str, params: dict, **extra_fields) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
            "timestamp": 0,
        }
        settings = {
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(identity | settings | extra_fields)

    path = new_scratch_path(spark, "trees")
    sizes = {"numFeatures": n_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        {"labelCol": "is_fraud", "predictionCol": ""},
        **sizes,
    )
    records_to_df(spark, [{"value": model_metadata}], "value string").write.text(
        f"{path}/metadata"
    )
    tree_metadata = [
        {
            "treeID": tree_no,
            "metadata": build_metadata("regression.DecisionTreeRegressionModel", {}),
            "weights": weight,
        }
        for tree_no, weight in enumerate(weights)
    ]
    records_to_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    nodes = [
        {"treeID": tree_no, "nodeData": node}
        for tree_no, tree in enumerate(trees)
        for node in _serialize_nodes(tree)
    ]
    node_table = pa.Table.from_pylist(
        nodes, to_arrow_schema(StructType.fromDDL(SAVED_NODE_SCHEMA))
    )
    spark.createDataFrame(node_table).write.parquet(f"{path}/data")

    model = GBTClassificationModel.load(path)
    file_system, resolved_path = files.resolve_path(spark, path)
    file_system.delete(resolved_path, True)
    return model


def _serialize_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield nodes in MLlib's saved format. Sum of squares and impurity are NaN, as scores and importances don't use them."""
    node_indices = {node_no: idx for idx, node_no in enumerate(tree)}
    for node_no, node in tree.items():
        common_fields = (
            node_indices[node_no],
            node.step,
            math.nan,
            [node.weight, -node.gradient, math.nan],
            round(node.size),
        )
        if split := node.split:
            children = node_indices[2 * node_no], node_indices[2 * node_no + 1]
            yield *common_fields, split.gain / node.weight, *children, (
                split.feature,
                [split.limit],
                -1,
            )
        else:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)
