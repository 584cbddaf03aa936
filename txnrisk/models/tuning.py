"""Tune gradient-boosted tree hyperparameters and persist the best ones."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.literals import records_to_df
from txnrisk.models.boosted import BoostingParams, TrainingSet
from txnrisk.models.scoring import PlainTreesModel
from txnrisk.models.stages import RawScore
from txnrisk.models.training_rows import class_counts
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import stage
from txnrisk.sources.workspace import Workspace

BEST_SETTINGS = "models/tuning/best"


def score_candidates(
    train_df: DataFrame, validation_df: DataFrame, candidates: Sequence[BoostingParams]
) -> DataFrame:
    """Return (``candidate``, ``transaction_id``, ``is_fraud``, ``raw_score``) per candidate index and validation row.

    Boosting only appends trees, so candidates that differ only in tree count share one fit.
    Raises ``DataError`` if the training or validation set is missing a class.
    """
    class_counts(validation_df)
    groups = defaultdict(dict)
    for index, candidate in enumerate(candidates):
        groups[replace(candidate, trees=0)][index] = candidate.trees
    training_sets = {
        n: TrainingSet.of(train_df, n) for n in {params.partitions for params in groups}
    }
    encoder = training_sets[candidates[0].partitions].encoder
    vectors = stage(
        encoder.transform(validation_df).select(
            "transaction_id", "is_fraud", "features"
        )
    )

    def score_group(params: BoostingParams, tree_counts: dict[int, int]) -> DataFrame:
        full_model = training_sets[params.partitions].grow(
            replace(params, trees=max(tree_counts.values()))
        )
        scored_dfs = (
            PlainTreesModel.of(
                validation_df.sparkSession,
                truncate_ensemble(full_model, n_trees),
                encoder.matrix.names,
            )
            .transform(vectors)
            .select(F.lit(index).alias("candidate"), "*")
            for index, n_trees in tree_counts.items()
        )
        return stage(RawScore().transform(reduce(DataFrame.union, scored_dfs)))

    return reduce(
        DataFrame.union,
        run_concurrently(
            validation_df.sparkSession,
            *(partial(score_group, *g) for g in groups.items())
        ),
    )


def truncate_ensemble(
    model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return a model with only the first ``n_trees`` trees. MLlib exposes this constructor only on the JVM."""
    java_model = model._java_obj
    gateway = SparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, n_trees)
    gateway.jvm.System.arraycopy(java_model.trees(), 0, trees, 0, n_trees)
    weights = gateway.jvm.java.util.Arrays.copyOf(java_model.treeWeights(), n_trees)
    truncated_model = ml.classification.GBTClassificationModel(
        model.uid, trees, weights
    )
    return GBTClassificationModel(truncated_model).setPredictionCol("")


def save_best_settings(workspace: Workspace, params: BoostingParams) -> None:
    record = {"boosting": json.dumps(asdict(params))}
    workspace.table(BEST_SETTINGS).replace(
        records_to_df(workspace.spark, [record], "boosting string")
    )


def load_boosting_params(
    workspace: Workspace, n_trees: int | None = None
) -> BoostingParams:
    """Load the workspace's tuned hyperparameters, falling back to the defaults. ``n_trees`` overrides the tree count."""
    table = workspace.table(BEST_SETTINGS)
    params = (
        BoostingParams(**json.loads(table.read().first().boosting))
        if table.exists()
        else BoostingParams()
    )
    return params if n_trees is None else replace(params, trees=n_trees)
