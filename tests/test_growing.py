"""Tests for gradient-boosted tree training, using MLlib as the reference. All data is synthetic."""

import gc
import os
import socket
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.builders import collect_column, get_query_plan
from txnrisk.models import binned_rows, growing, scoring
from txnrisk.models.binned_rows import BinnedRows
from txnrisk.models.boosted import BoostingParams, FraudModel
from txnrisk.models.scoring import PlainTreesModel
from txnrisk.models.stages import RawScore
from txnrisk.models.training_rows import (
    class_counts,
    fraud_weight,
    prepare_training_examples,
)
from txnrisk.schema import DataError


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(3_000).selectExpr(
        "id as transaction_id",
        "pmod(hash(id), 997) / 7d as a",
        "if(pmod(hash(id, 1), 3) = 0, -1e30, pmod(hash(id, 2), 50) - 9d) as b",
        "double(pmod(hash(id, 3), 5)) as c",
        "int(pmod(hash(id, 4), 900) < a + if(b > 20, 60 * c, 0)) as is_fraud",
    )
    features_df = df.withColumn(
        "features", array_to_vector(F.array("a", "b", "c", F.lit(1.0)))
    )
    return prepare_training_examples(features_df, fraud_weight(*class_counts(df)), 2)


def scores(model, examples) -> list[float]:
    return collect_column(RawScore().transform(model.transform(examples)), "raw_score")


def test_trees_match_mllib_without_subsampling(examples):
    params = {"maxIter": 12, "maxDepth": 4, "stepSize": 0.3, "minInstancesPerNode": 20}
    expected = GBTClassifier(labelCol="is_fraud", weightCol="weight", **params).fit(
        examples
    )
    actual = BoostingParams(
        trees=12, depth=4, learning_rate=0.3, row_share=1.0, column_share=1.0
    ).fit(examples)
    assert scores(actual, examples) == pytest.approx(
        scores(expected, examples), abs=1e-6
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-6
    )


def test_batch_scoring_matches_mllib(spark, examples, monkeypatch):
    monkeypatch.setattr(scoring, "TREES_AT_ONCE", 2)
    for depth in (0, 6):
        mllib_model = GBTClassifier(labelCol="is_fraud", maxIter=3, maxDepth=depth).fit(
            examples
        )
        actual = scores(PlainTreesModel.of(spark, mllib_model, "abcd"), examples)
        assert actual == pytest.approx(scores(mllib_model, examples), abs=1e-14)


def test_scoring_plan_has_single_arrow_udf_evaluation(spark):
    df = spark.range(99).selectExpr(
        "id as transaction_id", "int(id < 30) as is_fraud", "id / 2 as transaction_amt"
    )
    assert (
        get_query_plan(FraudModel.fit(df, df, BoostingParams(trees=1)).score(df)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_fit_resamples_per_tree_and_builds_histograms_for_smaller_children_only(
    examples, monkeypatch
):
    original_histograms = BinnedRows.histograms
    row_counts = []

    def histograms_spy(*args):
        histograms = original_histograms(*args)
        row_counts.append(histograms[:, :2, -1].sum())
        return histograms

    monkeypatch.setattr(BinnedRows, "histograms", histograms_spy)
    BoostingParams(trees=3, depth=3).fit(examples)
    root_counts, *lower_level_counts = np.reshape(row_counts, (3, 3)).T
    assert len(set(root_counts)) == 3 and root_counts == pytest.approx(
        0.8 * 3_000, rel=0.04
    )
    assert (np.array(lower_level_counts) <= root_counts / 2).all()


def test_trees_are_independent_of_partitioning_and_pass_count(examples, monkeypatch):
    params = BoostingParams(trees=2, depth=3, bins=300)
    expected = scores(params.fit(examples), examples)
    monkeypatch.setattr(binned_rows, "MIN_PARTITION_ROWS", 1_000)
    monkeypatch.setattr(binned_rows, "FAN_IN", 2)
    monkeypatch.setattr(binned_rows, "MAX_PENDING_TREES", 1)
    monkeypatch.setattr(growing, "MAX_NODES_PER_PASS", 1)
    assert scores(params.fit(examples), examples) == expected


def test_feature_bundling_does_not_change_trees(examples, monkeypatch):
    params = BoostingParams(trees=2, depth=9, min_leaf_rows=1)
    with params.binned(examples) as binned:
        assert [list(bundle) for bundle in binned.bins.bundles] == [[0, 1], [2, 3]]
    bundled_scores = scores(params.fit(examples), examples)
    monkeypatch.setattr(binned_rows, "MAX_BUNDLE_CODES", 1)
    monkeypatch.setattr(binned_rows, "LEVELS_AT_ONCE", 1)
    monkeypatch.setattr(binned_rows, "ROWS_AT_ONCE", 1)
    assert scores(params.fit(examples), examples) == bundled_scores


def test_training_passes_reuse_one_rdd_per_tree(spark, examples, monkeypatch):
    original_collect, rdd_ids = RDD.collect, []

    def collect_spy(rdd):
        rdd_ids.append(rdd.id())
        return original_collect(rdd)

    with BoostingParams().binned(examples) as binned:
        monkeypatch.setattr(RDD, "collect", collect_spy)
        grower = BoostingParams(depth=3).grower(
            binned, lambda labels, margins: (margins - labels, margins + 1)
        )
        for tree_index in range(2):
            [tree] = grower.grow([tree_index])
            binned.add(grower.routes(tree), [0.1 * node.step for node in tree.values()])
    assert rdd_ids == [rdd_ids[0]] * 3 + [rdd_ids[3]] * 3 and rdd_ids[0] != rdd_ids[3]
    assert spark.sparkContext.getLocalProperty(binned_rows.NODES_PROPERTY) is None


def test_cache_is_columnar_and_block_size_does_not_change_trees(examples, monkeypatch):
    params = BoostingParams(trees=7, depth=2)
    expected = scores(params.fit(examples), examples)
    monkeypatch.setattr(binned_rows, "PACK_ROWS", 200)
    monkeypatch.setattr(binned_rows, "PACKS_PER_BLOCK", 3)
    with params.binned(examples) as binned:
        shapes = binned._columns.map(np.shape).collect()
        assert sum(length for (length,) in shapes) == 3_000 * (
            2 + len(binned.bins.bundles)
        ) and max(shapes) <= (600,)
    assert scores(params.fit(examples), examples) == expected


def test_margins_are_materialized_lazily(spark, examples, monkeypatch):
    monkeypatch.setattr(binned_rows, "MAX_PENDING_TREES", 1)
    sc = spark.sparkContext
    n_legitimate = class_counts(examples)[0]
    with BoostingParams().binned(examples) as binned:
        routes = (
            BoostingParams().grower(binned, None).routes({1: growing.Node(0, 0, 0)})
        )
        sc.setLocalProperty("spark.jobGroup.id", "adding trees")
        for leaf_value in (0.5, 0.25):
            binned.add(routes, [leaf_value])
        sc.setLocalProperty("spark.jobGroup.id", None)
        [[total, _]] = binned.sums_by_leaf(
            routes, lambda labels, margins: (margins, margins)
        )
    assert total == pytest.approx(0.75 * 2 * n_legitimate)
    assert not sc.statusTracker().getJobIdsForGroup("adding trees")


def test_fit_cleans_up_checkpoints(spark, examples):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    BoostingParams(trees=6, depth=1).fit(examples)
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


def test_fit_rejects_invalid_params_and_labels(examples):
    for params in ({"trees": 0}, {"row_share": 0}, {"column_share": 1.5}, {"bins": 1}):
        with pytest.raises(ValueError, match="cannot grow"):
            BoostingParams(**params).fit(examples)
    with pytest.raises(DataError, match="other than 0 or 1"):
        BoostingParams().fit(
            examples.withColumn(
                "is_fraud", F.expr("if(transaction_id = 5, null, is_fraud)")
            )
        )
