"""The fraud model as one MLlib pipeline: input encoding, gradient-boosted trees, calibration and a block threshold."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from txnrisk.models.binned_rows import BinnedRows, Derivatives
from txnrisk.models.calibration import get_calibration_method
from txnrisk.models.ensembles import as_mllib_model, load_or_train
from txnrisk.models.growing import TreeGrower
from txnrisk.models.scoring import PlainTreesModel
from txnrisk.models.stages import (
    Calibrator,
    CostThreshold,
    InputEncoder,
    InputEncoderModel,
    RawScore,
)
from txnrisk.models.training_rows import (
    class_counts,
    prepare_examples_with_digest,
    fraud_weight,
    get_num_tree_partitions,
)
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import stage


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    Plain trees have no regularization on leaf values. ``min_leaf_rows`` is used instead: it prevents one heavily
    weighted fraud row from dominating a leaf. A row contributes at most 1/4 to the Hessian of the logistic loss,
    so the default is the fewest rows that can reach the conventional minimum leaf weight of 5.

    Bin boundaries are computed from rows sampled per partition, so ``partitions`` affects the result just as the
    seed does. By default it is derived only from the training row count.
    """

    trees: int = 500
    depth: int = 6
    learning_rate: float = 0.03
    row_share: float = 0.8
    column_share: float = 0.8
    min_leaf_rows: int = 20
    bins: int = 32
    seed: int = 42
    partitions: int | None = None

    def grower(
        self,
        binned_rows: BinnedRows,
        derivatives: Derivatives,
        **leaf_constraints: float,
    ) -> TreeGrower:
        return TreeGrower(
            binned_rows,
            derivatives,
            self.depth,
            self.row_share,
            self.column_share,
            self.seed,
            **leaf_constraints,
        )

    def binned(self, examples_df: DataFrame) -> BinnedRows:
        """Bin the output of ``prepare_training_examples``. Raises ``ValueError`` if a hyperparameter is out of range."""
        fractions_valid = all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.column_share)
        )
        if not (
            fractions_valid
            and 0 <= self.depth <= 30
            and self.bins >= 2
            and min(self.trees, self.min_leaf_rows) >= 1
        ):
            raise ValueError(f"cannot grow trees with {self}")
        return BinnedRows(examples_df, self.bins, self.seed)

    def fit(self, examples_df: DataFrame) -> GBTClassificationModel:
        """Train like ``GBTClassifier``: fit the first tree to the labels and each later tree to the current residuals."""

        def compute_log_loss_derivatives(
            labels: np.ndarray, margins: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            signs = 2.0 * labels - 1
            return -4 * signs / (1 + np.exp(2 * signs * margins)), np.ones(len(labels))

        def compute_initial_derivatives(
            labels: np.ndarray, _
        ) -> tuple[np.ndarray, np.ndarray]:
            return 1 - 2.0 * labels, np.ones(len(labels))

        trees = []
        weights = [1.0] + [self.learning_rate] * (self.trees - 1)
        with self.binned(examples_df) as binned_rows:
            for tree_no, weight in enumerate(weights):
                grower = self.grower(
                    binned_rows,
                    (
                        compute_log_loss_derivatives
                        if tree_no
                        else compute_initial_derivatives
                    ),
                    min_size=self.min_leaf_rows,
                )
                [tree] = grower.grow([tree_no])
                binned_rows.add(
                    grower.routes(tree), [weight * node.step for node in tree.values()]
                )
                trees.append(tree)
        return as_mllib_model(
            examples_df.sparkSession, trees, weights, len(binned_rows.bins.limits)
        )


@dataclass
class TrainingSet:
    """Encoded, class-weighted training examples, prepared once and reused across fits."""

    encoder: InputEncoderModel
    examples: DataFrame
    digest: str
    partitions: int

    @classmethod
    def of(cls, train_df: DataFrame, partitions: int | None = None) -> "TrainingSet":
        spark = train_df.sparkSession
        encoder, label_counts = run_concurrently(
            spark, lambda: InputEncoder().fit(train_df), lambda: class_counts(train_df)
        )
        partitions = partitions or get_num_tree_partitions(sum(label_counts))
        examples_df, digest = prepare_examples_with_digest(
            encoder.transform(train_df), fraud_weight(*label_counts), partitions
        )
        return cls(encoder, examples_df, digest, partitions)

    def grow(self, params: BoostingParams) -> GBTClassificationModel:
        """Train the trees, or load a cached ensemble trained with the same data and hyperparameters."""
        cache_key = f"{self.digest} {self.examples.schema.json()} {replace(params, partitions=self.partitions)}"
        return load_or_train(
            self.examples.sparkSession, cache_key, lambda: params.fit(self.examples)
        )


@dataclass
class FraudModel:
    """Wraps a ``pipeline`` that starts with the input encoder and trees and ends with calibration and thresholding."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        calibration_df: DataFrame,
        params: BoostingParams = BoostingParams(),
        method: str = "isotonic",
    ) -> "FraudModel":
        """Fit the encoder and trees on ``train_df``, then the calibrator and minimum-cost threshold on ``calibration_df``."""
        get_calibration_method(method)
        training_set = TrainingSet.of(train_df, params.partitions)
        params = replace(params, partitions=training_set.partitions)
        trees = PlainTreesModel.of(
            train_df.sparkSession,
            training_set.grow(params),
            training_set.encoder.matrix.names,
        )
        scoring_stages = [
            training_set.encoder,
            trees,
            RawScore(trainedWith=asdict(params)),
        ]
        return cls.calibrated(scoring_stages, calibration_df, method)

    @classmethod
    def calibrated(
        cls,
        scoring_stages: Sequence[Transformer],
        calibration_df: DataFrame,
        method: str = "isotonic",
    ) -> "FraudModel":
        """Append calibration and thresholding to fitted stages that output ``raw_score``. Requires held-out data."""
        scored_df = stage(
            PipelineModel(list(scoring_stages))
            .transform(calibration_df)
            .select("raw_score", "is_fraud", "transaction_amt")
        )
        decision_pipeline = Pipeline(
            stages=[Calibrator(method=method), CostThreshold()]
        ).fit(scored_df)
        return cls(PipelineModel([*scoring_stages, *decision_pipeline.stages]))

    @property
    def encoder(self) -> InputEncoderModel:
        return self.pipeline.stages[0]

    @property
    def trees(self) -> Transformer:
        return self.pipeline.stages[1]

    @property
    def boosting(self) -> BoostingParams:
        """The effective hyperparameters used to train the plain boosted trees."""
        return BoostingParams(**self.pipeline.stages[2].getOrDefault("trainedWith"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``fraud_probability``, ``threshold`` and ``decision``. Missing input columns count as null."""
        return self.pipeline.transform(df)

    def importances(self) -> list[dict]:
        """Return each feature's fraction of the plain boosted trees' total gain, with its 1-based rank."""
        feature_gains = zip(
            self.encoder.matrix.names, self.trees.featureImportances.toArray()
        )
        return [
            {"importance_rank": rank, "feature_name": name, "importance": float(gain)}
            for rank, (name, gain) in enumerate(
                sorted(feature_gains, key=lambda pair: -pair[1]), start=1
            )
        ]
