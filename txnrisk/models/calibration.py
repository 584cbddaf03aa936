"""Probability calibration of model scores, using isotonic regression or Platt scaling."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.literals import collection_literal, count_at_or_below
from txnrisk.schema import DataError
from txnrisk.sources.scratch import short_lived_staging, stage

# Relative tolerances for Newton's method: the step size at convergence, and the loss increase that is still accepted.
STEP_TOLERANCE = 1e-9
LOSS_TOLERANCE = 1e-12


def fraud_rate_by_score(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``is_fraud`` into a fraud rate and row count for each group and ``score``."""
    return scored_df.groupBy(*group_cols, "score").agg(
        F.avg("is_fraud").alias("fraud_rate"), F.count("*").alias("n_rows")
    )


class Calibration(NamedTuple):
    """Isotonic calibration: the knots of a non-decreasing piecewise linear function, constant outside their range.

    A fit to n binary labels has at most O(n^(2/3)) knots, because its steps are distinct fractions whose
    denominators sum to n; typically it has a few hundred.
    """

    scores: list[float]
    probabilities: list[float]

    @classmethod
    def fit(cls, rates_df: DataFrame) -> "Calibration":
        """Fit a least-squares isotonic regression to the output of ``fraud_rate_by_score``."""
        model = IsotonicRegression(
            featuresCol="score", labelCol="fraud_rate", weightCol="n_rows"
        ).fit(rates_df)
        return cls(
            model.boundaries.toArray().tolist(),
            model.predictions.toArray().clip(0, 1).tolist(),
        )

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability for ``score``."""
        scores, probabilities = self
        # One segment before the first knot, one between each adjacent pair, and one after the last.
        starts = [(scores[0] - 1, probabilities[0]), *zip(scores, probabilities)]
        ends = [*zip(scores, probabilities), (scores[-1] + 1, probabilities[-1])]
        segments = collection_literal(
            [
                {"x0": x0, "y0": y0, "x1": x1, "y1": y1}
                for (x0, y0), (x1, y1) in zip(starts, ends)
            ],
            "array<struct<x0 double, y0 double, x1 double, y1 double>>",
        )
        segment = F.array(
            segments[
                count_at_or_below(
                    collection_literal(scores, "array<double>"), len(scores), score
                )
            ]
        )
        interpolated = F.transform(
            segment,
            lambda s: F.least(
                s.y0 + (s.y1 - s.y0) * ((score - s.x0) / (s.x1 - s.x0)), s.y1
            ),
        )
        return F.when(score.isNotNull(), interpolated[0])


class SigmoidCalibration(NamedTuple):
    """Platt scaling: the probability is the logistic function of ``slope * score + intercept`` (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, rates_df: DataFrame) -> "SigmoidCalibration":
        """Fit the output of ``fraud_rate_by_score`` by maximum likelihood. Each Newton step runs one aggregation.

        Targets are smoothed to (F + 1) / (F + 2) for the F fraud rows and 1 / (L + 2) for the L legitimate rows, so
        the fit is finite even under perfect separation. With a single score or a single class, the slope is 0.
        """
        with short_lived_staging():
            counts_df = stage(
                rates_df.selectExpr(
                    "score", "n_rows", "rint(fraud_rate * n_rows) as n_fraud"
                )
            )
            agg_exprs = (
                "sum(n_rows)",
                "sum(n_fraud)",
                "sum(score * n_rows) / sum(n_rows)",
                "max(score) - min(score)",
            )
            n_rows, n_fraud, mean_score, score_range = counts_df.selectExpr(
                *agg_exprs
            ).first()
            if not n_rows:
                raise DataError("cannot calibrate on no rows")
            pos_target = (n_fraud + 1) / (n_fraud + 2)
            neg_target = 1 / (n_rows - n_fraud + 2)
            mean_target = neg_target + (pos_target - neg_target) * n_fraud / n_rows
            intercept_only = cls(0.0, math.log(mean_target / (1 - mean_target)))
            if not score_range or n_fraud in (0, n_rows):
                return intercept_only
            target = F.col("n_rows") * neg_target + F.col("n_fraud") * (
                pos_target - neg_target
            )
            points_df = counts_df.withColumns(
                {"x": (F.col("score") - mean_score) / score_range, "target": target}
            )
            slope, intercept = _fit_logistic(
                points_df, np.array(intercept_only)
            ).tolist()
        return cls(slope / score_range, intercept - slope / score_range * mean_score)

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability for ``score``."""
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


CalibrationMap = Calibration | SigmoidCalibration

METHODS = {"isotonic": Calibration, "sigmoid": SigmoidCalibration}


def get_calibration_method(name: str) -> type[CalibrationMap]:
    if name not in METHODS:
        raise ValueError(
            f"the calibration method must be one of {list(METHODS)}, not {name!r}"
        )
    return METHODS[name]


def _fit_logistic(points_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept by Newton's method, starting from ``weights``. Steps that increase the loss are halved."""
    loss, step = _compute_loss_and_newton_step(points_df, weights)
    while np.abs(step).max() > STEP_TOLERANCE * (1 + np.abs(weights).max()):
        next_loss, next_step = _compute_loss_and_newton_step(points_df, weights + step)
        if next_loss <= loss * (1 + LOSS_TOLERANCE):
            weights = weights + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    return weights + step


def _compute_loss_and_newton_step(
    points_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the cross-entropy and Newton step at ``weights``. Expects columns ``x``, ``n_rows`` and summed ``target``."""
    coefficients = collection_literal(weights.tolist(), "array<double>")
    terms_df = points_df.withColumn(
        "z", coefficients[0] * F.col("x") + coefficients[1]
    ).selectExpr(
        "x",
        "n_rows * (greatest(z, 0) + log1p(exp(-abs(z)))) - target * z as loss",
        "n_rows / (1 + exp(-z)) - target as g",
        "n_rows / (2 + exp(z) + exp(-z)) as h",
    )
    sum_exprs = (
        f"sum({term})" for term in ("loss", "g * x", "g", "h * x * x", "h * x", "h")
    )
    loss, gx, g, hxx, hx, h = terms_df.selectExpr(*sum_exprs).first()
    return loss, np.linalg.lstsq([[hxx, hx], [hx, h]], [-gx, -g], rcond=None)[0]
