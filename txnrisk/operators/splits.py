"""Time-based splits, so that a model is never evaluated on rows older than its training data."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.quantiles import RankIndex
from txnrisk.schema import (
    HISTORY_FRACTION,
    MAX_PERIOD,
    PERIOD,
    TRAIN_FRACTION,
    DataError,
)


def stored_period(event_time: Column) -> Column:
    """Return the ``period_no`` partition value for an event time."""
    return F.least(
        F.greatest(F.floor(event_time / PERIOD), F.lit(0)), F.lit(MAX_PERIOD)
    ).cast("int")


def filter_time_range(
    df: DataFrame, after: int | None = None, until: int | None = None
) -> DataFrame:
    """Filter to ``after < transaction_dt <= until``, pruning partitions if the table is partitioned by period."""
    start = F.lit(-(2**63) if after is None else after + 1)
    end = F.lit(2**63 - 1 if until is None else until)
    if "period_no" in df.columns:
        df = df.filter(
            F.col("period_no").between(stored_period(start), stored_period(end))
        )
    return df.filter(F.col("transaction_dt").between(start, end))


class TimeCuts(NamedTuple):
    """Inclusive end timestamps of training, calibration and the full history; all None for an empty input.

    Rows with the same timestamp always fall in the same split. Rows at ``history_end`` are excluded from
    validation but included in the holdout used for retraining and drift checks.
    """

    train_end: int | None
    history_end: int | None
    last_dt: int | None

    @classmethod
    def of(
        cls,
        time_index: RankIndex,
        train_fraction: float = TRAIN_FRACTION,
        history_fraction: float = HISTORY_FRACTION,
    ) -> "TimeCuts":
        if not 0 < train_fraction < history_fraction < 1:
            raise ValueError(f"need 0 < {train_fraction=} < {history_fraction=} < 1")
        return cls(*time_index.lower(train_fraction, history_fraction, 1.0))

    @classmethod
    def two_way(
        cls, time_index: RankIndex, fraction: float = HISTORY_FRACTION
    ) -> "TimeCuts":
        """Compute cutoffs for a train/validation split. Raise ``DataError`` if either side would be empty."""
        if not 0 < fraction < 1:
            raise ValueError(f"need 0 < {fraction=} < 1")
        cutoff, last_dt = time_index.lower(fraction, 1.0)
        if cutoff == last_dt:
            raise DataError(f"the split at {fraction} leaves one side empty")
        return cls(cutoff, cutoff, last_dt)

    def require_three_splits(self) -> "TimeCuts":
        if len(set(self)) < 3:
            raise DataError(f"a split is empty: {self}")
        return self

    def splits(self, df: DataFrame) -> list[DataFrame]:
        """Return the training, calibration and validation splits."""
        return [
            filter_time_range(df, *bounds)
            for bounds in pairwise([None, self.train_end, self.history_end, None])
        ]

    def split_name(self) -> Column:
        event_time = F.col("transaction_dt")
        return (
            F.when(event_time <= F.lit(self.train_end), "train")
            .when(event_time <= F.lit(self.history_end), "calibration")
            .otherwise("validation")
            .alias("split_name")
        )

    def after_training(self) -> Column:
        return F.col("transaction_dt") > F.lit(self.train_end)

    def in_validation(self) -> Column:
        return F.col("transaction_dt") > F.lit(self.history_end)

    def in_holdout(self) -> Column:
        return F.col("transaction_dt") >= F.lit(self.history_end)

    def window_name(self) -> Column:
        """Label each row with its drift comparison window: ``reference`` or ``current``."""
        return (
            F.when(self.in_holdout(), "current")
            .otherwise("reference")
            .alias("window_name")
        )
