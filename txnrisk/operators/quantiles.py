"""Exact order statistics without sorting a whole column in a single partition."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.operators.skew import stage_if_large

BITS_PER_PASS = 12
MAX_BUCKETS = 65_536


class RankedBucket(NamedTuple):
    """A value or histogram bucket, with the row counts below it and within it."""

    value: int
    n_before: int
    n_equal: int


class RankIndex:
    """Finds the values at given sorted positions of an integer column using histogram-based radix selection.

    Each pass refines the buckets that contain a requested position by twelve more bits of the value.
    Eight years of timestamps in seconds take two passes, and only the histograms are collected to the driver.
    Results are Python numbers, so filters built from them are pushed down to the file scan.
    """

    def __init__(self, df: DataFrame, column: str = "transaction_dt"):
        self._values = df.selectExpr(f"cast({column} as bigint) as value").dropna()
        for self._shift in range(BITS_PER_PASS, 64, BITS_PER_PASS):
            self._coarse = (
                self._histogram(self._values, self._shift)
                .limit(MAX_BUCKETS + 1)
                .collect()
            )
            if len(self._coarse) <= MAX_BUCKETS:
                break
        self.n_rows = sum(count for _, count in self._coarse)

    def at_positions(self, positions: Sequence[int]) -> list[RankedBucket]:
        """Return the values at 0-based ``positions`` of the sorted column."""
        matches = [self._locate(self._coarse, 0, position) for position in positions]
        for shift in range(self._shift, 0, -BITS_PER_PASS) if matches else ():
            predicates = {
                f"value between {b << shift} and {((b + 1) << shift) - 1}"
                for b, _, _ in matches
            }
            histogram = self._histogram(
                self._values.filter(" or ".join(sorted(predicates))),
                shift - BITS_PER_PASS,
            ).collect()
            matches = [
                self._locate(
                    [row for row in histogram if row[0] >> BITS_PER_PASS == bucket],
                    n_before,
                    position,
                )
                for (bucket, n_before, _), position in zip(matches, positions)
            ]
        return matches

    def lower_position(self, q: float) -> int:
        return math.floor(q * (self.n_rows - 1))

    def lower(self, *quantiles: float) -> list[int | None]:
        """For each quantile q, return the value at position ``floor(q * (n - 1))``, or None if there are no rows."""
        if not self.n_rows:
            return [None] * len(quantiles)
        return [
            bucket.value
            for bucket in self.at_positions([self.lower_position(q) for q in quantiles])
        ]

    def interpolated(self, *quantiles: float) -> list[int | None]:
        """Return each quantile, linearly interpolated in exact arithmetic and rounded down, or None if there are no rows."""
        if not self.n_rows:
            return [None] * len(quantiles)
        positions = [Fraction(str(q)) * (self.n_rows - 1) for q in quantiles]
        bounds = self.at_positions(
            [
                round_fn(position)
                for position in positions
                for round_fn in (math.floor, math.ceil)
            ]
        )
        return [
            math.floor(low.value + (high.value - low.value) * (position % 1))
            for position, low, high in zip(positions, bounds[::2], bounds[1::2])
        ]

    @staticmethod
    def _histogram(values: DataFrame, shift: int) -> DataFrame:
        return values.groupBy(F.expr(f"shiftright(value, {shift})")).count()

    @staticmethod
    def _locate(
        histogram: Sequence[tuple[int, int]], n_before: int, position: int
    ) -> RankedBucket:
        buckets = sorted(histogram)
        offsets = list(accumulate((count for _, count in buckets), initial=n_before))
        index = bisect_right(offsets, position) - 1
        return RankedBucket(buckets[index][0], offsets[index], buckets[index][1])


def describe(
    value_counts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact summary statistics per group from a frequency table of ``value`` and its count ``n``.

    Returns ``n_values``, ``mean``, ``squared_error`` (around the mean), ``min``, ``max`` and the named,
    linearly interpolated ``quantiles``.
    """
    cumulative_counts = with_running_aggregates(
        stage_if_large(value_counts.dropna(subset="value")),
        group_cols,
        ["value"],
        sums={"_through": "n"},
        totals={"_n": "n", "_sum": "n * value"},
    )

    def build_quantile_expr(q: float) -> Column:
        position = f"{q}d * (_n - 1)"
        low = f"min(if(_through > floor({position}), value, null))"
        high = f"min(if(_through > ceil({position}), value, null))"
        return F.expr(f"{low} + ({high} - {low}) * max({position} % 1)")

    return cumulative_counts.groupBy(*group_cols).agg(
        F.expr("sum(n) as n_values"),
        F.expr("max(_sum / _n) as mean"),
        F.expr("sum(n * pow(value - _sum / _n, 2)) as squared_error"),
        F.expr("min(value) as min"),
        F.expr("max(value) as max"),
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items()),
    )
