"""Helpers for embedding small Python collections in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collection_literal(value: Any, dtype: str) -> Column:
    """Encode a list or dict of any size as a single literal. Pass structs as dicts."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records`` that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(records, f"array<struct<{schema}>>"))
    )


def count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array of ``length`` elements using binary search."""
    steps = F.lit([2**power for power in reversed(range(max(length, 1).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
