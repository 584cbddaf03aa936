"""Skew handling for window functions and joins.

Hot keys are detected by sampling. Their rows are then range-partitioned into slices (for windows) or salted (for
joins), while all other keys are processed normally. The sample only affects partitioning; it
never changes a result.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.literals import collection_literal
from txnrisk.sources.scratch import stage

# Target rows per slice. A key is hot if its row count exceeds both this and the average shuffle partition size.
SLICE_ROWS_SETTING = "spark.txnrisk.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Above this slice count the slice size grows instead, which bounds the data collected and embedded in the query plan.
MAX_SLICES = 4_096
SAMPLES_PER_SLICE = 20

# Approximate row limit for a task that sorts its input for multiple windows.
TASK_ROWS = 200_000

# Assumed on-disk bytes per row, used to convert the slice size into a byte threshold for small inputs.
BYTES_PER_ROW = 128

# Maximum number of keys to push down as a scan filter.
MAX_PUSHDOWN_KEYS = 1_000

PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


def get_rows_per_slice(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def is_small(df: DataFrame) -> bool:
    """Return whether every source of ``df`` is known to be at most a few megabytes, too small to need skew handling."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = get_rows_per_slice(df) * BYTES_PER_ROW
    return all(
        int(str(sources.apply(i).stats().sizeInBytes())) <= max_bytes
        for i in range(sources.size())
    )


def stage_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else stage(df)


def prevent_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an input that grows with the data is not broadcast, unless it ``is_small``.

    Spark estimates a projection of a wide table as a fraction of its compressed file size. Ten million ids can be
    estimated at a few megabytes, though their hash table takes most of a gigabyte on the driver and on each executor.
    """
    return df if is_small(df) else df.hint("merge")


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key columns. A collision only causes a non-skewed key to be treated as hot."""
    return f"xxhash64({', '.join(['0', *keys])})"


def _key_in_hashes_sql(keys: Sequence[str], hashes: Iterable[int]) -> str:
    return (
        f"{_key_hash(keys)} in ({', '.join(f'{value}L' for value in sorted(hashes))})"
    )


def _sample_rate(df: DataFrame) -> float:
    return min(1.0, SAMPLES_PER_SLICE / get_rows_per_slice(df))


def _sample_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    return (
        df.selectExpr(f"{_key_hash(keys)} as _key", *order)
        .sample(_sample_rate(df), seed=0)
        .dropna()
    )


def _find_hot_keys(sample: DataFrame) -> tuple[dict[int, int], float]:
    """Return the sampled row count of each hot key and the number of sampled rows per slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, get_rows_per_slice(sample))
    counts = sample.rollup("_key").count().filter(F.col("count") > samples_per_slice)
    top_counts = dict(counts.orderBy(F.desc("count")).limit(MAX_SLICES + 1).collect())
    samples_per_partition = top_counts.pop(None, 0) / int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_counts = {
        key: count for key, count in top_counts.items() if count > samples_per_partition
    }
    samples_per_slice = max(
        samples_per_slice, sum(hot_key_counts.values()) / MAX_SLICES
    )
    return {
        key: count for key, count in hot_key_counts.items() if count > samples_per_slice
    }, samples_per_slice


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot key, indexed by key hash."""
    hot_key_counts, samples_per_slice = _find_hot_keys(_sample_keys(df, keys))
    return {
        key: math.ceil(count / samples_per_slice)
        for key, count in hot_key_counts.items()
    }


def salt_bucket_count(keys: Sequence[str], salt_buckets: Mapping[int, int]) -> Column:
    """Return the bucket count from ``estimate_salt_buckets`` for each row's key, or 1 if the key is not hot."""
    if not salt_buckets:
        return F.lit(1)
    bucket_map = F.map_from_arrays(
        collection_literal(list(salt_buckets), "array<bigint>"),
        collection_literal(list(salt_buckets.values()), "array<int>"),
    )
    return F.when(
        F.expr(_key_in_hashes_sql(keys, salt_buckets)),
        bucket_map[F.expr(_key_hash(keys))],
    ).otherwise(1)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, spreading hot keys across tasks.

    A lookup table known to be small is broadcast. Otherwise hot keys are salted with a hash of the
    ``salt_by`` columns (all columns by default). The salt is deterministic, so a task retried after an
    executor failure sends every row to the same partition.
    """
    if is_small(df):
        return df.join(lookup_df, list(keys), how)
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if not (salt_buckets := estimate_salt_buckets(df, keys)):
        return df.join(lookup_df, list(keys), how)
    n_buckets = salt_bucket_count(keys, salt_buckets)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*(salt_by or ["*"])), n_buckets))
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored ``table`` whose ``key`` appears in ``keys_df``.

    A small key set is pushed down as a scan filter, which skips most of a table that is sorted by key.
    """
    keys = keys_df.select(key).distinct()
    if not is_small(table):
        key_values = [row[key] for row in keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()]
        if len(key_values) <= MAX_PUSHDOWN_KEYS:
            return table.filter(F.col(key).isin(key_values))
    return lookup_join(table, stage_if_large(keys), [key], "left_semi")


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Assumes unique keys on both sides."""
    if existing_df is None:
        return df
    if is_small(df) and not is_small(existing_df):
        # An anti join cannot broadcast its left side, so semi join first to avoid shuffling the large history.
        return df.join(
            existing_df.join(df, list(keys), "left_semi"), list(keys), "left_anti"
        )
    return df.join(prevent_broadcast_if_large(existing_df), list(keys), "left_anti")


class CarryOverAggregate(NamedTuple):
    """A slice's initial aggregate value: the ``sum`` or ``max`` of an expression over the key's earlier slices."""

    function: str
    sql: str
    includes_later: bool = False


@dataclass(frozen=True)
class Slices:
    """A range partitioning of each hot key's ordered rows into slices of roughly equal size.

    To compute running aggregates, assign slice ids with ``numbered``, add carry-over rows with
    ``with_openings``, then apply ``aggregate`` with a window from ``over``. ``bounds`` holds the
    sorted start boundaries of the slices (key hash, then order columns). ``n_rows`` is the estimated
    total row count, or 0 for a small input.
    """

    keys: Sequence[str]
    order: Sequence[str]
    bounds: Sequence[dict] = ()
    bound_type: str = ""
    n_rows: float = 0

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Slices":
        """Detect hot keys and their slice boundaries. Without hot keys, each key is one slice and no rows are added."""
        if is_small(df):
            return cls(keys, order)
        sample = _sample_keys(df, keys, order).persist()
        try:
            hot_key_counts, samples_per_slice = _find_hot_keys(sample)
            n_rows = sample.count() / _sample_rate(df)
            if not hot_key_counts:
                return cls(keys, order, n_rows=n_rows)
            stride = min(SAMPLES_PER_SLICE, math.ceil(samples_per_slice))
            subsample = sample.filter(F.col("_key").isin(list(hot_key_counts))).sample(
                min(1.0, stride / samples_per_slice), seed=1
            )
            points = sorted(
                subsample.limit(2 * MAX_SLICES * SAMPLES_PER_SLICE).collect()
            )
        finally:
            sample.unpersist()
        bounds = [point.asDict() for point in points[stride::stride]]
        return cls(keys, order, bounds, sample.schema.simpleString(), n_rows)

    def numbered(self, df: DataFrame, **sort_keys: Sequence[str]) -> DataFrame:
        """Add each row's slice id as ``_slice``, plus a slice id column for each of the extra ``sort_keys`` (SQL)."""
        sort_keys = {"_slice": self.order, **sort_keys}
        sliced_df = df.selectExpr("*", *(f"0 as {name}" for name in sort_keys))
        if not self.bounds:
            return sliced_df
        search_keys = {
            f"{name}_point": F.expr(
                f"if({self.is_cut()}, cast(({_key_hash(self.keys)}, {', '.join(exprs)}) as {self.bound_type}), null)"
            )
            for name, exprs in sort_keys.items()
        }
        sliced_df = sliced_df.withColumns(
            {
                **search_keys,
                "_bounds": collection_literal(self.bounds, f"array<{self.bound_type}>"),
            }
        )
        # Unroll the binary search into one projection per step so that it runs as generated code.
        for step in (
            2**power for power in reversed(range(len(self.bounds).bit_length()))
        ):
            sliced_df = sliced_df.withColumns(
                {
                    n: F.expr(
                        f"{n} + if(get(_bounds, {n} + {step - 1}) <= {n}_point, {step}, 0)"
                    )
                    for n in sort_keys
                }
            )
        return sliced_df.drop("_bounds", *search_keys)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition the output of ``numbered`` by key and slice, targeting about ``TASK_ROWS`` rows per partition.

        Spark would size partitions by compressed bytes, which greatly underestimates the memory of consecutive sorts.
        """
        partition_cols = [*self.keys, "_slice"] if self.bounds else self.keys
        if self.n_rows <= TASK_ROWS:
            return df.repartition(*partition_cols)
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            cores * math.ceil(self.n_rows / TASK_ROWS / cores), *partition_cols
        )

    def over(self, order: Sequence[str], frame: str, *extra_keys: str) -> str:
        """Return a SQL ``OVER`` clause partitioned by key, slice and any ``extra_keys``."""
        partition_by = ", ".join([*self.keys, "_slice", *extra_keys])
        return f"over (partition by {partition_by} order by {', '.join(order)} {frame})"

    def with_openings(
        self,
        df: DataFrame,
        aggregates: Mapping[str, CarryOverAggregate],
        seen_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add carry-over rows to each slice that summarize the key's other slices.

        Their order columns are null, so they sort first. One row holds the ``aggregates`` in the struct
        ``_opening``. For each of the ``seen_cols``, another row is added for every value that also appears
        in an earlier slice with ``_marks`` set to true.
        """
        if not self.bounds:
            return df.selectExpr("*", "null as _opening")

        hot_df = df.filter(self.is_cut())
        seen_aggs = [F.expr("max(_marks) as _marks")] if seen_cols else []
        agg_exprs = (
            F.expr(f"{agg.function}({agg.sql}) as {name}")
            for name, agg in aggregates.items()
        )
        slice_totals = summary = hot_df.groupBy(*self.keys, "_slice", *seen_cols).agg(
            *agg_exprs, *seen_aggs
        )
        if seen_cols:
            summary = stage(summary)
            agg_exprs = (
                F.expr(f"{agg.function}({name}) as {name}")
                for name, agg in aggregates.items()
            )
            slice_totals = summary.groupBy(*self.keys, "_slice").agg(*agg_exprs)

        fields = ", ".join(
            f"{self._of_other_slices(name, agg)} as {name}"
            for name, agg in aggregates.items()
        )
        initial_values = slice_totals.selectExpr(
            *self.keys, "_slice", f"struct({fields}) as _opening"
        )
        for carry_over_df in [
            initial_values,
            *(self._seen_earlier(summary, name) for name in seen_cols),
        ]:
            df = df.unionByName(carry_over_df, allowMissingColumns=True)
        return df

    def aggregate(self, name: str, agg: CarryOverAggregate) -> str:
        """Return SQL that applies ``agg`` to the output of ``with_openings``, including the carry-over value."""
        value_sql = (
            f"if(_opening is null, {agg.sql}, _opening.{name})"
            if self.bounds
            else agg.sql
        )
        return f"{agg.function}({value_sql})"

    def _of_other_slices(self, name: str, agg: CarryOverAggregate) -> str:
        preceding, following = (
            f"{agg.function}({name}) over (partition by {', '.join(self.keys) or 0} order by {order} {PRECEDING_ROWS_FRAME})"
            for order in ("_slice", "_slice desc")
        )
        return (
            f"coalesce({preceding}, 0) + coalesce({following}, 0)"
            if agg.includes_later
            else preceding
        )

    def is_cut(self) -> str:
        """Return a SQL predicate that is true if a row's key spans multiple slices."""
        return _key_in_hashes_sql(self.keys, {bound["_key"] for bound in self.bounds})

    def _seen_earlier(self, summary: DataFrame, name: str) -> DataFrame:
        occurrences = (
            summary.dropna(subset=name)
            .groupBy(*self.keys, name, "_slice")
            .agg(F.expr("max(_marks) as _marks"))
        )
        first_seen_slice = f"min(if(_marks, _slice, null)) over (partition by {', '.join([*self.keys, name])})"
        return occurrences.withColumn(
            "_marks", F.expr(f"_slice > {first_seen_slice}")
        ).filter("_marks")
