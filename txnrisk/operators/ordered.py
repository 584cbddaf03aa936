"""Skew-resistant ordered operations that never process all rows of a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import to_column_exprs
from txnrisk.operators.skew import PRECEDING_ROWS_FRAME, CarryOverAggregate, Slices

TOP_K_FAN_IN = 128


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over each key's rows in ascending ``order``.

    Each mapping goes from an output column name to the SQL expression to aggregate. ``sums`` and
    ``maxima`` cover the preceding rows, plus the current row if ``inclusive``; ``totals`` are sums over
    all rows of the key. Over an empty frame, a sum is 0 and a maximum is null.
    """
    agg_specs = (
        {name: CarryOverAggregate("sum", sql) for name, sql in (sums or {}).items()}
        | {name: CarryOverAggregate("max", sql) for name, sql in (maxima or {}).items()}
        | {
            name: CarryOverAggregate("sum", sql, includes_later=True)
            for name, sql in (totals or {}).items()
        }
    )
    slices = Slices.plan(df, keys, order)
    running_frame = "rows unbounded preceding" if inclusive else PRECEDING_ROWS_FRAME
    agg_exprs = {}
    for name, spec in agg_specs.items():
        frame = (
            "rows between unbounded preceding and unbounded following"
            if spec.includes_later
            else running_frame
        )
        window_sql = f"{slices.aggregate(name, spec)} {slices.over(order, frame)}"
        agg_exprs[name] = (
            f"coalesce({window_sql}, 0)" if spec.function == "sum" else window_sql
        )
    sliced_df = slices.with_openings(slices.numbered(df), agg_specs)
    return (
        sliced_df.withColumns(to_column_exprs(agg_exprs))
        .filter("_opening is null")
        .drop("_opening", "_slice")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
    max_age: float | None = None,
) -> DataFrame:
    """Join each row to its key's latest version at or before the row's time, with nulls if there is none.

    Both sides are unioned into one timeline, so the work is linear in their sizes.
    """
    value_cols = [
        version_time_col,
        *(name for name in versions.columns if name not in (*keys, version_time_col)),
    ]
    timeline = df.withColumns(
        {"_at": F.col(time_col), "_is_row": F.lit(True)}
    ).unionByName(
        versions.select(
            *keys,
            F.col(version_time_col).alias("_at"),
            F.lit(False).alias("_is_row"),
            F.struct(*value_cols).alias("_new"),
        ),
        allowMissingColumns=True,
    )
    # A hash tie-breaker lets rows with the same key and timestamp be split across slices.
    timeline = timeline.withColumn("_tie", F.hash(*df.columns))
    matched_df = with_running_aggregates(
        timeline, keys, ["_at", "_is_row", "_tie"], maxima={"_version": "_new"}
    ).filter("_is_row")
    version = F.col("_version")
    if max_age is not None:
        version = F.when(
            version[version_time_col] + max_age >= F.col(time_col), version
        )
    return matched_df.select(
        *df.columns, *(version[name].alias(name) for name in value_cols)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``rank_col``."""
    conf = df.sparkSession.conf

    def select_top_k(candidates, *partition_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if not group_cols:
        return select_top_k(df.orderBy(*order).limit(k))
    # Up to this threshold, Spark keeps only each task's top k rows before the shuffle. Above it, get the
    # same effect with a multi-stage top-k over progressively fewer salt buckets.
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salt_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        while n_salt_buckets > 1:
            df = select_top_k(
                df, *group_cols, F.pmod(F.hash(*df.columns), F.lit(n_salt_buckets))
            ).drop(rank_col)
            n_salt_buckets //= TOP_K_FAN_IN
    return select_top_k(df, *group_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_newest")
    return df.groupBy(*keys).agg(latest_row).select("_newest.*")


def fill_bins(
    bins: DataFrame, group_cols: Sequence[str], index_col: str, n_bins: int
) -> DataFrame:
    """Densify each group to one row per bin from 0 to ``n_bins - 1``, filling missing bins with nulls."""
    measures = F.struct(
        *(name for name in bins.columns if name not in (*group_cols, index_col))
    )
    measures_by_bin = F.map_from_entries(
        F.collect_list(F.struct(F.col(index_col).cast("int"), measures))
    )
    return (
        bins.groupBy(*group_cols)
        .agg(measures_by_bin.alias("_filled"))
        .withColumn(index_col, F.expr(f"explode(sequence(0, {n_bins - 1}))"))
        .withColumn("_bin", F.try_element_at("_filled", index_col))
        .select(*group_cols, index_col, "_bin.*")
    )
