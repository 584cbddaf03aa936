"""Dashboard metrics for the scoring service, computed from its call log.

The windowed aggregations work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.literals import collection_literal
from txnrisk.operators.quantiles import describe
from txnrisk.operators.skew import stage_if_large

WINDOW_SECONDS = 60
SLIDE_SECONDS = 5
LATENCY_BUDGET_MS = 50.0
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The upper edges of the histogram buckets for scores and for server latency in milliseconds.
BUCKET_EDGES = {
    "score": (0.0, 0.01, 0.02, 0.05, 0.08, 0.1, 0.2, 0.4, 0.6, 0.8, 1.0),
    "latency_ms": (2.0, 5.0, 10.0, 20.0, 30.0, 50.0, 75.0, 100.0, 250.0, 500.0),
}
MAX_EDGE_COUNT = max(map(len, BUCKET_EDGES.values()))


def successful_calls(call_log: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Return the deduplicated calls with HTTP status 200.

    On a stream, ``max_lateness`` (such as ``"1 day"``) sets a watermark so Spark can evict old state, at the
    cost of dropping rows that arrive later than that. By default no late rows are dropped.
    """
    calls = call_log.filter("http_status = 200").select(
        "call_id", "logged_at", "outcome", *BUCKET_EDGES
    )
    if max_lateness:
        calls = calls.withWatermark("logged_at", max_lateness)
    return calls.dropDuplicates(["call_id", "logged_at"])


def decision_rates(calls: DataFrame) -> DataFrame:
    """Compute requests per second and the block rate over sliding windows."""
    return (
        calls.groupBy(_sliding_window())
        .agg(
            F.expr("count(*) as n_requests"),
            F.expr("count_if(outcome = 'block') as n_blocked"),
        )
        .selectExpr(
            "window.start as window_start",
            "n_requests",
            f"n_requests / {WINDOW_SECONDS} as requests_per_second",
            "n_blocked",
            "n_blocked / n_requests as block_share",
        )
    )


def histograms(calls: DataFrame) -> DataFrame:
    """Count the values at or below each bucket edge, per sliding window and metric."""
    cumulative_counts = F.array(
        *(F.count_if(F.col("bucket") <= i) for i in range(MAX_EDGE_COUNT))
    )
    return (
        calls.unpivot("logged_at", list(BUCKET_EDGES), "metric_name", "value")
        .dropna(subset="value")
        .withColumn(
            "bucket",
            F.size(F.filter(_bucket_edges(), lambda edge: edge < F.col("value"))),
        )
        .groupBy(_sliding_window(), "metric_name")
        .agg(
            F.count("*").alias("n_values"),
            F.sum("value").alias("value_sum"),
            cumulative_counts.alias("counts"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            *("metric_name", "n_values", "value_sum"),
            F.slice("counts", 1, F.size(_bucket_edges())).alias("cumulative_counts"),
        )
    )


def histogram_quantiles(histogram_df: DataFrame) -> DataFrame:
    """Add quantiles to ``histograms`` output, interpolating linearly within buckets and capping at the last edge."""

    def quantile_sql(q: float) -> str:
        rank = f"{q}d * n_values"
        bucket = f"size(filter(cumulative_counts, n -> n < {rank}))"
        lower, lower_count = (
            f"coalesce(get({name}, {bucket} - 1), 0)"
            for name in ("edges", "cumulative_counts")
        )
        upper, upper_count = (
            f"get({name}, {bucket})" for name in ("edges", "cumulative_counts")
        )
        return f"coalesce({lower} + ({upper} - {lower}) * ({rank} - {lower_count}) / ({upper_count} - {lower_count}), array_max(edges))"

    return histogram_df.withColumn("edges", _bucket_edges()).selectExpr(
        *histogram_df.columns,
        *(f"{quantile_sql(q)} as {name}" for name, q in QUANTILES.items()),
    )


def _sliding_window() -> Column:
    return F.window(
        "logged_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )


def _bucket_edges() -> Column:
    return collection_literal(BUCKET_EDGES, "map<string, array<double>>")[
        F.col("metric_name")
    ]


def latency_statistics(
    call_log: DataFrame, budget_ms: float = LATENCY_BUDGET_MS
) -> DataFrame:
    """Compute exact server and round-trip latency percentiles, errors, throughput, and whether p99 meets the budget."""
    latency_cols = ["latency_ms", "client_ms"]
    succeeded_sql = "coalesce(http_status = 200 and nanvl(latency_ms, null) is not null, false) as succeeded"
    calls = stage_if_large(
        call_log.selectExpr(
            "call_id", "logged_at", succeeded_sql, *latency_cols
        ).distinct()
    )
    counts = (
        calls.filter("succeeded")
        .unpivot([], latency_cols, "measure_name", "value")
        .groupBy("measure_name", "value")
        .agg(F.count("*").alias("n"))
    )
    timings = describe(counts, ["measure_name"], QUANTILES).selectExpr(
        "struct(measure_name, struct(*)) as timing"
    )
    traffic = calls.selectExpr(
        "count_if(succeeded) as n_success",
        "count_if(not succeeded) as n_errors",
        "(unix_micros(max(logged_at)) - unix_micros(min(logged_at))) / 1000000 as seconds",
    )
    return (
        timings.unionByName(traffic, allowMissingColumns=True)
        .selectExpr(
            "map_from_entries(collect_list(timing)) as timings",
            *(f"max({c}) as {c}" for c in traffic.columns),
        )
        .withColumn("measure_name", F.explode(F.lit(latency_cols)))
        .selectExpr(
            "measure_name",
            *(
                f"timings[measure_name].{name} as {name}_ms"
                for name in (*QUANTILES, "max", "mean")
            ),
            "n_success",
            "n_errors",
            "try_divide(n_success, seconds) as calls_per_second",
            f"timings['latency_ms'].p99 < {budget_ms}d as within_budget",
        )
    )
