"""DuckDB reference queries for the scoring service metrics."""

from txnrisk.plans.common_sql import nan_to_null

LATENCY_SUMMARY = """
with calls as (
    select distinct *, coalesce(http_status = 200 and not isnan(latency_ms), false) as succeeded from serving_log
)""" + " union all ".join(
    f"""
select '{measure}' as measure_name, quantile_cont(x, 0.5) as p50_ms, quantile_cont(x, 0.9) as p90_ms,
    quantile_cont(x, 0.99) as p99_ms, max(x) as max_ms, avg(x) as mean_ms,
    count(*) filter (succeeded) as n_success, count(*) filter (not succeeded) as n_errors,
    n_success / nullif((epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6, 0) as calls_per_second,
    quantile_cont(latency_ms, 0.99) filter (succeeded) < 50 as within_budget
from (select *, if(succeeded, {nan_to_null(measure)}, null) as x from calls)"""
    for measure in ("latency_ms", "client_ms")
)

_WINDOWED = """(
    select *, make_timestamp((epoch_us(logged_at) // 5000000 - unnest(range(12))) * 5000000) as window_start
    from (select distinct * from serving_log where http_status = 200))"""

DECISION_RATES = f"""
select window_start, count(*) as n_requests, n_requests / 60 as requests_per_second,
    count(*) filter (outcome = 'block') as n_blocked, n_blocked / n_requests as block_share
from {_WINDOWED} group by window_start"""

_BUCKETS = f"""(
    select window_start, metric_name, edge, count(*) as n_values, sum(value) as value_sum,
        count(*) filter (value <= edge) as n_through
    from (
        select window_start, 'score' as metric_name, score as value,
            unnest([0, 0.01, 0.02, 0.05, 0.08, 0.1, 0.2, 0.4, 0.6, 0.8, 1]::double[]) as edge
        from {_WINDOWED}
        union all
        select window_start, 'latency_ms', latency_ms, unnest([2, 5, 10, 20, 30, 50, 75, 100, 250, 500])
        from {_WINDOWED})
    where not isnan(value) group by window_start, metric_name, edge)"""

HISTOGRAMS = f"""
select window_start, metric_name, n_values, any_value(value_sum) as value_sum,
    list(n_through order by edge) as cumulative_counts
from {_BUCKETS} group by window_start, metric_name, n_values"""


def _quantile(q: float) -> str:
    rank = f"{q}::double * n_values"
    interpolated = f"low + (edge - low) * ({rank} - n_below) / (n_through - n_below)"
    return f"coalesce(arg_min({interpolated}, edge) filter (n_through >= {rank}), max(edge))"


HISTOGRAM_QUANTILES = f"""
select window_start, metric_name, n_values, {_quantile(0.5)} as p50, {_quantile(0.9)} as p90, {_quantile(0.99)} as p99
from (
    select *, lag(edge, 1, 0) over upwards as low, lag(n_through, 1, 0) over upwards as n_below
    from {_BUCKETS} window upwards as (partition by window_start, metric_name order by edge))
group by window_start, metric_name, n_values"""
