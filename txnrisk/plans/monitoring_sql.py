"""DuckDB reference queries for the drift jobs."""

from txnrisk.operators.drift import CATEGORICAL_FEATURES, CONTINUOUS_COLUMNS
from txnrisk.plans.common_sql import (
    CHAMPION,
    SCORED,
    time_cutoff,
    velocity_features_sql,
)

MONITORING_FRAME = f"""
select transaction_id, transaction_dt, if(transaction_dt < {time_cutoff(0.8)}, 'reference', 'current') as window_name,
    transaction_amt, amt_vs_card_mean_ratio, time_since_last_txn, card_txn_count_24h, new_location, new_device,
    product_cd, card4, card6, device_type, prediction
from {velocity_features_sql()} left join (
    select transaction_id, score as prediction from {SCORED} where model_version = {CHAMPION}) using (transaction_id)"""

_ONE_PERIOD = f"(select *, 0 as period from ({MONITORING_FRAME}))"


def _value_counts(relation: str, columns, dtype: str) -> str:
    """Build SQL for value counts per period and column: reference ``a`` (total ``n``), current ``b`` (total ``m``)."""
    return f"""(
        select period, column_name, x,
            count(x) filter (window_name = 'reference') as a, count(x) filter (window_name = 'current') as b,
            nullif(sum(a) over (partition by period, column_name), 0) as n,
            nullif(sum(b) over (partition by period, column_name), 0) as m
        from (
            select period, window_name, unnest({list(columns)}) as column_name,
                unnest([{", ".join(f"{name}::{dtype}" for name in columns)}]) as x
            from {relation})
        group by period, column_name, x)"""


def _numeric_drift(relation: str) -> str:
    return f"""(
        select period, column_name, sum(a)::bigint as n_reference, sum(b)::bigint as n_current,
            sum(gap * width) as wasserstein,
            wasserstein / greatest(sqrt(sum(a * (x - mean) ^ 2 / n)), 0.001) as distance,
            coalesce(distance >= 0.1, false) as drifted, max(gap) as test_statistic
        from (
            select *, abs(sum(a) over upwards / n - sum(b) over upwards / m) as gap,
                coalesce(lead(x) over upwards - x, 0) as width,
                sum(a * x / n) over (partition by period, column_name) as mean
            from {_value_counts(relation, CONTINUOUS_COLUMNS, "double")}
            window upwards as (partition by period, column_name order by x))
        group by period, column_name)"""


def _categorical_drift(relation: str) -> str:
    return f"""(
        select period, column_name, sum(a)::bigint as n_reference, sum(b)::bigint as n_current, count(x) as n_levels,
            sqrt(abs(sum(p * ln(if(p > 0, 2 * p / (p + q), 1)) + q * ln(if(q > 0, 2 * q / (p + q), 1)))) / 2)
                as distance,
            coalesce(distance >= 0.1, false) as drifted,
            sum((a - n * pooled) ^ 2 / (n * pooled) + (b - m * pooled) ^ 2 / (m * pooled)) as test_statistic
        from (
            select *, a / n as p, b / m as q, nullif(a + b, 0) / (n + m) as pooled
            from {_value_counts(relation, CATEGORICAL_FEATURES, "varchar")})
        group by period, column_name)"""


def _summary(relation: str) -> str:
    return f"""(
        select period, count(*) filter (column_name != 'prediction')::int as n_features,
            count(*) filter (drifted and column_name != 'prediction')::int as n_drifted,
            coalesce(list(column_name order by column_name) filter (drifted and column_name != 'prediction'), [])
                as drifted_features,
            n_drifted / n_features as feature_drift_share, n_drifted >= 3 as dataset_drift,
            bool_or(drifted and column_name = 'prediction') as prediction_drift,
            dataset_drift or prediction_drift as alarm
        from (from {_numeric_drift(relation)} union all by name from {_categorical_drift(relation)})
        group by period)"""


NUMERIC_DRIFT = (
    f"select * exclude (period, test_statistic) from {_numeric_drift(_ONE_PERIOD)}"
)

CATEGORICAL_DRIFT = (
    f"select * exclude (period, test_statistic) from {_categorical_drift(_ONE_PERIOD)}"
)

DRIFT_SUMMARY = f"select * exclude (period) from {_summary(_ONE_PERIOD)}"

_ROUNDED = f"(select * replace (round(amt_vs_card_mean_ratio, 8) as amt_vs_card_mean_ratio) from {_ONE_PERIOD})"

# Chi-square CDF, computed from the series expansion of the lower incomplete gamma function.
_CHI_SQUARE_CDF = """list_sum([
    exp(((n_levels - 1) / 2 + j) * ln(test_statistic / 2) - test_statistic / 2 - lgamma((n_levels + 1) / 2 + j))
    for j in range(test_statistic::bigint + 200)])"""

SIGNIFICANCE_TESTS = f"""
select column_name, 'ks' as test_name, test_statistic,
    coalesce(test_statistic * sqrt(n_reference * n_current / (n_reference + n_current)) > 1.3581, false) as drifted
from {_numeric_drift(_ROUNDED)}
union all
select column_name, 'chi_square', test_statistic, if(test_statistic > 0, {_CHI_SQUARE_CDF} > 0.95, false)
from {_categorical_drift(_ONE_PERIOD)}"""

DAILY_DRIFT = f"""
with frame as ({MONITORING_FRAME}),
recent as (select *, floor(transaction_dt / 86400)::bigint as period from frame where window_name = 'current'),
compared as (
    from recent union all
    select *, unnest((select list(distinct period) from recent)) from frame where window_name = 'reference'
)
select period as day_no, n_rows, n_drifted, feature_drift_share, dataset_drift, prediction_drift, alarm
from {_summary("compared")} join (select period, count(*) as n_rows from recent group by period) using (period)"""
