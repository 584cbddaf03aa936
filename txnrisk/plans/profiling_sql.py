"""DuckDB reference queries for the profiling jobs."""

from txnrisk.operators.profile import COLUMN_BLOCKS
from txnrisk.plans.common_sql import EVENTS, time_cutoff
from txnrisk.plans.ingestion_sql import N_JOINED_COLUMNS

_RATES = "count(*) as n_rows, count(*) filter (is_fraud = 1) as n_fraud, avg(is_fraud) as fraud_rate"

DAILY_FRAUD_RATE = f"""
select floor(transaction_dt / 86400)::bigint as day_no, {_RATES},
    (select avg(is_fraud) from card_transactions) as overall_rate
from card_transactions group by day_no"""

HEADLINE_FIGURES = f"""
with days as ({DAILY_FRAUD_RATE})
select count(*) as n_rows, {N_JOINED_COLUMNS} as n_columns, count(*) filter (is_fraud = 1) as n_fraud,
    avg(is_fraud) as fraud_rate, avg(has_identity) as identity_match_rate,
    min(transaction_dt) as min_dt, max(transaction_dt) as max_dt, (max_dt - min_dt) / 86400 as span_days,
    {time_cutoff(0.8)} / 86400 as split_day,
    (select min(days.fraud_rate) from days) as daily_rate_min,
    (select max(days.fraud_rate) from days) as daily_rate_max,
    (select stddev_samp(days.fraud_rate) from days) as daily_rate_stddev
from {EVENTS}"""

CLASS_BALANCE = """
select is_fraud, n_rows, n_rows / n as row_share, n / (2 * n_rows) as balanced_weight,
    if(is_fraud = 0, 1, (n - n_rows) / n_rows) as booster_weight
from (select is_fraud, count(*) as n_rows, sum(count(*)) over () as n from card_transactions group by is_fraud)"""

MISSINGNESS_BY_BLOCK = " union all ".join(
    f"""
select '{block}' as block_name, count(*)::int as n_columns, avg(value) as missing_share
from (unpivot (
    select avg(coalesce(typeof(columns('^{pattern}$')) || columns('^{pattern}$') = 'DOUBLEnan', true)::int)
    from card_transactions left join txn_identities using (transaction_id)) on columns(*))"""
    for block, pattern in COLUMN_BLOCKS.items()
)

FRAUD_RATE_BY_IDENTITY = f"""
select count(*) filter (has_identity = 1) as n_with, count(*) filter (has_identity = 0) as n_without,
    n_with / count(*) as match_rate,
    avg(is_fraud) filter (has_identity = 1) as fraud_rate_with,
    avg(is_fraud) filter (has_identity = 0) as fraud_rate_without,
    fraud_rate_with / nullif(fraud_rate_without, 0) as rate_ratio
from {EVENTS}"""

FRAUD_RATE_BY_SEGMENT = " union all ".join(
    f"select '{name}' as column_name, coalesce({name}, '(none)') as segment, {_RATES} from {EVENTS} group by segment"
    for name in ("device_type", "product_cd", "card4", "card6")
)

TOP_DEVICES = f"""
select (row_number() over (order by n_rows desc, device_info))::int as device_rank, *
from (
    select coalesce(device_info, '(none)') as device_info, count(*) as n_rows, avg(is_fraud) as fraud_rate
    from {EVENTS} group by 1)
qualify device_rank <= 10"""

AMOUNT_PROFILE = """
select population, count(*) as n_rows, avg(x) as amt_mean, stddev_samp(x) as amt_stddev, min(x) as amt_min,
    quantile_cont(x, 0.5) as amt_p50, quantile_cont(x, 0.9) as amt_p90, quantile_cont(x, 0.99) as amt_p99,
    max(x) as amt_max
from (
    select unnest(['all', if(is_fraud = 1, 'fraud', 'legit')]) as population, transaction_amt as x
    from card_transactions)
group by population"""

AMOUNT_HISTOGRAM = """
with points as (
    select 'capped' as scale_name, least(transaction_amt, 1000) as x from card_transactions
    union all select 'log10', log10(transaction_amt) from card_transactions where transaction_amt > 0
), ranges as (
    select scale_name, min(x) - if(min(x) = max(x), 0.5, 0) as lo, max(x) + if(min(x) = max(x), 0.5, 0) as hi
    from points group by scale_name
), binned as (
    select scale_name, least(floor(80 * (x - lo) / (hi - lo)), 79)::int as bin_no, count(*) as n_rows
    from points join ranges using (scale_name) group by all
)
select scale_name, bin_no, lo + bin_no * (hi - lo) / 80 as bin_low, lo + (bin_no + 1) * (hi - lo) / 80 as bin_high,
    coalesce(n_rows, 0) as n_rows
from (select *, unnest(range(80))::int as bin_no from ranges) left join binned using (scale_name, bin_no)"""
