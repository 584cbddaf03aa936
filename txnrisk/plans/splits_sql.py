"""DuckDB reference queries for the time-split jobs."""

from txnrisk.plans.common_sql import EVENTS, time_cutoff

TIME_CUT_POINTS = " union all ".join(
    f"""
select {pct} as pct, cut_dt, count(*) filter (transaction_dt < cut_dt) as n_before,
    count(*) filter (transaction_dt = cut_dt) as n_at_cut
from (select transaction_dt, {time_cutoff(pct / 100)} as cut_dt from card_transactions) group by cut_dt"""
    for pct in range(10, 100, 10)
)

TWO_WAY_SPLIT_SUMMARY = f"""
select if(transaction_dt <= {time_cutoff(0.8)}, 'train', 'validation') as split_name, count(*) as n_rows,
    count(*) / sum(count(*)) over () as row_share, avg(is_fraud) as fraud_rate,
    min(transaction_dt) as min_dt, max(transaction_dt) as max_dt
from card_transactions group by split_name"""

THREE_WAY_SPLIT = f"""
select transaction_id, transaction_dt, is_fraud,
    case when transaction_dt <= {time_cutoff(0.7)} then 'train' when transaction_dt <= {time_cutoff(0.8)} then 'calibration'
        else 'validation' end as split_name
from card_transactions"""

EARLIEST_TRANSACTIONS = f"""
select transaction_id, row_number() over (order by transaction_dt, transaction_id) as replay_position,
    transaction_dt, transaction_amt, card1, addr1, device_info
from {EVENTS} qualify replay_position <= 50000"""
