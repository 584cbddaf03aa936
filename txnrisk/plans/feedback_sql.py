"""DuckDB reference queries for the label jobs."""

from txnrisk.plans.common_sql import time_cutoff, velocity_features_sql


def labels_as_of(as_of_dt: str) -> str:
    return f"""(
        select * from label_arrivals where is_fraud is not null and label_available_dt <= {as_of_dt}
        qualify row_number() over (partition by transaction_id order by label_available_dt desc, is_fraud desc) = 1)"""


def _interpolated_time_quantile(decile: int) -> str:
    """Build SQL for an interpolated transaction time decile, using integer arithmetic and rounding down."""
    return f"""(
        select times[p // 10 + 1] + (times[(p + 9) // 10 + 1] - times[p // 10 + 1]) * (p % 10) // 10
        from (
            select list_sort(list(transaction_dt)) as times, {decile} * (count(*) - 1) as p
            from card_transactions))"""


LABEL_AVAILABILITY = f"""
select transaction_id, is_fraud, transaction_dt + 604800 as label_available_dt,
    label_available_dt <= {time_cutoff(0.8)} as is_matured
from card_transactions"""

CURRENT_LABELS = """
select transaction_id, first(is_fraud order by label_available_dt desc, is_fraud desc) as is_fraud,
    max(label_available_dt) as label_available_dt, min(label_available_dt) as first_available_dt,
    count(distinct is_fraud) = 2 as was_revised
from label_arrivals where is_fraud is not null group by transaction_id"""

MATURED_LABELS = f"""
select transaction_id, transaction_dt, card_txn_count_prior, card_amt_sum_24h, labels.is_fraud, label_available_dt
from {velocity_features_sql()} join {labels_as_of(time_cutoff(0.8))} labels using (transaction_id)"""

NEWLY_MATURED_FRAUDS = f"""
select transaction_id, transaction_dt, transaction_amt, transaction_dt + 604800 as label_available_dt
from card_transactions
where is_fraud = 1 and transaction_dt < {time_cutoff(0.8)}
    and label_available_dt > {_interpolated_time_quantile(4)} and label_available_dt <= {_interpolated_time_quantile(6)}"""

TRAINING_SETS = f"""
with pool as (select * from card_transactions where transaction_dt + 604800 <= {time_cutoff(0.8)})
select transaction_id, if(transaction_dt <= {time_cutoff(0.7, "pool")}, 'train', 'calibration') as split_name,
    transaction_dt, is_fraud
from pool
union all
select transaction_id, 'holdout', transaction_dt, is_fraud from card_transactions where transaction_dt >= {time_cutoff(0.8)}"""
