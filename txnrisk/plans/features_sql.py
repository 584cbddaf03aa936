"""DuckDB reference queries for the feature jobs."""

from txnrisk.plans.common_sql import (
    EVENTS,
    FEATURE_LIST,
    DEDUPLICATED_MESSAGES,
    velocity_features_sql,
)

VELOCITY_FEATURES = (
    f"select transaction_id, card_id, {FEATURE_LIST} from {velocity_features_sql()}"
)

_ACCOUNTS = f"""(
    select * replace (card_id || '|' || coalesce(printf('%.1f', addr1 + 0), '__nan__') as card_id) from {EVENTS})"""

ACCOUNT_VELOCITY = f"""
select transaction_id, card_id as account_id, card_txn_count_prior as txn_count_prior, time_since_last_txn,
    card_txn_count_10m as txn_count_10m, card_amt_sum_10m as amt_sum_10m,
    card_txn_count_30d as txn_count_30d, card_amt_sum_30d as amt_sum_30d, new_device
from {velocity_features_sql(_ACCOUNTS, (("10m", 600), ("30d", 2592000)))}"""

SHIFTED_FEATURES = f"""
select * replace (
    5 * transaction_amt + 200 as transaction_amt, 5 * card_amt_mean_prior as card_amt_mean_prior,
    5 * amt_vs_card_mean_ratio as amt_vs_card_mean_ratio, 5 * card_amt_sum_1h as card_amt_sum_1h,
    5 * card_amt_sum_24h as card_amt_sum_24h, 5 * card_amt_sum_7d as card_amt_sum_7d)
from (select transaction_id, is_fraud, transaction_amt, {FEATURE_LIST} from {velocity_features_sql()})"""

_SURGED = f"""(
    select * replace (if(is_shifted, 5 * transaction_amt + 200, transaction_amt) as transaction_amt)
    from (
        select *, row_number() over (order by transaction_dt, transaction_id) > count(*) over () // 2 as is_shifted
        from {EVENTS}))"""

AMOUNT_SURGE = f"""
select transaction_id, is_shifted, transaction_amt, card_amt_mean_prior, amt_vs_card_mean_ratio,
    card_amt_sum_1h, card_amt_sum_24h, card_amt_sum_7d
from {velocity_features_sql(_SURGED)}"""

_TIMELINE = (
    "transaction_id, transaction_dt, transaction_amt, card_id, addr1, device_info"
)

_HISTORY_AND_NEW = f"""(
    select {_TIMELINE}, false as is_new from {EVENTS}
    union all
    select {_TIMELINE}, true from {DEDUPLICATED_MESSAGES} m anti join card_transactions using (transaction_id))"""

EXTENDED_FEATURES = f"""
select transaction_id, transaction_dt, is_new, card_id, {FEATURE_LIST} from {velocity_features_sql(_HISTORY_AND_NEW)}"""
