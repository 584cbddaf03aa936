"""DuckDB reference queries for the card state jobs."""

from txnrisk.plans.common_sql import (
    EVENTS,
    FEATURE_LIST,
    DEDUPLICATED_MESSAGES,
    VALID_REQUESTS,
    card_states,
    time_cutoff,
    differs,
    exact_sum,
    feature_values,
    velocity_features_sql,
)

_STATE_SNAPSHOT = card_states(
    f"(select * from {EVENTS} where transaction_dt <= {time_cutoff(0.8)})"
)
_EVENTS_AFTER_CUTOFF = (
    f"(select * from {EVENTS} where transaction_dt > {time_cutoff(0.8)})"
)


def _lookup_features(requests: str) -> str:
    def build_window_aggregates(name, seconds):
        amounts = f"""[event[2] for event in list_zip(event_dts, event_amts)
            if event[1] >= transaction_dt - {seconds} and event[1] < transaction_dt]"""
        return f"""coalesce(len({amounts}), 0) as card_txn_count_{name},
            coalesce(list_sum({amounts}), 0) as card_amt_sum_{name}"""

    return f"""(
        select requests.*, coalesce(lifetime_count, 0) as card_txn_count_prior,
            transaction_dt - last_dt as time_since_last_txn,
            lifetime_sum / lifetime_count as card_amt_mean_prior,
            transaction_amt / nullif(card_amt_mean_prior, 0) as amt_vs_card_mean_ratio,
            {build_window_aggregates("1h", 3600)}, {build_window_aggregates("24h", 86400)}, {build_window_aggregates("7d", 604800)},
            (not list_contains(coalesce(seen_loc, []), addr1))::int as new_location,
            (not list_contains(coalesce(seen_dev, []), device_info))::int as new_device
        from {requests} requests left join {_STATE_SNAPSHOT} using (card_id))"""


STATE_AT_CUTOFF = f"select * from {_STATE_SNAPSHOT}"

_FIELDS = "card_id, transaction_id, transaction_dt, transaction_amt, addr1, device_info"

UPDATED_STATE = f"""
with everything as (
    select {_FIELDS}, false as is_new from {EVENTS}
    union all select {_FIELDS}, true from {DEDUPLICATED_MESSAGES} anti join card_transactions using (transaction_id)
)
select * from {card_states("everything")} join (
    select card_id,
        case when bool_and(is_new) then 'inserted' when bool_or(is_new) then 'updated' else 'unchanged' end
            as change_kind
    from everything group by card_id) using (card_id)"""

LOOKUP_FEATURES = f"select request_id, card_id, {FEATURE_LIST} from {_lookup_features(VALID_REQUESTS)}"

KNOWN_CARD_TRANSACTIONS = f"""
select transaction_id, card_id, transaction_dt, transaction_amt,
    row_number() over (partition by card_id order by transaction_dt, transaction_id) = 1 as is_first
from {_EVENTS_AFTER_CUTOFF} semi join {_STATE_SNAPSHOT} using (card_id)"""

DAILY_STATE_HISTORY = f"""
select distinct card_id, day_no, transaction_dt as last_dt,
    count(*) over so_far as lifetime_count, {exact_sum("transaction_amt", "over so_far")} as lifetime_sum,
    count(*) over (so_far range 604800 preceding) as n_recent_events,
    count(distinct addr1) over so_far as n_locations, count(distinct device_info) over so_far as n_devices,
    timestamp '2017-12-01' + to_seconds(transaction_dt) as event_timestamp,
    day_no = max(day_no) over (partition by card_id) as is_latest
from (select *, floor(transaction_dt / 86400)::bigint as day_no from {EVENTS})
window so_far as (partition by card_id order by transaction_dt)
qualify transaction_dt = max(transaction_dt) over (partition by card_id, day_no)"""

LATEST_STATE = f"""
select card_id, day_no, last_dt, lifetime_count, lifetime_sum
from ({DAILY_STATE_HISTORY}) where is_latest and last_dt >= {time_cutoff(0.8)}"""

STATE_AS_OF_REQUEST = f"""
select request_id, r.card_id, transaction_dt, last_dt, lifetime_count, lifetime_sum
from {VALID_REQUESTS} r left join ({DAILY_STATE_HISTORY}) s
    on r.card_id = s.card_id and last_dt between transaction_dt - 3650 * 86400 and transaction_dt
qualify row_number() over (partition by request_id order by last_dt desc) = 1"""

FEATURE_STALENESS = f"""
select (served.transaction_dt - {time_cutoff(0.8)}) // 86400 as age_days, feature_name, count(*) as n_rows,
    count(*) filter ({differs("served.value", "truth.value")}) as n_mismatch, n_mismatch / n_rows as mismatch_share
from {feature_values(_lookup_features(_EVENTS_AFTER_CUTOFF))} served
    join {feature_values(velocity_features_sql())} truth using (transaction_id, feature_name)
group by 1, 2"""
