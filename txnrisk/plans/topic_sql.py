"""DuckDB reference queries for the final output of the topic consumers."""

from txnrisk.operators.velocity import VELOCITY_FEATURES
from txnrisk.plans.common_sql import (
    EVENTS,
    DEDUPLICATED_MESSAGES,
    VALID_MESSAGES,
    card_states,
    differs,
    exact_sum,
    feature_values,
    sharing_features_sql,
    velocity_features_sql,
)
from txnrisk.plans.feedback_sql import CURRENT_LABELS
from txnrisk.plans.graph_sql import ring_sizes

# Published message fields. The raw payload is excluded because its whitespace and escaping may vary.
PUBLISHED_FIELDS = f"""
select transaction_id, card_id as msg_key,
    row_number() over (partition by card_id order by transaction_dt, transaction_id) as key_position,
    transaction_dt, transaction_amt, card1, addr1, device_info
from {EVENTS}"""

MESSAGE_STATUSES = f"""
select message_id,
    case when transaction_id is null then 'invalid'
        when message_id > min(message_id) over (partition by transaction_id) then 'repeat'
        else 'ok' end as message_status,
    transaction_id, transaction_dt, transaction_amt, card1, addr1, device_info
from txn_messages left join {VALID_MESSAGES} using (message_id)"""


def _trailing_window_aggregates(name: str, seconds: int) -> str:
    in_window = f"h.transaction_dt >= m.transaction_dt - {seconds} and h.transaction_dt < m.transaction_dt"
    amount_sum = exact_sum(f"if({in_window}, h.transaction_amt, 0)")
    return f"count(*) filter ({in_window}) as card_txn_count_{name}, {amount_sum} as card_amt_sum_{name}"


def _build_arrival_features_sql(messages: str) -> str:
    """Build SQL for arrival-order features. Rows without a ``message_id`` are prior history and are not returned."""
    features = ", ".join(
        f"if(is_late, null, {name}) as {name}" for name in VELOCITY_FEATURES
    )
    return f"""
    with messages as {messages}
    select transaction_id, card_id, is_late, {features}
    from (
        select m.transaction_id, m.card_id, coalesce(max(h.transaction_dt) > m.transaction_dt, false) as is_late,
            count(h.transaction_id) as card_txn_count_prior,
            m.transaction_dt - max(h.transaction_dt) as time_since_last_txn,
            {exact_sum("h.transaction_amt")} / nullif(card_txn_count_prior, 0) as card_amt_mean_prior,
            m.transaction_amt / nullif(card_amt_mean_prior, 0) as amt_vs_card_mean_ratio,
            {_trailing_window_aggregates("1h", 3600)}, {_trailing_window_aggregates("24h", 86400)}, {_trailing_window_aggregates("7d", 604800)},
            if(m.addr1 is null, null, (count(*) filter (h.addr1 = m.addr1) = 0)::int) as new_location,
            if(m.device_info is null, null, (count(*) filter (h.device_info = m.device_info) = 0)::int) as new_device
        from messages m left join messages h on h.card_id = m.card_id and coalesce(h.message_id < m.message_id, true)
        where m.message_id is not null
        group by m.transaction_id, m.card_id, m.transaction_dt, m.transaction_amt, m.addr1, m.device_info)"""


ARRIVAL_FEATURES = _build_arrival_features_sql(DEDUPLICATED_MESSAGES)

ARRIVAL_FEATURES_AFTER_HISTORY = _build_arrival_features_sql(
    f"(from {EVENTS} union all by name from {DEDUPLICATED_MESSAGES} anti join card_transactions using (transaction_id))"
)

STREAMED_STATE = f"select * from {card_states(DEDUPLICATED_MESSAGES)}"

STREAMED_SHARING = (
    f"select * from {sharing_features_sql(DEDUPLICATED_MESSAGES, 'message_id')}"
)

STREAMED_RING_SIZES = ring_sizes(DEDUPLICATED_MESSAGES, "message_id")

LABELLED_MESSAGES = f"""
select transaction_id, transaction_dt, transaction_amt, is_fraud, label_available_dt,
    label_available_dt - transaction_dt as label_delay
from {DEDUPLICATED_MESSAGES} join ({CURRENT_LABELS}) using (transaction_id)"""

EXPECTED_PARITY = f"""
select feature_name, count(*) as n_batch, count(*) as n_streamed, count(*) - count(value) as n_null,
    coalesce(sum(value), 0) as streamed_total, 0::bigint as n_mismatch
from {feature_values(velocity_features_sql())} group by feature_name"""

LATE_MESSAGE_IMPACT = f"""
select feature_name, count(*) as n_rows, count(*) filter (is_late) as n_late,
    count(*) filter (is_late and {differs("streamed.value", "batch.value")}) as n_mismatch_late,
    count(*) filter (not is_late and {differs("streamed.value", "batch.value")}) as n_mismatch_other
from {feature_values(f"({ARRIVAL_FEATURES})")} streamed
    join {feature_values(velocity_features_sql(DEDUPLICATED_MESSAGES))} batch using (transaction_id, feature_name)
group by feature_name"""
