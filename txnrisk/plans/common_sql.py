"""DuckDB subqueries shared by the reference queries of several jobs.

The queries favour simplicity over speed. They expect each input table to be registered as a view.
"""

from txnrisk.operators.velocity import VELOCITY_FEATURES

FEATURE_LIST = ", ".join(VELOCITY_FEATURES)
CARD_ID = "coalesce(card1::varchar, '__nan__')"


def nan_to_null(column: str) -> str:
    return f"if(isnan({column}), null, {column})"


def exact_sum(amount: str, over: str = "") -> str:
    return f"coalesce(sum(({amount})::decimal(27, 9)) {over}, 0)::varchar::double"


def time_cutoff(quantile: float, relation: str = "card_transactions") -> str:
    """Return SQL for the transaction time at 0-based sorted position floor(quantile * (n - 1))."""
    position = f"floor({quantile}::double * (count(*) - 1))::bigint"
    return f"(select list_sort(list(transaction_dt))[1 + {position}] from {relation})"


EVENTS = f"""(
    select transaction_id, is_fraud, transaction_dt, transaction_amt, card1, {CARD_ID} as card_id,
        {nan_to_null("addr1")} as addr1, device_info, device_type, product_cd, card4, card6,
        (i.transaction_id is not null)::int as has_identity
    from card_transactions left join txn_identities i using (transaction_id))"""


def extract_json_fields(table: str, json_column: str) -> str:
    """Return SQL that adds the six message fields parsed from a JSON column, null if missing or mistyped."""
    json_types = {
        "bigint": "'UBIGINT', 'BIGINT'",
        "double": "'UBIGINT', 'BIGINT', 'DOUBLE'",
        "varchar": "'VARCHAR'",
    }
    field_types = {
        "transaction_id": "bigint",
        "transaction_dt": "bigint",
        "transaction_amt": "double",
        "card1": "bigint",
        "addr1": "double",
        "device_info": "varchar",
    }
    fields = ", ".join(
        f"if(json_type(body, '$.{name}') in ({json_types[dtype]}), try_cast(body ->> '$.{name}' as {dtype}), null) as {name}"
        for name, dtype in field_types.items()
    )
    return f"""(
        select * exclude (body), {fields}, {CARD_ID} as card_id
        from (select *, if(json_valid({json_column}), {json_column}, null) as body from {table}))"""


VALID_MESSAGES = f"""(
    select * from {extract_json_fields("txn_messages", "payload")}
    where transaction_id is not null and transaction_dt is not null and transaction_amt is not null)"""

DEDUPLICATED_MESSAGES = f"""(
    select * from {VALID_MESSAGES}
    qualify row_number() over (partition by transaction_id order by message_id) = 1)"""

VALID_REQUESTS = f"""(
    select distinct * from {extract_json_fields("score_requests", "request_body")}
    where transaction_dt is not null and transaction_amt is not null)"""


def trailing_window_aggregates(name: str, seconds: int) -> str:
    frame = f"over (partition by card_id order by transaction_dt range between {seconds} preceding and 1 preceding)"
    return f"count(*) {frame} as card_txn_count_{name}, {exact_sum('transaction_amt', frame)} as card_amt_sum_{name}"


def is_first_use(column: str) -> str:
    row_number = f"row_number() over (partition by card_id, {column} order by transaction_dt, transaction_id)"
    return f"if({column} is null, null, ({row_number} = 1)::int)"


def velocity_features_sql(
    relation: str = EVENTS, windows=(("1h", 3600), ("24h", 86400), ("7d", 604800))
) -> str:
    return f"""(
        select *,
            count(*) over earlier as card_txn_count_prior,
            transaction_dt - max(transaction_dt) over earlier as time_since_last_txn,
            {exact_sum("transaction_amt", "over earlier")} / nullif(card_txn_count_prior, 0) as card_amt_mean_prior,
            transaction_amt / nullif(card_amt_mean_prior, 0) as amt_vs_card_mean_ratio,
            {", ".join(trailing_window_aggregates(name, seconds) for name, seconds in windows)},
            {is_first_use("addr1")} as new_location,
            {is_first_use("device_info")} as new_device
        from {relation}
        window earlier as (
            partition by card_id order by transaction_dt, transaction_id
            rows between unbounded preceding and 1 preceding))"""


def sharing_features_sql(
    relation: str = EVENTS, order_by: str = "transaction_dt, transaction_id"
) -> str:
    def prior_window(key):
        return f"over (partition by {key} order by {order_by} rows between unbounded preceding and 1 preceding)"

    return f"""(
        select transaction_id,
            if(device_info is null, null, count(distinct card_id) {prior_window("device_info")}) as device_n_cards,
            if(device_info is null, null, count(*) {prior_window("device_info")}) as device_n_txn,
            count(distinct device_info) {prior_window("card_id")} as card_n_devices,
            if(addr1 is null, null, count(distinct card_id) {prior_window("addr1")}) as addr_n_cards
        from {relation})"""


def card_states(relation: str) -> str:
    def collect_recent(column):
        events = f"list({column} order by transaction_dt, transaction_id) filter (transaction_dt >= last_dt - 604800)"
        return f"coalesce({events}, [])"

    return f"""(
        select card_id, last_dt, count(*) as lifetime_count, {exact_sum("transaction_amt")} as lifetime_sum,
            {collect_recent("transaction_dt")} as event_dts, {collect_recent("transaction_amt")} as event_amts,
            list_sort(list_distinct(list(addr1))) as seen_loc,
            list_sort(list_distinct(list(device_info))) as seen_dev,
            timestamp '2017-12-01' + to_seconds(last_dt) as event_timestamp
        from (select *, max(transaction_dt) over (partition by card_id) as last_dt from {relation})
        group by card_id, last_dt)"""


def feature_values(relation: str) -> str:
    """Return SQL that unpivots to one row per transaction and velocity feature."""
    double_casts = ", ".join(f"{name}::double as {name}" for name in VELOCITY_FEATURES)
    return f"""(
        from (select * replace ({double_casts}) from {relation})
        unpivot include nulls (value for feature_name in ({FEATURE_LIST})))"""


def differs(actual: str, expected: str) -> str:
    is_close = f"abs({actual} - {expected}) <= 1e-6 + 1e-6 * abs({expected})"
    return f"not coalesce({is_close}, {actual} is null and {expected} is null)"


SCORED = """(
    select model_version, transaction_id, score, transaction_dt, is_fraud, transaction_amt
    from (select distinct * from model_scores where not isnan(score)) join card_transactions using (transaction_id))"""

CHAMPION = (
    "(select max(model_version) from model_versions where model_alias = 'champion')"
)
