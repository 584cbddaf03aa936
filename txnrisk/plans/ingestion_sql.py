"""DuckDB reference queries for the ingestion jobs."""

from txnrisk.plans.common_sql import EVENTS, nan_to_null
from txnrisk.sources.csv_exports import EXPORT_COLUMNS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|),'
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "string": "(?s).*",
}

_SPLIT_LINES = f"""(
    select *, regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})*') as is_closed,
        [if(field like '"%', replace(regexp_replace(field[:-2], '^"((?:[^"]|"")*)"', '\\1'), '""', '"'), field[:-2])
            for field in regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}')] as fields
    from txn_file_lines)"""

_HEADERS = f"(select file_name, fields as header from {_SPLIT_LINES} where line_no = 1)"

PARSED_LINES = f"""
with texts as (
    select *, {", ".join(f"nullif(fields[list_position(header, '{c}')], '') as text_{c}" for c in EXPORT_COLUMNS)}
    from {_SPLIT_LINES} left join {_HEADERS} using (file_name)
    where line_no != 1 and line_text != ''
), typed as (
    select *,
        {", ".join(f"if(regexp_full_match(text_{c}, '{_TYPE_PATTERNS[t]}'), try_cast(text_{c} as {t}), null) as {c}"
                   for c, t in EXPORT_COLUMNS.items())},
        is_closed and len(fields) = len(header)
            and {" and ".join(f"(text_{c} is null or {c} is not null)" for c in EXPORT_COLUMNS)} as ok
    from texts
)
select file_name, line_no, if(ok, 'ok', 'malformed') as line_status,
    {", ".join(f"if(ok, {c}, null) as {c}" for c in EXPORT_COLUMNS)}
from typed"""

FILE_VALIDATION_RESULTS = f"""
select file_name,
    case when count(*) filter (ok) = 0 then 'empty'
        when not list_has_all(any_value(header), ['transaction_id', 'is_fraud', 'transaction_dt', 'transaction_amt'])
            then 'missing_column'
        when bool_or(is_fraud not in (0, 1)) then 'bad_label'
        when bool_or(ok and is_fraud is null) then 'null_label'
        when bool_or(ok and transaction_dt is null) then 'null_time'
        when count(distinct [transaction_id]) filter (ok) < count(*) filter (ok) then 'duplicate_id'
        else 'ok' end as verdict,
    count(*) filter (ok) as n_rows, count(*) filter (not ok) as n_malformed,
    if(verdict = 'ok', avg(is_fraud), null) as fraud_rate,
    if(verdict = 'ok', min(transaction_dt), null) as min_dt,
    if(verdict = 'ok', max(transaction_dt), null) as max_dt
from (select distinct file_name from txn_file_lines)
    left join {_HEADERS} using (file_name)
    left join (select *, line_status = 'ok' as ok from ({PARSED_LINES})) using (file_name)
group by file_name"""

TRAINING_TABLE = f"""
select transaction_id, is_fraud, transaction_dt, transaction_amt, product_cd, card1, {nan_to_null("addr1")} as addr1,
    (i.transaction_id is not null)::int as has_identity, {nan_to_null("id_01")} as id_01, device_type, device_info
from card_transactions left join txn_identities i using (transaction_id)"""

N_JOINED_COLUMNS = """(
    (select count(*) from (describe card_transactions)) + (select count(*) from (describe txn_identities)))::int"""

HISTORY_HEALTH = f"""
select case when n_bad_labels > 0 then 'bad_label' when n_null_labels > 0 then 'null_label'
        when n_null_times > 0 then 'null_time' when n_repeated_ids > 0 then 'duplicate_id' else 'ok' end as verdict,
    {N_JOINED_COLUMNS} as n_columns, *, n_fraud / n_rows as fraud_rate, n_with_identity / n_rows as identity_match_rate
from (
    select count(*) as n_rows, count(*) filter (is_fraud = 1) as n_fraud,
        count(*) filter (has_identity = 1) as n_with_identity,
        count(*) filter (is_fraud not in (0, 1)) as n_bad_labels,
        count(*) filter (is_fraud is null) as n_null_labels,
        count(*) filter (transaction_dt is null) as n_null_times,
        count(distinct transaction_id) filter (n_copies > 1) as n_repeated_ids,
        min(transaction_dt) as min_dt, max(transaction_dt) as max_dt
    from (select *, count(*) over (partition by transaction_id) as n_copies from {EVENTS}))"""
