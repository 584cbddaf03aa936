"""DuckDB reference queries for the encoding jobs, assuming the standard schemas of the two input tables."""

from txnrisk.models.baseline import BASELINE_CATEGORICALS
from txnrisk.models.inputs import CODE_COLUMNS
from txnrisk.operators.velocity import VELOCITY_FEATURES
from txnrisk.plans.common_sql import (
    FEATURE_LIST,
    time_cutoff,
    nan_to_null,
    velocity_features_sql,
)
from txnrisk.plans.encoding import HIGH_CARDINALITY_COLUMNS


def _numbered_columns(pattern: str, first: int, last: int) -> list[str]:
    return [pattern.format(number) for number in range(first, last + 1)]


_NUMERIC = [
    *(
        "transaction_amt",
        "card1",
        "card2",
        "card3",
        "card5",
        "addr1",
        "addr2",
        "dist1",
        "dist2",
    ),
    *_numbered_columns("c{}", 1, 14),
    *_numbered_columns("d{}", 1, 15),
    *_numbered_columns("v{}", 1, 24),
    *_numbered_columns("id_{:02}", 1, 26),
    "has_identity",
]
_CATEGORICAL = [
    *(
        "product_cd",
        "card1",
        "card2",
        "card3",
        "card4",
        "card5",
        "card6",
        "addr1",
        "addr2",
    ),
    *("p_emaildomain", "r_emaildomain"),
    *_numbered_columns("m{}", 1, 9),
    *_numbered_columns("id_{}", 27, 38),
    *("device_type", "device_info"),
]

_JOINED = """(
    select *, (i.transaction_id is not null)::int as has_identity
    from card_transactions left join txn_identities i using (transaction_id))"""


def _unpivot(columns, value_exprs, train_quantile: float) -> str:
    """Return SQL that unpivots to one row per transaction and column, flagging the training rows."""
    return f"""(
        select transaction_id, transaction_dt <= {time_cutoff(train_quantile)} as is_train, unnest({list(columns)}) as column_name,
            unnest(range({len(columns)})) as place, unnest([{", ".join(value_exprs)}]) as value
        from {_JOINED})"""


def _cast_to_string(name: str) -> str:
    return f"{nan_to_null(name)}::bigint::varchar" if name in CODE_COLUMNS else name


def _category(name: str) -> str:
    return f"coalesce({_cast_to_string(name)}, '__nan__')"


def _frequencies(columns) -> str:
    """Return SQL that lists the training frequencies of each transaction's categories, in column order."""
    return f"""(
        select transaction_id, list(frequency order by place) as frequencies
        from (
            select *, count(*) filter (is_train) over (partition by place, value)
                / count(*) filter (is_train) over (partition by place) as frequency
            from {_unpivot(columns, map(_category, columns), 0.7)})
        group by transaction_id)"""


CATEGORY_FREQUENCIES = f"""
select column_name, value as category, count(*) as n_rows,
    count(*) / sum(count(*)) over (partition by column_name) as frequency
from {_unpivot(_CATEGORICAL, map(_category, _CATEGORICAL), 0.7)} where is_train group by column_name, value"""

FREQUENCY_ENCODED = f"""
select transaction_id,
    {", ".join(f"frequencies[{i}] as {name}_freq" for i, name in enumerate(HIGH_CARDINALITY_COLUMNS, start=1))}
from {_frequencies(HIGH_CARDINALITY_COLUMNS)}"""

_PASSTHROUGH_FEATURES = [
    nan_to_null(f"{name}::double")
    for name in (*_NUMERIC, *VELOCITY_FEATURES)
    if name not in CODE_COLUMNS
]

FEATURE_MATRIX = f"""
select transaction_id, is_fraud, [{", ".join(_PASSTHROUGH_FEATURES)}] || frequencies as feature_values
from {_JOINED}
    join (select transaction_id, {FEATURE_LIST} from {velocity_features_sql()}) using (transaction_id)
    join {_frequencies(_CATEGORICAL)} using (transaction_id)"""

SCALED_VALUES = f"""
with filled as (
    select *, coalesce(value, median(value) filter (is_train) over (partition by place)) as x
    from {_unpivot(_NUMERIC, (nan_to_null(f"{name}::double") for name in _NUMERIC), 0.8)}
), scales as (
    select place, avg(x) as mean, if(min(x) = max(x), 1, stddev_pop(x)) as deviation
    from filled where is_train group by place
)
select transaction_id, list(coalesce((x - mean) / deviation, 0) order by place) as scaled_values
from filled join scales using (place) group by transaction_id"""

ONE_HOT_INDICES = f"""
with cells as {_unpivot(BASELINE_CATEGORICALS, BASELINE_CATEGORICALS, 0.8)},
modes as (
    select place, first(value order by n desc, value) as mode
    from (select place, value, count(*) as n from cells where is_train and value is not null group by all)
    group by place
), pooled as (
    select transaction_id, is_train, place,
        if(count(*) filter (is_train) over (partition by place, coalesce(value, mode)) >= 50,
            coalesce(value, mode), null) as level
    from cells join modes using (place)
), slots as (
    select *, (row_number() over (order by place, level nulls last) - 1)::int as slot
    from (select distinct place, level from pooled where is_train)
)
select transaction_id, (select count(*)::int from slots) as n_slots, coalesce(hot_slots, []) as hot_slots
from card_transactions left join (
    select transaction_id, list(slot order by slot) as hot_slots
    from pooled join slots on pooled.place = slots.place and pooled.level is not distinct from slots.level
    group by transaction_id) using (transaction_id)"""
