"""Per-card state for computing velocity features incrementally.

State is processed as narrow rows called *entries*. A card can have any number of them, of three kinds:

* totals: ``last_dt``, ``lifetime_count``, the exact ``lifetime_sum`` of fixed-point amounts, ``lifetime_rest`` of others;
* a recent event: ``transaction_dt``, ``transaction_id``, ``transaction_amt``;
* a seen value: ``addr1`` or ``device_info``.

A transaction is an entry with all three parts, and two states are merged by a union of their
entries. This distributes a high-volume card across many rows and tasks; only ``card_states``, which
builds the key-value store format, collects a card's last week of events into arrays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    MONEY_TYPE,
    amount_sums,
    as_timestamp,
    period_no,
    split_amount,
    text_sql,
    with_card_id,
)
from txnrisk.operators.ordered import latest_per_key
from txnrisk.operators.skew import lookup_join, stage_if_large, filter_by_keys
from txnrisk.operators.velocity import WINDOWS
from txnrisk.schema import DAY

# Events older than this, relative to the card's latest event, can no longer fall in any window.
MAX_WINDOW_SECONDS = max(WINDOWS.values())

ENTRY_SCHEMA = (
    f"card_id string, last_dt bigint, lifetime_count bigint, lifetime_sum {MONEY_TYPE}, lifetime_rest double, "
    "transaction_dt bigint, transaction_id bigint, transaction_amt double, addr1 double, device_info string"
)


def to_state_entries(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert each transaction to a state entry, retaining ``passthrough_cols``."""
    fixed_point_sql, residual_sql = split_amount("transaction_amt")
    return with_card_id(transactions).selectExpr(
        "card_id",
        "transaction_dt as last_dt",
        "1L as lifetime_count",
        f"cast({fixed_point_sql} as {MONEY_TYPE}) as lifetime_sum",
        f"{residual_sql} as lifetime_rest",
        "transaction_dt",
        "transaction_id",
        "transaction_amt",
        "nanvl(addr1, null) as addr1",
        "device_info",
        *passthrough_cols,
    )


def lookup_card_entries(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries for the cards in ``df``. Staging avoids rescanning a large store when the result is reused."""
    return stage_if_large(filter_by_keys(entries, with_card_id(df), "card_id"))


def compact(entries: DataFrame) -> DataFrame:
    """Compact each card's state to one totals entry, its recent events and its deduplicated seen values."""
    entries = stage_if_large(entries)
    totals = stage_if_large(
        entries.groupBy("card_id").agg(
            F.expr("max(last_dt) as last_dt"),
            F.expr("sum(lifetime_count) as lifetime_count"),
            F.expr(f"cast(sum(lifetime_sum) as {MONEY_TYPE}) as lifetime_sum"),
            F.expr("sum(lifetime_rest) as lifetime_rest"),
        )
    )
    events = entries.select(
        "card_id", "transaction_dt", "transaction_id", "transaction_amt"
    )
    recent_events = (
        lookup_join(
            events.dropna(subset="transaction_dt"),
            totals.select("card_id", "last_dt"),
            ["card_id"],
            "inner",
        )
        .filter(F.col("transaction_dt") >= F.col("last_dt") - MAX_WINDOW_SECONDS)
        .drop("last_dt")
    )
    value_structs_sql = "array(struct(addr1, string(null) as device_info), struct(double(null) as addr1, device_info))"
    seen_values = (
        entries.selectExpr("card_id", f"inline({value_structs_sql})")
        .dropna(thresh=2)
        .distinct()
    )
    return totals.unionByName(recent_events, allowMissingColumns=True).unionByName(
        seen_values, allowMissingColumns=True
    )


def card_states(compacted_entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per card, with recent events and seen values as sorted arrays."""
    event_sql = "if(transaction_dt is null, null, struct(transaction_dt, transaction_id, transaction_amt))"
    return (
        compacted_entries.groupBy("card_id")
        .agg(
            F.expr("max(last_dt) as last_dt"),
            F.expr("sum(lifetime_count) as lifetime_count"),
            F.expr(
                "double(sum(lifetime_sum)) + coalesce(sum(lifetime_rest), 0) as lifetime_sum"
            ),
            F.expr(f"sort_array(collect_list({event_sql})) as events"),
            F.expr("sort_array(collect_list(addr1)) as seen_loc"),
            F.expr("sort_array(collect_list(device_info)) as seen_dev"),
        )
        .select(
            "card_id",
            "last_dt",
            "lifetime_count",
            "lifetime_sum",
            F.col("events.transaction_dt").alias("event_dts"),
            F.col("events.transaction_amt").alias("event_amts"),
            "seen_loc",
            "seen_dev",
            as_timestamp("last_dt").alias("event_timestamp"),
        )
    )


def get_latest_states(versions: DataFrame) -> DataFrame:
    """Return the latest state per card. ``lifetime_count`` breaks ties, as late events do not advance ``last_dt``."""
    return latest_per_key(versions, ["card_id"], ["last_dt", "lifetime_count"])


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Return each card's last transaction time and lifetime totals at the end of each active day."""
    return _with_lifetime_totals(_aggregate_by_day(_with_day(transactions))).select(
        "card_id", "day_no", "last_dt", "lifetime_count", "lifetime_sum"
    )


def daily_history(transactions: DataFrame) -> DataFrame:
    """Return ``daily_totals`` plus counts of recent events, locations and devices, flagging the latest version.

    Rows are pre-aggregated by day, so the windows hold at most one row per card and calendar day.
    """
    location_sql = text_sql("addr1", dict(transactions.dtypes)["addr1"])
    events = stage_if_large(
        _with_day(transactions).selectExpr(
            "card_id",
            "day_no",
            "transaction_dt",
            "transaction_amt",
            f"{location_sql} as addr1",
            "device_info",
        )
    )
    daily_df = stage_if_large(_aggregate_by_day(events))
    lookback_days = MAX_WINDOW_SECONDS // DAY

    # Only the oldest day of the lookback window is partial, so its events are filtered by timestamp.
    boundaries = daily_df.selectExpr(
        "card_id",
        f"day_no - {lookback_days} as day_no",
        f"last_dt - {MAX_WINDOW_SECONDS} as oldest_dt",
    )
    boundary_events = (
        lookup_join(
            events.select("card_id", "day_no", "transaction_dt"),
            boundaries,
            ["card_id", "day_no"],
            "inner",
        )
        .filter("transaction_dt >= oldest_dt")
        .selectExpr("card_id", f"day_no + {lookback_days} as day_no", "'edge' as kind")
    )
    first_uses = (
        events.unpivot(["card_id", "day_no"], ["addr1", "device_info"], "kind", "value")
        .dropna(subset="value")
        .groupBy("card_id", "kind", "value")
        .agg(F.min("day_no").alias("day_no"))
        .drop("value")
    )
    daily_counts = (
        boundary_events.unionByName(first_uses)
        .groupBy("card_id", "day_no")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') as n_{kind}")
                for kind in ("edge", "addr1", "device_info")
            )
        )
    )

    card_window = Window.partitionBy("card_id").orderBy("day_no")
    n_full_day_events = F.sum("n_rows").over(
        card_window.rangeBetween(1 - lookback_days, 0)
    )
    return _with_lifetime_totals(
        daily_df.join(daily_counts, ["card_id", "day_no"], "left").fillna(0)
    ).select(
        "card_id",
        "day_no",
        "last_dt",
        "lifetime_count",
        "lifetime_sum",
        (n_full_day_events + F.col("n_edge")).alias("n_recent_events"),
        F.sum("n_addr1").over(card_window).alias("n_locations"),
        F.sum("n_device_info").over(card_window).alias("n_devices"),
        as_timestamp("last_dt").alias("event_timestamp"),
        F.lead("day_no").over(card_window).isNull().alias("is_latest"),
    )


def filter_known_cards_after_cutoff(
    transactions: DataFrame, cutoff: int | None
) -> DataFrame:
    """Return transactions after ``cutoff`` for cards already seen by then, flagging the earliest per card."""
    df = with_card_id(transactions)
    is_after_cutoff = F.col("transaction_dt") > F.lit(cutoff)
    known_cards = (
        df.groupBy("card_id")
        .agg(
            F.bool_or(~is_after_cutoff).alias("_is_known"),
            F.min(
                F.when(is_after_cutoff, F.struct("transaction_dt", "transaction_id"))
            ).alias("_first"),
        )
        .filter("_is_known and _first is not null")
        .selectExpr("card_id", "_first.transaction_id as _first_id")
    )
    after_cutoff_df = lookup_join(
        df.filter(is_after_cutoff), known_cards, ["card_id"], "inner"
    )
    return after_cutoff_df.select(
        *df.columns, F.expr("transaction_id = _first_id as is_first")
    )


def _with_day(transactions: DataFrame) -> DataFrame:
    return with_card_id(transactions).withColumn("day_no", period_no(DAY))


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("card_id", "day_no").agg(
        F.max("transaction_dt").alias("last_dt"),
        F.count("*").alias("n_rows"),
        *amount_sums("transaction_amt"),
    )


def _with_lifetime_totals(daily_df: DataFrame) -> DataFrame:
    card_window = Window.partitionBy("card_id").orderBy("day_no")
    lifetime_sum = F.sum("amount").over(card_window).cast("double") + F.sum(
        "rest"
    ).over(card_window)
    return daily_df.withColumns(
        {
            "lifetime_count": F.sum("n_rows").over(card_window),
            "lifetime_sum": lifetime_sum,
        }
    )
