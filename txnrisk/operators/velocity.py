"""Point-in-time velocity features computed from each card's prior activity.

Batch, streaming and state lookup all build one timeline per card and apply the same window aggregations,
which keeps the three paths consistent. Each timeline row is ordered by (``_at``, ``_seq``) and has a
``_count``, an amount, and flags that control how it is used:

* ``_asks``: features are computed and returned for the row;
* ``_lasts``: its measures and its timestamp ``_last`` contribute to the card's lifetime aggregates;
* ``_timed``: its measures contribute to the trailing windows after ``_at``;
* ``_marks``: its location and device are marked as seen for subsequent rows.

Lifetime features include earlier rows from the same second; trailing windows, ``[t - W, t)``, exclude them.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    to_column_exprs,
    nan_to_null_sql,
    quoted,
    split_amount,
    with_card_id,
)
from txnrisk.operators.exact_sums import ExactSums, amount_parts
from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.operators.skew import (
    PRECEDING_ROWS_FRAME,
    CarryOverAggregate,
    Slices,
    lookup_join,
    stage_if_large,
)
from txnrisk.schema import MIN_TIMESTAMP, DAY, HOUR, WEEK
from txnrisk.sources.scratch import stage

WINDOWS = {"1h": HOUR, "24h": DAY, "7d": WEEK}

# Each transaction's contribution to the running totals.
ROW_MEASURES = ("1L as _count", *amount_parts(*split_amount("transaction_amt")))


def feature_types(windows: Mapping[str, int] = WINDOWS) -> dict[str, str]:
    """Return the feature names and their SQL types, in column order."""
    types = {
        "card_txn_count_prior": "bigint",
        "time_since_last_txn": "bigint",
        "card_amt_mean_prior": "double",
        "amt_vs_card_mean_ratio": "double",
    }
    for name in windows:
        types |= {f"card_txn_count_{name}": "bigint", f"card_amt_sum_{name}": "double"}
    return types | {"new_location": "int", "new_device": "int"}


VELOCITY_FEATURES = tuple(feature_types())


def velocity_features(
    transactions: DataFrame,
    card_columns: Sequence[str] = ("card1",),
    windows: Mapping[str, int] = WINDOWS,
) -> DataFrame:
    """Add ``card_id`` and velocity features to each transaction, based on the card's prior transactions.

    Run this on the full timeline and filter afterwards: filtering first removes history the features need.
    """
    df = with_card_id(transactions, card_columns)
    timeline = _transaction_timeline(df).withColumns(
        {"_at": F.col("transaction_dt"), "_seq": F.col("transaction_id")}
    )
    return _sweep(timeline, df.columns, windows)


def features_since(transactions: DataFrame, since: Column) -> DataFrame:
    """Compute ``velocity_features`` for transactions at or after ``since``, which may vary by card.

    Rows outside the longest window at ``since`` are pre-aggregated by location and device before windowing.
    """
    df = with_card_id(transactions)
    event_time = F.col("transaction_dt")
    timeline = _transaction_timeline(df).withColumns(
        {
            "_at": event_time,
            "_seq": F.col("transaction_id"),
            "_asks": event_time >= since,
        }
    )
    # Amounts that need extra precision (``_other``) are not pre-aggregated: only ``_sweep`` can sum them exactly.
    can_preaggregate = (
        (event_time < F.try_subtract(since, F.lit(max(WINDOWS.values()))))
        & F.isnull("_other")
    ).eqNullSafe(True)
    sums = (F.sum(name).alias(name) for name in ("_count", *ExactSums([]).columns))
    maxima = (F.max(name).alias(name) for name in ("_last", "_at", "_seq"))
    summary = (
        timeline.filter(can_preaggregate)
        .groupBy(
            "card_id",
            *(name for name in ("addr1", "device_info") if name in df.columns),
        )
        .agg(*sums, *maxima)
        .selectExpr("*", "true as _lasts", "true as _marks")
    )
    return _sweep(
        timeline.filter(~can_preaggregate).unionByName(
            summary, allowMissingColumns=True
        ),
        df.columns,
        WINDOWS,
    )


def lookup_features(
    requests: DataFrame, state: DataFrame, request_key: str
) -> DataFrame:
    """Add ``card_id`` and velocity features to each request from a state snapshot.

    Requests are evaluated independently, and a card without state has an empty history.
    """
    df = with_card_id(requests)
    request_timeline = df.withColumns(
        {
            "_at": F.col("transaction_dt"),
            "_seq": F.col(request_key),
            "_asks": F.lit(True),
        }
    )
    return _sweep(
        request_timeline.unionByName(_state_timeline(state), allowMissingColumns=True),
        df.columns,
        WINDOWS,
    )


def arrival_features(messages: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Add ``card_id``, ``is_late`` and velocity features to messages in arrival order, starting from ``state``.

    A message is late if a later event time has already been seen for its card. Its features are null because its
    point-in-time history can no longer be reconstructed, but it still counts as history for subsequent messages.
    """
    df = with_card_id(messages)
    arrivals = amounts = _transaction_timeline(df)
    if state is not None:
        high_watermarks = state.groupBy("card_id").agg(F.max("last_dt").alias("_last"))
        arrivals = arrivals.unionByName(high_watermarks, allowMissingColumns=True)
    # Position each message at its card's high watermark: the maximum event time seen as of its arrival.
    arrivals = stage_if_large(
        with_running_aggregates(
            arrivals, ["card_id"], ["message_id"], maxima={"_at": "_last"}
        ).filter("_asks")
    )
    timeline = _with_late_corrections(
        arrivals.withColumns(
            {"_seq": F.col("message_id"), "is_late": F.expr("transaction_dt < _at")}
        )
    )
    if state is not None:
        history = _state_timeline(state)
        timeline, amounts = (
            part.unionByName(history, allowMissingColumns=True)
            for part in (timeline, amounts)
        )
    features = _sweep(timeline, [*df.columns, "is_late"], WINDOWS, amounts)
    return features.withColumns(
        {name: F.expr(f"if(is_late, null, {name})") for name in VELOCITY_FEATURES}
    )


def _transaction_timeline(df: DataFrame) -> DataFrame:
    """Convert transactions to timeline rows that receive features and count as history for later rows."""
    flags = (f"true as {flag}" for flag in ("_asks", "_lasts", "_timed", "_marks"))
    return df.selectExpr("*", *flags, *ROW_MEASURES, "transaction_dt as _last")


def _state_timeline(state: DataFrame) -> DataFrame:
    """Convert state entries to history rows. Events keep their event time; summaries sort before any ``_asks`` row."""
    events = state.dropna(subset="transaction_dt").selectExpr(
        "card_id",
        "transaction_dt as _at",
        "transaction_id as _seq",
        "true as _timed",
        *ROW_MEASURES,
    )
    summary = state.dropna(
        how="all", subset=["last_dt", "addr1", "device_info"]
    ).selectExpr(
        "card_id",
        f"{MIN_TIMESTAMP} as _at",
        "xxhash64(transaction_id, addr1, device_info) as _seq",
        "true as _lasts",
        "lifetime_count as _count",
        *amount_parts("lifetime_sum", "lifetime_rest"),
        "last_dt as _last",
        "true as _marks",
        "addr1",
        "device_info",
    )
    return events.unionByName(summary, allowMissingColumns=True)


def _with_late_corrections(arrivals: DataFrame) -> DataFrame:
    """Count a late message in each window from its arrival until its event time falls outside the window.

    Late messages are not ``_timed``. Instead, their measures are added on arrival (``_late_<window>`` is 1) and
    subtracted on expiry by one retraction row per window (``_late_<window>`` is -1).
    """
    late_in_window = {
        name: f"is_late and transaction_dt >= _at - {seconds}"
        for name, seconds in WINDOWS.items()
    }
    expiry_offsets = ", ".join(
        f"if({late_in_window[name]}, {seconds}, 0)" for name, seconds in WINDOWS.items()
    )
    columns = {
        **dict.fromkeys(("_asks", "_lasts", "_marks"), "_leaves = 0"),
        "_timed": "not is_late",
        "_at": "if(_leaves = 0, _at, transaction_dt + _leaves + 1)",
        "_seq": f"if(_leaves = 0, _seq, {MIN_TIMESTAMP} + hash(_seq))",
    }
    for name, seconds in WINDOWS.items():
        sign = f"case when _leaves = {seconds} then -1 when _leaves = 0 and {late_in_window[name]} then 1 end"
        columns[f"_late_{name}"] = sign
    with_retractions = arrivals.withColumn(
        "_leaves", F.expr(f"explode(array_distinct(array(0, {expiry_offsets})))")
    )
    return with_retractions.withColumns(to_column_exprs(columns))


def _sweep(
    timeline: DataFrame,
    keep: Sequence[str],
    windows: Mapping[str, int],
    amounts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and velocity features for the rows flagged with ``_asks``.

    Amounts with a non-null ``_other`` need extra columns to be summed exactly, so their cards are processed
    separately. Pass ``amounts`` if reading them is cheaper than computing the timeline.
    """
    if any(seconds <= 0 for seconds in windows.values()):
        raise ValueError(f"window lengths must be positive, got {dict(windows)}")
    timeline = stage_if_large(timeline)
    high_precision_amounts = (timeline if amounts is None else amounts).dropna(
        subset="_other"
    )
    sums = ExactSums.of(high_precision_amounts)
    if not sums.places:
        return _features(timeline, keep, windows, sums)
    card_ids = stage(high_precision_amounts.select("card_id").distinct())
    standard_df, high_precision_df = (
        lookup_join(timeline, card_ids, ["card_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _features(standard_df, keep, windows, ExactSums([])).unionByName(
        _features(high_precision_df, keep, windows, sums)
    )


def _features(
    timeline: DataFrame,
    keep: Sequence[str],
    windows: Mapping[str, int],
    sums: ExactSums,
) -> DataFrame:
    """Compute velocity features over each card's complete timeline.

    A trailing window is the difference of two running totals: events at least one second old minus events
    more than W seconds old. This is linear in a card's row count, whereas a sliding frame is quadratic.
    """
    lags = sorted({1, *(seconds + 1 for seconds in windows.values())})
    totals = _running_totals(
        sums.with_digits(timeline), ["_count", *sums.columns], lags
    )

    def window_total_sql(measure, name):
        late_correction = (
            f" + coalesce(_late_{name}{measure}, 0)"
            if f"_late_{name}" in timeline.columns
            else ""
        )
        return f"(coalesce(_aged_1{measure}, 0) - coalesce(_aged_{windows[name] + 1}{measure}, 0){late_correction})"

    mean = f"try_divide({sums.total('_life{}'.format)}, _life_count)"
    features = {
        "card_txn_count_prior": "coalesce(_life_count, 0)",
        "time_since_last_txn": "transaction_dt - _last",
        "card_amt_mean_prior": mean,
        "amt_vs_card_mean_ratio": f"try_divide(transaction_amt, {mean})",
    }
    for name in windows:
        features[f"card_txn_count_{name}"] = window_total_sql("_count", name)
        features[f"card_amt_sum_{name}"] = sums.total(
            partial(window_total_sql, name=name)
        )
    for name in ("_location", "_device"):
        features[f"new{name}"] = f"if({name} is null, null, if(_seen{name}, 0, 1))"
    passthrough_cols = (quoted(name) for name in keep if name not in features)
    return totals.filter("_asks").selectExpr(
        *passthrough_cols, *(f"{sql} as {name}" for name, sql in features.items())
    )


def _running_totals(
    timeline: DataFrame, measures: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add aggregates over preceding rows: lifetime totals, running totals at each lag (in seconds), and seen flags."""
    dtypes = dict(timeline.dtypes)
    source_cols = {"_location": "addr1", "_device": "device_info"}
    seen_cols = [name for name, source in source_cols.items() if source in dtypes]
    timeline = timeline.selectExpr(
        "*",
        *(
            f"{nan_to_null_sql(c, dtypes.get(c))} as {name}"
            for name, c in source_cols.items()
        ),
    )

    slices = Slices.plan(timeline, ["card_id"], ["_at", "_seq"])
    aggregates = {
        f"_life{measure}": CarryOverAggregate("sum", f"if(_lasts, {measure}, null)")
        for measure in measures
    }
    aggregates["_last"] = CarryOverAggregate("max", "if(_lasts, _last, null)")
    for sign in (name for name in dtypes if name.startswith("_late_")):
        aggregates |= {
            f"{sign}{measure}": CarryOverAggregate("sum", f"{sign} * {measure}")
            for measure in measures
        }
    window_specs = dict.fromkeys(
        aggregates, slices.over(slices.order, PRECEDING_ROWS_FRAME)
    )
    for lag, measure in product(lags, measures):
        name = f"_aged_{lag}{measure}"
        aggregates[name] = CarryOverAggregate(
            "sum", f"if(_timed and _slice = _slice_{lag}, {measure}, null)"
        )
        window_specs[name] = slices.over(
            ["_at"], f"range between unbounded preceding and {lag} preceding"
        )

    flags = {f"_seen{name}": "false" for name in source_cols}
    flags |= {
        f"_seen{name}": f"max(_marks) {slices.over(slices.order, PRECEDING_ROWS_FRAME, name)}"
        for name in seen_cols
    }
    totals = {
        name: f"{slices.aggregate(name, agg)} {window_specs[name]}"
        for name, agg in aggregates.items()
    }
    with_carry_over = slices.with_openings(
        _assign_slices(timeline, slices, measures, lags), aggregates, seen_cols
    )
    # All windows share one shuffle. Compute the flags first so that their sorts run on narrower rows.
    return (
        slices.gathered(with_carry_over)
        .withColumns(to_column_exprs(flags))
        .withColumns(to_column_exprs(totals))
    )


def _assign_slices(
    timeline: DataFrame, slices: Slices, measures: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Assign rows to slices and place each event in ``_slice_<lag>``, the slice containing ``_at + lag``.

    For a hot card, an event can map to several slices. Its events are pre-aggregated by second before being
    replicated, so even a burst that expires all at once adds only a few rows to a slice.
    """
    lag_sort_keys = {
        f"_slice_{lag}": (f"_at + {lag}", str(MIN_TIMESTAMP)) for lag in lags
    }
    sliced_df = slices.numbered(timeline).selectExpr(
        "*", *(f"_slice as {name}" for name in lag_sort_keys)
    )
    if not slices.bounds:
        return sliced_df
    hot_events = timeline.filter(f"_timed and {slices.is_cut()}")
    totals_by_second = stage(
        hot_events.groupBy("card_id", "_at").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    )
    replicated_df = slices.numbered(
        totals_by_second.selectExpr("*", f"{MIN_TIMESTAMP} as _seq", "true as _timed"),
        **lag_sort_keys,
    )
    replicated_df = replicated_df.withColumn(
        "_slice", F.explode(F.array_distinct(F.array(*lag_sort_keys)))
    )
    without_hot_events = sliced_df.withColumn(
        "_timed", F.expr(f"_timed and not ({slices.is_cut()})")
    )
    return without_hot_events.unionByName(replicated_df, allowMissingColumns=True)
