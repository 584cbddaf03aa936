import math

import pytest

from tests import brute_force
from tests.builders import (
    EVENT_SCHEMA,
    collect_by_key,
    collect_column,
    create_df,
    simulate_arrival_order,
    get_query_plan,
    random_events,
    create_file_backed_df,
)
from tests.sql_check import assert_same_rows, collect_records
from txnrisk.operators import skew, velocity
from txnrisk.operators.card_state import MAX_WINDOW_SECONDS, to_state_entries, compact
from txnrisk.operators.velocity import (
    VELOCITY_FEATURES,
    arrival_features,
    lookup_features,
    velocity_features,
)
from txnrisk.plans import features as feature_jobs
from txnrisk.sources.scratch import stage

TIMELINE = [
    (1, 1000, 100.0, 1, 10.0, "X"),
    (2, 1500, 200.0, 1, 10.0, "Y"),
    (3, 10000, 300.0, 1, 20.0, "X"),
    (4, 1200, 50.0, 2, 99.0, None),
]


def compute_features(spark, rows) -> dict:
    result = collect_by_key(velocity_features(create_df(spark, EVENT_SCHEMA, rows)))
    return {
        key: tuple(row[name] for name in VELOCITY_FEATURES)
        for key, row in result.items()
    }


def test_features_match_known_timeline(spark):
    assert compute_features(spark, TIMELINE) == {
        1: (0, None, None, None, 0, 0, 0, 0, 0, 0, 1, 1),
        2: (1, 500, 100, 2, 1, 100, 1, 100, 1, 100, 0, 1),
        3: (2, 8500, 150, 2, 0, 0, 2, 300, 2, 300, 1, 0),
        4: (0, None, None, None, 0, 0, 0, 0, 0, 0, 1, None),
    }


def test_future_rows_do_not_leak_into_earlier_features(spark):
    extended = compute_features(
        spark, [(5, 20000, 999.0, 1, 10.0, "Z"), *reversed(TIMELINE)]
    )
    del extended[5]
    assert extended == compute_features(spark, TIMELINE)


def test_same_second_counts_in_lifetime_features_but_not_in_windows(spark):
    rows = [
        (10, 5000, 100.0, 7, 1.0, "A"),
        (11, 5000, 200.0, 7, 1.0, "A"),
        (12, 5100, 300.0, 7, 2.0, "B"),
    ]
    features = compute_features(spark, rows)
    assert features[11] == (1, 0, 100, 2, 0, 0, 0, 0, 0, 0, 0, 0)
    assert features[12] == (2, 100, 150, 2, 2, 300, 2, 300, 2, 300, 1, 1)


def test_window_lower_bound_is_inclusive(spark):
    rows = [
        (i, time, 1.0, 1, None, None)
        for i, time in enumerate([0, 3600, 3600, 3600, 3601, 7200])
    ]
    assert collect_column(
        velocity_features(create_df(spark, EVENT_SCHEMA, rows)), "card_txn_count_1h"
    ) == [0, 1, 1, 1, 3, 4]


def test_handles_zero_mean_nan_location_and_missing_device_column(spark):
    df = create_df(
        spark, EVENT_SCHEMA, [(1, 1, 0.0, None, float("nan")), (2, 2, 5.0, None, 3.0)]
    ).drop("device_info")
    first, second = velocity_features(df).orderBy("transaction_id").collect()
    assert (first.card_id, first.new_location, first.new_device) == (
        "__nan__",
        None,
        None,
    )
    assert (
        second.card_amt_mean_prior,
        second.amt_vs_card_mean_ratio,
        second.new_location,
    ) == (0, None, 1)


def test_window_lengths_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        velocity_features(create_df(spark, EVENT_SCHEMA, TIMELINE), windows={"none": 0})


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    velocity_features(create_file_backed_df(spark, EVENT_SCHEMA, TIMELINE)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_large_history_is_joined_to_identities_once(
    spark, tiny_data_dir, tiny_slices, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        skew, "stage", lambda df: plans.append(get_query_plan(df)) or stage(df)
    )
    plans.append(get_query_plan(feature_jobs.velocity_features(spark, tiny_data_dir)))
    assert ["txn_identities" in plan for plan in plans] == [True, False]


def test_single_card_burst_is_split_across_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "DEFAULT_SLICE_ROWS", 1_000)
    max_slice_sizes = []
    original_with_openings = skew.Slices.with_openings

    def spy_with_openings(slices, df, *args):
        max_slice_sizes.append(
            df.groupBy("card_id", "_slice").count().agg({"count": "max"}).first()[0]
        )
        return original_with_openings(slices, df, *args)

    monkeypatch.setattr(skew.Slices, "with_openings", spy_with_openings)
    time_sql = "greatest(id - 29999, 0) * 3600 as transaction_dt"
    df = spark.range(30_002).selectExpr(
        "id as transaction_id", time_sql, "1d as transaction_amt", "1 as card1"
    )
    after_burst_df = velocity_features(df).filter("transaction_id >= 29999")
    assert collect_column(after_burst_df, "card_amt_sum_1h") == [0, 30_000, 1]
    assert max(max_slice_sizes) < 3_000


def test_batch_matches_brute_force(spark, any_slicing):
    events = sorted(random_events(1, 300), key=brute_force.time_order)
    expected = [
        {
            "transaction_id": event["transaction_id"],
            **brute_force.velocity(event, events[:i]),
        }
        for i, event in enumerate(events)
    ]
    actual_df = velocity_features(
        create_file_backed_df(spark, EVENT_SCHEMA, events)
    ).select("transaction_id", *VELOCITY_FEATURES)
    assert_same_rows(collect_records(actual_df), expected)


def test_lookup_matches_brute_force_even_for_old_requests_and_unknown_cards(
    spark, any_slicing
):
    history = random_events(2, 150)
    requests = random_events(3, 300, n_cards=8)
    expected = []
    for request in requests:
        card_events = [event for event in history if event["card1"] == request["card1"]]
        recent_events = [
            event
            for event in card_events
            if event["transaction_dt"]
            >= card_events[-1]["transaction_dt"] - MAX_WINDOW_SECONDS
        ]
        expected.append(
            {
                "transaction_id": request["transaction_id"],
                **brute_force.velocity(request, card_events, recent_events),
            }
        )
    state_df = stage(
        compact(to_state_entries(create_file_backed_df(spark, EVENT_SCHEMA, history)))
    )
    actual_df = lookup_features(
        create_file_backed_df(spark, EVENT_SCHEMA, requests), state_df, "transaction_id"
    )
    assert_same_rows(
        collect_records(actual_df.select("transaction_id", *VELOCITY_FEATURES)),
        expected,
    )


def test_arrival_features_match_brute_force_with_late_messages(spark, any_slicing):
    messages = simulate_arrival_order(random_events(4, 300), seed=4)
    expected = []
    for i, message in enumerate(messages):
        features = brute_force.velocity(message, messages[:i])
        is_late = (features["time_since_last_txn"] or 0) < 0
        features = dict.fromkeys(features) if is_late else features
        expected.append(
            {
                "transaction_id": message["transaction_id"],
                "is_late": is_late,
                **features,
            }
        )
    assert any(row["is_late"] for row in expected[100:])

    schema = f"{EVENT_SCHEMA}, message_id bigint"
    state_df = stage(
        compact(to_state_entries(create_file_backed_df(spark, schema, messages[:100])))
    )
    actual_df = arrival_features(
        create_file_backed_df(spark, schema, messages[100:]), state_df
    )
    assert_same_rows(
        collect_records(
            actual_df.select("transaction_id", "is_late", *VELOCITY_FEATURES)
        ),
        expected[100:],
    )


def test_extreme_amounts_are_summed_without_precision_loss_in_later_windows(
    spark, any_slicing
):
    amounts = [
        4e-10,
        1 / 3,
        1e18,
        19.99,
        1e300,
        -2.5e7,
        1e18,
        5e-324,
        4e-10,
        1.5e308,
        0.07,
        *[5.0] * 9,
    ]
    times = [3_000 * i + 90_000 * max(i - 10, 0) for i in range(len(amounts))]
    columns = (
        "transaction_id",
        "transaction_dt",
        "transaction_amt",
        "card1",
        "addr1",
        "device_info",
        "message_id",
    )
    events = [
        dict(zip(columns, (i, times[i], amount, 1, None, None, i)))
        for i, amount in enumerate(amounts)
    ]
    df = create_file_backed_df(spark, f"{EVENT_SCHEMA}, message_id bigint", events)
    state_df = stage(compact(to_state_entries(df.filter("message_id < 6"))))
    streamed_df = arrival_features(df.filter("message_id >= 6"), state_df)
    for actual in (*velocity_features(df).collect(), *streamed_df.collect()):
        expected = brute_force.velocity(
            events[actual.transaction_id], events[: actual.transaction_id]
        )
        for name, value in expected.items():
            assert actual[name] == value or math.isclose(
                actual[name], value, rel_tol=1e-12
            ), (name, actual)


def test_sum_exceeding_max_double_overflows_to_infinity(spark):
    history_df = create_df(
        spark,
        EVENT_SCHEMA,
        [(1, 0, 1.5e308, 1), (2, 1, 1.5e308, 1), (3, 5_000, 2.0, 1)],
    )
    request_df = create_df(spark, EVENT_SCHEMA, [(4, 5_001, 1.0, 1)])
    result = lookup_features(
        request_df, stage(compact(to_state_entries(history_df))), "transaction_id"
    ).first()
    assert (
        result.card_amt_mean_prior,
        result.card_amt_sum_24h,
        result.card_amt_sum_1h,
    ) == (math.inf, math.inf, 2)


def test_extreme_amount_adds_sum_columns_only_for_affected_card(spark, monkeypatch):
    original_features = velocity._features
    sum_column_counts = {}

    def spy_features(timeline, keep, windows, sums):
        sum_column_counts.update(
            dict.fromkeys(collect_column(timeline, "card_id"), len(sums.columns))
        )
        return original_features(timeline, keep, windows, sums)

    monkeypatch.setattr(velocity, "_features", spy_features)
    rows = [(1, 0, 1e300, 1), (2, 5, 1.0, 1), (3, 0, 2.0, 2), (4, 5, 1.0, 2)]
    assert collect_column(
        velocity_features(create_df(spark, EVENT_SCHEMA, rows)), "card_amt_sum_1h"
    ) == [0, 1e300, 0, 2]
    assert sum_column_counts["2"] == 2 < sum_column_counts["1"]


def test_window_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("txnrisk.operators.skew.TASK_ROWS", 5_000, raising=False)
    monkeypatch.setattr("txnrisk.operators.skew.DEFAULT_SLICE_ROWS", 500)
    df = spark.range(100_000).selectExpr(
        "id as transaction_id",
        "id as transaction_dt",
        "1d as transaction_amt",
        "id % 10000 as card1",
    )
    task_df = velocity_features(df).selectExpr(
        "spark_partition_id() as task", "card_txn_count_prior", "1 as n"
    )
    _, partition_sizes, prior_count_sums = zip(
        *task_df.groupBy("task").sum("n", "card_txn_count_prior").collect()
    )
    assert max(partition_sizes) < 6_000
    assert (sum(partition_sizes), sum(prior_count_sums)) == (
        100_000,
        10_000 * sum(range(10)),
    )
