"""Streaming results are independent of batch size, restarts and micro-batch replays."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    as_message,
    collect_column,
    create_df,
    simulate_arrival_order,
    get_query_plan,
    random_events,
    write_tables,
)
from tests.sql_check import assert_matches_sql
from txnrisk.operators.serving_metrics import decision_rates, successful_calls
from txnrisk.operators.skew import filter_by_keys
from txnrisk.plans import serving_sql
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace
from txnrisk.streaming.aggregates import Upserter


@pytest.fixture(scope="module")
def topic_dir(spark, tmp_path_factory) -> str:
    events = simulate_arrival_order(
        random_events(9, 160, n_cards=25, n_devices=30), seed=9
    )
    duplicates = [
        {**event, "message_id": event["message_id"] + 501, "transaction_amt": 1e6}
        for event in events[::9]
    ]
    # Synthetic malformed payloads.
    malformed = [
        (3, None),
        (803, '{"transaction_id": 1, "transa'),
        (1403, '{"transaction_id": 2}'),
    ]
    messages_df = create_df(
        spark,
        "message_id bigint, payload string",
        [*map(as_message, events + duplicates), *malformed],
    )
    return write_tables(tmp_path_factory.mktemp("topic"), txn_messages=messages_df)


def test_max_lateness_has_no_effect_when_no_row_exceeds_it(
    spark, tiny_data_dir, tmp_path
):
    calls_df = successful_calls(
        InputTables(spark, tiny_data_dir).stream("serving_log"), max_lateness="1 day"
    )
    upserter = Upserter(Workspace(spark, tmp_path), ["window_start"])
    upserter.drain(decision_rates(calls_df))
    assert_matches_sql(upserter.read(), serving_sql.DECISION_RATES, tiny_data_dir)


def test_small_batch_keys_are_pushed_down_to_state_scan(spark, tmp_path, tiny_slices):
    state_df = (
        Workspace(spark, tmp_path)
        .table("state", order=["id"])
        .replace(spark.range(5_000))
    )
    filtered_df = filter_by_keys(state_df, spark.range(7, 9), "id")
    assert collect_column(filtered_df, "id", "id") == [7, 8]
    assert "PushedFilters: [In(id" in get_query_plan(
        filtered_df
    ) and "Exchange" not in get_query_plan(filtered_df)
