import re

import pytest

from tests.builders import (
    EVENT_SCHEMA,
    collect_by_key,
    create_df,
    random_events,
    create_file_backed_df,
)
from txnrisk.operators.card_state import (
    to_state_entries,
    card_states,
    compact,
    daily_history,
    lookup_card_entries,
)
from txnrisk.schema import DAY, WEEK


def build_card_states(spark, rows):
    return card_states(compact(to_state_entries(create_df(spark, EVENT_SCHEMA, rows))))


def test_old_events_are_evicted_but_remain_in_lifetime_totals(spark):
    rows = [
        (1, 0, 10.0, 1, 7.0, "b"),
        (3, 1000, 5.0, 1, None, "B"),
        (2, 1000, 1.0, 1, 7.0, ""),
    ]
    [state] = build_card_states(spark, [*rows, (4, 1000 + WEEK, 20.0, 1)]).collect()
    assert (state.lifetime_count, state.lifetime_sum, state.last_dt) == (
        4,
        36,
        1000 + WEEK,
    )
    assert (state.event_dts, state.event_amts) == (
        [1000, 1000, 1000 + WEEK],
        [1, 5, 20],
    )
    assert (state.seen_loc, state.seen_dev) == ([7], ["", "B", "b"])


def test_lookup_result_does_not_rescan_large_state_store(spark, tiny_slices):
    events = create_file_backed_df(
        spark, EVENT_SCHEMA, [(i, i, 1.0, i % 4) for i in range(200)]
    )
    entries = lookup_card_entries(events.filter("card1 = 3"), to_state_entries(events))
    assert set(entries.inputFiles()).isdisjoint(events.inputFiles())
    assert sorted(collect_by_key(entries)) == list(range(3, 200, 4))


def test_daily_history_matches_brute_force(spark, any_slicing):
    events = random_events(6, 250)
    history = daily_history(
        create_file_backed_df(spark, EVENT_SCHEMA, events)
    ).collect()
    assert len(history) == len(
        {(event["card1"], event["transaction_dt"] // DAY) for event in events}
    )
    for snapshot in history:
        card_events = [
            event
            for event in events
            if str(event["card1"] or "__nan__") == snapshot.card_id
        ]
        events_to_date = [
            event
            for event in card_events
            if event["transaction_dt"] // DAY <= snapshot.day_no
        ]
        assert snapshot.lifetime_count == len(events_to_date)
        assert snapshot.n_recent_events == sum(
            e["transaction_dt"] >= events_to_date[-1]["transaction_dt"] - WEEK
            for e in events_to_date
        )
        assert snapshot.n_devices == len(
            {event["device_info"] for event in events_to_date} - {None}
        )
        assert snapshot.is_latest == (len(events_to_date) == len(card_events))
