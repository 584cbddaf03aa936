"""Tests for the feature table's storage layout and incremental updates. All transactions are synthetic."""

import re

import pytest

from tests.builders import EVENT_SCHEMA, create_df
from txnrisk.operators import velocity
from txnrisk.operators.feature_updates import compute_feature_upserts
from txnrisk.plans import features
from txnrisk.schema import PERIOD, WEEK
from txnrisk.sources.scratch import stage

HISTORY_SCHEMA = "transaction_id bigint, transaction_dt bigint, transaction_amt double, card1 bigint, is_fraud int, v1 double"
LATER = 2 * PERIOD


def test_incremental_load_reprocesses_only_recent_rows_and_matches_full_rebuild(
    spark, monkeypatch, any_slicing
):
    old_events = [
        (n, n, 1e300 if n == 5 else n / 100, 7 + n % 2, 100.0, "old device")
        for n in range(400)
    ]
    boundary_events = [
        (400 + n, LATER + offset, 2.5, 7, 101.0, None)
        for n, offset in enumerate((-WEEK - 1, -WEEK, 0, 9))
    ]
    new_events = [
        (500, LATER, 4.0, 7, 100.0, "old device"),
        (501, LATER + 3 * WEEK, 8.0, 8, 101.0, "new device"),
    ]
    existing_df = stage(
        velocity.velocity_features(
            create_df(spark, EVENT_SCHEMA, old_events + boundary_events)
        )
    )
    rebuilt_df = velocity.velocity_features(
        create_df(spark, EVENT_SCHEMA, old_events + boundary_events + new_events)
    )
    original_sweep, row_counts = velocity._sweep, []

    def sweep_spy(timeline_df, *args):
        row_counts.append(timeline_df.count())
        return original_sweep(timeline_df, *args)

    monkeypatch.setattr(velocity, "_sweep", sweep_spy)
    upserts_df = compute_feature_upserts(
        existing_df, create_df(spark, EVENT_SCHEMA, new_events)
    )
    assert sorted(upserts_df.collect()) == sorted(
        rebuilt_df.filter("transaction_id >= 403").collect()
    )
    assert row_counts == [9]
