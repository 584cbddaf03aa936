import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_column, create_df, create_file_backed_df
from tests.sql_check import assert_same_rows, collect_records
from txnrisk.operators import quantiles, skew
from txnrisk.operators.ordered import as_of_join, with_running_aggregates, top_per_group
from txnrisk.operators.quantiles import RankIndex, describe
from txnrisk.operators.skew import Slices, lookup_join

SCHEMA = "id bigint, key string, time bigint, x bigint"


def keyed_rows(seed: int, n_rows: int = 200) -> list[dict]:
    rng = random.Random(seed)
    keys = rng.choices(["hot"] * 4 + ["a", "", None], k=n_rows)
    return [
        {"id": i, "key": key, "time": rng.randrange(30), "x": rng.randrange(-5, 9)}
        for i, key in enumerate(keys)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(spark, any_slicing, inclusive):
    rows = sorted(keyed_rows(1), key=lambda row: (row["time"], row["id"]))
    expected = []
    for i, row in enumerate(rows):
        window_values = [
            other["x"] for other in rows[: i + inclusive] if other["key"] == row["key"]
        ]
        total = sum(other["x"] for other in rows if other["key"] == row["key"])
        expected.append(
            {
                **row,
                "sum": sum(window_values),
                "max": max(window_values, default=None),
                "total": total,
            }
        )
    aggregates = {
        "sums": {"sum": "x"},
        "maxima": {"max": "x"},
        "totals": {"total": "x"},
    }
    actual_df = with_running_aggregates(
        create_file_backed_df(spark, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        **aggregates,
        inclusive=inclusive,
    )
    assert_same_rows(collect_records(actual_df), expected)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark, monkeypatch):
    monkeypatch.setattr(skew, "DEFAULT_SLICE_ROWS", 2_000)
    df = spark.range(150_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) as key", "7 as time"
    )
    slices = Slices.plan(df, ["key"], ["time", "id"])
    groups = slices.numbered(df).groupBy("key", "_slice").count().collect()
    assert max(group["count"] for group in groups) < 2 * 2_000
    assert {group["_slice"] for group in groups if group.key != -1} == {0}


def test_slice_count_is_bounded(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 10)
    assert 5 <= len(Slices.plan(spark.range(20_000), [], ["id"]).bounds) <= 20


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how, capsys):
    df = create_file_backed_df(spark, SCHEMA, keyed_rows(2))
    lookup_df = create_file_backed_df(
        spark,
        "key string, label string",
        [("hot", "H"), ("", "empty"), ("unused", "U")],
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    salted_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(
        collect_records(salted_df), collect_records(df.join(lookup_df, "key", how))
    )


def test_as_of_join(spark, any_slicing):
    rows = keyed_rows(3)
    versions = [
        (key, valid_from, f"{key}@{valid_from}")
        for key in ("hot", "a")
        for valid_from in (3, 4, 20)
    ]
    expected = []
    for row in rows:
        candidates = [
            version
            for version in versions
            if version[0] == row["key"] and 0 <= row["time"] - version[1] <= 8
        ]
        _, valid_from, name = max(candidates, default=(None, None, None))
        expected.append({**row, "since": valid_from, "name": name})
    right_df = create_file_backed_df(
        spark, "key string, since bigint, name string", versions
    )
    assert_same_rows(
        collect_records(
            as_of_join(
                create_file_backed_df(spark, SCHEMA, rows),
                right_df,
                ["key"],
                "time",
                "since",
                8,
            )
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group(spark, k, monkeypatch):
    monkeypatch.setattr("txnrisk.operators.ordered.TOP_K_FAN_IN", 3)
    df = spark.range(5000).selectExpr("id", "id < 2 as rare")
    top_df = top_per_group(df, ["rare"], [F.desc("id")], k, "place")
    assert collect_column(top_df.filter("not rare"), "id", "place") == list(
        range(4999, 4999 - k, -1)
    )
    assert collect_column(top_df.filter("rare"), "id", "place") == [1, 0]


def test_lower_quantile_uses_double_arithmetic(spark):
    assert RankIndex(spark.range(1, 8), "id").lower(0.8) == [5]
    assert RankIndex(spark.range(91), "id").lower(0.7) == [62]
    assert RankIndex(spark.range(0), "id").lower(0.7, 0.8) == [None, None]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.integers(-5, 5) | st.integers(-(10**9), 10**9), min_size=1, max_size=40
    )
)
@example(values=[-(2**63), 2**63 - 1, 0, 0])
def test_rank_index_matches_sorting(spark, values):
    index = RankIndex(create_df(spark, "x bigint", zip(values)), "x")
    sorted_values = sorted(values)
    actual = index.at_positions(range(len(values)))
    assert actual == [
        (value, sorted_values.index(value), sorted_values.count(value))
        for value in sorted_values
    ]
    position = Fraction(2, 5) * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    assert index.interpolated(0.4) == [(low + (high - low) * (position % 1)) // 1]


def test_rank_index_coarsens_buckets_for_wide_value_range(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_BUCKETS", 16)
    assert RankIndex(spark.range(101).selectExpr("id * 1000000007 as x"), "x").lower(
        0.5
    ) == [50 * 1000000007]


def test_describe_matches_numpy(spark, any_slicing):
    values = np.random.default_rng(0).exponential(size=200).round(1)
    counts_df = create_file_backed_df(
        spark, "value double, n bigint", Counter(values.tolist()).items()
    )
    row = describe(counts_df, [], {"p50": 0.5, "p99": 0.99}).first()
    expected = (
        200,
        values.mean(),
        values.var() * 200,
        values.min(),
        values.max(),
        *np.quantile(values, [0.5, 0.99]),
    )
    assert tuple(row) == pytest.approx(expected)
