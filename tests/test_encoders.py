import numpy as np
import pytest

from tests.builders import (
    collect_column,
    create_df,
    shuffled_columns,
    create_file_backed_df,
)
from txnrisk.models import categories
from txnrisk.models.categories import FrequencyEncoder, OneHotEncoder
from txnrisk.models.inputs import FeatureMatrix
from txnrisk.schema import DataError

NAN = float("nan")


def texts(spark, values):
    return create_file_backed_df(
        spark, "transaction_id bigint, c string", enumerate(values)
    )


@pytest.mark.parametrize(
    ("train", "later", "expected"),
    [
        ("aabb", "ab", [0.5, 0.5]),
        ("aaab", "azA", [0.75, 0, 0]),
        ("aabb", "b" * 100, [0.5] * 100),
        (["a", "a", None, ""], [None, "a", ""], [0.25, 0.5, 0.25]),
        (
            ["a", None, None, "__nan__"],
            ["a", None, "__nan__", "__NAN__"],
            [0.25, 0.75, 0.75, 0],
        ),
    ],
)
def test_frequencies_come_from_training_rows_only(spark, train, later, expected):
    encoder = FrequencyEncoder.fit(texts(spark, train), ["c"])
    assert collect_column(encoder.transform(texts(spark, later)), "c_freq") == expected


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_join_encoding_matches_inline_encoding(
    spark, tiny_slices, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", 1)
    monkeypatch.setattr(categories, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    values = [None] * 30 + ["a"] * 9 + ["b"]
    encoder = FrequencyEncoder.fit(texts(spark, values), ["c"], unseen_value=-1.0)
    assert collect_column(
        encoder.transform(texts(spark, [*values, "z"])), "c_freq"
    ) == [0.75] * 30 + [0.225] * 9 + [0.025, -1]


def test_low_cardinality_columns_are_encoded_before_shuffle_join(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", 2)
    monkeypatch.setattr(categories, "MAX_BROADCAST_BYTES", 0)
    df = create_file_backed_df(
        spark,
        "transaction_id bigint, large string, small string",
        zip(range(4), "aabc", "xyyy"),
    )
    encoded_df = (
        FrequencyEncoder.fit(df, ["large", "small"])
        .with_array(df)
        .select("transaction_id", "frequencies")
    )
    assert not any("small" in columns for columns in shuffled_columns(encoded_df))
    assert collect_column(encoded_df, "frequencies") == [
        [0.5, 0.25],
        [0.5, 0.75],
        [0.25, 0.75],
        [0.25, 0.75],
    ]


def test_high_cardinality_columns_are_read_from_source_without_evaluating_input(
    spark, monkeypatch
):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", 1)
    monkeypatch.setattr(categories, "MAX_BROADCAST_BYTES", 0)
    source_df = texts(spark, "aabc")
    matrix = FeatureMatrix.fit(source_df)
    matrix.transform(
        source_df.filter("assert_true(transaction_id < 0) is null"), source=source_df
    )
    assert collect_column(
        matrix.transform(source_df.filter("c < 'c'"), source=source_df),
        "feature_values",
    ) == [[0.5], [0.5], [0.25]]


def test_wide_rows_are_shuffled_once_for_multiple_high_cardinality_columns(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", 1)
    monkeypatch.setattr(categories, "MAX_BROADCAST_BYTES", 0)
    df = texts(spark, "aabc").selectExpr("*", "c as d", "c as e", "sha1(c) as payload")
    encoded_df = FrequencyEncoder.fit(df, ["c", "d", "e"]).transform(df)
    assert sum("payload" in columns for columns in shuffled_columns(encoded_df)) == 1
    assert collect_column(encoded_df, "e_freq") == [0.5, 0.5, 0.25, 0.25]


def test_frequency_encoder_rejects_empty_training_data(spark):
    with pytest.raises(DataError):
        FrequencyEncoder.fit(texts(spark, []), ["c"])


def test_feature_matrix_treats_sentinel_string_as_missing(spark):
    df = texts(spark, ["a", None, None, "__nan__"])
    assert collect_column(FeatureMatrix.fit(df).transform(df), "feature_values") == [
        [0.25],
        [0.75],
        [0.75],
        [0.75],
    ]


def test_feature_matrix_infers_features_from_schema_and_allows_missing_columns(spark):
    schema = "transaction_id bigint, is_fraud int, transaction_dt bigint, kind string, addr1 double, v339 double"
    train_df = create_df(
        spark, schema, [(1, 0, 5, "a", 204.0, 1.5), (2, 1, 6, None, NAN, NAN)]
    )
    matrix = FeatureMatrix.fit(train_df)
    assert matrix.names == ["v339", "kind_freq", "addr1_freq"]
    assert collect_column(matrix.transform(train_df), "feature_values") == [
        [1.5, 0.5, 0.5],
        [None, 0.5, 0.5],
    ]
    assert (
        collect_column(
            matrix.transform(train_df.select("transaction_id"), -1.0), "feature_values"
        )
        == [[-1, 0.5, 0.5]] * 2
    )


def test_one_hot_encoder_groups_infrequent_categories(spark, any_slicing):
    schema = "transaction_id bigint, rare string, void string, plain string"
    train = [("b", "y"), ("b", "y"), ("a", "y"), ("a", "x"), (None, "x"), ("c", "x")]
    train = create_file_backed_df(
        spark, schema, [(i, rare, None, plain) for i, (rare, plain) in enumerate(train)]
    )
    fitted = OneHotEncoder.fit(train, ["rare", "void", "plain"], min_rows=3)
    encoder = OneHotEncoder(fitted.slots, fitted.layout)
    test_df = create_df(
        spark,
        schema,
        [(0, None, "q", None), (1, "b", None, "y"), (2, "unseen", None, "unseen")],
    )
    assert encoder.n_slots == 4
    assert collect_column(encoder.transform(test_df), "hot_slots") == [
        [0, 2],
        [1, 3],
        [1],
    ]
