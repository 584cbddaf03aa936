"""Test that training samples are bounded in size, class-balanced and independent of partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from txnrisk.llm.fitting import stratified_sample


def test_sample_selects_rows_with_lowest_hashes(spark):
    df = spark.range(50_000, numPartitions=5)
    expected_df = df.orderBy(F.xxhash64("id")).limit(30)
    assert sorted(stratified_sample(df.union(df), "id", 30).collect()) == sorted(
        expected_df.collect()
    )


def test_sample_balances_rare_labels(spark):
    df = spark.range(50_000).selectExpr(
        "id", "case when id < 4 then 'a' when id < 90 then 'b' else 'c' end as label"
    )
    assert Counter(
        row.label for row in stratified_sample(df, "id", 30, "label").collect()
    ) == {"a": 4, "b": 13, "c": 13}
