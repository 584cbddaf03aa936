"""Check that sketches and samples stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import collect_by_key
from tests.sql_check import run_sql
from txnrisk.operators.sampling import seeded_sample
from txnrisk.plans import evaluation, profiling
from txnrisk.plans.evaluation_sql import WHOLE_LOG_RANKING
from txnrisk.schema import WEEK


@pytest.fixture(scope="module")
def history(data_dir) -> pd.DataFrame:
    transactions = pd.read_parquet(f"{data_dir}/card_transactions.parquet")
    devices = pd.read_parquet(
        f"{data_dir}/txn_identities.parquet", columns=["transaction_id", "device_info"]
    )
    is_current = transactions.transaction_dt >= transactions.transaction_dt.quantile(
        0.8, interpolation="lower"
    )
    return transactions.assign(
        window_name=np.where(is_current, "current", "reference")
    ).merge(devices, how="left")


def ks_distance(a, b) -> float:
    a, b = np.sort(a), np.sort(b)
    points = np.concatenate([a, b])
    return np.abs(
        np.searchsorted(a, points, "right") / len(a)
        - np.searchsorted(b, points, "right") / len(b)
    ).max()


def test_approx_amount_quantiles_are_within_tolerance(spark, data_dir, history):
    groups = history.groupby(
        [history.transaction_dt // WEEK, history.product_cd.fillna("(none)")]
    ).transaction_amt
    estimates = profiling.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        amounts = groups.get_group((row.week_no, row.product_cd))
        assert row.n_rows == len(amounts)
        for q, estimate in (
            (0.5, row.amt_p50),
            (0.9, row.amt_p90),
            (0.99, row.amt_p99),
        ):
            assert (amounts < estimate).sum() <= (q + 0.001) * len(amounts) + 1
            assert (amounts <= estimate).sum() >= (q - 0.001) * len(amounts) - 1


def test_approx_shared_card_counts_are_within_tolerance(spark, data_dir, history):
    cards_by_entity = {
        ("device", device): cards
        for device, cards in history.groupby("device_info").card1
    }
    cards_by_entity |= {
        ("address", str(int(address))): cards
        for address, cards in history.groupby("addr1").card1
    }
    estimates = profiling.approx_shared_card_counts(spark, data_dir).collect()
    assert len(estimates) == len(cards_by_entity)
    for row in estimates:
        cards = cards_by_entity[row.entity_kind, row.entity_value]
        assert row.n_transactions == len(cards)
        assert row.approx_cards == pytest.approx(
            cards.nunique(dropna=False), rel=0.1, abs=2
        )


def test_approx_ranking_metrics_are_within_tolerance(spark, data_dir):
    estimates = collect_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "model_version"
    )
    exact_metrics = run_sql(WHOLE_LOG_RANKING, data_dir)
    assert len(estimates) == len(exact_metrics)
    for row in exact_metrics:
        assert tuple(estimates[row["model_version"]]) == pytest.approx(
            tuple(row.values()), abs=0.01
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).selectExpr("id as transaction_id", "'a' as name")

    def collect_sample(source_df, seed):
        return sorted(seeded_sample(source_df, "name", {"a": seed}, 20).collect())

    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )
