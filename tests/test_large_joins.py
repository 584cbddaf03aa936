"""Tables that grow with transaction history must not be broadcast, even if column pruning lowers their estimated size."""

import pytest

from tests.builders import get_query_plan
from txnrisk.plans import profiling
from txnrisk.sources.score_log import join_scores_to_transactions
from txnrisk.sources.tables import InputTables


def test_missingness_does_not_broadcast_ids_of_large_history(
    spark, tiny_data_dir, tiny_slices
):
    assert "BroadcastExchange" not in get_query_plan(
        profiling.missingness_by_block(spark, tiny_data_dir)
    )


def test_small_identity_table_is_broadcast(spark, tiny_data_dir):
    assert "BroadcastExchange" in get_query_plan(
        InputTables(spark, tiny_data_dir).joined
    )


def test_score_label_join_does_not_broadcast_transactions(
    spark, tiny_data_dir, tiny_slices
):
    tables = InputTables(spark, tiny_data_dir)
    scored_df = join_scores_to_transactions(
        tables.read("model_scores"), tables.transactions
    )
    assert "BroadcastExchange" not in get_query_plan(
        scored_df.select("score", "is_fraud")
    )
