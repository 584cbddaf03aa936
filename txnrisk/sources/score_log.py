"""Queries over the score log and registry of earlier models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.costs import DEFAULT_THRESHOLD
from txnrisk.operators.skew import lookup_join, prevent_broadcast_if_large


def get_successful_scores(score_log: DataFrame) -> DataFrame:
    """Return distinct (``model_version``, ``transaction_id``, ``score``) rows, excluding missing scores."""
    return (
        score_log.dropna(subset="score")
        .select("model_version", "transaction_id", "score")
        .distinct()
    )


def join_scores_to_transactions(
    score_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Inner join the successful scores to ``transactions`` on ``transaction_id``."""
    return get_successful_scores(score_log).join(
        prevent_broadcast_if_large(transactions), "transaction_id"
    )


def champion_version(versions: DataFrame) -> int | None:
    """Return the latest version with the champion alias, or ``None`` if there is no champion."""
    latest = (
        versions.filter("model_alias = 'champion'")
        .orderBy(F.desc("model_version"))
        .select("model_version")
        .first()
    )
    return latest.model_version if latest else None


def get_champion_scores(score_log: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``transaction_id`` and the champion's ``score``. The result is empty if there is no champion."""
    return get_successful_scores(
        score_log.filter(F.col("model_version") == F.lit(champion_version(versions)))
    ).drop("model_version")


def with_thresholds(scores: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each version's registered ``threshold``, falling back to the default when it is missing."""
    thresholds = versions.selectExpr(
        "model_version", "nanvl(block_threshold, null) as threshold"
    )
    return lookup_join(scores, thresholds, ["model_version"]).fillna(
        DEFAULT_THRESHOLD, "threshold"
    )
