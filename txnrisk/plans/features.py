"""Jobs that build the feature table and compute variants of its velocity features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.literals import records_to_df
from txnrisk.operators import velocity
from txnrisk.operators.feature_updates import compute_feature_upserts
from txnrisk.operators.sampling import split_by_range
from txnrisk.operators.velocity import VELOCITY_FEATURES
from txnrisk.operators.what_if import (
    AMOUNT_DERIVED_FEATURES,
    shift_features,
    surge_amounts,
)
from txnrisk.schema import DAY, MESSAGE_FIELDS
from txnrisk.sources.feature_table import FeatureTable
from txnrisk.sources.messages import decode_messages, deduplicate_messages
from txnrisk.sources.scratch import short_lived_staging
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace

ACCOUNT_COLUMNS = ("card1", "addr1")
ACCOUNT_WINDOWS = {"10m": 600, "30d": 30 * DAY}


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve point-in-time card features for every transaction, without storing them."""
    return _velocity_columns(InputTables(spark, data_dir))


def velocity_feature_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Load or build the training feature table and return its velocity features."""
    features = load_or_build_features(
        InputTables(spark, data_dir), Workspace(spark, work_dir), rebuild
    )
    return features.select("transaction_id", "card_id", *VELOCITY_FEATURES)


def extend_feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert the topic's transactions into the feature table, recomputing rows affected by late-arriving data.

    Each batch rewrites only the partitions in which it inserts or updates a row. New rows are unlabelled, so they
    are included in scoring and monitoring but excluded from training. Returns the table's velocity features.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    table = FeatureTable(workspace)
    features = load_or_build_features(tables, workspace)
    for batch in split_by_range(tables.read("txn_messages"), "message_id", n_batches):
        with short_lived_staging():
            features = table.upsert(
                compute_feature_upserts(
                    features, deduplicate_messages(decode_messages(batch))
                )
            )
    return features.select(
        "transaction_id", "transaction_dt", "is_new", "card_id", *VELOCITY_FEATURES
    )


def composite_key_velocity(
    spark: SparkSession,
    data_dir: str,
    key_columns: Sequence[str] = ACCOUNT_COLUMNS,
    windows: Mapping[str, int] = ACCOUNT_WINDOWS,
) -> DataFrame:
    """Compute velocity features per composite key (card and region by default) over configurable windows."""
    events = InputTables(spark, data_dir).events(
        *(name for name in key_columns if name not in MESSAGE_FIELDS)
    )
    return velocity.velocity_features(events, key_columns, windows).selectExpr(
        "transaction_id",
        "card_id as account_id",
        "card_txn_count_prior as txn_count_prior",
        "time_since_last_txn",
        *(
            f"card_{measure}_{name} as {measure}_{name}"
            for name in windows
            for measure in ("txn_count", "amt_sum")
        ),
        "new_device",
    )


def what_if_shifted_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a stress-test copy of the features with the amount and amount-derived features scaled up."""
    features = velocity.velocity_features(
        InputTables(spark, data_dir).events("is_fraud")
    )
    shifted = (
        Workspace(spark, work_dir)
        .table("what_if/shifted_velocity")
        .replace(shift_features(features))
    )
    return shifted.select(
        "transaction_id", "is_fraud", "transaction_amt", *VELOCITY_FEATURES
    )


def what_if_amount_surge(
    spark: SparkSession, data_dir: str, position: int | None = None
) -> DataFrame:
    """Recompute the features after a simulated amount surge, starting halfway through the history by default."""
    surged = surge_amounts(InputTables(spark, data_dir).payments(), position)
    return velocity.velocity_features(surged).select(
        "transaction_id", "is_shifted", "transaction_amt", *AMOUNT_DERIVED_FEATURES
    )


def with_features(tables: InputTables) -> DataFrame:
    """Return the joined history with ``card_id`` and the velocity features added.

    The window functions process only six columns. The wide rows are shuffled once, by id, for both joins.
    """
    return tables.joined_by_id.join(_velocity_columns(tables), "transaction_id")


def load_or_build_features(
    tables: InputTables, workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    """Load the workspace's feature table, building it first if it is missing or incomplete, or ``rebuild`` is set."""
    table = FeatureTable(workspace)
    if rebuild or not table.exists():
        fingerprint_df = records_to_df(
            tables.spark, [{"fingerprint": tables.fingerprint()}], "fingerprint string"
        )
        table.replace(with_features(tables).withColumn("is_new", F.lit(False)))
        workspace.table("features_source").replace(fingerprint_df)
    return table.read()


def load_or_refresh_features(tables: InputTables, workspace: Workspace) -> DataFrame:
    """Like ``load_or_build_features``, but also rebuild if the input fingerprint is missing or has changed."""
    fingerprint_df = workspace.table("features_source").scan()
    is_stale = (
        fingerprint_df is None
        or fingerprint_df.first().fingerprint != tables.fingerprint()
    )
    return load_or_build_features(tables, workspace, rebuild=is_stale)


def _velocity_columns(tables: InputTables) -> DataFrame:
    return velocity.velocity_features(tables.events()).select(
        "transaction_id", "card_id", *VELOCITY_FEATURES
    )
