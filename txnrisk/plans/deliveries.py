"""Batch scoring of delivered CSV files with an exported model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import with_card_id
from txnrisk.models.registry import ModelRegistry
from txnrisk.models.tuning import load_boosting_params
from txnrisk.operators.skew import (
    exclude_existing_keys,
    prevent_broadcast_if_large,
    filter_by_keys,
)
from txnrisk.operators.velocity import VELOCITY_FEATURES, velocity_features
from txnrisk.plans.ingestion import LINE_KEY, delivered_lines
from txnrisk.plans.serving import DECISION_COLUMNS, SHOWN_FEATURES
from txnrisk.plans.training import champion_version
from txnrisk.schema import MESSAGE_FIELDS
from txnrisk.session import run_concurrently
from txnrisk.sources import files
from txnrisk.sources.csv_exports import parse_lines
from txnrisk.sources.scratch import stage
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace

IS_SCORABLE = "transaction_id is not null and transaction_dt is not null and transaction_amt is not null"


def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
    csv_folder: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Score the new transactions in delivered CSV files with a standalone model.

    ``model_dir`` is an exported pipeline. If it is not given, or does not exist yet, the workspace's champion is
    exported first; otherwise nothing is fitted, and the history is only used to compute card features. Lines that are
    malformed, or lack an id, a time or an amount, are quarantined. Each transaction is scored once, from its first
    scorable line, and later runs append only new transactions. Returns all decisions so far.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    if not (model_dir and files.exists(spark, model_dir)):
        version = champion_version(
            tables, workspace, load_boosting_params(workspace, trees)
        )
        model_dir = ModelRegistry(workspace).export(version, model_dir)
    model = PipelineModel.load(model_dir)

    fields = {
        name: dtype
        for name, dtype in model.stages[0].input_types.items()
        if name in tables.transactions.columns
    }
    parsed = parse_lines(delivered_lines(tables, csv_folder), fields).drop("is_fraud")
    parsed = stage(
        parsed.withColumn("line_text", F.expr(f"if({IS_SCORABLE}, null, line_text)"))
    )
    reason = "if(line_status = 'ok', 'incomplete', line_status) as reason"
    invalid_lines = parsed.filter(f"not ({IS_SCORABLE})").selectExpr(
        *LINE_KEY, reason, "line_text"
    )
    new_txns = _with_features(
        _select_new_transactions(parsed, tables.transactions), tables.events()
    )

    decisions, quarantine = (
        workspace.table(f"deliveries/{name}") for name in ("decisions", "quarantine")
    )
    unscored = exclude_existing_keys(new_txns, decisions.scan(), ["transaction_id"])
    scored = model.transform(unscored.withColumn("has_identity", F.lit(0)))
    output_columns = (
        "transaction_id",
        "file_name",
        "card_id",
        *SHOWN_FEATURES,
        *DECISION_COLUMNS,
    )
    run_concurrently(
        spark,
        lambda: decisions.append(scored.select(*output_columns, "model_version")),
        lambda: quarantine.append(
            exclude_existing_keys(invalid_lines, quarantine.scan(), LINE_KEY)
        ),
    )
    return decisions.read().select(*output_columns)


def _select_new_transactions(parsed: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first scorable line of each transaction that is not already in the history."""
    lines = parsed.filter(IS_SCORABLE).drop("line_status", "line_text")
    deduped = lines.groupBy("transaction_id").agg(
        F.min_by(F.struct(*lines.columns), F.struct(*LINE_KEY)).alias("line")
    )
    return stage(
        deduped.join(
            prevent_broadcast_if_large(history), "transaction_id", "left_anti"
        ).select("line.*")
    )


def _with_features(new_txns: DataFrame, history: DataFrame) -> DataFrame:
    """Add velocity features computed over both the new and the historical transactions.

    The window functions process only a narrow projection, filtered to the cards in ``new_txns``.
    """
    events = new_txns.selectExpr(
        *(name for name in MESSAGE_FIELDS if name in new_txns.columns), "true as is_new"
    )
    card_history = filter_by_keys(
        with_card_id(history), with_card_id(events), "card_id"
    )
    features = velocity_features(
        events.unionByName(card_history, allowMissingColumns=True)
    ).filter("is_new")
    return new_txns.join(
        features.select("transaction_id", "card_id", *VELOCITY_FEATURES),
        "transaction_id",
    )
