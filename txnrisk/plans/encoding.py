"""Jobs that encode transactions as model inputs, using statistics from the training period only."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.literals import records_to_df
from txnrisk.models.baseline import baseline_categoricals
from txnrisk.models.categories import FrequencyEncoder, OneHotEncoder
from txnrisk.models.inputs import (
    CODE_COLUMNS,
    FeatureMatrix,
    categorical_columns,
    numeric_columns,
)
from txnrisk.models.scaling import MedianScaler
from txnrisk.plans.features import with_features
from txnrisk.session import run_concurrently
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace

HIGH_CARDINALITY_COLUMNS = (
    *CODE_COLUMNS,
    "product_cd",
    "p_emaildomain",
    "r_emaildomain",
    "id_31",
    "device_type",
    "device_info",
)


def frequency_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute and save the training-period category frequencies of every categorical input."""
    tables = InputTables(spark, data_dir)
    train = tables.joined.filter(~tables.cuts.after_training())
    frequencies = FrequencyEncoder.frequencies(train, categorical_columns(train))
    return Workspace(spark, work_dir).table("encoders/frequencies").replace(frequencies)


def frequency_encode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Frequency-encode the high-cardinality columns of all transactions, and save the training frequencies."""
    tables = InputTables(spark, data_dir)
    train = tables.joined.filter(~tables.cuts.after_training())
    frequencies = FrequencyEncoder.frequencies(train, HIGH_CARDINALITY_COLUMNS)
    saved = (
        Workspace(spark, work_dir)
        .table("encoders/high_cardinality_frequencies")
        .replace(frequencies)
    )
    encoder = FrequencyEncoder(saved, HIGH_CARDINALITY_COLUMNS)
    df = tables.joined.select(
        "transaction_id",
        *(name for name in encoder.columns if name in tables.joined.columns),
    )
    return encoder.transform(df).select("transaction_id", *encoder.output_names)


def feature_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assemble the boosted model's feature vector for every transaction, and save the feature names."""
    tables = InputTables(spark, data_dir)
    train = tables.joined.filter(~tables.cuts.after_training())
    features, encoder = run_concurrently(
        spark,
        lambda: with_features(tables),
        lambda: FrequencyEncoder.fit(train, categorical_columns(train)),
    )
    matrix = FeatureMatrix.of(features, encoder)
    name_records = [
        {"position": position, "input_name": name}
        for position, name in enumerate(matrix.names)
    ]
    names_table = Workspace(spark, work_dir).table("encoders/input_names")
    names_table.replace(
        records_to_df(spark, name_records, "position int, input_name string")
    )
    return matrix.transform(features, source=tables.joined).select(
        "transaction_id", "is_fraud", "feature_values"
    )


def impute_and_scale(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Impute and standardise the baseline's numeric inputs, and save the statistics for use on new data."""
    tables = InputTables(spark, data_dir)
    train = tables.joined_by_id.filter(~tables.cuts.in_validation())
    scaler = MedianScaler.fit(train, numeric_columns(train))
    Workspace(spark, work_dir).table("encoders/scales").replace(scaler.to_frame(spark))
    return scaler.transform(tables.joined).select("transaction_id", "scaled_values")


def one_hot_encode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """One-hot encode the baseline's categorical inputs, and save the imputation values and category indices."""
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    columns = baseline_categoricals(tables.joined)
    encoder = OneHotEncoder.fit(
        tables.joined.filter(~tables.cuts.in_validation()), columns
    )
    workspace.table("encoders/one_hot_slots").replace(encoder.slots)
    workspace.table("encoders/one_hot_layout").replace(encoder.layout)
    encoded = encoder.transform(tables.joined.select("transaction_id", *columns))
    return encoded.selectExpr(
        "transaction_id", f"{encoder.n_slots} as n_slots", "hot_slots"
    )
