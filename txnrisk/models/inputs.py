"""Schema-based selection of feature columns, and the boosted model's feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from txnrisk.functions.columns import nan_to_null_sql, quoted
from txnrisk.models.categories import FrequencyEncoder

# Never used as features: keys, the label, absolute time (later rows fall outside the training range) and metadata.
NON_FEATURE_COLUMNS = (
    "transaction_id",
    "is_fraud",
    "transaction_dt",
    "card_id",
    "split_name",
    "period_no",
    "is_new",
)

# Numeric columns that hold unordered categorical codes: card, issuer, region and country.
CODE_COLUMNS = ("card1", "card2", "card3", "card5", "addr1", "addr2")


def numeric_columns(df: DataFrame) -> list[str]:
    numeric_types = (NumericType, BooleanType)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, numeric_types)
        and field.name not in NON_FEATURE_COLUMNS
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the feature columns that hold strings or categorical codes."""
    candidates = (
        (name, dtype) for name, dtype in df.dtypes if name not in NON_FEATURE_COLUMNS
    )
    return [
        name for name, dtype in candidates if dtype == "string" or name in CODE_COLUMNS
    ]


class FeatureMatrix:
    """Assembles the raw numeric columns followed by the frequency-encoded categorical columns."""

    def __init__(self, numeric_cols: Sequence[str], encoder: FrequencyEncoder):
        self.numeric = list(numeric_cols)
        self.encoder = encoder

    @classmethod
    def of(cls, df: DataFrame, encoder: FrequencyEncoder) -> "FeatureMatrix":
        """Build a matrix from ``encoder`` and every numeric feature column of ``df`` that it does not encode."""
        return cls(
            [name for name in numeric_columns(df) if name not in encoder.columns],
            encoder,
        )

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FeatureMatrix":
        return cls.of(
            train_df, FrequencyEncoder.fit(train_df, categorical_columns(train_df))
        )

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.encoder.output_names]

    def transform(
        self,
        df: DataFrame,
        fill_value: float | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``feature_values``, using ``fill_value`` for numeric features that are null, NaN or not in ``df``.

        Pass ``source`` if it has the same IDs and categories as ``df`` and is cheaper to read.
        """
        dtypes = dict(df.dtypes)
        numeric_exprs = [
            f"double({nan_to_null_sql(name, dtypes.get(name))})"
            for name in self.numeric
        ]
        if fill_value is not None:
            numeric_exprs = [
                f"coalesce({expr}, double('{fill_value}'))" for expr in numeric_exprs
            ]
        encoded_df = self.encoder.with_array(
            df.selectExpr("*", f"array({', '.join(numeric_exprs)}) as feature_values"),
            source,
        )
        return encoded_df.selectExpr(
            *map(quoted, df.columns),
            "concat(feature_values, frequencies) as feature_values",
        )
