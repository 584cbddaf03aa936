"""Column helpers for missing values, keys, monetary amounts and timestamps.

Helpers that are applied to every column of a wide table return SQL strings, which are much cheaper to build
than the equivalent tree of ``Column`` objects.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.schema import MISSING_KEY, MISSING_LABEL, TIME_ORIGIN

FLOAT_TYPES = ("double", "float")

# Amounts are summed as decimals, so sums do not depend on row order and differences of sums are exact.
# 27 is the highest precision at which Spark preserves a scale of 9 when subtracting two sums.
MONEY_TYPE = "decimal(27,9)"

# Billions of amounts below this limit can be summed without overflowing a decimal or integer total.
MAX_EXACT_AMOUNT = 1e7


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_column_exprs(sql_by_name: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to the mapping expected by ``withColumns``."""
    return {name: F.expr(sql) for name, sql in sql_by_name.items()}


def nan_to_null_sql(name: str, dtype: str | None) -> str:
    """Build SQL that replaces NaN with null. A missing column (``dtype=None``) becomes a null literal."""
    if dtype is None:
        return "cast(null as string)"
    return f"nanvl({quoted(name)}, null)" if dtype in FLOAT_TYPES else quoted(name)


def text_sql(name: str, dtype: str | None, whole_suffix: str = "") -> str:
    """Build SQL that casts a column to string, formatting integral floats as an integer plus ``whole_suffix``."""
    value_sql = nan_to_null_sql(name, dtype)
    if dtype not in FLOAT_TYPES:
        return f"cast({value_sql} as string)"
    bigint_sql = f"try_cast({value_sql} as bigint)"
    return f"if({bigint_sql} = {value_sql}, cast({bigint_sql} as string) || '{whole_suffix}', cast({value_sql} as string))"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float columns. Spark sorts NaN above every number, so it would pass ``>=``."""
    return df.selectExpr(
        *(
            f"{nan_to_null_sql(name, dtype)} as {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )


def with_card_id(df: DataFrame, card_columns: Sequence[str] = ("card1",)) -> DataFrame:
    """Add ``card_id``, a pipe-delimited key built from ``card_columns``. Rows without a card share a sentinel key."""
    dtypes = dict(df.dtypes)
    key_parts = [
        f"coalesce({text_sql(name, dtypes.get(name), '.0')}, '{MISSING_KEY}')"
        for name in card_columns
    ]
    return df.withColumn("card_id", F.expr(f"concat_ws('|', {', '.join(key_parts)})"))


def split_amount(amount_sql: str) -> tuple[str, str]:
    """Build two SQL expressions that yield ``(amount, null)`` for decimal-safe amounts and ``(0, amount)`` otherwise.

    A decimal-safe amount is below ``MAX_EXACT_AMOUNT`` in magnitude and has at most nine decimal places, so
    ``MONEY_TYPE`` represents it exactly.
    """
    rounding_error = f"abs({amount_sql} - rint({amount_sql} * 1e9) / 1e9)"
    is_decimal_safe = f"abs({amount_sql}) < {MAX_EXACT_AMOUNT}d and {rounding_error} <= 1e-13 * abs({amount_sql})"
    return (
        f"if({is_decimal_safe}, {amount_sql}, 0d)",
        f"if({is_decimal_safe}, null, double({amount_sql}))",
    )


def amount_sums(amount_sql: str) -> tuple[Column, Column]:
    """Return partial sums that can be re-aggregated: ``amount`` (exact decimal) and ``rest`` (double fallback)."""
    safe_amount, fallback_amount = map(F.expr, split_amount(amount_sql))
    exact_sum = F.coalesce(F.sum(safe_amount.cast(MONEY_TYPE)), F.lit(0)).cast(
        MONEY_TYPE
    )
    return exact_sum.alias("amount"), F.coalesce(
        F.sum(fallback_amount), F.lit(0.0)
    ).alias("rest")


def money_sum(amount_sql: str) -> Column:
    """Return the sum of an amount expression as a double, or 0 if the group has no non-null amounts."""
    exact_sum, fallback_sum = amount_sums(amount_sql)
    return exact_sum.cast("double") + fallback_sum


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fill_missing_category(name: str) -> Column:
    """Cast a category to string and fill nulls with ``MISSING_LABEL`` so reports group them separately."""
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING_LABEL))


def period_no(period_seconds: int, time_column: str = "transaction_dt") -> Column:
    """Return the time bucket index of ``time_column`` for periods of ``period_seconds``, such as days or weeks."""
    return F.floor(F.col(time_column) / period_seconds)


def as_timestamp(time_column: str) -> Column:
    """Convert a ``*_dt`` column (seconds since ``TIME_ORIGIN``) to a timestamp."""
    return F.timestamp_seconds(F.col(time_column) + TIME_ORIGIN)


def union_with_label(label_column: str, **dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, recording each DataFrame's keyword name in ``label_column``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_column, F.lit(name)) for name, df in dfs.items()),
    )
