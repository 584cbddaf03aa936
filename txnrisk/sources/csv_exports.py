"""Reading CSV exports of transactions."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.csv_fields import (
    is_fully_parsed,
    field_text,
    cast_field,
    split_raw_fields,
)
from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.operators.skew import lookup_join, stage_if_large
from txnrisk.operators.validation import compute_quality_stats, verdict
from txnrisk.schema import REQUIRED_COLUMNS
from txnrisk.sources.scratch import stage

# Columns read from an export, mapped to their types.
EXPORT_COLUMNS = {
    "transaction_id": "bigint",
    "is_fraud": "int",
    "transaction_dt": "bigint",
    "transaction_amt": "double",
    "product_cd": "string",
    "card1": "bigint",
    "card4": "string",
    "card6": "string",
    "addr1": "double",
    "p_emaildomain": "string",
}


def read_clean_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files with identical headers, converting names like ``TransactionAmt`` to ``transaction_amt``.

    Any malformed line fails the read. Without a ``schema``, types are inferred at the cost of an extra pass.
    """
    df = spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        escape='"',
        mode="FAILFAST",
    )
    df = df.toDF(
        *(re.sub(r"(?<=[a-z])(?=[A-Z])|-", "_", name).lower() for name in df.columns)
    )
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in EXPORT_COLUMNS.items()
        if name in df.columns
    }
    return df.withColumns(casts)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as (``file_name``, ``line_no``, ``line_text``) rows. Large files are read in parallel."""
    lines = spark.read.text(folder).select(
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_running_aggregates(
        stage(lines), ["file_name"], ["block", "place_in_block"], sums={"line_no": "1L"}
    )
    return numbered_lines.select("file_name", "line_no", "line_text")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its ``header``, an array of column names."""
    column_names = F.transform(split_raw_fields(F.col("line_text")), field_text)
    return lines.filter("line_no = 1").select("file_name", column_names.alias("header"))


def parse_lines(
    lines: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each non-empty data line into typed columns using its file's header.

    ``line_status`` is ``malformed``, and all values are null, if the file has no header, a quote is
    unterminated, the field count is wrong, or a numeric field cannot be cast to its type. A failed cast in
    ``extra_columns`` (name to type) only sets that value to null.
    """
    columns = {**(extra_columns or {}), **EXPORT_COLUMNS}
    positions = {
        f"_position_{name}": F.array_position("header", name).cast("int") - 1
        for name in columns
    }
    layouts = (
        extract_file_headers(lines)
        .withColumns({"_n_fields": F.size("header"), **positions})
        .drop("header")
    )
    records = lines.filter("line_no != 1 and line_text != ''")
    raw_df = (
        lookup_join(records, stage_if_large(layouts), ["file_name"])
        # Exploding a one-element array blocks predicate pushdown, which would split each line a second time.
        .withColumn(
            "_fields", F.explode(F.array(split_raw_fields(F.col("line_text"))))
        ).withColumns(
            {
                f"_text_{name}": field_text(F.get("_fields", f"_position_{name}"))
                for name in columns
            }
        )
    )
    typed_df = raw_df.withColumns(
        {
            name: cast_field(F.col(f"_text_{name}"), dtype)
            for name, dtype in columns.items()
        }
    )
    all_casts_valid = " and ".join(
        f"(_text_{name} is null or {name} is not null)" for name in EXPORT_COLUMNS
    )
    is_valid = is_fully_parsed(F.col("_fields"), F.col("line_text")) & F.expr(
        f"size(_fields) = _n_fields and {all_casts_valid}"
    )
    return typed_df.withColumn("_ok", is_valid).selectExpr(
        "file_name",
        "line_no",
        "if(_ok, 'ok', 'malformed') as line_status",
        *(f"if(_ok, {name}, null) as {name}" for name in columns),
        "line_text",
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Accept or reject each file using the data quality checks for training, and summarise the accepted files."""
    stats_by_status = compute_quality_stats(
        parse_lines(lines), ["file_name", "line_status"]
    )
    stat_cols = [
        name
        for name in stats_by_status.columns
        if name not in ("file_name", "line_status")
    ]
    file_stats = stats_by_status.groupBy("file_name").agg(
        F.expr("max(if(line_status = 'malformed', n_rows, null)) as n_malformed"),
        *(
            F.expr(f"max(if(line_status = 'ok', {name}, null)) as {name}")
            for name in stat_cols
        ),
    )
    has_missing_columns = (
        F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")) > 0
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(extract_file_headers(lines), "file_name", "left")
        .join(file_stats, "file_name", "left")
        .withColumn("verdict", verdict(has_missing_columns))
        .selectExpr(
            "file_name",
            "verdict",
            "coalesce(n_rows, 0) as n_rows",
            "coalesce(n_malformed, 0) as n_malformed",
            "if(verdict = 'ok', n_fraud / n_rows, null) as fraud_rate",
            "if(verdict = 'ok', min_dt, null) as min_dt",
            "if(verdict = 'ok', max_dt, null) as max_dt",
        )
    )
