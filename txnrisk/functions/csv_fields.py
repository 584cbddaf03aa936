"""Expressions for parsing CSV lines whose schema is known only from each file's header.

``from_csv`` requires one schema for all lines, and silently repairs unclosed quotes and wrong field counts.
These expressions keep malformed records detectable. All regex repetitions are possessive, so long fields cause
neither backtracking nor stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT = r'"((?:[^"]++|"")*+)"'
FIELD_AND_COMMA = rf'\G((?:{QUOTED_TEXT}|(?!"))[^,]*+),'
INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first unclosed quote."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether ``split_raw_fields`` consumed the entire line."""
    return F.octet_length(F.array_join(fields, ",")) == F.octet_length(line)


def field_text(raw: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(raw, rf"\A{QUOTED_TEXT}", "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def cast_field(text: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``. Numeric fields become null unless they are valid base-10 numbers that fit the type."""
    if dtype == "string":
        return text
    value = text.try_cast(dtype)
    if dtype == "double":
        return F.when(text.rlike(DECIMAL) & (F.abs(value) < float("inf")), value)
    return F.when(text.rlike(INTEGER), value)
