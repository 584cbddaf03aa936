"""JSON field extraction with strict type checking."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import FLOAT_TYPES, quoted

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(
    df: DataFrame, json_column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_column`` and add one column per entry in ``fields`` (field name to SQL type).

    A field is null if it is missing or has the wrong JSON type: ``"7"`` is not an integer and ``7`` is not a string.
    All fields are null unless the input is exactly one complete JSON object.
    """
    # Spark's parser ignores anything after the first value, so wrap the input in an array to make trailing garbage
    # a syntax error. The second element is a sentinel holding the input's own hash, which the input cannot forge.
    sentinel_sql = f"sha2({quoted(json_column)}, 256)"
    wrapped_json = F.concat(
        F.lit("["),
        F.col(json_column),
        F.lit(',{"_end":"'),
        F.expr(sentinel_sql),
        F.lit('"}]'),
    )
    # The parser rejects mistyped numbers but coerces any value to a string, so parse string fields as variants.
    fields_ddl = ", ".join(
        f"{quoted(name)} {'variant' if dtype == 'string' else dtype}"
        for name, dtype in fields.items()
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _end string>>", STRICT_JSON
    )
    return (
        # Explode a single-element array to block predicate pushdown, which would parse the JSON a second time.
        df.withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumn(
            "_object",
            F.expr(
                f"if(size(_parsed) = 2 and _parsed[1]._end = {sentinel_sql}, _parsed[0], null)"
            ),
        )
        .selectExpr(
            *map(quoted, df.columns),
            *(
                f"{_finite_or_null_sql(f'_object.{quoted(name)}', dtype)} as {quoted(name)}"
                for name, dtype in fields.items()
            ),
        )
    )


def _finite_or_null_sql(field: str, dtype: str) -> str:
    if dtype == "string":
        return (
            f"if(schema_of_variant({field}) = 'STRING', cast({field} as string), null)"
        )
    return (
        f"if(abs({field}) < double('inf'), {field}, null)"
        if dtype in FLOAT_TYPES
        else field
    )
