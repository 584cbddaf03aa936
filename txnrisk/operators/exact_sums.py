"""Encode amounts as integers so that running totals and their differences are exact for any double.

Typical amounts are fixed-point: whole cents plus billionths. Others, such as 1e300 or 4e-10, are encoded in
base 2**26, with one extra column per digit position used in the data; typical data needs none. A very large
amount therefore introduces no rounding error into subsequent windows.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

NANOS_PER_CENT = 10_000_000

DIGIT_BITS = 26
MIN_EXPONENT = -1074
INFINITE_PLACE = 81


def amount_parts(fixed_point_sql: str, residual_sql: str) -> list[str]:
    """Build SQL for ``_cents`` and ``_nanos`` from an amount's fixed-point part, and ``_other`` from its residual."""
    cents = f"bigint(floor({fixed_point_sql} * 100 + 0.5))"
    nanos = (
        f"bigint(floor(({fixed_point_sql} * 100 - {cents}) * {NANOS_PER_CENT} + 0.5))"
    )
    return [f"{cents} as _cents", f"{nanos} as _nanos", f"{residual_sql} as _other"]


class ExactSums(NamedTuple):
    """The digit positions needed to encode a DataFrame's ``_other`` amounts."""

    places: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        # A double spans at most three digits. The logarithm can be off by one position, so check adjacent ones too.
        top_place = f"int(least((log2(abs(_other)) - {MIN_EXPONENT}) / {DIGIT_BITS}, {INFINITE_PLACE - 1}))"
        candidates = df.dropna(subset="_other").selectExpr(
            "_other", f"explode(sequence({top_place} - 3, {top_place} + 1)) as place"
        )
        used_places = (
            candidates.filter(f"place >= 0 and {_digit('place')} != 0")
            .select("place")
            .distinct()
        )
        return cls(sorted((row.place for row in used_places.collect()), reverse=True))

    @property
    def columns(self) -> list[str]:
        """The names of the integer columns that encode an amount."""
        return ["_cents", "_nanos", *(f"_digit{place}" for place in self.places)]

    def with_digits(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "* except (_other)",
            *(f"{_digit(place)} as _digit{place}" for place in self.places),
        )

    def total(self, sum_sql: Callable[[str], str]) -> str:
        """Build SQL for the total as a double. ``sum_sql`` returns the SQL sum for each of the ``columns``."""
        cents = sum_sql("_cents")
        nanos = sum_sql("_nanos")
        # Carry nanos into cents first so the result does not depend on how the sum is split between them.
        remainder = f"pmod({nanos}, {NANOS_PER_CENT})"
        fixed_point_sql = f"(({cents} + ({nanos} - {remainder}) div {NANOS_PER_CENT}) * {NANOS_PER_CENT}d + {remainder}) / 1e9"
        digit_terms = (
            f"coalesce(nullif({sum_sql(f'_digit{place}')}, 0) * {_place_value_sql(place)}, 0)"
            for place in self.places
        )
        return f"({' + '.join([*digit_terms, fixed_point_sql])})"


def _place_value_sql(place: int | str) -> str:
    return f"pow(2, {DIGIT_BITS} * ({place}) + {MIN_EXPONENT})"


def _digit(place: int | str) -> str:
    """Build SQL for a signed digit of ``_other``. A total that overflowed to infinity yields its sign at every position."""
    digit = f"try_divide(try_mod(_other, {_place_value_sql(f'{place} + 1')}), {_place_value_sql(place)})"
    return f"bigint(nanvl({digit}, signum(_other)))"
