"""Parsing and arithmetic for monetary amounts.

Amounts are decimals rounded to the cent, so sums are exact and do not depend on how rows are partitioned.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_substr, when
from pyspark.sql.types import DecimalType

MoneyRule = Literal["safe", "lenient"]

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"

# A number is an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_DECIMAL}(?:[eE][+-]?[0-9]++)?"
PLAIN_DECIMAL = rf"\A{_DECIMAL}\z"
_STRICT_NUMBER = rf"\A *{_NUMBER} *\z"
_LEADING_NUMBER = rf"\A *{_NUMBER}"

# A decimal cast would fully expand an exponent such as e-999999999, so magnitudes outside these bounds bypass it.
_NEGLIGIBLE, _TOO_LARGE = 0.001, 1e17


def parse_money_safe(text: Column) -> Column:
    """Parse an amount, returning null unless the whole string is a number (ignoring surrounding spaces).

    Half cents round away from zero. Magnitudes of 10^16 or more return null.
    """
    return _parse_plain_decimal(text).when(text.rlike(_STRICT_NUMBER), _to_cents(text))


def safe_money_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`parse_money_safe`, for use in catalog views."""
    magnitude = f"abs(try_cast({text} AS double))"
    number = f"CASE WHEN {magnitude} < {_NEGLIGIBLE}D THEN '0' WHEN {magnitude} < {_TOO_LARGE}D THEN {text} END"
    return f"if({text} RLIKE r'{_STRICT_NUMBER}', try_cast({number} AS {MONEY}), NULL)"


def parse_money_lenient(text: Column) -> Column:
    """Parse the longest numeric prefix, defaulting to 0 if there is none. Null or empty input returns null.

    For example, ``12.50 USD`` parses as 12.50, ``1,234.50`` as 1 and ``$9`` as 0.
    """
    number = coalesce(regexp_substr(text, lit(_LEADING_NUMBER)), lit("0"))
    return _parse_plain_decimal(text).when(text != "", _to_cents(number))


MONEY_RULES: dict[MoneyRule, Callable[[Column], Column]] = {
    "safe": parse_money_safe,
    "lenient": parse_money_lenient,
}


def _parse_plain_decimal(text: Column) -> Column:
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def _to_cents(number: Column) -> Column:
    magnitude = F.abs(number.try_cast("double"))
    return (
        when(magnitude < _NEGLIGIBLE, "0")
        .when(magnitude < _TOO_LARGE, number)
        .try_cast(MONEY)
    )


def patient_responsibility(total: Column, covered: Column) -> Column:
    """Return the amount the payer does not cover. Null if either input is null; negative if coverage exceeds cost."""
    return total - covered


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for dashboards. Apply this last, after all arithmetic."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
