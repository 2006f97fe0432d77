"""String helpers for normalizing empty values and sanitizing column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is not trimmed."""
    return when(text != "", text)


def clean_name(name: Column) -> Column:
    """Replace each character other than a Unicode letter, number or underscore with an underscore."""
    return regexp_replace(name, r"[^\p{L}\p{N}_]", "_")


def clean_column_name(name: str) -> str:
    """Sanitize a column name using the same rule as :func:`clean_name`."""
    return re.sub(r"\W", "_", name)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
