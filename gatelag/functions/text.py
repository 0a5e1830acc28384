"""Normalization and labelling of IATA codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return F.coalesce(F.col(col_name) != "", F.lit(False))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_code(code: Column | str) -> Column:
    """Uppercase and strip surrounding Unicode whitespace. `trim` would leave tabs and non-breaking spaces."""
    return F.upper(F.regexp_replace(code, r"(?U)\A\s+|(?<!\s)\s+\z", ""))


def airline_designator(code: Column | str) -> Column:
    """Return the normalized code if it is exactly two alphanumeric characters, otherwise null."""
    return F.regexp_substr(normalize_code(code), F.lit(r"\A[\p{L}\p{N}]{2}\z"))


def label(name: Column | str, code: Column | str) -> Column:
    """Format the `Name (CODE)` display label used in filters. Return null if the name is null."""
    return F.concat(name, F.lit(" ("), code, F.lit(")"))
