"""Attribute filters of the layer workflow (comparison and text match)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARE_OPERATORS = {
    "equals": lambda c, v: c == v,
    "not_equals": lambda c, v: c != v,
    "greater_than": lambda c, v: c > v,
    "less_than": lambda c, v: c < v,
    "greater_than_equals": lambda c, v: c >= v,
    "less_than_equals": lambda c, v: c <= v,
}

TEXT_PATTERNS = {
    "contains": "%{}%",
    "starts_with": "{}%",
    "ends_with": "%{}",
}


def filter_compare(df: DataFrame, attribute: str, operator: str, value: str) -> DataFrame:
    """Keep rows where ``attribute <op> value``; NULL attributes drop out.

    The text value is cast to the attribute's type; a value that cannot be
    cast fails the job (ANSI cast, folded while planning).
    """
    if operator not in COMPARE_OPERATORS:
        raise ValueError(f"unknown comparison operator: {operator}")
    if attribute not in df.columns:
        raise ValueError(f"unknown attribute: {attribute}")
    dtype = df.schema[attribute].dataType
    typed = F.lit(value).cast(dtype)
    col = F.col(f"`{attribute}`")
    return df.where(col.isNotNull() & COMPARE_OPERATORS[operator](col, typed))


def filter_text(df: DataFrame, attribute: str, operator: str, value: str) -> DataFrame:
    """Keep rows whose text matches a LIKE pattern built from ``value``.

    ``%`` and ``_`` in the value stay wildcards; matching is case-sensitive.
    """
    if operator not in TEXT_PATTERNS:
        raise ValueError(f"unknown text operator: {operator}")
    if attribute not in df.columns:
        raise ValueError(f"unknown attribute: {attribute}")
    pattern = TEXT_PATTERNS[operator].format(value)
    col = F.col(f"`{attribute}`").cast("string")
    # A control character as the escape keeps backslashes literal: the
    # pattern has wildcards but no escape sequences.
    return df.where(col.isNotNull() & F.like(col, F.lit(pattern), F.lit("\x01")))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column as text, NULL included once."""
    return df.select(F.col(f"`{column}`").cast("string").alias("value")).distinct()
