"""Strict parsing of delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import split_trimmed

# A base-10 integer: optional sign, digits, no spaces.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction or exponent,
# surrounding spaces allowed.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null when it is not one exactly."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as a 32-bit integer, or null when it is not one exactly."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def delimited_fields(line: Column, delimiter: str = ",") -> Column:
    """Fields of ``line`` split at every delimiter, trailing empty fields dropped."""
    return split_trimmed(line, delimiter)
