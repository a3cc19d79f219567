"""Strict string parsing that returns null on invalid input.

Spark's casts accept more than the file formats allow (padding, ``1f``, dates without a time), so
each conversion validates the text against a regex first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(number) < math.inf


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a string, integer, finite double or timestamp without time zone."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(matches(text, INTEGER), value)
    if isinstance(data_type, DoubleType):
        return when(matches(text, DECIMAL) & is_finite(value), value)
    if isinstance(data_type, TimestampNTZType):
        return when(matches(text, TIMESTAMP), value)
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")
