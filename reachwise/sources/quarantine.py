"""Malformed line handling: quarantine each line with a reason, or fail the run.

Parsers keep every line and flag the malformed ones with a non-null ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reachwise.errors import BadLineError
from reachwise.sources.tables import write_table

_QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def is_bad_line() -> Column:
    """Return a predicate that matches malformed lines."""
    return col("reason").isNotNull()


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set the raw text of valid lines to null before parsed lines are written or cached."""
    return parsed.withColumn("line", when(is_bad_line(), col("line")))


def select_bad_lines(parsed: DataFrame) -> DataFrame:
    """Return each malformed line with its source location and rejection reason."""
    return parsed.where(is_bad_line()).select(
        *(name for name in _QUARANTINE_COLUMNS if name in parsed.columns)
    )


def fail_on_bad_line(parsed: DataFrame) -> None:
    """Raise :class:`BadLineError` if any line is malformed."""
    bad_row = select_bad_lines(parsed).first()
    if bad_row is not None:
        raise BadLineError(bad_row.file_name, bad_row.reason, bad_row.line)


def quarantine_bad_lines(parsed: DataFrame, output: str, strict: bool) -> None:
    """Write malformed lines to ``<output>/quarantine``, or fail on any if ``strict``."""
    if strict:
        fail_on_bad_line(parsed)
    write_table(select_bad_lines(parsed), f"{output}/quarantine")
