"""Point files: one point per line, as comma-separated decimal numbers.

Numbers may be padded with spaces, and trailing commas are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    desc,
    lit,
    rtrim,
    size,
    split,
    when,
)

from reachwise.errors import InputError, require_at_least
from reachwise.functions.parsing import DECIMAL, is_finite, matches
from reachwise.points import as_coords
from reachwise.sources import quarantine
from reachwise.sources.tables import write_table
from reachwise.sources.text import number_lines, read_lines, read_lines_with_metadata

_NUMBER_LIST_PATTERN = rf" *+{DECIMAL} *+(?:, *+{DECIMAL} *+)*+"


def _with_parsed_coords(lines: DataFrame) -> DataFrame:
    """Add each line's token count as ``dimension``, and ``coords`` if all are finite numbers."""
    body, numbers = col("_body"), col("_numbers")
    tokens = split(body, ",")
    all_finite = is_finite(array_min(numbers)) & is_finite(array_max(numbers))
    return (
        lines.withColumn("_body", rtrim("line", lit(",")))
        .withColumn(
            "_numbers",
            when(matches(body, _NUMBER_LIST_PATTERN), tokens.cast("array<double>")),
        )
        .withColumns(
            {
                "dimension": when(numbers.isNotNull(), size(numbers))
                .when(body == "", 0)
                .otherwise(size(tokens)),
                "coords": when(all_finite, numbers),
            }
        )
        .drop("_body", "_numbers")
    )


def parse_points(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse each ``line`` into ``coords``, or set ``reason`` if it is not a valid point."""
    require_at_least(1, dimension=dimension)
    reason = (
        when(col("dimension") == 0, "blank_line")
        .when(col("coords").isNull(), "bad_number")
        .when(col("dimension") != dimension, "wrong_dimension")
    )
    coords = when(col("dimension") == dimension, col("coords"))
    return (
        _with_parsed_coords(lines)
        .withColumns({"reason": reason, "coords": coords})
        .drop("dimension")
    )


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common dimension among numeric lines, choosing the lowest on a tie."""
    counts = (
        _with_parsed_coords(lines)
        .groupBy("dimension")
        .agg(count("coords").alias("numeric"))
    )
    most_common = counts.orderBy(desc("numeric"), "dimension").first()
    if most_common is None or most_common.numeric == 0:
        raise InputError("the input holds no points")
    return most_common.dimension


@dataclass(frozen=True)
class PointFiles:
    """The points read from a set of files, with the counts of valid and malformed lines."""

    points: DataFrame
    num_points: int
    num_bad: int


def read_points(
    spark: SparkSession,
    path: str,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
) -> PointFiles:
    """Read point files, writing malformed lines to ``<output>/quarantine``.

    ``point_id`` is the global line index, with files sorted by name. Malformed lines are numbered
    too, so fixing one does not shift other IDs. The text is parsed only once, regardless of how
    often the points are read.

    Args:
        dimension: Coordinates per point. Inferring it requires an extra pass over the data.
        strict: Fail on a malformed line instead of quarantining it.
    """
    if dimension is None:
        dimension = infer_dimension(read_lines(spark, path))
    parsed = parse_points(read_lines_with_metadata(spark, path), dimension)
    lines = number_lines(
        quarantine.clear_valid_line_text(parsed), flagged=quarantine.is_bad_line()
    )
    quarantine.quarantine_bad_lines(lines.rows, output, strict)
    points = lines.rows.where(~quarantine.is_bad_line()).select(
        col("line_id").alias("point_id"), as_coords(col("coords"), dimension)
    )
    return PointFiles(points, lines.num_lines - lines.num_flagged, lines.num_flagged)


def load_points(
    spark: SparkSession,
    path: str,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load point files into the table ``<output>/points``, overwriting it on a rerun."""
    points = read_points(spark, path, output, dimension, strict).points
    return write_table(points, f"{output}/points")


def audit_points(lines: DataFrame, by: Sequence[str] = ("file_name",)) -> DataFrame:
    """Return total and numeric line counts and the first line number per file and dimension."""
    return (
        _with_parsed_coords(lines)
        .groupBy(*by, "dimension")
        .agg(
            count("*").alias("num_lines"),
            count("coords").alias("num_numeric"),
            F.min("line_no").alias("first_line_no"),
        )
    )
