"""Read and write headerless text files as rows of ``file_name`` and ``line``.

A path may be a file, a folder of files or a glob pattern. A file too large for a single writer may
also be stored in chunks, as ``file=<name>/piece=<n>/<part>``, and is read as one logical file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    url_decode,
    url_encode,
    when,
)

from reachwise.scratch import checkpoint, stage
from reachwise.settings import get_limits, task_count
from reachwise.sources import files
from reachwise.sources.tables import get_max_batch_bytes

LINES_PER_CHUNK = 500_000

_BYTE_ORDER_MARK = "\ufeff"


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> str:
    """Write archived ``file_name``, ``line_no`` and ``line`` rows as text files in a new folder.

    Files are written in chunks to spread large ones over many tasks. The reader strips one byte
    order mark (BOM) from the start of a chunk, so a chunk that begins with a BOM gets an extra one.
    """
    line = col("line")
    chunk_window = Window.partitionBy("file", "piece").orderBy("line_no")
    needs_bom = line.startswith(_BYTE_ORDER_MARK) & (
        row_number().over(chunk_window) == 1
    )
    escaped_line = when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    chunked_df = lines.withColumns(
        {
            "file": url_encode("file_name"),
            "piece": floor(col("line_no") / lines_per_piece),
        }
    )
    (
        chunked_df.repartition(task_count(lines.sparkSession), "file", "piece")
        .withColumn("line", escaped_line)
        .sortWithinPartitions("file", "piece", "line_no")
        .select("file", "piece", "line")
        .write.partitionBy("file", "piece")
        .text(folder)
    )
    return folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, including blank ones."""
    return _load_text(spark, spark.read, path).select("file_name", "line")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream all lines from a folder's existing and newly added files."""
    reader = spark.readStream.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    return _load_text(spark, reader, path).select("file_name", "line")


def _load_text(spark: SparkSession, reader, path: str) -> DataFrame:
    if files.glob_exists(spark, f"{path}/file=*"):
        text_df = reader.schema("line string, file string, piece bigint").text(path)
        name, chunk = col("file"), col("piece")
    else:
        text_df = reader.schema("line string").text(path)
        # File metadata is URI-encoded, so "+" is a literal plus and must not decode to a space.
        name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        chunk = lit(0)
    return text_df.select(
        url_decode(name).alias("file_name"),
        "line",
        chunk.alias("_piece"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_start"),
    )


_SPLIT_KEY_COLUMNS = ("file_name", "_piece", "_path", "_start")


def read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with the metadata columns that :func:`number_lines` requires."""
    return _load_text(spark, spark.read, path).withColumn(
        "_position", monotonically_increasing_id()
    )


@dataclass(frozen=True)
class NumberedLines:
    """Lines with a zero-based ``line_no`` (per file) and ``line_id`` (across all files)."""

    rows: DataFrame
    num_lines: int
    num_flagged: int


def number_lines(lines: DataFrame, flagged: Column | None = None) -> NumberedLines:
    """Number lines in order of file name, then position, without shuffling them.

    Positions are consecutive within a file split, so one offset per split converts them to line
    numbers. The lines are staged first, because a second scan might split the files differently.

    Args:
        lines: Unfiltered output of :func:`read_lines_with_metadata`; ``line`` may be replaced by
            its parsed fields.
        flagged: Optional predicate; matching lines are counted in the same pass.
    """
    staged_df = stage(lines, "lines")
    # One row per split is small: Spark already lists every split when it plans the scan.
    split_stats = staged_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.min("_position").alias("first"),
        count("*").alias("lines"),
        count_if(lit(False) if flagged is None else flagged).alias("flagged"),
    )
    split_window = Window.orderBy(*_SPLIT_KEY_COLUMNS)
    cum_lines = F.sum("lines").over(split_window)
    cum_in_file = F.sum("lines").over(split_window.partitionBy("file_name"))
    offset = (cum_lines - col("lines") - col("first")).alias("_shift")
    offsets = checkpoint(
        split_stats.select("*", offset, (cum_lines - cum_in_file).alias("_file"))
    )
    totals = offsets.agg(count("*"), F.sum("lines"), F.sum("flagged")).first()
    num_splits, num_lines, num_flagged = (total or 0 for total in totals)
    if num_splits <= get_limits(lines.sparkSession).broadcast_rows:
        offsets = broadcast(offsets)

    line_id = col("_position") + col("_shift")
    numbered_df = (
        staged_df.join(
            offsets.select("_path", "_start", "_shift", "_file"), ["_path", "_start"]
        )
        .withColumns({"line_id": line_id, "line_no": line_id - col("_file")})
        .drop("_piece", "_position", "_path", "_start", "_shift", "_file")
    )
    return NumberedLines(numbered_df, num_lines, num_flagged)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines as ``file_name``, ``line_no`` and ``line``."""
    return number_lines(read_lines_with_metadata(spark, path)).rows.select(
        "file_name", "line_no", "line"
    )
