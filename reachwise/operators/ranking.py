"""Rankings and order statistics that never sort a large group in one task."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    log2,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    when,
)

from reachwise.frames import null_safe_join
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits, task_count


def top_n_per_group(
    df: DataFrame,
    count: int,
    tiebreak: str,
    highest: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep each group's first ``count`` rows and add their 1-based rank as ``place``.

    Rows are ordered by ``highest`` descending, if given, then by ``tiebreak``, which must be
    unique within a group. Only each partition's top rows are shuffled. They are merged in two
    stages, unless there are no groups and they all fit in one task.
    """
    spark = df.sparkSession
    order = [desc(highest), asc(tiebreak)] if highest else [asc(tiebreak)]
    rank = col("place")
    max_top_rows = get_limits(spark).top_rows
    if by:
        # Spark applies a window's limit before the shuffle only up to this threshold.
        max_top_rows = min(
            max_top_rows,
            int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")),
        )
    if count > max_top_rows:
        ranked = number_rows(df, order, by).where(rank <= count)
        return ranked.withColumn("place", rank.cast("int" if count < 2**31 else "long"))

    def keep_top_rows(frame: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return frame.withColumn("place", F.row_number().over(window)).where(
            rank <= count
        )

    max_partitions = get_limits(spark).task_rows // max(count, 1)
    if not by and max_partitions >= task_count(spark):
        return keep_top_rows(df.coalesce(max_partitions).orderBy(*order).limit(count))
    salted = df.withColumn("_salt", merge_salt(spark))
    return keep_top_rows(keep_top_rows(salted, *by, "_salt").drop("_salt"), *by)


def merge_salt(spark: SparkSession) -> Column:
    """Return the salt that groups per-partition results in the first of two merge stages."""
    return spark_partition_id() % (math.isqrt(task_count(spark)) + 1)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, for groups of any size.

    The rows are range partitioned, sorted and numbered within each partition. Only the partitions'
    row counts pass through a window, which turns them into offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*by, *order).withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(*by, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(*by, "_range", (running_count - col("_last")).alias("_shift"))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not by and num_partitions <= get_limits(df.sparkSession).broadcast_rows:
        # Without groups there is exactly one offset row per partition.
        offsets = broadcast(offsets)
    row_number = col("_position") + col("_shift")
    return null_safe_join(sorted_df, offsets, [*by, "_range"]).select(
        *df.columns, row_number.alias("place")
    )


_BINS_PER_DOUBLING = 64
_BINS_PER_RANGE = 1024


class _ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high``, and the number of values above it."""

    low: float
    high: float
    above: int


def get_values_at_ranks(
    df: DataFrame, column: str, ranks: Iterable[int]
) -> dict[int, float]:
    """Return the exact value at each 1-based rank, in descending order of value.

    Each pass builds a histogram of the ranges that contain the requested ranks and narrows them to
    the matching bins, until a bin holds one distinct value. No input row is sorted or shuffled, so
    the cost depends neither on the rank nor on ties. Values must be non-negative. Ranks beyond the
    last row are omitted.
    """
    value = col(column)
    pending = dict.fromkeys(ranks, _ValueRange(0.0, math.inf, 0))
    resolved = {}
    while pending:
        ranges = sorted(set(pending.values()))
        histograms = _compute_histograms(df, value, ranges)
        narrowed = {}
        for rank, bounds in pending.items():
            num_above = bounds.above
            for low, high, count in histograms[bounds]:
                if num_above + count >= rank:
                    narrowed[rank] = _ValueRange(low, high, num_above)
                    break
                num_above += count
        resolved |= {
            rank: bounds.low
            for rank, bounds in narrowed.items()
            if bounds.low == bounds.high
        }
        pending = {
            rank: bounds for rank, bounds in narrowed.items() if rank not in resolved
        }
    return resolved


def _compute_histograms(
    df: DataFrame, value: Column, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[float, float, int]]]:
    """Return the non-empty bins of disjoint ranges as (min, max, count), largest values first."""
    conditions = [value.between(bounds.low, bounds.high) for bounds in ranges]
    range_index = coalesce(
        *(when(in_range, index) for index, in_range in enumerate(conditions))
    )
    bin_index = coalesce(
        *(
            when(in_range, _bin_index(value, bounds))
            for in_range, bounds in zip(conditions, ranges)
        )
    )
    bin_stats = df.groupBy(range_index.alias("span"), bin_index).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("values"),
    )
    histograms = {bounds: [] for bounds in ranges}
    for row in bin_stats.collect():
        if row.span is not None:
            histograms[ranges[row.span]].append((row.low, row.high, row["values"]))
    return {bounds: sorted(bins, reverse=True) for bounds, bins in histograms.items()}


def _bin_index(value: Column, bounds: _ValueRange) -> Column:
    if bounds.high == math.inf:
        return rint(log2(value) * _BINS_PER_DOUBLING)
    return rint((value - bounds.low) / (bounds.high - bounds.low) * _BINS_PER_RANGE)
