"""Small DataFrame helpers shared by all operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachwise.scratch import checkpoint, stage
from reachwise.settings import get_limits, task_count

# DataFrames with at most this many rows are collected with take(), avoiding a separate count().
_PEEK_ROWS = 512


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that can be read without triggering a Spark job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it has more than ``limit`` rows."""
    peek_rows = min(limit, _PEEK_ROWS)
    head = df.take(peek_rows + 1)
    if len(head) <= peek_rows:
        return pa.Table.from_pylist(
            [row.asDict() for row in head], to_arrow_schema(df.schema)
        )
    if limit > peek_rows and df.count() <= limit:
        return df.toArrow()
    return None


def prepare_lookup_table(
    df: DataFrame, max_rows: int | None = None, row_width: int = 1, hashed: bool = False
) -> DataFrame:
    """Materialize a lookup table (few rows per key) for a join with a large, possibly skewed table.

    The lookup table is broadcast if it is small enough. Otherwise it is staged to storage, so that
    both sides of the join are plain shuffles, which AQE requires to split skewed partitions.

    Args:
        max_rows: Known upper bound on the row count, used to skip counting.
        row_width: Number of numeric values per row, for tables with array columns.
        hashed: If not broadcast, hint a shuffle hash join to avoid sorting the large table.
    """
    broadcast_limit = get_limits(df.sparkSession, row_width).broadcast_rows
    if max_rows is None or max_rows <= broadcast_limit:
        df = checkpoint(df)
        if max_rows is not None or df.count() <= broadcast_limit:
            return broadcast(df)
    staged_df = stage(df, "lookup")
    return staged_df.hint("shuffle_hash") if hashed else staged_df


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose ``keys`` are not in ``lookup_df``, without shuffling ``df``.

    Matching rows are never dropped. Uses a blocked Bloom filter of at most ``broadcast_rows``
    words, regardless of the size of ``lookup_df``.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(
        shiftright(key_hash, 18), get_limits(df.sparkSession).broadcast_rows
    )
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(broadcast(bloom_df), might_match, "semi")


def count_total_and_max_partition_rows(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the largest partition's row count, in one scan."""
    partition_counts = df.groupBy(spark_partition_id()).count()
    num_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return num_rows or 0, max_partition_rows or 0


def spread_out(
    df: DataFrame, num_points: int, max_partition_rows: int | None = None
) -> DataFrame:
    """Repartition points across all tasks before compute-heavy work, if needed.

    The shuffle is skipped if the input is large enough to be well distributed already, or if
    ``max_partition_rows`` is known and is at most twice the average number of rows per task.
    """
    spark = df.sparkSession
    num_tasks = task_count(spark)
    is_large = num_points > num_tasks * get_limits(spark).task_rows
    is_balanced = (
        max_partition_rows is not None
        and max_partition_rows * num_tasks <= 2 * num_points
    )
    return df if is_large or is_balanced else df.repartition(num_tasks, "point_id")


def select_schema(
    df: DataFrame, columns: Sequence[str], extra_ddl: str | None = None
) -> StructType:
    """Return a nullable schema of the selected columns, followed by the fields in ``extra_ddl``."""
    fields = [df.schema[name] for name in columns]
    return StructType(
        fields + (StructType.fromDDL(extra_ddl).fields if extra_ddl else [])
    ).toNullable()


def unique_names(*names: str) -> list[str]:
    """Deduplicate column names, preserving order."""
    return list(dict.fromkeys(names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
