"""Incremental stores that ingest one dated batch at a time, without rereading earlier input."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    make_date,
    trunc,
)

from reachwise.errors import InputError, require_at_least
from reachwise.frames import bloom_prefilter
from reachwise.operators.kcenter import validate_k_and_z, search_coreset, shard_coresets
from reachwise.operators.popularity import (
    PAIR_COLUMNS,
    distinct_pairs,
    filter_purchases,
)
from reachwise.scratch import checkpoint, stage
from reachwise.sources.stores import (
    BatchTable,
    UpsertTable,
    record_or_validate_parameters,
)

# A commit id is a sequence number followed by the eight-digit batch id (YYYYMMDD).
_BATCH_ID_MULTIPLIER = 10**8


def _date_to_batch_id(batch_date: date) -> int:
    return batch_date.year * 10_000 + batch_date.month * 100 + batch_date.day


def _batch_id_to_date(batch_id: Column) -> Column:
    return make_date(
        floor(batch_id / 10_000), floor(batch_id / 100) % 100, batch_id % 100
    )


def iter_quarterly_batches(
    df: DataFrame, date_column: str
) -> Iterator[tuple[date, DataFrame]]:
    """Split a table by the calendar quarter of a date column, oldest first.

    The table is read once and staged partitioned by quarter, so a batch reads only its own
    files. Select the required columns first.
    """
    dated = df.where(col(date_column).isNotNull())
    staged = stage(
        dated.withColumn("_quarter", trunc(date_column, "quarter")),
        "batches",
        "_quarter",
    )
    for (quarter_start,) in sorted(staged.select("_quarter").distinct().collect()):
        yield quarter_start, staged.where(col("_quarter") == quarter_start).drop(
            "_quarter"
        )


class PopularityStore:
    """Incremental store of distinct product-customer pairs and per-product popularity."""

    def __init__(self, spark: SparkSession, folder: str):
        self._pairs = BatchTable(
            spark, f"{folder}/pairs", "product_id string, customer_id bigint"
        )
        self._products = UpsertTable(
            spark,
            f"{folder}/popularity",
            "product_id string, popularity bigint, first_batch date, last_changed date",
            keys=["product_id"],
        )

    def apply(self, batch_date: date, transactions: DataFrame) -> None:
        """Insert the batch's new pairs and upsert the products that gained buyers.

        Replaying a batch adds only its new pairs, and retrying an interrupted batch completes it.
        All stored pairs are scanned, but only those that pass the batch's Bloom filter are
        shuffled.

        Raises:
            InputError: If a later batch was applied first, or another one is still incomplete.
        """
        batch_id = _date_to_batch_id(batch_date)
        commit_ids = self._products.finished()
        applied_batches = {commit_id % _BATCH_ID_MULTIPLIER for commit_id in commit_ids}
        if batch_id not in applied_batches and batch_id < max(
            applied_batches, default=0
        ):
            raise InputError(
                f"batch {batch_id} is older than batch {max(applied_batches)}"
            )
        commit_base = (
            max(commit_ids, default=0) // _BATCH_ID_MULTIPLIER + 1
        ) * _BATCH_ID_MULTIPLIER

        stored_pairs = self._pairs.rows(before=commit_base).select(*PAIR_COLUMNS)
        incoming_pairs = checkpoint(
            distinct_pairs(filter_purchases(transactions)).to(stored_pairs.schema)
        )
        # Force a sort-merge join: stored pairs compress so well that Spark would broadcast them.
        candidate_matches = bloom_prefilter(
            stored_pairs, incoming_pairs, PAIR_COLUMNS
        ).hint("merge")
        new_pairs = incoming_pairs.join(
            candidate_matches, list(PAIR_COLUMNS), "left_anti"
        )
        if batch_id in applied_batches and new_pairs.isEmpty():
            return
        if incomplete := set(self._pairs.started()) - {
            *commit_ids,
            commit_base + batch_id,
        }:
            interrupted_batch = min(incomplete) % _BATCH_ID_MULTIPLIER
            raise InputError(
                f"batch {interrupted_batch} was cut short and must be applied first"
            )

        new_buyer_counts = (
            self._pairs.write(commit_base + batch_id, new_pairs)
            .groupBy("product_id")
            .count()
        )
        updates = new_buyer_counts.join(self.popularity(), "product_id", "left").select(
            "product_id",
            (col("count") + coalesce("popularity", lit(0))).alias("popularity"),
            least("first_batch", lit(batch_date)).alias("first_batch"),
            greatest("last_changed", lit(batch_date)).alias("last_changed"),
        )
        self._products.upsert(commit_base + batch_id, updates)

    def pairs(self) -> DataFrame:
        """Return the distinct stored pairs."""
        return self._pairs.rows().drop("batch")

    def popularity(self) -> DataFrame:
        """Return each product's popularity, and the first and last batch that increased it."""
        return self._products.current()


class CoresetStore:
    """Incremental store of each batch's weighted coreset and the centers as of that batch."""

    def __init__(
        self, spark: SparkSession, folder: str, k: int, z: int, num_shards: int
    ):
        validate_k_and_z(k, z)
        require_at_least(1, num_shards=num_shards)
        record_or_validate_parameters(
            spark, folder, {"k": k, "z": z, "num_shards": num_shards}
        )
        self.k, self.z, self.num_shards = k, z, num_shards
        point_schema = "point_id bigint, coords array<double>"
        coreset_schema = f"position bigint, {point_schema}, weight bigint"
        centers_schema = (
            f"center_rank int, {point_schema}, final_guess double, total_weight bigint"
        )
        self._picks = BatchTable(spark, f"{folder}/coreset", coreset_schema)
        self._centers = BatchTable(spark, f"{folder}/centers", centers_schema)

    def apply(self, batch_date: date, points: DataFrame) -> None:
        """Write or overwrite the batch's coreset and recompute the centers.

        The centers of any later batch are recomputed too, since they depend on this coreset.
        """
        batch_id = _date_to_batch_id(batch_date)
        self._picks.write(
            batch_id, shard_coresets(points, self.k, self.z, self.num_shards)
        )
        max_batch_rows = self.num_shards * (self.k + self.z + 1)
        global_position = col("batch") * max_batch_rows + col("position")
        for num_batches, current_id in enumerate(self._picks.finished(), start=1):
            if current_id >= batch_id:
                coreset = self._picks.rows(before=current_id + 1).withColumn(
                    "position", global_position
                )
                centers = search_coreset(
                    coreset, num_batches * max_batch_rows, k=self.k, z=self.z
                )
                self._centers.write(
                    current_id, centers.withColumnRenamed("radius", "final_guess")
                )

    def history(self) -> DataFrame:
        """Return the centers after each batch. There are none until the total weight exceeds z."""
        return self._centers.rows().withColumn("batch", _batch_id_to_date(col("batch")))
