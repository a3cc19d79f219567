"""Streaming jobs over transactions.

These jobs do not use watermarks, which drop rows based on arrival order. The results must be
independent of that order.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when
from pyspark.sql.streaming import DataStreamWriter

from reachwise.kernels.blocks import blocks_of
from reachwise.operators.popularity import PAIR_COLUMNS, filter_purchases, top_products
from reachwise.settings import get_limits
from reachwise.sources.stores import (
    SnapshotTable,
    UpsertTable,
    record_or_validate_parameters,
)
from reachwise.sources.transactions import (
    TRANSACTION_SCHEMA,
    parse_transactions,
    with_status,
)
from reachwise.streaming.job import StreamJob


def _build_upsert_writer(updates: DataFrame, table: UpsertTable) -> DataStreamWriter:
    writer = updates.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, batch: table.upsert(batch, batch_df))


def _running_popularity(purchases: DataFrame, *by: str) -> DataFrame:
    keys = [*by, *PAIR_COLUMNS]
    block_rows = get_limits(purchases.sparkSession).block_rows

    def deduplicate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, block_rows):
            yield from block.group_by(keys, use_threads=False).aggregate(
                []
            ).to_batches()

    # Deduplicate map-side first to avoid skew. Spark deduplicates a stream only after the shuffle,
    # which would send every duplicate of a hot pair to one task.
    keys_df = purchases.select(*keys)
    distinct_pairs = keys_df.mapInArrow(
        deduplicate_blocks, keys_df.schema
    ).dropDuplicates()
    return distinct_pairs.groupBy(*by, "product_id").agg(
        F.count("*").alias("popularity")
    )


class TransactionIngest(StreamJob):
    """Appends lines from incoming files to ``transactions``, marked as loaded or quarantined."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = with_status(parse_transactions(stream)).writeStream.partitionBy(
            "status"
        )
        return {
            "ingest": writer.format("parquet").option(
                "path", f"{self.folder}/transactions"
            )
        }

    def stored(self) -> DataFrame:
        """Return all stored rows: typed fields if loaded, raw text and reason if quarantined."""
        extra = "line string, reason string, status string"
        reader = self.spark.read.schema(
            f"file_name string, {TRANSACTION_SCHEMA.toDDL()}, {extra}"
        )
        return reader.parquet(f"{self.folder}/transactions")

    def result(self) -> DataFrame:
        """Return the loaded and quarantined line counts and the total quantity per file."""
        is_loaded = col("status") == "loaded"
        return (
            self.stored()
            .groupBy("file_name")
            .agg(
                count_if(is_loaded).alias("num_loaded"),
                count_if(~is_loaded).alias("num_bad"),
                F.sum(when(is_loaded, col("quantity")).otherwise(0)).alias(
                    "total_quantity"
                ),
            )
        )


class PairHistory(StreamJob):
    """Maintains the first and last purchase timestamps for each product-customer pair."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        timestamp_fields = "first_ts timestamp_ntz, last_ts timestamp_ntz"
        schema = f"product_id string, customer_id bigint, {timestamp_fields}"
        self._pairs = UpsertTable(spark, f"{folder}/pairs", schema, PAIR_COLUMNS)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        agg_exprs = [
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        ]
        return {
            "pairs": _build_upsert_writer(
                filter_purchases(stream).groupBy(*PAIR_COLUMNS).agg(*agg_exprs),
                self._pairs,
            )
        }

    def result(self) -> DataFrame:
        return self._pairs.current()


class LiveTopProducts(StreamJob):
    """Publishes the top products by cumulative distinct buyers after every batch."""

    def __init__(self, spark: SparkSession, folder: str, count: int):
        super().__init__(spark, folder)
        record_or_validate_parameters(spark, folder, {"count": count})
        self.count = count
        schema = "place int, product_id string, popularity bigint"
        self._ranking = SnapshotTable(spark, f"{folder}/ranking", schema)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = _running_popularity(filter_purchases(stream)).writeStream.outputMode(
            "update"
        )
        return {"ranking": writer.foreachBatch(self._publish)}

    def _publish(self, updates: DataFrame, batch: int) -> None:
        # Popularity never decreases, so only the previous top N and updated products can rank.
        previous_top = self._ranking.latest(before=batch)
        candidates = top_products(updates, self.count).unionByName(previous_top)
        current = candidates.groupBy("product_id").agg(
            F.max("popularity").alias("popularity")
        )
        self._ranking.write(batch, top_products(current, self.count))

    def result(self) -> DataFrame:
        return self._ranking.latest()


class DailyPopularity(StreamJob):
    """Counts distinct buyers per product and day, and appends late-arriving purchases to ``late``.

    A purchase is late if ``received_on`` is more than ``max_delay_days`` after its invoice date.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_days: int):
        super().__init__(spark, folder)
        record_or_validate_parameters(spark, folder, {"max_delay_days": max_delay_days})
        self.max_delay_days = max_delay_days
        schema = "day date, product_id string, popularity bigint"
        self._days = UpsertTable(spark, f"{folder}/days", schema, ["day", "product_id"])

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        purchases = filter_purchases(stream).withColumn(
            "day", col("invoice_ts").cast("date")
        )
        is_late = datediff("received_on", "day") > self.max_delay_days
        late_writer = purchases.where(is_late).writeStream.format("parquet")
        return {
            "days": _build_upsert_writer(
                _running_popularity(purchases.where(~is_late), "day"), self._days
            ),
            "late": late_writer.option("path", f"{self.folder}/late"),
        }

    def late_purchases(self) -> DataFrame:
        """Return the late-arriving purchases that were excluded from the counts."""
        return self.spark.read.parquet(f"{self.folder}/late")

    def result(self) -> DataFrame:
        return self._days.current()
