"""Packing of documents into training sequences using multidimensional best-fit bin packing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
)

from reachwise.errors import require_at_least
from reachwise.frames import select_schema
from reachwise.llm.expressions import bind_once, positions
from reachwise.llm.merges import ID_TYPE
from reachwise.llm.tokens import token_ids
from reachwise.settings import task_count


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence, and the weights used to choose the best fit.

    Attributes:
        tokens: Maximum sequence length.
        documents: Maximum number of document pieces.
        attention: Maximum sum of squared piece lengths (the cost of intra-document attention), as a
            fraction of ``tokens`` squared. A piece that exceeds this limit on its own is placed in
            a separate sequence.
        weights: Weight of each limit's unused fraction in the residual norm. The default
            prioritises fewer sequences and uses the other two limits to break near ties.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        require_at_least(1, tokens=self.tokens, documents=self.documents)
        require_at_least(self.tokens**-2, attention=self.attention)


class OpenSequences:
    """Residual token, document and attention capacity of up to ``most`` sequences in one pool."""

    def __init__(self, capacity: SequenceCapacity, most: int):
        attention_budget = capacity.attention * capacity.tokens**2
        self._full = np.array(
            [capacity.tokens, capacity.documents, attention_budget], float
        )
        self._weights = np.array(capacity.weights) / self._full**2
        self._left = np.repeat(self._full[:, None], most, axis=1)
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece to minimise the residual norm, and return its sequence index and offset."""
        required = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(self._left[0, : self.count] >= length)
        residuals = self._left[:, candidates] - required[:, None]
        fits = residuals.min(axis=0) >= 0
        if fits.any():
            index = candidates[
                np.where(fits, self._weights @ residuals**2, np.inf).argmin()
            ]
        else:
            index, self.count = self.count, self.count + 1
        offset = self._full[0] - self._left[0, index]
        self._left[:, index] -= required
        return int(index), int(offset)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
    pool_documents: int = 8192,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences using best-fit decreasing.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a
    sequence are split, into full-length pieces and a remainder. Pieces are hash-partitioned into
    pools of about ``pool_documents`` documents, which mixes sources and lengths, and each pool is
    packed longest piece first.

    Returns:
        Per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
        ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` and ``offset`` (token
        offset in the sequence, without gaps). Every input row is treated as a document, even with a
        null or duplicate id. A null text is treated as empty, and other columns are ignored.
    """
    require_at_least(1, pool_documents=pool_documents)
    spark = documents.sparkSession
    rows_per_id = documents.groupBy("doc_id").count()
    total_rows, max_rows_per_id = (
        rows_per_id.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_pools = max(1, -(-total_rows // pool_documents))

    end_token = lit(end_id.to_bytes(ID_TYPE.itemsize, "little"))
    ids = concat(token_ids(spark, tokenizer_file, col("text")), end_token)
    pieces = documents.select(
        "doc_id",
        inline(bind_once(ids, lambda x: _split_into_pieces(x, capacity.tokens))),
    )
    # Duplicate ids hash to the same pool, so salt with the partition id if one id could overfill it.
    salt = spark_partition_id() if max_rows_per_id > pool_documents else lit(0)
    pool = pmod(xxhash64("doc_id", "piece", salt), num_pools).cast("int")
    sorted_pieces = (
        pieces.withColumn("pool", pool)
        .repartitionById(min(num_pools, _num_shuffle_partitions(spark)), "pool")
        .sortWithinPartitions("pool", desc("length"), "doc_id", "piece", "ids")
    )
    schema = select_schema(pieces, pieces.columns, "sequence_id bigint, offset bigint")
    return sorted_pieces.mapInArrow(
        lambda batches: _pack_batches(batches, capacity, 2 * pool_documents), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return max(task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def _split_into_pieces(ids: Column, max_len: int) -> Column:
    num_tokens = (F.length(ids) / ID_TYPE.itemsize).cast("long")

    def build_piece(index: Column) -> Column:
        start = index * max_len
        return struct(
            index.alias("piece"),
            start.cast("long").alias("start"),
            least(num_tokens - start, lit(max_len)).alias("length"),
            substring(
                ids, start * ID_TYPE.itemsize + 1, max_len * ID_TYPE.itemsize
            ).alias("ids"),
        )

    return transform(positions(ceil(num_tokens / max_len).cast("int")), build_piece)


def _pack_batches(
    batches: Iterable[pa.RecordBatch],
    capacity: SequenceCapacity,
    max_open_sequences: int,
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of pieces sorted by pool, keeping only residual capacities in memory."""
    current_pool = None
    for batch in batches:
        placements = []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool = pool
                unused_ids = iter(range(pool << 32, pool + 1 << 32))
                open_ids = None
            if length == capacity.tokens:
                placements.append((next(unused_ids), 0))
                continue
            if open_ids is None or len(open_ids) == max_open_sequences:
                sequences = OpenSequences(capacity, max_open_sequences)
                open_ids = []
            index, offset = sequences.place(length)
            if index == len(open_ids):
                open_ids.append(next(unused_ids))
            placements.append((open_ids[index], offset))
        sequence_ids, offsets = map(
            pa.array, np.array(placements, np.int64).reshape(-1, 2).T
        )
        packed_batch = batch.drop_columns("pool").append_column(
            "sequence_id", sequence_ids
        )
        yield packed_batch.append_column("offset", offsets)
