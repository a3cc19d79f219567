"""Exact top-k inner-product search over quantised vectors, using a bit-sliced index."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reachwise.errors import require_at_least
from reachwise.llm.bit_slices import BitSlices
from reachwise.operators.ranking import top_n_per_group
from reachwise.scratch import stage
from reachwise.settings import task_count

_INDEX_SCHEMA = "ids array<bigint>, floors array<bigint>, slices binary"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INT64_MAX = 2**63 - 1

# Grid cells vary in size, so assign several to each task to reduce skew.
_CELLS_PER_TASK = 4


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``x`` of ``embedding`` as ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, or a component is null or not finite.
    Components saturate at the int64 limits, and other columns are ignored.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_vectors.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, values_per_block: int = 2**20) -> DataFrame:
    """Return one row of bit slices per block of about ``values_per_block`` quantised components.

    Blocks are built within each partition, without a shuffle. The result can be stored as a table.
    """
    require_at_least(1, block_values=values_per_block)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining = [], values_per_block
        for batch in batches:
            max_dim = max(1, pc.max(pc.list_value_length(batch["vector"])).as_py() or 0)
            while batch.num_rows:
                buffer.append(batch[: -(-remaining // max_dim)])
                batch = batch[len(buffer[-1]) :]
                remaining = remaining - len(buffer[-1]) * max_dim
                if remaining <= 0:
                    yield _build_index_row(pa.Table.from_batches(buffer))
                    buffer, remaining = [], values_per_block
        if buffer:
            yield _build_index_row(pa.Table.from_batches(buffer))

    return vectors.mapInArrow(index_partition, _INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 4096
) -> DataFrame:
    """Return ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's top-k hits.

    The score is the integer inner product, saturating at 64 bits, and ties go to the smaller id.
    Rows with the query's own id are skipped. Shorter vectors are zero-padded. Duplicate index rows
    are separate hits; queries are deduplicated by id, keeping the smallest vector.

    Query blocks are cross-joined with index blocks on a grid, and each pair yields up to ``k``
    rows per query. Nothing is broadcast, so both sides can be any size.
    """
    require_at_least(1, k=k, block_queries=block_queries)
    num_tasks = task_count(index.sparkSession)
    index = stage(index, "bit-slices")
    queries = stage(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries"
    )
    grid_cols = max(1, index.count())
    grid_rows = max(
        -(-queries.count() // block_queries),
        -(-_CELLS_PER_TASK * num_tasks // grid_cols),
    )

    def replicate_to_cells(
        df: DataFrame, first_cell: Column, count: int, step: int
    ) -> DataFrame:
        cells = sequence(first_cell, first_cell + (count - 1) * step, lit(step))
        return df.withColumn("cell", explode(cells))

    index_cells = replicate_to_cells(
        index, pmod(xxhash64("ids"), grid_cols) * grid_rows, grid_rows, 1
    )
    query_cells = replicate_to_cells(
        queries, pmod(xxhash64("vec_id"), grid_rows), grid_cols, grid_rows
    )
    hits = (
        index_cells.unionByName(query_cells, allowMissingColumns=True)
        .withColumn("task", (col("cell") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(lambda cell: _search_cell(cell, k), _HITS_SCHEMA)
    )
    top_hits = top_n_per_group(
        hits, k, tiebreak="vec_id", highest="score", by=["query_id"]
    )
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_index_row(block: pa.Table) -> pa.RecordBatch:
    block = block.sort_by("vec_id")
    slices, floors = BitSlices.of(_vectors_to_matrix(block["vector"]))
    ids = block["vec_id"].to_numpy()
    return pa.record_batch(
        {"ids": [ids], "floors": [floors], "slices": [slices.tobytes()]}
    )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    blocks, queries = (cell.filter(cell[name].is_valid()) for name in ("ids", "vec_id"))
    query_vectors = list(
        zip(queries["vec_id"].to_pylist(), _vectors_to_matrix(queries["vector"]))
    )
    hits = []
    for ids, floors, packed in zip(blocks["ids"], blocks["floors"], blocks["slices"]):
        ids, floors = ids.values.to_numpy(), floors.values.to_numpy()
        shape = len(floors), -1, -(-len(ids) // 64)
        block = BitSlices(
            np.frombuffer(packed.as_py(), np.uint64).reshape(shape), floors
        )
        for query_id, query in query_vectors:
            rows, scores = block.top(query, k, ids != query_id)
            clamped_scores = (
                max(-_INT64_MAX, min(score, _INT64_MAX)) for score in scores
            )
            hits += [
                (query_id, *hit) for hit in zip(ids[rows].tolist(), clamped_scores)
            ]
    hit_matrix = np.array(hits, np.int64).reshape(-1, 3)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), hit_matrix.T)))
