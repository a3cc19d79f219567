"""Helpers for converting blocks of points between Arrow and NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_axes(block: pa.Table) -> list[np.ndarray]:
    """Return a view of each non-empty batch's coordinates, with one row per axis."""
    chunks = (chunk for chunk in block["coords"].chunks if len(chunk))
    return [np.asarray(chunk.flatten()).reshape(len(chunk), -1).T for chunk in chunks]


def get_axes(block: pa.Table) -> np.ndarray:
    """Return the coordinates of a non-empty block, one contiguous row per axis."""
    chunks = batch_axes(block)
    axes = np.empty((len(chunks[0]), block.num_rows), chunks[0].dtype)
    return np.concatenate(chunks, axis=1, out=axes)


def get_weights(block: pa.Table) -> np.ndarray:
    """Return the point weights, defaulting to 1 if the block has no ``weight`` column."""
    if "weight" in block.column_names:
        return block["weight"].to_numpy().astype(np.int64)
    return np.ones(block.num_rows, np.int64)


def blocks_of(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rebatch a task's input into non-empty blocks of at most ``size`` rows."""
    buffer, remaining = [], size
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch.slice(0, remaining))
            batch = batch.slice(buffer[-1].num_rows)
            remaining = remaining - buffer[-1].num_rows
            if remaining == 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], size
    if buffer:
        yield pa.Table.from_batches(buffer)


def _is_single_group(block: pa.Table, keys: Sequence[str]) -> bool:
    return all(len(pc.unique(block[key])) == 1 for key in keys)


def group_row_indices(block: pa.Table, keys: Sequence[str]) -> list[np.ndarray]:
    """Group a block by ``keys`` and return each group's row indices in ascending order."""
    if _is_single_group(block, keys):
        return [np.arange(block.num_rows)]
    indexed = with_columns(block.select(keys), _row=np.arange(block.num_rows))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    return [indices.values.to_numpy() for indices in groups["_row_list"]]


def sorted_group_row_indices(
    block: pa.Table, keys: Sequence[str], sort_key: str
) -> list[np.ndarray]:
    """Return each group's row indices by ascending ``sort_key``, without sorting the block."""
    rows = pc.sort_indices(block[sort_key]).to_numpy().view(np.int64)
    if _is_single_group(block, keys):
        return [rows]
    return [
        rows[indices]
        for indices in group_row_indices(block.select(keys).take(rows), keys)
    ]


def sum_by_position(
    block: pa.Table, measures: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the axes of a block's distinct positions, and a row of summed measures for each."""
    axis_cols = {f"_axis{i}": axis for i, axis in enumerate(get_axes(block))}
    groups = with_columns(block, **axis_cols).group_by(
        list(axis_cols), use_threads=False
    )
    aggregated = groups.aggregate([(name, "sum") for name in measures])
    sums = np.column_stack([aggregated[f"{name}_sum"].to_numpy() for name in measures])
    return np.array([aggregated[name].to_numpy() for name in axis_cols]), sums


def first_points_and_positions(
    block: pa.Table, keys: Sequence[str], limit: int
) -> pa.Table:
    """Keep each group's first ``limit`` points and first ``limit`` distinct positions.

    Points are ordered by ``point_id``, and each position is represented by its first point.
    """
    block = block.sort_by("point_id")
    # Adding zero normalizes -0.0 to 0.0.
    axes = get_axes(block) + 0.0
    axis_cols = {f"_axis{i}": axis for i, axis in enumerate(axes)}
    indexed = with_columns(block, **axis_cols, _row=np.arange(block.num_rows))
    deduped = indexed.group_by([*keys, *axis_cols], use_threads=False).aggregate(
        [("_row", "min")]
    )
    is_first = np.zeros(block.num_rows, bool)
    is_first[deduped["_row_min"].to_numpy()] = True
    keep_mask = np.zeros(block.num_rows, bool)
    for rows in group_row_indices(block, keys):
        keep_mask[rows[:limit]] = keep_mask[rows[is_first[rows]][:limit]] = True
    coords = pa.FixedSizeListArray.from_arrays(axes.T[keep_mask].ravel(), len(axes))
    return with_columns(
        block.filter(keep_mask), coords=coords.cast(block["coords"].type)
    )


def take_from_batches(block: pa.Table, rows: np.ndarray) -> pa.Table:
    """Select rows like ``block.take``, but without first concatenating all batches."""
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    batches = block.to_batches()
    offsets = np.cumsum([0, *(batch.num_rows for batch in batches[:-1])])
    batch_rows = np.split(unique_rows, np.searchsorted(unique_rows, offsets[1:]))
    selected = [
        batch.take(idx - start)
        for batch, start, idx in zip(batches, offsets, batch_rows)
    ]
    return pa.Table.from_batches(selected).take(inverse)


def with_columns(block: pa.Table, **columns) -> pa.Table:
    """Return the block with columns replaced or appended."""
    return pa.table({**dict(zip(block.column_names, block.columns)), **columns})


def pack(block: pa.Table) -> bytes:
    """Serialize a block to Arrow IPC bytes, so Spark can shuffle it as a single opaque value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_table(block)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize a block produced by :func:`pack`."""
    return pa.ipc.open_stream(packed.as_buffer()).read_all()
