"""Helpers for running NumPy kernels on a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

Kernel = Callable[[pa.Array], pa.Array]

# Approximate input size per kernel call. A single value larger than this is not split.
_SLICE_BYTES = 4 * 2**20


def map_values(kernel: Kernel, return_type: str, column: Column) -> Column:
    """Apply a kernel to a string or binary column. The column must not contain nulls."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, _iter_slices(batch))

    return arrow_udf(apply_kernel, return_type)(column)


def map_texts(kernel: Kernel, return_type: str, text: Column) -> Column:
    """Apply a kernel to a text column, treating null as empty and invalid UTF-8 as U+FFFD."""
    return map_values(kernel, return_type, make_valid_utf8(coalesce(text, lit(""))))


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        values[start:stop] for start, stop in pairwise([0, *split_indices, len(values)])
    )


def cache_per_worker[S, T](
    spark: SparkSession, source: S, build: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that tasks call to obtain ``build(source)``.

    Each Python worker builds the object once and reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each segment of ``data``."""
    offsets_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buf, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of an Arrow string or binary array."""
    array = array.cast(pa.binary())
    _, offsets_buf, data = array.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_binary_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values in each segment into a single value."""
    data, part_offsets = get_bytes_and_offsets(parts)
    return binary_array(data, part_offsets[offsets])
