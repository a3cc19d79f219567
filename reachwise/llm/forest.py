"""An LSH forest over MinHash signatures, with each tree represented as a sort order.

A set's label in a tree is eight one-byte digits, each from a separate MinHash. When sorted by
label, the sets in any subtree are contiguous, so a set's nearest rows share its longest prefixes.
Buckets are never materialized, so a large cluster of similar sets is spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, spark_partition_id

from reachwise.errors import require_at_least
from reachwise.kernels.blocks import blocks_of, pack, unpack, with_columns
from reachwise.llm.batches import binary_array, get_bytes_and_offsets, list_array
from reachwise.llm.words import HashSets, extend
from reachwise.operators.components import EDGES_SCHEMA, spanning_edges
from reachwise.scratch import stage

DIGITS = 8

_BLOCK_ROWS = 2**17

# Probability that the sketch filter rejects two sets at the similarity threshold.
_SKETCH_MISS_PROBABILITY = 1e-7

# Probability that two sets at the threshold share no subtree whose sets are all connected.
_NODE_MISS_PROBABILITY = 1e-4


@dataclass(frozen=True)
class LshForestConfig:
    """Parameters of an LSH forest.

    Attributes:
        trees: Number of trees (sort orders). Each is another chance to pair two similar sets.
        neighbours: A set's neighbourhood is its deepest subtree with at least this many other sets.
        min_depth: Minimum common prefix length for a candidate pair, even in sparse neighbourhoods.
    """

    trees: int = 32
    neighbours: int = 4
    min_depth: int = 2

    def __post_init__(self):
        require_at_least(
            1, trees=self.trees, neighbours=self.neighbours, min_depth=self.min_depth
        )

    def sign(self, sets: HashSets) -> tuple[pa.Array, pa.Array]:
        """Compute each set's label in every tree and its sketch (one extra bit per MinHash)."""
        hashes = extend(_minhashes(sets, self.trees * DIGITS), 0)
        labels = hashes.astype(np.uint8).view(np.int64)
        sketches = np.packbits(hashes >> 63, axis=1)
        offsets = np.arange(len(sets.offsets)) * self.trees
        return list_array(labels.ravel(), offsets), binary_array(
            sketches.ravel(), offsets
        )

    def connected_depth(self, threshold: float) -> int:
        """Return the longest prefix length sets at ``threshold`` very likely share in some tree."""
        for depth in range(DIGITS, self.min_depth, -1):
            if (1 - threshold**depth) ** self.trees <= _NODE_MISS_PROBABILITY:
                return depth
        return self.min_depth

    def candidates(self, signatures_df: DataFrame, threshold: float) -> DataFrame:
        """Return candidate edges that connect each set to its neighbours in every tree.

        All sets in a subtree at :meth:`connected_depth` are linked as a chain of adjacent rows, so
        two of them stay connected however many less similar sets sort between them. Other neighbour
        pairs are dropped if their sketches rule out a similarity of ``threshold``.

        Args:
            signatures_df: A materialized table of ``node``, ``size``, ``labels`` and ``sketch``.
        """
        max_hamming = _sketch_tolerance(self.trees * DIGITS, threshold)
        depth = self.connected_depth(threshold)

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._scan(batches, max_hamming, depth)

        def scan_boundaries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            boundaries = (
                unpack(packed) for batch in batches for packed in batch["rim"]
            )
            return scan_partition(
                batch for table in boundaries for batch in table.to_batches()
            )

        keys = ("tree", "label", "size", "node")
        leaves_df = signatures_df.select(
            "node", "size", "sketch", posexplode("labels").alias(*keys[:2])
        )
        sorted_df = (
            leaves_df.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("size")
        )
        edges_df = sorted_df.mapInArrow(scan_partition, f"{EDGES_SCHEMA}, rim binary")
        edges_df = stage(
            edges_df.withColumn("range", spark_partition_id()), "neighbours"
        )
        # Find neighbours across partitions by rescanning a few boundary rows from each one.
        boundary_df = (
            edges_df.where(col("rim").isNotNull())
            .repartition(1)
            .sortWithinPartitions("range")
        )
        boundary_edges_df = boundary_df.mapInArrow(
            scan_boundaries, f"{EDGES_SCHEMA}, rim binary"
        )
        return (
            edges_df.select("a", "b").union(boundary_edges_df.select("a", "b")).dropna()
        )

    def _scan(
        self, batches: Iterable[pa.RecordBatch], max_hamming: int, depth: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a sorted partition, then its boundary rows packed into ``rim``."""
        head, tail = None, []
        for block in blocks_of(batches, _BLOCK_ROWS):
            rows = pa.concat_tables([*tail, block])
            edges = self._neighbour_edges(rows, max_hamming, depth)
            yield from with_columns(
                edges, rim=pa.nulls(len(edges), pa.binary())
            ).to_batches()
            if head is None:
                head = rows[: self.neighbours]
                rows = rows[self.neighbours :]
            tail = [rows[-self.neighbours :]]
        if head is not None:
            null_node = pa.nulls(1, pa.int64())
            boundary = pack(pa.concat_tables([head, *tail]))
            yield pa.record_batch({"a": null_node, "b": null_node, "rim": [boundary]})

    def _neighbour_edges(
        self, rows: pa.Table, max_hamming: int, depth: int
    ) -> pa.Table:
        labels = rows["label"].to_numpy().view(np.uint64)
        left, right = self.neighbour_pairs(rows["tree"].to_numpy(), labels)
        same_prefix = (labels[left] ^ labels[right]) < 256 ** (DIGITS - depth)
        sketches = get_bytes_and_offsets(rows["sketch"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        is_similar = (
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
            <= max_hamming
        )
        nodes = rows["node"].to_numpy()
        is_candidate = same_prefix | is_similar
        return spanning_edges(nodes[left[is_candidate]], nodes[right[is_candidate]])

    def neighbour_pairs(
        self, tree: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs matching each sorted row with the nearest rows in its neighbourhood.

        Neighbourhood depth is adaptive: long prefixes in dense regions, short ones in sparse ones.
        Adjacent rows sharing at least ``min_depth`` digits are always paired, which connects the
        neighbourhoods of a large cluster.
        """
        label = label.view(np.uint64)
        place_values = 256 ** np.arange(DIGITS, dtype=np.uint64)
        next_lcp, prev_lcp = np.zeros((2, self.neighbours, len(label)), np.int8)
        for step in range(1, self.neighbours + 1):
            suffix_len = np.searchsorted(
                place_values, label[:-step] ^ label[step:], side="right"
            )
            common_prefix_len = np.where(
                tree[:-step] == tree[step:], DIGITS - suffix_len, 0
            )
            next_lcp[step - 1, :-step] = prev_lcp[step - 1, step:] = common_prefix_len
        steps, left = np.nonzero(next_lcp >= self.min_depth)
        right = left + steps + 1
        depth = np.sort(np.concatenate([next_lcp, prev_lcp]), axis=0)[-self.neighbours]
        is_neighbour = (steps == 0) | (
            next_lcp[steps, left] >= np.minimum(depth[left], depth[right])
        )
        return left[is_neighbour], right[is_neighbour]


def _minhashes(sets: HashSets, num_perm: int) -> np.ndarray:
    """Compute MinHash signatures using ``num_perm`` permutations of the odd 32-bit integers."""
    non_empty = np.diff(sets.offsets) > 0
    starts = sets.offsets[:-1][non_empty]
    values = sets.hashes.astype(np.uint32) | 1
    multipliers = (
        extend(np.arange(1, num_perm + 1, dtype=np.uint64), 0).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(non_empty), num_perm), np.uint64)
    for index, multiplier in enumerate(multipliers):
        values *= multiplier
        signatures[non_empty, index] = np.minimum.reduceat(values, starts)
    return signatures


def _sketch_tolerance(n_bits: int, similarity: float) -> int:
    """Return a high-probability upper bound on sketch Hamming distance at this similarity."""
    p_mismatch, cdf = (1 - similarity) / 2, 0.0
    for k in range(n_bits):
        cdf += math.comb(n_bits, k) * p_mismatch**k * (1 - p_mismatch) ** (n_bits - k)
        if cdf >= 1 - _SKETCH_MISS_PROBABILITY:
            return k
    return n_bits
