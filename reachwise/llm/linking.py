"""Clustering of similar sets: identical sets are deduplicated and edges are verified exactly.

Candidate generation partitions the sets into neighbourhoods. This module finds the exact connected
components of each, without loading a large neighbourhood into one task or enumerating its pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reachwise.errors import InputError
from reachwise.frames import prepare_lookup_table
from reachwise.operators.components import (
    EDGES_SCHEMA,
    connected_components,
    spanning_edges,
)
from reachwise.scratch import stage

BLOCK_SETS = 512

# A set uses one unit of block capacity per this many elements, rounded up.
_NOMINAL_SIZE = 1024

# In a ring of up to this many blocks, every pair of blocks is adjacent.
_COMPLETE_RING = 3

# If the other sets outweigh the main component by this factor, it is cheap to compare them against
# the main component first.
_OUTNUMBERED = 4

_MATRIX_CELLS = 2**22


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold such as 0.85 to a fraction, so that ties compare exactly."""
    if not 0 < threshold <= 1:
        raise InputError(f"threshold must be in (0, 1], got {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def deduplicate_sets(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage each distinct non-empty set with a ``node`` id, minimum ``key`` and ``copies`` count.

    Args:
        rows: One row per document, with its ``key`` and the ``digest`` and ``size`` of its set.
        extra_columns: Additional columns to keep. They must depend only on the set.
    """
    sets = (
        rows.where(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in extra_columns),
        )
    )
    return stage(sets.withColumn("node", monotonically_increasing_id()), "sets")


def with_group_keys(
    rows: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each group's minimum key to the ``rows`` that were passed to :func:`deduplicate_sets`."""
    grouped = (
        sets.join(components, "node", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", "key", coalesce("component", "node").alias("component"))
    )
    grouped = stage(grouped, "groups")
    min_keys = grouped.groupBy("component").agg(F.min("key").alias("group_key"))
    group_keys = grouped.join(prepare_lookup_table(min_keys), "component").select(
        "digest", "group_key"
    )
    labelled = rows.join(prepare_lookup_table(group_keys), "digest", "left")
    return labelled.withColumn("group_key", coalesce("group_key", "key"))


def similarity_components(
    members: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return ``node`` and ``component`` for sets whose similarity to another reaches ``threshold``.

    A small neighbourhood is compared in one pass. A large one is hash-partitioned into a ring of
    blocks, and each block is first compared only with the next, which connects a dense cluster of
    near duplicates in linear time. If the largest component is then a small minority, all other
    sets are compared against it. That connects duplicates that resemble their original but not each
    other, also in linear time. Sets still outside the largest component are compared against every
    block, so no edge is missed.

    Args:
        members: A staged table of ``node``, ``neighbourhood``, ``size`` and sorted ``elements``.
        block_sets: Approximate number of nominal-size sets per block. Does not affect the result.
    """
    block_count = ceil(F.sum(_set_size_units()) / block_sets).alias("blocks")
    large_neighbourhoods = prepare_lookup_table(
        members.groupBy("neighbourhood").agg(block_count).where(col("blocks") > 2)
    )
    ring_size = coalesce("blocks", lit(1))
    block = pmod(xxhash64("node"), ring_size)
    block_pair_ids = array_distinct(array(block, (block + 1) % ring_size))
    blocked_sets = members.join(large_neighbourhoods, "neighbourhood", "left")
    components = connected_components(_links(blocked_sets, block_pair_ids, threshold))

    partially_compared = large_neighbourhoods.where(col("blocks") > _COMPLETE_RING)
    if partially_compared.isEmpty():
        return components
    pending_sets = members.join(partially_compared, "neighbourhood", "semi")
    linkable = stage(_filter_linkable_sets(pending_sets, threshold), "linkable")
    assignments, layout = _plan_component_blocks(linkable, components, block_sets)
    small_main_layout = layout.where(col("outer") > _OUTNUMBERED * col("inner"))
    if not small_main_layout.isEmpty():
        new_edges = _find_remaining_edges(
            pending_sets, assignments, small_main_layout, threshold, main_only=True
        )
        components = connected_components(new_edges.union(components))
        assignments, layout = _plan_component_blocks(linkable, components, block_sets)
    if layout.isEmpty():
        return components
    new_edges = _find_remaining_edges(
        pending_sets, assignments, layout, threshold, main_only=False
    )
    return connected_components(new_edges.union(components))


def _set_size_units() -> Column:
    return ceil(col("size") / _NOMINAL_SIZE)


def _plan_component_blocks(
    linkable: DataFrame, components: DataFrame, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``component`` and the block layout of each multi-component neighbourhood.

    A layout holds the largest component (``main``), its block count (``inner``) and the block count
    of the remaining sets (``outer``).
    """
    assignments = linkable.join(components, "node", "left")
    assignments = stage(
        assignments.withColumn("component", coalesce("component", "node")), "crowds"
    )
    component_sizes = assignments.groupBy("neighbourhood", "component").agg(
        F.sum(_set_size_units()).alias("room")
    )
    layout = component_sizes.groupBy("neighbourhood").agg(
        max_by("component", struct("room", "component")).alias("main"),
        ceil(F.max("room") / block_sets).alias("inner"),
        ceil((F.sum("room") - F.max("room")) / block_sets).alias("outer"),
    )
    return assignments, prepare_lookup_table(layout.where(col("outer") > 0))


def _find_remaining_edges(
    sets: DataFrame,
    assignments: DataFrame,
    layout: DataFrame,
    threshold: Fraction,
    main_only: bool,
) -> DataFrame:
    """Compare sets outside each main component with it if ``main_only``, or else with all sets."""
    main_blocks = col("inner")
    other_blocks = col("outer")
    node_hash = xxhash64("node")
    # Main component blocks are numbered last and are paired only with blocks outside it.
    in_main = col("component") == col("main")
    block = when(in_main, other_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    paired_blocks = when(in_main, sequence(lit(0), other_blocks - 1)).otherwise(
        sequence(other_blocks if main_only else lit(0), other_blocks + main_blocks - 1)
    )
    block_pair_ids = transform(
        paired_blocks,
        lambda other: greatest(block, other) * other_blocks + least(block, other),
    )
    blocked_sets = sets.select("node", "elements").join(
        assignments.join(layout, "neighbourhood"), "node"
    )
    return _links(blocked_sets, block_pair_ids, threshold)


def _filter_linkable_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter out sets with too many exclusive elements to reach ``threshold`` with any other."""
    exclusive_counts = (
        sets.select("node", explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    stats = sets.select("node", "neighbourhood", "size").join(
        exclusive_counts, "node", "left"
    )
    return stats.where(
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )


def _links(members: DataFrame, meetings: Column, threshold: Fraction) -> DataFrame:
    """Replicate sets to the block pairs in ``meetings`` and return spanning edges for each pair."""

    def find_edges(sets: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(sets["elements"]).to_numpy().astype(np.int64)
        intersection = _intersection_sizes(
            pc.list_flatten(sets["elements"]).to_numpy(), sizes
        )
        union = sizes[:, None] + sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        src, dst = np.nonzero(np.triu(is_similar, 1))
        nodes = sets["node"].to_numpy()
        return spanning_edges(nodes[src], nodes[dst])

    replicated = members.select(
        "neighbourhood", explode(meetings).alias("meeting"), "node", "elements"
    )
    return replicated.groupBy("neighbourhood", "meeting").applyInArrow(
        find_edges, EDGES_SCHEMA
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, using binary matrix products."""
    _, codes, frequencies = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared, num_sets = frequencies > 1, len(sizes)
    rows = np.repeat(np.arange(num_sets), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    chunk_width = max(1, min(_MATRIX_CELLS // num_sets, is_shared.sum()))
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((num_sets, chunk_width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
