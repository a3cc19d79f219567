"""SpotSigs fingerprints: chains of content words that follow common stop words.

Anchor words like "the" and "is" are frequent in prose but rare in menus and tables, so the chains
that follow them capture a document's main content rather than its boilerplate.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reachwise.errors import require_at_least
from reachwise.frames import prepare_lookup_table
from reachwise.llm import linking
from reachwise.llm.batches import (
    map_texts,
    counts_to_offsets,
    offsets_to_parent_indices,
)
from reachwise.llm.expressions import bind_once, document_key
from reachwise.llm.words import (
    HashSets,
    distinct_hashes,
    extend,
    hash_strings,
    split_words,
)
from reachwise.operators.components import connected_components
from reachwise.scratch import stage

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was were be
    der die das den dem ein eine ist sind war
    le la les un une des est sont
    el los las una es son
    """.split())

# Additional stop words in the same languages, skipped when building chains.
FUNCTION_WORDS = frozenset("""
    and as at by for from in it of on or that this to with
    als auf für im mit nicht und von zu
    au dans de du en et par pas pour que qui sur
    al con del no para por se su y
    """.split())


@dataclass(frozen=True)
class SpotSigsConfig:
    """Configuration for SpotSigs signature extraction.

    Words are lower-cased and stripped of leading and trailing ASCII punctuation before comparison.

    Attributes:
        anchors: Words that start a chain. Chains also start at the first word of a text and at
            every word of a text without anchors, so lists and other languages get signatures too.
        skipped: Stop words that, like the anchors, do not count as content words.
        chain_words: Number of content words per chain. Chains may be shorter at the end of a text.
        spot_distance: Stride of a chain, in content words.
        max_gap: In a run of more than this many words without an anchor, every word starts a chain.
            This captures long lists anywhere in a text while ignoring short menus.
    """

    anchors: frozenset[str] = ANCHORS
    skipped: frozenset[str] = FUNCTION_WORDS
    chain_words: int = 3
    spot_distance: int = 1
    max_gap: int = 20

    def __post_init__(self):
        require_at_least(
            1, chain_words=self.chain_words, spot_distance=self.spot_distance
        )
        require_at_least(0, max_gap=self.max_gap)

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct 64-bit signatures of each full text, in a deterministic order.

        Null texts and texts without words produce an empty array.
        """
        return map_texts(
            lambda texts: self.signatures(texts).to_arrow(), "array<bigint>", text
        )

    def signatures(self, texts: pa.Array) -> HashSets:
        """Return the signatures of each text in a batch."""
        words = split_words(texts)
        normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
        normalised = pc.if_else(pc.equal(normalised, ""), words.vocabulary, normalised)

        def is_in(word_set: frozenset[str]) -> np.ndarray:
            mask = pc.is_in(normalised, pa.array(list(word_set), normalised.type))
            return mask.to_numpy(zero_copy_only=False)[words.codes]

        hashes = hash_strings(normalised)[words.codes]
        text_indices = offsets_to_parent_indices(words.offsets)
        is_anchor = is_in(self.anchors)
        is_content = ~is_in(self.anchors | self.skipped)
        is_chain_start = (
            is_anchor
            | (np.diff(counts_to_offsets(is_anchor)[words.offsets]) == 0)[text_indices]
        )
        is_chain_start[words.offsets[words.offsets < len(hashes)]] = True
        run_starts = np.flatnonzero(is_chain_start)
        run_lengths = np.diff(run_starts, append=len(hashes))
        is_chain_start |= np.repeat(
            run_lengths - is_anchor[run_starts] > self.max_gap, run_lengths
        )

        chain_starts = np.flatnonzero(is_chain_start)
        content_offsets = counts_to_offsets(is_content)
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        start = content_offsets[chain_starts + 1]
        end = content_offsets[words.offsets[1:]][text_indices[chain_starts]]
        chains = hashes[chain_starts]
        for step in range(1, self.chain_words + 1):
            positions = start + step * self.spot_distance - 1
            chains = extend(
                chains, content_hashes[np.where(positions < end, positions, -1)]
            )
        return distinct_hashes(chains, np.searchsorted(chain_starts, words.offsets))


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that pairs meeting ``threshold`` have equal or adjacent partition ids."""
    return floor(log(greatest(size, lit(1))) / (1e-6 - math.log(threshold)))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Equal fingerprints score 1, even when empty. The intersection is skipped for pairs that can be
    ruled out by size alone.
    """

    def jaccard(counts: Column) -> Column:
        similarity = counts[0] / (counts[1] - counts[0])
        return when(similarity >= threshold, similarity).otherwise(0.0)

    sizes = F.size(left), F.size(right)
    is_candidate = least(*sizes) / greatest(*sizes, lit(1)) >= max(
        threshold, math.ulp(0)
    )
    overlap_and_total = array(F.size(array_intersect(left, right)), sum(sizes))
    return (
        when(left == right, 1.0)
        .when(is_candidate, bind_once(overlap_and_total, jaccard))
        .otherwise(0)
    )


def group_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``group_id``, the smallest id in its connected component.

    Two documents are connected if the :func:`jaccard_similarity` of their fingerprints is at least
    ``threshold``. Such pairs are in the same or adjacent length partitions and share one of their
    rarest signatures, so only those candidates are compared and the result is exact. Documents
    without words form singleton groups. Null ids sort last, rows with duplicate ids are grouped by
    their own text, and other columns are ignored.
    """
    exact_threshold = linking.exact_threshold(threshold)
    elements = config.fingerprint(col("text")).alias("elements")
    digest = struct(*(xxhash64(lit(seed), "elements") for seed in (0, 1)))
    fingerprints = documents.select(document_key().alias("key"), elements)
    rows = stage(
        fingerprints.withColumns({"size": F.size("elements"), "digest": digest}),
        "spotsigs",
    )
    sets = linking.deduplicate_sets(rows, "elements")

    partition = length_partition(col("size"), threshold)
    postings = _prefix_filter_elements(sets, threshold).select(
        "node", "element", explode(array(partition, partition + 1)).alias("partition")
    )
    postings = stage(postings, "postings")
    min_nodes = postings.groupBy("element", "partition").agg(F.min("node").alias("a"))
    edges = postings.join(prepare_lookup_table(min_nodes), ["element", "partition"])
    neighbourhoods = connected_components(edges.select("a", col("node").alias("b")))
    members = sets.join(neighbourhoods, "node").select(
        "node", col("component").alias("neighbourhood"), "size", "elements"
    )
    components = linking.similarity_components(
        stage(members, "members"), exact_threshold, linking.BLOCK_SETS
    )
    grouped = linking.with_group_keys(rows, sets, components)
    return grouped.select("key.doc_id", col("group_key.doc_id").alias("group_id"))


def _prefix_filter_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: enough of its rarest elements that any similar set must share one.

    Elements unique to one set count towards the prefix but are omitted, as they cannot match.
    """
    exploded = sets.select("node", "size", explode("elements").alias("element"))
    shared_counts = prepare_lookup_table(
        exploded.groupBy("element").count().where(col("count") > 1)
    )
    by_frequency = sort_array(collect_list(struct("count", "element")))["element"]
    min_overlap = ceil(col("size") * threshold - 1e-6)
    prefix = F.slice(
        by_frequency, 1, greatest(count("*") - min_overlap + 1, lit(0)).cast("int")
    )
    prefixes = (
        exploded.join(shared_counts, "element")
        .groupBy("node", "size")
        .agg(prefix.alias("prefix"))
    )
    return prefixes.select("node", "size", explode("prefix").alias("element"))
