"""License notices inside documents: retrieved by MinHash bands, verified by containment."""

import math
import random
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    split,
    transform,
    xxhash64,
)

from reachwise.errors import InputError
from reachwise.frames import prepare_lookup_table
from reachwise.llm.expressions import bind_once, positions

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = 4

# Wherever a run of this many shingles starts, one window holds all of it.
PIECE_SHINGLES = WINDOW_SHINGLES - WINDOW_STRIDE + 1

# Bands are made as selective as this many hash functions allow.
_HASH_BUDGET = 128


class LshBanding(NamedTuple):
    """Two sets collide if, in any of ``bands`` bands, all ``rows`` of their MinHashes agree."""

    bands: int
    rows: int

    def miss_probability(self, similarity: float) -> float:
        """Return the chance that two sets of this Jaccard similarity collide in no band."""
        return (1 - similarity**self.rows) ** self.bands


def plan_bands(similarity: float, max_miss: float) -> LshBanding:
    """Return bands that miss sets of this similarity with a chance of at most ``max_miss``."""

    def enough(rows: int) -> LshBanding:
        return LshBanding(
            math.ceil(math.log(max_miss) / math.log1p(-(similarity**rows))), rows
        )

    rows = 1
    while math.prod(enough(rows + 1)) <= _HASH_BUDGET:
        rows += 1
    return enough(rows)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    max_miss: float = 1e-4,
) -> DataFrame:
    """Return one row for each template that a document contains.

    Texts are compared as three-word shingles, without case and punctuation. Documents are cut into
    overlapping windows and templates into pieces that fit a window. A window retrieves the
    templates with which it shares a MinHash band, and each is then verified on the whole text.

    Args:
        templates: ``template``, ``license`` and ``text``, such as ``common_notices``. Repeated rows
            count once, and texts of fewer than three words match nothing.
        min_containment: The share of a template's distinct shingles that a document must hold.
        max_miss: The highest chance of not retrieving a notice, as long as the shingles that are
            left of each of its pieces stand together. The bands follow from this.

    Returns:
        ``doc_id``, ``license``, ``template``, ``shared_shingles`` and ``containment``. Rows are
        scanned independently, so null and repeated ids carry over. Null and empty texts match
        nothing, and other columns are ignored.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss < 1):
        raise InputError("min_containment must be in (0, 1] and max_miss in (0, 1)")
    text = col("text")
    templates = templates.select("template", "license", "text").distinct()
    templates = templates.withColumn("template_key", xxhash64(text))
    pieces = templates.select(
        "template_key", explode(_template_pieces(text)).alias("hashes")
    )
    banding = plan_bands(_jaccard_lower_bound(pieces, min_containment), max_miss)
    index = prepare_lookup_table(_band_keys(pieces, "template_key", banding).distinct())

    # Keys only carry candidates to the verification, so their collisions cannot cause a match.
    keyed = documents.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("row_key")
    )
    windows = keyed.select("row_key", explode(_shingle_windows(text)).alias("hashes"))
    hits = _band_keys(windows, "row_key", banding).join(index, "band_key")
    retrieved = hits.groupBy("row_key").agg(
        collect_set("template_key").alias("template_keys")
    )

    wanted = templates.select(
        "template_key",
        "template",
        "license",
        array_distinct(_shingles(text)).alias("wanted"),
    )
    candidates = (
        keyed.join(prepare_lookup_table(retrieved), "row_key")
        .select("doc_id", _shingles(text).alias("held"), "template_keys")
        .select("doc_id", "held", explode("template_keys").alias("template_key"))
        .join(
            prepare_lookup_table(wanted, row_width=_max_array_size(wanted, "wanted")),
            "template_key",
        )
    )
    shared = F.size(array_intersect("held", "wanted"))
    containment = (shared / F.size("wanted")).alias("containment")
    matches = candidates.select(
        "doc_id", "license", "template", shared.alias("shared_shingles"), containment
    )
    return matches.where(col("containment") >= min_containment)


def _max_array_size(frame: DataFrame, arrays: str) -> int:
    return max(frame.agg(F.max(F.size(arrays))).first()[0] or 0, 1)


def _map_word_ngrams(text: Column, combine: Callable[..., Column]) -> Column:
    def runs(words: Column) -> Column:
        return transform(
            positions(F.size(words) - SHINGLE_WORDS + 1),
            lambda start: combine(
                *(words[start + step] for step in range(SHINGLE_WORDS))
            ),
        )

    return bind_once(array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), ""), runs)


def _shingles(text: Column) -> Column:
    return _map_word_ngrams(text, lambda *words: concat_ws(" ", *words))


def _shingle_windows(text: Column) -> Column:
    """Return overlapping windows of shingle hashes, which together cover the whole text."""

    def cut(hashes: Column) -> Column:
        later = ceil((F.size(hashes) - WINDOW_SHINGLES) / WINDOW_STRIDE).cast("int")
        count = least(F.size(hashes), greatest(later + 1, lit(1)))
        return transform(
            positions(count),
            lambda n: F.slice(hashes, n * WINDOW_STRIDE + 1, WINDOW_SHINGLES),
        )

    return bind_once(_map_word_ngrams(text, F.hash), cut)


def _template_pieces(text: Column) -> Column:
    """Return a template's shingle hashes, cut into pieces of nearly equal size."""

    def cut(hashes: Column) -> Column:
        count = ceil(F.size(hashes) / PIECE_SHINGLES)

        def start(piece: Column) -> Column:
            return (piece * F.size(hashes) / count).cast("int")

        return transform(
            positions(count),
            lambda n: F.slice(hashes, start(n) + 1, start(n + 1) - start(n)),
        )

    return bind_once(_map_word_ngrams(text, F.hash), cut)


def _jaccard_lower_bound(pieces: DataFrame, containment: float) -> float:
    """Return the Jaccard similarity that some window and some piece reach in every match.

    If a text holds a share of a template, it holds at least that share of one of its pieces.
    """
    size = F.size(array_distinct("hashes"))
    shared = ceil(size * containment)
    lowest = pieces.agg(F.min(shared / (WINDOW_SHINGLES + size - shared))).first()[0]
    return lowest or PIECE_SHINGLES / WINDOW_SHINGLES


def _band_keys(sets: DataFrame, owner: str, banding: LshBanding) -> DataFrame:
    """Return ``owner`` and a ``band_key`` for each band of each small array of ``hashes``.

    Bands become rows and shingles become columns, which keeps the work in generated code.
    """
    draw = random.Random(0)
    multipliers = lit(
        [
            [draw.getrandbits(31) | 1 for _ in range(banding.rows)]
            for _ in range(banding.bands)
        ]
    )
    shingles = {
        f"shingle_{slot}": coalesce(get("hashes", slot), get("hashes", 0), lit(0))
        for slot in range(WINDOW_SHINGLES)
    }
    spread = sets.select(
        owner, *(value.cast("long").alias(n) for n, value in shingles.items())
    )
    banded = spread.select("*", posexplode(multipliers).alias("band", "multipliers"))

    def minhash(row: int) -> Column:
        multiplier = col("multipliers")[row]
        return least(
            *((col(name) * multiplier).bitwiseAND(2**32 - 1) for name in shingles)
        )

    key = xxhash64("band", *map(minhash, range(banding.rows)))
    return banded.select(owner, key.alias("band_key"))
