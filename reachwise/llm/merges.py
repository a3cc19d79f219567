"""Vectorised byte-pair encoding (BPE) merges over batches of text fragments."""

import numpy as np
import pyarrow as pa

from reachwise.errors import InputError
from reachwise.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    offsets_to_parent_indices,
)

ID_TYPE = np.dtype("<u4")

_SLOT_BITS = 20


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return bytes(_SYMBOL_TO_BYTE[symbol] for symbol in token)


def _byte_symbols() -> list[str]:
    """Map visible Latin-1 bytes to themselves, and all other bytes to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


_SYMBOLS = _byte_symbols()
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(_SYMBOLS)}


class BpeMerges:
    """Ranked merge rules from the ``model`` section of a byte-level BPE tokenizer file."""

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            raise InputError("the tokenizer is not a plain BPE model")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if not all(symbol in vocab and symbol + suffix in vocab for symbol in _SYMBOLS):
            raise InputError("the tokenizer lacks a token for some byte")
        self._inner = np.array([vocab[symbol] for symbol in _SYMBOLS], ID_TYPE)
        self._final = np.array([vocab[symbol + suffix] for symbol in _SYMBOLS], ID_TYPE)

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], ID_TYPE
        ).reshape(-1, 3)
        self._merged = merge_table[:, 2].copy()
        self._no_rank = len(merge_table)
        keys = _pair_keys(merge_table[:, 0], merge_table[:, 1])
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        # Open-addressing hash table of ranks, padded so linear probing never has to wrap around.
        self._slots = np.full(2**_SLOT_BITS + len(keys), self._no_rank, np.int32)
        for rank, slot in enumerate(_hash_slots(keys).tolist()):
            while self._slots[slot] != self._no_rank:
                slot += 1
            self._slots[slot] = rank
        self._byte_ranks = self._ranks(
            np.repeat(self._inner, 256), np.tile(self._inner, 256)
        )

    def encode(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment.

        Each iteration applies every fragment's lowest-rank merge to all matching pairs, from left
        to right. Fragments with no merges left leave the working set, making later passes cheaper.
        """
        data, offsets = get_bytes_and_offsets(fragments)
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        ids = self._inner[data]
        fragment_ids = offsets_to_parent_indices(offsets).astype(np.int32)
        ids[last_indices] = self._final[data[last_indices]]
        ranks = self._byte_ranks[data.astype(np.uint16) << 8 | np.roll(data, -1)]
        ranks[last_indices - 1] = self._ranks(ids[last_indices - 1], ids[last_indices])
        ranks[last_indices] = self._no_rank

        finished = [(ids[:0], fragment_ids[:0])]
        while len(ids):
            starts = np.flatnonzero(
                np.append(True, fragment_ids[1:] != fragment_ids[:-1])
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != self._no_rank
            done = np.flatnonzero(~is_active)
            finished.append((ids[done], fragment_ids[done]))
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[pair_starts], is_active[pair_starts + 1] = (
                self._merged[ranks[pair_starts]],
                False,
            )
            ranks[pair_starts] = -1
            active = np.flatnonzero(is_active)
            ids = ids[active]
            fragment_ids = fragment_ids[active]
            ranks = ranks[active]
            self._rank_around(np.flatnonzero(ranks < 0), ids, fragment_ids, ranks)
        ids, fragment_ids = map(np.concatenate, zip(*finished))
        counts = np.bincount(fragment_ids, minlength=len(fragments))
        return binary_array(
            ids[np.argsort(fragment_ids, kind="stable")], counts_to_offsets(counts)
        )

    def _rank_around(self, merged: np.ndarray, ids, fragment_ids, ranks) -> None:
        """Update the ranks of the pairs on both sides of newly merged tokens."""
        ranks[merged] = self._no_rank
        left = np.concatenate([merged[merged > 0] - 1, merged[merged < len(ids) - 1]])
        left = left[fragment_ids[left] == fragment_ids[left + 1]]
        ranks[left] = self._ranks(ids[left], ids[left + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        slots = _hash_slots(keys)
        ranks = self._slots[slots]
        probing = np.flatnonzero((ranks != self._no_rank) & (self._keys[ranks] != keys))
        while len(probing):
            slots[probing] += 1
            found = ranks[probing] = self._slots[slots[probing]]
            probing = probing[
                (found != self._no_rank) & (self._keys[found] != keys[probing])
            ]
        return ranks


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << 32 | right


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> (64 - _SLOT_BITS)).view(np.int64)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs, such as those in "aaaa"."""
    overlaps_previous = np.diff(pair_starts, prepend=-2) == 1
    if not overlaps_previous.any():
        return pair_starts
    run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, pair_starts))
    return pair_starts[(pair_starts - run_start) & 1 == 0]
