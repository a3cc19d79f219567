"""Inner products and top-k selection over a bit-sliced index of integer vectors.

Slice ``b`` of an attribute is a bitmap with bit ``b`` of that attribute for every row. One
operation on a machine word therefore processes 64 rows.
"""

from typing import NamedTuple, Self

import numpy as np


class BitSlices(NamedTuple):
    """A bit-sliced index over a block of integer vectors.

    ``slices[attribute, bit]`` is a bitmap of that bit of each value minus ``floors[attribute]``.
    """

    slices: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Build the index from a matrix of 64-bit integers with one row per vector."""
        mins = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors - mins).view(np.uint64).T)
        n_bits = max(1, int(deltas.max()).bit_length())
        return cls(
            np.stack([pack_bitmap(deltas >> bit & 1 == 1) for bit in range(n_bits)], 1),
            mins,
        )

    def inner_products(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Return each row's inner product with ``query`` as bit slices and an offset to add.

        Each set bit of a query component contributes the attribute's slices, shifted. A negative
        component contributes their complement, which the offset corrects for.
        """
        n_attributes, n_bits, n_words = self.slices.shape
        query = query[:n_attributes]
        magnitudes = np.abs(query).view(np.uint64)
        shifts = np.arange(int(magnitudes.max(initial=0)).bit_length(), dtype=np.uint64)
        shift, attribute = np.nonzero(magnitudes >> shifts[:, None] & 1)
        sign_masks = np.where(query[attribute, None] < 0, ~np.uint64(0), np.uint64(0))

        sums, carries = [], []
        while carries or len(sums) < len(shifts) + n_bits - 1:
            terms = slice(
                *np.searchsorted(shift, [len(sums) - n_bits + 1, len(sums) + 1])
            )
            addends = self.slices[attribute[terms], len(sums) - shift[terms]]
            addends ^= sign_masks[terms]
            bit_slice, carries = _add_bitmaps(
                np.concatenate([addends, *carries]), n_words
            )
            sums.append(bit_slice)
        offset = sum(
            weight * (min_value + (2**n_bits - 1) * (weight < 0))
            for weight, min_value in zip(query.tolist(), self.floors.tolist())
        )
        return sums, offset

    def top(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        """Return the top ``k`` eligible rows by inner product, along with their products.

        Slices are scanned from the most significant bit down, tracking the rows already selected
        and those still tied at the cutoff. Ties left after the last slice are broken by row order.
        """
        product_slices, offset = self.inner_products(query)
        tied = pack_bitmap(eligible)
        selected = np.zeros_like(tied)
        for bit_slice in reversed(product_slices):
            higher = tied & bit_slice
            if np.bitwise_count(selected | higher).sum() > k:
                tied = higher
            else:
                selected = selected | higher
                tied = tied & ~bit_slice
        rows = np.concatenate([_set_bit_indices(selected), _set_bit_indices(tied)])[:k]
        products = np.full(len(rows), offset, object)
        for bit, bit_slice in enumerate(product_slices):
            products[bit_slice.view(np.uint8)[rows >> 3] >> (rows & 7) & 1 == 1] += (
                1 << bit
            )
        return rows, products.tolist()


def pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(mask, axis=-1, bitorder="little")
    padded = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    padded[..., : packed.shape[-1]] = packed
    return padded.view(np.uint64)


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _add_bitmaps(
    bitmaps: np.ndarray, n_words: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight with carry-save adders. Return the sum bitmap and all carries."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0] if len(bitmaps) else np.zeros(n_words, np.uint64), carries
