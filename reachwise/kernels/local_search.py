"""Local search kernels that cheaply find candidate improvements to validate on the full dataset."""

from typing import NamedTuple

import numpy as np

from reachwise.kernels.neighbours import (
    ball_sums,
    distance_matrix,
    min_box_distance,
    spatial_order,
)

# Maximum swaps evaluated per iteration. The resulting bound prunes most remaining candidates.
_TRIALS = 32
# Maximum candidate points scored at once, which bounds the working memory per center slot.
_BOX_ROWS = 2048


class Exchange(NamedTuple):
    """A center swap: the new center's row and slot, the witness objective and uncovered count."""

    row: int
    bound: float
    missed: int
    slot: int


def best_exchange(
    axes: np.ndarray,
    ids: np.ndarray,
    witnesses: np.ndarray,
    slot_dists: np.ndarray,
    z: int,
    cutoff: float,
) -> Exchange | None:
    """Return the swap that minimizes the objective on the witnesses, if it is below ``cutoff``.

    Ties are broken by fewest uncovered witnesses, then by lowest id and slot. Candidates are
    recursively split into bounding boxes. A box that leaves more than z witnesses uncovered in
    every slot is pruned, since none of its points can do better.

    Args:
        slot_dists: Per witness and slot, the distance to the nearest center in any other slot.
    """
    swaps, stack = [], [np.arange(len(ids))]
    while stack:
        rows = stack.pop()
        radius = np.nextafter(cutoff, 0)
        box_axes = axes.take(rows, axis=1)
        low = box_axes.min(axis=1)
        high = box_axes.max(axis=1)
        outside_radius = min_box_distance(witnesses, witnesses, low, high) > radius
        if (slot_dists[outside_radius] > radius).sum(axis=0).min() > z:
            continue
        if len(rows) > _BOX_ROWS:
            split_axis = (high / 2 - low / 2).argmax()
            is_lower = box_axes[split_axis] < low[split_axis] / 2 + high[split_axis] / 2
            halves = [rows[is_lower], rows[~is_lower]]
            stack += halves if all(map(len, halves)) else np.array_split(rows, 2)
        elif best := _best_exchange_in_box(
            box_axes, ids[rows], witnesses, slot_dists, z, cutoff
        ):
            swaps.append(best._replace(row=int(rows[best.row])))
            # Tighten the cutoff so that later boxes must match or improve on this objective.
            cutoff = np.nextafter(best.bound, np.inf)
    return min(
        swaps, key=lambda swap: (swap.bound, swap.missed, ids[swap.row]), default=None
    )


def _best_exchange_in_box(
    axes: np.ndarray,
    ids: np.ndarray,
    witnesses: np.ndarray,
    slot_dists: np.ndarray,
    z: int,
    cutoff: float,
) -> Exchange | None:
    """Like :func:`best_exchange`, but count uncovered witnesses for every point and slot."""

    def count_uncovered(rows: np.ndarray, radius: float) -> np.ndarray:
        uncovered = (slot_dists > radius).astype(float)
        return uncovered.sum(axis=0) - ball_sums(
            axes.take(rows, axis=1), witnesses, uncovered, radius
        )

    rows, bound = spatial_order(axes), cutoff
    while (
        bound > 0
        and (improves := count_uncovered(rows, np.nextafter(bound, 0)) <= z).any()
    ):
        sampled, slots = (
            idx[:: len(idx) // _TRIALS + 1] for idx in np.nonzero(improves)
        )
        candidate_dists = distance_matrix(witnesses, axes.take(rows[sampled], axis=1))
        bound = np.sort(np.minimum(slot_dists[:, slots], candidate_dists), axis=0)[
            -z - 1
        ].min()
        rows = rows[improves.any(axis=1)]
    if bound == cutoff:
        return None
    counts = count_uncovered(rows, bound)
    tied, slots = np.nonzero(counts == counts.min())
    best = ids[rows[tied]].argmin()
    return Exchange(
        int(rows[tied[best]]), float(bound), int(counts.min()), int(slots[best])
    )


def fit_centroids(
    axes: np.ndarray, weights: np.ndarray, k: int, z: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run trimmed Lloyd iterations with k-means++ seeding; return the cost and centroid axes."""
    rng = np.random.default_rng(seed)
    centroids = axes[:, [rng.choice(len(weights), p=weights / weights.sum())]]
    best_cost = np.inf
    while True:
        distances = distance_matrix(centroids, axes)
        labels = distances.argmin(axis=0)
        min_dists = distances.min(axis=0)
        order = np.argsort(-min_dists)
        inlier_weights = np.empty_like(weights)
        inlier_weights[order] = np.clip(
            np.cumsum(weights[order]) - z, 0, weights[order]
        )
        costs = np.where(inlier_weights > 0, min_dists, 0.0) ** 2 * inlier_weights
        if centroids.shape[1] < k and 0 < costs.sum() < np.inf:
            next_index = rng.choice(len(weights), p=costs / costs.sum())
            centroids = np.column_stack([centroids, axes[:, next_index]])
        elif costs.sum() < best_cost:
            best_cost = costs.sum()
            for i in np.unique(labels[inlier_weights > 0]):
                centroids[:, i] = np.average(
                    axes, axis=1, weights=inlier_weights * (labels == i)
                )
        else:
            return best_cost, centroids
