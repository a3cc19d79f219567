"""Brute-force reference implementations of the clustering algorithms, using distance matrices."""

import math
import re
from typing import NamedTuple

import numpy as np


class Points(NamedTuple):
    """An ordered list of weighted points."""

    ids: np.ndarray
    coords: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, coords, weights=None):
        coords = np.array(coords, float).reshape(len(coords), -1)
        weights = np.ones(len(coords), int) if weights is None else np.array(weights)
        return cls(np.arange(len(coords)), coords, weights)

    @classmethod
    def joined(cls, parts):
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices):
        return Points(self.ids[indices], self.coords[indices], self.weights[indices])

    @property
    def size(self):
        return len(self.ids)


def make_lattice_points(seed, size, dimension=2, max_weight=None):
    """Generate synthetic lattice clusters with many ties and duplicates, outliers and id gaps."""
    rng = np.random.default_rng(seed)
    centers = rng.integers(-30, 30, (4, dimension))
    coords = centers[rng.integers(0, 4, size)] + rng.integers(-4, 5, (size, dimension))
    is_outlier = rng.random(size) < 0.05
    coords[is_outlier] = rng.integers(-200, 200, (is_outlier.sum(), dimension))
    weights = (
        np.ones(size, int)
        if max_weight is None
        else rng.integers(0, max_weight + 1, size)
    )
    return Points(2**40 + np.cumsum(rng.integers(1, 4, size)), coords / 4, weights)


def pairwise_distances(left, right):
    squared_dists = np.zeros((len(left), len(right)))
    with np.errstate(over="ignore"):
        for axis in range(left.shape[1]):
            squared_dists += (left[:, axis, None] - right[:, axis]) ** 2
    return np.sqrt(squared_dists)


def ball_weights(centers, points, radius):
    chunks = np.array_split(centers, len(centers) // 500 + 1)
    in_range = (pairwise_distances(chunk, points.coords) <= radius for chunk in chunks)
    return np.concatenate([mask @ points.weights for mask in in_range])


def find_nearest_centers(points, centers):
    """Return the index of each point's nearest center and the distance to it."""
    dists = pairwise_distances(points.coords, centers)
    return dists.argmin(axis=1), dists.min(axis=1)


def objective(points, centers, z):
    return float(np.sort(find_nearest_centers(points, centers)[1])[-z - 1])


def flag_outliers(dists, z):
    is_outlier = np.zeros(len(dists), bool)
    is_outlier[np.argsort(-dists, kind="stable")[:z]] = True
    return is_outlier


def farthest_first_traversal(points, size):
    """Select centers farthest-first, each with the total weight of the points nearest to it."""
    selected = []
    min_dists = np.full(points.size, np.inf)
    while len(selected) < size and min_dists.max() > 0:
        selected.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, find_nearest_centers(points, points.coords[selected[-1:]])[1]
        )
    assignments, _ = find_nearest_centers(points, points.coords[selected])
    weights = [
        points.weights[assignments == rank].sum() for rank in range(len(selected))
    ]
    return points.take(selected)._replace(weights=np.array(weights))


def split_into_shards(points, count):
    return {
        int(s): points.take(points.ids % count == s)
        for s in np.unique(points.ids % count)
    }


def build_coreset(points, size, num_shards):
    return Points.joined(
        farthest_first_traversal(shard, size)
        for shard in split_into_shards(points, num_shards).values()
    )


def half_min_distance(coords):
    dists = pairwise_distances(coords, coords)[np.triu_indices(len(coords), 1)]
    return float(dists.min() / 2) if len(dists) else 0.0


class Cover(NamedTuple):
    radius: float
    centers: Points
    ball_weights: list
    uncovered: list


def cover(points, k, radius, alpha, dists=None):
    dists = pairwise_distances(points.coords, points.coords) if dists is None else dists
    in_ball = dists <= (1 + 2 * alpha) * radius
    weights = points.weights.copy()
    selected, scores, uncovered = [], [], []
    while len(selected) < k and weights.sum() > 0:
        candidate_scores = np.einsum("ij,j->i", in_ball, weights)
        selected.append(candidate_scores.argmax())
        weights[dists[selected[-1]] <= (3 + 4 * alpha) * radius] = 0
        scores.append(candidate_scores.max())
        uncovered.append(weights.sum())
    return Cover(radius, points.take(selected), scores, uncovered)


def search(points, k, z, alpha):
    """Return the cover for each radius guess, ending with the accepted one."""
    dists = pairwise_distances(points.coords, points.coords)
    prefix_size = k + z + 1
    distinct_coords = np.array(list(dict.fromkeys(map(tuple, points.coords))))
    guesses = [
        cover(points, k, half_min_distance(points.coords[:prefix_size]), alpha, dists)
    ]
    while guesses[-1].uncovered[-1] > z:
        radius = 2 * guesses[-1].radius or half_min_distance(
            distinct_coords[:prefix_size]
        )
        guesses.append(cover(points, k, radius, alpha, dists))
    return guesses


def two_round(points, k, z, num_shards):
    return search(build_coreset(points, k + z + 1, num_shards), k, z, alpha=2)


def best_exchange(points, centers, k, z):
    """Return the lowest objective from adding one center, or swapping one if there are k."""
    dists = pairwise_distances(points.coords, centers)
    best = np.inf
    subsets = (
        [np.delete(dists, i, axis=1) for i in range(k)]
        if len(centers) == k
        else [dists]
    )
    min_dists = [subset.min(axis=1, initial=np.inf) for subset in subsets]
    for candidates in np.array_split(points.coords, points.size // 200 + 1):
        new_dists = pairwise_distances(candidates, points.coords)
        objectives = (
            np.partition(np.minimum(new_dists, d), -z - 1)[:, -z - 1] for d in min_dists
        )
        best = min(best, *map(np.min, objectives))
    return best


def density_clusters(points, radius, min_points):
    """Return each point's DBSCAN role and cluster, using a flood fill from each core point."""
    dist_rows = (
        pairwise_distances(position[None], points.coords)[0]
        for position in points.coords
    )
    neighbors = [
        (np.flatnonzero(row <= radius), row[row <= radius]) for row in dist_rows
    ]
    is_core = np.array([len(indices) >= min_points for indices, _ in neighbors])
    labels = np.full(points.size, -1)
    for start in np.flatnonzero(is_core):
        stack = [start] if labels[start] < 0 else []
        while stack:
            indices, _ = neighbors[stack.pop()]
            unvisited = indices[is_core[indices] & (labels[indices] < 0)]
            labels[unvisited] = points.ids[start]
            stack += unvisited.tolist()
    result = []
    for point_id, is_core_point, (indices, dists) in zip(
        points.ids, is_core, neighbors
    ):
        indices, dists = indices[is_core[indices]], dists[is_core[indices]]
        role = "core" if is_core_point else "border" if len(indices) else "noise"
        cluster_id = labels[indices[dists.argmin()]] if len(indices) else None
        result.append({"point_id": point_id, "role": role, "cluster_id": cluster_id})
    return result


def figures(guesses):
    return {
        "num_centers": guesses[-1].centers.size,
        "initial_guess": guesses[0].radius,
        "final_guess": guesses[-1].radius,
        "num_guesses": len(guesses),
        "uncovered_weight": guesses[-1].uncovered[-1],
    }


def build_center_rows(guesses, points=None, z=None, **constants):
    """Return one row per accepted center, with all metrics that a query might report."""
    centers, metrics = guesses[-1].centers, {**figures(guesses), **constants}
    if points is not None:
        metrics |= {
            "n": points.size,
            "z": z,
            "objective": objective(points, centers.coords, z),
        }
    return [
        {"center_rank": rank, "point_id": i, **metrics}
        for rank, i in enumerate(centers.ids)
    ]


def parse_points(lines, dimension):
    number_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    coords_by_id = {}
    for point_id, line in enumerate(lines):
        tokens = line.rstrip(",").split(",")
        if len(tokens) == dimension and all(map(number_pattern.fullmatch, tokens)):
            if all(math.isfinite(float(token)) for token in tokens):
                coords_by_id[point_id] = list(map(float, tokens))
    return Points.of(list(coords_by_id.values()))._replace(
        ids=np.array(list(coords_by_id))
    )
