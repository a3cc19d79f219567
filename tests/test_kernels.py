"""Check that pruning in the NumPy kernels does not change their results."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reachwise.kernels.blocks import blocks_of
from reachwise.kernels.cells import is_cover_infeasible, finest_cells
from reachwise.kernels.neighbours import Nearest, ball_sums, spatial_order
from tests import brute_force as slow
from tests.brute_force import Points, make_lattice_points

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
seeds = st.integers(0, 2**32)
dimensions = st.integers(1, 4)
# Scale 0.1 puts distances within rounding error of the radius; the extremes underflow or overflow.
scales = st.sampled_from([1, 0.1, 1e-170, 1e153])


def make_spatially_sorted_points(seed, num_points, dimension, scale):
    points = make_lattice_points(seed, num_points, dimension, max_weight=5)
    points = points._replace(coords=points.coords * scale)
    return points.take(spatial_order(points.coords.T))


@hypothesis_settings
@given(seeds, dimensions, scales, st.sampled_from([0, 0.25, 1.25, 10, 500]))
def test_ball_sums(seed, dimension, scale, radius):
    centers = make_spatially_sorted_points(seed, 301, dimension, scale)
    points = make_spatially_sorted_points(seed, 777, dimension, scale)
    actual = ball_sums(
        centers.coords.T, points.coords.T, points.weights, radius * scale
    )
    assert np.array_equal(
        actual, slow.ball_weights(centers.coords, points, radius * scale)
    )


@hypothesis_settings
@given(seeds, dimensions, scales, st.sampled_from(["scan", "search"]), st.booleans())
def test_nearest_across_center_batches(seed, dimension, scale, method, runner_up):
    points = make_spatially_sorted_points(seed, 301, dimension, scale)
    centers = make_spatially_sorted_points(seed, 500, dimension, scale)
    actual = Nearest.unknown(points.size, runner_up)
    for batch in map(centers.take, (slice(200, None), slice(1), slice(1, 200))):
        getattr(actual, method)(points.coords.T, batch.coords.T, batch.ids)
    centers = centers.take(np.argsort(centers.ids))
    distances = slow.pairwise_distances(points.coords, centers.coords)
    assert np.array_equal(actual.center_id, centers.ids[distances.argmin(axis=1)])
    assert np.array_equal(actual.distance, distances.min(axis=1))
    assert not runner_up or np.array_equal(actual.runner_up, np.sort(distances)[:, 1])


@hypothesis_settings
@given(seeds, dimensions, scales, st.integers(1, 60))
def test_merged_cell_summaries_match_full_summary(seed, dimension, scale, capacity):
    def summarize(points, *level):
        points = points.take(np.argsort(points.ids))
        first_indices, weights, level = finest_cells(
            points.coords.T, points.weights, capacity, *level
        )
        return points.take(first_indices)._replace(weights=weights), level

    points = make_spatially_sorted_points(seed, 200, dimension, scale)
    partial_summaries, levels = zip(
        summarize(points.take(slice(70))), summarize(points.take(slice(70, None)))
    )
    merged, level = summarize(Points.joined(partial_summaries), max(levels))
    expected, expected_level = summarize(points)
    assert level == expected_level and expected.size <= capacity
    assert dict(zip(merged.ids, merged.weights)) == dict(
        zip(expected.ids, expected.weights)
    )


@hypothesis_settings
@given(
    seeds, st.integers(2, 14), st.integers(0, 12), st.sampled_from([0, 0.5, 2, 6, 20])
)
def test_is_cover_infeasible_has_no_false_positives(seed, capacity, z, radius):
    points = make_lattice_points(seed, 14, max_weight=3)
    first_indices, weights, level = finest_cells(
        points.coords.T, points.weights, capacity
    )
    if is_cover_infeasible(
        points.coords[first_indices].T, weights, level, 2, z, radius
    ):
        for centers in itertools.combinations(points.coords, 2):
            assert (
                points.weights[
                    slow.find_nearest_centers(points, np.array(centers))[1] > radius
                ].sum()
                > z
            )


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=8), st.integers(1, 12))
def test_blocks_preserve_rows_and_respect_size_limit(batch_sizes, max_rows):
    counter = itertools.count()
    arrays = [
        pa.array(itertools.islice(counter, batch_size), pa.int64())
        for batch_size in batch_sizes
    ]
    blocks = list(
        blocks_of((pa.record_batch([array], ["n"]) for array in arrays), max_rows)
    )
    assert all(0 < block.num_rows <= max_rows for block in blocks)
    assert [n for block in blocks for n in block["n"].to_pylist()] == list(
        range(sum(batch_sizes))
    )
