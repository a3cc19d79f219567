"""Radius searches: the radii at which the greedy cover is tried, and which attempts are reported.

A search accesses its points only through :class:`CoverProblem`, so the same search works for a
block inside a task and for a table that is processed by Spark jobs.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol

from reachwise.kernels.greedy import CenterChoice

# The tight search stops when a failed and an accepted radius are within this factor.
TIGHT_STEP = 1.05


class CoverProblem(Protocol):
    """An ordered set of weighted points to cover.

    Attributes:
        covers_at_once: How many covers can be batched at about the cost of running one.
    """

    num_points: int
    total_weight: int
    covers_at_once: int

    def closest_pair(self, count: int, distinct: bool) -> float:
        """Return the minimum pairwise distance among the first ``count`` points.

        If ``distinct``, use distinct positions instead. Return 0 if there is only one.
        """

    def is_hopeless(self, k: int, z: int, cover_radius: float) -> bool:
        """Return true only if no k centers with this radius leave at most weight z uncovered."""

    def cover(
        self, k: int, ball_radius: float, cover_radius: float
    ) -> list[CenterChoice]:
        """Run the greedy cover."""

    def covers(
        self, k: int, radii: Sequence[tuple[float, float]]
    ) -> list[list[CenterChoice]]:
        """Run the greedy cover for several (ball radius, cover radius) pairs."""


class CoverAttempt(NamedTuple):
    """The result of the greedy cover at one radius of a search."""

    guess_no: int
    radius: float
    initial_guess: float
    choices: list[CenterChoice]


RadiusSearch = Callable[..., Iterator[CoverAttempt]]


def _ball_and_cover_radii(radius: float, alpha: float) -> tuple[float, float]:
    """Return the ball and cover radii; ``alpha`` widens them to allow for coreset error."""
    return (1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius


def at_radius(
    problem: CoverProblem, k: int, radius: float, alpha: float
) -> Iterator[CoverAttempt]:
    """Yield a single cover attempt at the given radius."""
    yield CoverAttempt(
        1, radius, radius, problem.cover(k, *_ball_and_cover_radii(radius, alpha))
    )


def _iter_radius_guesses(
    problem: CoverProblem, count: int, from_zero: bool
) -> Iterator[float]:
    radius = 0.0 if from_zero else problem.closest_pair(count, distinct=False) / 2
    if radius == 0:
        # Duplicate positions give a radius of 0, which doubling would never increase.
        yield radius
        radius = max(problem.closest_pair(count, distinct=True) / 2, math.ulp(0.0))
    while True:
        yield radius
        radius *= 2


def doubling(
    problem: CoverProblem,
    k: int,
    z: int,
    alpha: float,
    from_zero: bool = False,
    trace: bool = False,
    only: int | None = None,
) -> Iterator[CoverAttempt]:
    """Double the radius until at most weight z stays uncovered, and yield the accepted attempt.

    The first guess is half the minimum distance among the first k+z+1 points. Guesses that provably
    fail are counted but not run. Nothing is yielded if the total weight is at most z.

    Args:
        from_zero: Use 0 as the first guess.
        trace: Run and yield every attempt up to the accepted one.
        only: Run and yield only the attempt with this number.
    """
    if problem.total_weight <= z:
        return
    guesses = _iter_radius_guesses(problem, k + z + 1, from_zero)
    initial_guess = next(guesses)
    numbered_guesses = enumerate(itertools.chain([initial_guess], guesses), start=1)
    if only:
        numbered_guesses = itertools.islice(numbered_guesses, only - 1, only)
    elif not trace:
        numbered_guesses = itertools.dropwhile(
            lambda guess: problem.is_hopeless(
                k, z, _ball_and_cover_radii(guess[1], alpha)[1]
            ),
            numbered_guesses,
        )
    for batch in itertools.batched(numbered_guesses, problem.covers_at_once):
        covers = problem.covers(
            k, [_ball_and_cover_radii(radius, alpha) for _, radius in batch]
        )
        for (guess_no, radius), choices in zip(batch, covers):
            accepted = choices[-1].uncovered_weight <= z
            if accepted or trace or only:
                yield CoverAttempt(guess_no, radius, initial_guess, choices)
            if accepted:
                return


def tightest(
    problem: CoverProblem, k: int, z: int, slack: float
) -> Iterator[CoverAttempt]:
    """Binary search the radius on a coreset whose rows represent points at most ``slack`` away.

    The cover succeeds at every radius from the optimum up, so a failed radius is a lower bound.
    The accepted one is at most ``TIGHT_STEP`` times the optimum, and its centers cover all but z
    points within ``3 * radius + 5 * slack``.
    """
    if problem.total_weight <= z:
        return
    radius, lower_bound, best = 0.0, 0.0, None
    for guess_no in itertools.count(1):
        ball_radius = radius + 2 * slack
        cover_radius = 3 * radius + 4 * slack
        choices = (
            []
            if problem.is_hopeless(k, z, cover_radius)
            else problem.cover(k, ball_radius, cover_radius)
        )
        if choices and choices[-1].uncovered_weight <= z:
            best = CoverAttempt(guess_no, radius, 0.0, choices)
        else:
            lower_bound = radius
        if best is None:
            radius = 2 * lower_bound or max(
                slack, problem.closest_pair(k + 1, True), math.ulp(0.0)
            )
            continue
        radius = math.sqrt(lower_bound) * math.sqrt(best.radius) or best.radius / 2
        if (
            best.radius <= lower_bound * TIGHT_STEP
            or not lower_bound < radius < best.radius
        ):
            yield best
            return
