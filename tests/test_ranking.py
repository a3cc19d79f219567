"""Test that rankings and order statistics match a plain Python sort."""

import math
import random

import pytest

from reachwise.frames import create_local_dataframe
from reachwise.operators.ranking import (
    top_n_per_group,
    number_rows,
    get_values_at_ranks,
)
from tests.support import assert_same_rows, set_options

SCHEMA = "team string, id bigint, score int"


def make_players():
    rng = random.Random(1)
    teams = ["big"] * 6 + ["a", "b", "", None]
    return [
        {"team": rng.choice(teams), "id": i, "score": rng.randrange(5)}
        for i in range(300)
    ]


def rank_rows(rows, key, by):
    groups = {}
    for row in sorted(rows, key=key):
        groups.setdefault(tuple(row[name] for name in by), []).append(row)
    return [
        row | {"place": rank}
        for group in groups.values()
        for rank, row in enumerate(group, 1)
    ]


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("count", [0, 7, 1000])
def test_top_n_per_group(spark, any_plan, by, count):
    ranked = rank_rows(make_players(), lambda row: (-row["score"], row["id"]), by)
    result = top_n_per_group(
        create_local_dataframe(spark, make_players(), SCHEMA), count, "id", "score", by
    )
    assert_same_rows(result, [row for row in ranked if row["place"] <= count])


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_are_consecutive_across_partitions(spark, by):
    with set_options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = number_rows(
            create_local_dataframe(spark, make_players(), SCHEMA), ["id"], by
        )
    assert_same_rows(result, rank_rows(make_players(), lambda row: row["id"], by))


def test_values_at_ranks_with_ties_and_extremes(spark):
    rng = random.Random(2)
    values = [0.0] * 50 + [1.0] * 300 + [math.inf, 5e-324, 1e308]
    values += [1 + step * math.ulp(1.0) for step in range(40)]
    values += [rng.lognormvariate(0, 0.01) for _ in range(600)]
    df = create_local_dataframe(
        spark, [{"value": value} for value in values], "value double"
    )
    ranks = [1, 2, 3, *range(10, len(values), 41), len(values) - 50, len(values)]
    result = get_values_at_ranks(df, "value", [*ranks, len(values) + 1])
    assert result == {rank: sorted(values)[-rank] for rank in ranks}
