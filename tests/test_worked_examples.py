"""Tests against hand-computed results on small synthetic datasets with ties, nulls and gaps."""

from datetime import date, datetime

import pytest

from reachwise.frames import create_local_dataframe
from reachwise.operators import (
    affinity,
    kcenter,
    popularity,
    recommendations,
    search,
    trends,
)
from reachwise.plans.kcenter_jobs import write_shards
from reachwise.points import merge_duplicate_points
from reachwise.sources.point_files import audit_points
from reachwise.sources.transactions import audit_transactions
from tests.brute_force import Points
from tests.support import make_points_df

LINES_SCHEMA = "file_name string, line_no bigint, line string"
JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))


@pytest.fixture
def table(spark):
    def create_df(schema, *rows):
        names = [field.split()[0] for field in schema.split(", ")]
        return create_local_dataframe(
            spark, (dict(zip(names, row)) for row in rows), schema
        )

    return create_df


@pytest.fixture
def dated(table):
    """Purchases in January, February and April, plus one with a null timestamp."""
    purchase_dates = {
        ("A", 1): ["01-06", "01-12", "02-03"],
        ("A", 2): ["01-13", "04-07"],
        ("A", 3): [None],
        ("B", 1): ["01-31", "01-31"],
        ("C", 1): ["01-01", "02-01"],
        ("C", 2): ["02-02"],
        ("D", 5): ["02-28"],
    }
    rows = [
        (*key, day and datetime.fromisoformat(f"2025-{day} 23:59"))
        for key, days in purchase_dates.items()
        for day in days
    ]
    return table(
        "product_id string, customer_id bigint, invoice_ts timestamp_ntz", *rows
    )


@pytest.fixture
def by_country(table):
    buyers = {
        ("X", "9"): [1, 2, 2],
        ("X", "10"): [3, 4],
        ("X", "A"): [1],
        ("x", "9"): [1],
    }
    buyers[None, "10"] = [1]
    rows = [
        (*key, customer) for key, customers in buyers.items() for customer in customers
    ]
    return table("country string, product_id string, customer_id bigint", *rows)


def rows(df, *columns):
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    assert len(collected) == len(set(collected))
    return set(collected)


def test_previous_rank_uses_previous_calendar_month(dated):
    assert rows(trends.monthly_top_products(dated, 2)) == {
        (JANUARY, 1, "A", 2, None),
        (JANUARY, 2, "B", 1, None),
        (FEBRUARY, 1, "C", 2, 3),
        (FEBRUARY, 2, "A", 1, 1),
        (APRIL, 1, "A", 1, None),
    }


def test_growth_counts_a_buyer_in_their_first_month_only(dated):
    assert rows(trends.popularity_growth(dated)) == {
        ("A", JANUARY, 2, 2),
        ("B", JANUARY, 1, 1),
        ("C", JANUARY, 1, 1),
        ("C", FEBRUARY, 1, 2),
        ("D", FEBRUARY, 1, 1),
    }


def test_rolling_window_spans_calendar_weeks(dated):
    assert rows(
        trends.rolling_popularity(dated.where("product_id IN ('A', 'C')"), 4)
    ) == {
        ("A", date(2025, 1, 6), 1, 1),
        ("A", date(2025, 1, 13), 1, 2),
        ("A", date(2025, 2, 3), 1, 2),
        ("A", date(2025, 4, 7), 1, 1),
        ("C", date(2024, 12, 30), 1, 1),
        ("C", date(2025, 1, 27), 2, 2),
    }


def test_returns_cancel_purchases(table):
    max_int = 2**31 - 1
    lines = [
        ("A", 1, 2),
        ("A", 1, -2),
        ("A", 2, max_int),
        ("A", 2, max_int),
        ("A", 3, -1),
    ]
    lines += [
        ("A", 4, None),
        ("A", None, 5),
        ("B", 1, 1),
        ("B", 1, -3),
        ("C", 1, -1),
        (None, 1, 1),
    ]
    transactions = table("product_id string, customer_id long, quantity int", *lines)
    assert rows(trends.net_popularity(transactions)) == {("A", 2, 1), ("B", 1, 0)}


def test_overlap_ranks_by_jaccard_then_by_product_id(by_country):
    assert rows(affinity.top_product_overlap(by_country, 2, num_others=2)) == {
        ("10", 1, "A", 1, 1 / 3),
        ("10", 2, "9", 1, 1 / 4),
        ("9", 1, "A", 1, 1 / 2),
        ("9", 2, "10", 1, 1 / 4),
    }


def test_buyer_share_is_computed_per_non_null_country(by_country):
    assert rows(popularity.top_products_with_share(by_country, 2, "country")) == {
        ("X", 1, "10", 2, 0.5),
        ("X", 2, "9", 2, 0.5),
        ("x", 1, "9", 1, 1.0),
    }


def test_two_phase_popularity_deduplicates_buyers_across_partitions(by_country):
    buyer_counts = popularity.two_phase_popularity(by_country.repartition(5))
    assert rows(buyer_counts) == {("9", 2), ("10", 3), ("A", 1)}


def test_recommendations_exclude_products_purchased_in_any_country(
    by_country, any_plan
):
    assert rows(recommendations.recommend_popular(by_country, 2, "country")) == {
        ("X", 2, 1, "10", 2),
        ("X", 2, 2, "A", 1),
        *(("X", customer, 1, "9", 2) for customer in (3, 4)),
        *(("X", customer, 2, "A", 1) for customer in (3, 4)),
    }


def test_recommendations_include_low_ranked_products(table):
    lines = [
        ("X", f"{n:03}", buyer)
        for n in range(200)
        for buyer in (1, 2 + (n in (70, 199)))
    ]
    purchases = table("country string, product_id string, customer_id bigint", *lines)
    result = recommendations.recommend_popular(purchases, 3, "country").where(
        "customer_id < 3"
    )
    assert rows(result, "customer_id", "place", "product_id") == {
        (2, 1, "070"),
        (2, 2, "199"),
    }


def test_order_lines_count_only_with_a_known_buyer(table):
    lines = [
        (1, 7, 1.0, None),
        (1, 8, 1.0, "R"),
        (1, 9, float("nan"), "N"),
        (1, 10, 0.5, "r"),
    ]
    lines += [
        (1, None, 1.0, "N"),
        (1, 11, 0.0, "N"),
        *((n, 12, 1.0, "N") for n in (2, 3, 4)),
    ]
    purchases = popularity.purchases_from_orders(
        table(
            "l_orderkey long, l_partkey long, l_quantity double, l_returnflag string",
            *lines,
        ),
        table("o_orderkey long, o_custkey long", (1, 100), (2, 200), (3, None)),
        table("c_custkey long, c_nationkey int", (100, 0), (200, 99)),
        table("n_nationkey int, n_name string", (0, "X")),
    )
    assert rows(purchases) == {("7", 100, "X"), ("10", 100, "X")}


def test_initial_radii_use_first_points_and_first_distinct_coordinates(table, any_plan):
    fleets = {1: [0.0, -0.0, 0.0, 8.0, 20.0, 21.0], 2: [5.0], 3: [1.0, 4.0, 9.0, 9.5]}
    fleets[None] = [2.0, 2.0]
    point_rows = [
        (fleet, n, [x]) for fleet, xs in fleets.items() for n, x in enumerate(xs)
    ]
    points = table(
        "fleet int, point_id bigint, coords array<double>", *reversed(point_rows)
    )
    radii = search.compute_initial_radius(points, k=1, z=1, by=["fleet"])
    assert rows(radii) == {(1, 0, 4), (2, 0, 0), (3, 1.5, 1.5), (None, 0, 0)}


def test_duplicate_points_merge_into_lowest_id(spark):
    points = Points.of(
        [[1, 2], [0, 0], [1, 2], [-0.0, 0], [2, 1]], weights=[1, 2, 3, 0, 5]
    )
    merged = merge_duplicate_points(make_points_df(spark, points))
    assert rows(merged, "point_id", "weight") == {(0, 4), (1, 2), (4, 5)}


def test_write_shards_overwrites_partition_directories_on_rerun(spark, tmp_path):
    def list_partition_dirs():
        return {path.name for path in (tmp_path / "shards").glob("shard=*")}

    points = make_points_df(
        spark, Points.of([1, 2, 3, 4])._replace(ids=[3, 4, 8, 2**40])
    )
    assert rows(write_shards(points, 4, str(tmp_path))) == {
        (0, 3, 4, 2**40),
        (3, 1, 3, 3),
    }
    assert list_partition_dirs() == {"shard=0", "shard=3"}
    subset = points.where("point_id < 8")
    assert rows(write_shards(subset, 2, str(tmp_path))) == {(0, 1, 4, 4), (1, 1, 3, 3)}
    assert list_partition_dirs() == {"shard=0", "shard=1"}


def test_transaction_audit_classifies_lines_by_first_matching_rule(table):
    fields = [
        ("2", "7"),
        ("+2", "07"),
        ("0", "x"),
        (" 2", "7"),
        ("2147483648", "7"),
        ("1", ""),
    ]
    lines = [f'1,A,"CUP,{quantity},,,{customer},X' for quantity, customer in fields] + [
        "",
        "a,b",
    ]
    audit = audit_transactions(
        table(LINES_SCHEMA, *(("f", *line) for line in enumerate(lines)))
    )
    assert rows(audit.drop("file_name")) == {
        ("purchase", 2, 0),
        ("not_positive", 1, 2),
        ("bad_quantity", 2, 3),
        ("bad_customer", 1, 5),
        ("short_line", 2, 6),
    }


def test_point_lines_are_counted_by_dimension(table):
    lines = ["1, 2,,", "x,y", "1e999,0", ",,", "", "1,,3", "-.5e1", "\ufeff1"]
    audit = audit_points(
        table(LINES_SCHEMA, *(("f", *line) for line in enumerate(lines)))
    )
    assert rows(audit.drop("file_name")) == {
        (2, 3, 1, 0),
        (0, 2, 0, 3),
        (3, 1, 0, 5),
        (1, 2, 1, 6),
    }


def test_distant_outliers_are_selected_for_coresets_but_not_as_centers(spark, any_plan):
    """Each shard's coreset has all five distinct points, so the initial guess is dist(0, 2) / 2."""
    points = make_points_df(
        spark, Points.of([0, 1, 2, 3, 100, 101, 102, 103, 5000, -7000])
    )
    clustering = kcenter.two_round_kcenter(points, k=2, z=2, num_shards=2)
    assert rows(clustering.centers, "center_rank", "point_id") == {(0, 0), (1, 6)}
    assert (clustering.final_guess, clustering.num_guesses) == (1, 1)
    assert clustering.objective(points, 2) == 3
