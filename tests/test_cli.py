"""Test the three jobs through the CLI. The input lines are synthetic."""

import re

import pytest

from reachwise.cli import main
from reachwise.queries.catalog import QUERIES

TRANSACTIONS = """\
1,9,CUP,1,2025-01-01 10:00:00,1.0,7,Velmora
1,10,BOWL,2,2025-01-01 10:00:00,1.0,07,Velmora
2,9,CUP,1,2025-01-02 10:00:00,1.0,8,Norvask
3,9,CUP,-1,2025-01-03 10:00:00,1.0,guest,Velmora
4,9,CUP,1,2025-01-04 10:00:00,1.0,guest,Norvask
"""
POINTS = "0,0\n0,1\n40,0\n40,1\nbroken\n0,2\n900,900\n"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces PATH with an input file and returns (exit code, output)."""

    def run_job(command, content):
        path = tmp_path / "input.txt"
        path.write_text(content)
        args = [str(path) if arg == "PATH" else arg for arg in command.split()]
        exit_code = main([*args, "--output", str(tmp_path / "out")])
        return exit_code, "".join(capsys.readouterr())

    return run_job


def read_report(tmp_path):
    return "".join(
        part.read_text() for part in sorted((tmp_path / "out/report").glob("part-*"))
    )


def test_top_products(run, tmp_path):
    expected = (
        "Number of rows = 5\nProduct-Customer Pairs = 3\n"
        "Top 1 Products and their Popularities\nProduct 9 Popularity 2; \n"
    )
    assert run("popularity 1 all PATH", TRANSACTIONS) == (0, expected)
    assert read_report(tmp_path) == expected


def test_full_listing_and_counts_only_modes(run, tmp_path):
    counts = "Number of rows = 5\nProduct-Customer Pairs = 2\n"
    run("popularity 0 Velmora PATH", TRANSACTIONS)
    assert (
        read_report(tmp_path)
        == counts + "Product: 10 Popularity: 1; \nProduct: 9 Popularity: 1; \n"
    )
    assert run("popularity -1 Velmora PATH", TRANSACTIONS) == (0, counts)
    assert read_report(tmp_path) == counts


def test_customer_id_is_validated_only_on_rows_passing_filters(spark, run, tmp_path):
    assert run("popularity 1 Velmora PATH --strict", TRANSACTIONS)[0] == 0
    exit_code, output = run("popularity 1 all PATH --strict", TRANSACTIONS)
    assert exit_code == 1 and "bad_customer in input.txt" in output
    run("popularity 1 all PATH", TRANSACTIONS)
    quarantined = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert quarantined == [("input.txt", TRANSACTIONS.splitlines()[-1], "bad_customer")]


def test_direct_clustering(spark, run, tmp_path):
    exit_code, output = run("direct PATH 2 1", POINTS)
    assert exit_code == 0
    assert output.splitlines()[:-1] == [
        "Input size n = 6",
        "Number of centers k = 2",
        "Number of outliers z = 1",
        "Initial guess = 0.5",
        "Final guess = 1.0",
        "Number of guesses = 2",
        "Objective function = 1.0",
    ]
    centers = spark.read.parquet(str(tmp_path / "out/centers"))
    assert sorted(centers.collect()) == [(0, 1, [0, 1]), (1, 2, [40, 0])]


def test_two_round_clustering_reports_phase_timings(run, tmp_path):
    exit_code, output = run("two-round PATH 2 1 1 --dimension 2", POINTS)
    assert exit_code == 0 and output == (tmp_path / "out/report.txt").read_text()
    assert f"File : {tmp_path}/input.txt\nNumber of points N = 6\n" in output
    assert "Objective function = 2.0\n" in output
    assert len(re.findall(r"^Time .*: \d+ ms$", output, re.MULTILINE)) == 4


def test_loads_files_into_tables(run):
    assert run("load-transactions PATH", TRANSACTIONS) == (0, "Loaded 5 rows\n")
    assert run("load-points PATH", POINTS) == (0, "Loaded 6 points\n")


def test_catalog_query_writes_result(spark, run, sample, tmp_path):
    assert run(f"query top_products {sample.folder}", "")[0] == 0
    assert spark.read.parquet(str(tmp_path / "out/top_products")).count() == 5


@pytest.mark.parametrize(
    ("name", "stored", "columns"),
    [
        ("shard_points", "shards", {"shard", "coords"}),
        ("cluster_assignments", "centers", {"center_rank", "coords"}),
        ("kcenter_holdout_scoring", "model", {"coords", "threshold"}),
        ("shard_count_sweep", "report", {"coreset_ms", "search_ms", "scoring_ms"}),
    ],
)
def test_query_writes_tables_to_output_directory(
    spark, awkward, tmp_path, name, stored, columns
):
    assert main(["query", name, awkward.folder, "--output", str(tmp_path)]) == 0
    table = spark.read.parquet(f"{tmp_path}/{name}-stored/{stored}")
    assert table.select(*columns).dropna().count() == table.count() > 0


@pytest.mark.parametrize("name", ["stream_transactions_ingest", "two_round_resume"])
def test_rerun_resumes_without_rewriting_stored_tables(spark, awkward, tmp_path, name):
    def run_query():
        assert main(["query", name, awkward.folder, "--output", str(tmp_path)]) == 0
        result = sorted(spark.read.parquet(f"{tmp_path}/{name}").collect())
        return result, sorted((tmp_path / f"{name}-stored").rglob("part-*"))

    first_run = run_query()
    assert all(first_run) and run_query() == first_run


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help", "")
    output = capsys.readouterr().out
    assert all(
        name in output and query.__doc__ in output for name, query in QUERIES.items()
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("direct PATH 2 6", "at most z = 6 points"),
        ("two-round PATH 2 6 2", "at most z = 6 points"),
        ("two-round PATH 2 1 2 --strict", "bad_number in input.txt: 'broken'"),
        ("direct /no/such/file 2 1", "no input"),
    ],
)
def test_rejects_invalid_input(run, command, complaint):
    exit_code, output = run(command, POINTS)
    assert exit_code == 1 and complaint in output


@pytest.mark.parametrize(
    "command",
    [
        "",
        "popularity five all PATH",
        "direct PATH 0 1",
        "direct PATH 1 -1",
        "two-round PATH 1 1 0",
    ],
)
def test_invalid_arguments_print_usage(run, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command, "")
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err
