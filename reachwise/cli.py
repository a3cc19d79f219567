"""Command-line interface: ``python -m reachwise <job> ...``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reachwise.errors import InputError
from reachwise.plans.kcenter_jobs import run_direct_job, run_two_round_job
from reachwise.plans.popularity_jobs import run_popularity_job
from reachwise.queries.catalog import QUERIES
from reachwise.session import build_session
from reachwise.sources import files
from reachwise.sources.point_files import load_points
from reachwise.sources.tables import write_table
from reachwise.sources.transactions import load_transactions


def _run_popularity_job(
    spark: SparkSession, output: str, num_products: int, **options
) -> str:
    """Count the distinct buyers of the products in transaction files."""
    report = run_popularity_job(
        spark, output=output, num_products=num_products, **options
    )
    lines = list(report.heading)
    if num_products > 0:
        lines.append(
            "".join(row.entry for row in report.entries.orderBy("place").collect())
        )
    elif num_products == 0:
        lines.append(f"The listing is in {output}/report")
    return "\n".join(lines) + "\n"


def _run_direct_job(spark: SparkSession, output: str, **options) -> str:
    """Choose k centers from all points of point files, ignoring z outliers."""
    run_direct_job(spark, output=output, **options)
    return files.read_text(spark, f"{output}/report.txt")


def _run_two_round_job(spark: SparkSession, output: str, **options) -> str:
    """Choose k centers for point files of any size, through the coresets of L shards."""
    run_two_round_job(spark, output=output, **options)
    return files.read_text(spark, f"{output}/report.txt")


def _load_transactions(spark: SparkSession, **options) -> str:
    """Load transaction files into a typed table."""
    return f"Loaded {load_transactions(spark, **options).count()} rows\n"


def _load_points(spark: SparkSession, **options) -> str:
    """Load point files into a table of numbered points."""
    return f"Loaded {load_points(spark, **options).count()} points\n"


def _run_query_job(spark: SparkSession, name: str, path: str, output: str) -> str:
    """Run a ready-made query on a folder of tables."""
    query, options = QUERIES[name], {}
    if "output" in inspect.signature(query).parameters:
        options["output"] = f"{output}/{name}-stored"
    result_df = write_table(query(spark, path, **options), f"{output}/{name}")
    suffix = "".join(
        f"; whatever else it stores is in {folder}" for folder in options.values()
    )
    return f"Wrote {result_df.count()} rows to {output}/{name}{suffix}\n"


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match job function parameters."""
    parser = argparse.ArgumentParser(prog="reachwise")
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")

    def add_job(
        name: str, run: Callable[..., str], **kwargs
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, **kwargs
        )
        job.add_argument(
            "--output", required=True, help="folder for reports and tables"
        )
        job.set_defaults(run=run)
        return job

    popularity = add_job("popularity", _run_popularity_job)
    direct = add_job("direct", _run_direct_job)
    two_round = add_job("two-round", _run_two_round_job)
    transactions = add_job("load-transactions", _load_transactions)
    points = add_job("load-points", _load_points)

    products_help = (
        "top products to report; 0 lists all products, below 0 gives only the counts"
    )
    popularity.add_argument("num_products", metavar="H", type=int, help=products_help)
    popularity.add_argument("country", metavar="COUNTRY", help="a country, or 'all'")
    for job in (popularity, direct, two_round, transactions, points):
        job.add_argument(
            "path", metavar="PATH", help="a text file, a folder or a pattern"
        )
        job.add_argument(
            "--strict", action="store_true", help="fail on an unreadable line"
        )
    for job in (direct, two_round, points):
        dimension_help = "coordinates per point (default: the commonest)"
        job.add_argument("--dimension", type=_int_at_least(1), help=dimension_help)
    for job in (direct, two_round):
        job.add_argument(
            "k", metavar="K", type=_int_at_least(1), help="number of centers"
        )
        job.add_argument(
            "z", metavar="Z", type=_int_at_least(0), help="number of outliers"
        )
    two_round.add_argument(
        "num_shards", metavar="L", type=_int_at_least(1), help="number of shards"
    )

    query_help = "".join(
        f"\n  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    kwargs = {
        "epilog": f"queries:{query_help}",
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    query = add_job("query", _run_query_job, **kwargs)
    query.add_argument(
        "name", metavar="NAME", choices=QUERIES, help="one of the queries below"
    )
    query.add_argument(
        "path", metavar="FOLDER", help="the folder that holds the tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report. Return 0 on success or 1 on invalid input.

    Invalid arguments print the usage and exit with status 2 before Spark starts.
    """
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    spark = build_session("reachwise")
    try:
        if not files.glob_exists(spark, options["path"]):
            raise InputError(f"no input at {options['path']}")
        print(run(spark, **options), end="")
    except InputError as error:
        print(f"reachwise: {error}", file=sys.stderr)
        return 1
    return 0
