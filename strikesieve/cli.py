"""Screen stock-option trade ideas on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from strikesieve.catalog import QUERIES
from strikesieve.plans.backfill import backfill
from strikesieve.plans.fundamentals import CACHE_TABLE, LiveFeed
from strikesieve.plans.publishing import run_screen
from strikesieve.plans.specs import REPORTS
from strikesieve.session import build_session
from strikesieve.settings import Screen
from strikesieve.sources.database import Database
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.provider import RateLimit, UrlProvider
from strikesieve.sources.schemas import FEED
from strikesieve.sources.warehouse import Warehouse


def _run_publish(
    spark: SparkSession, screen: Screen, options: argparse.Namespace
) -> int:
    inputs = Inputs(spark, options.inputs)
    warehouse = Warehouse.at(spark, options.warehouse)
    targets = cache = feed = None
    if options.database:
        database = Database.from_file(spark, options.database)
        targets = {report: database.table(report.target) for report in REPORTS}
        cache = database.table(CACHE_TABLE, column_types="symbol VARCHAR(255)")
    if options.provider:
        feed = LiveFeed(
            warehouse.table(FEED.name),
            UrlProvider(options.provider),
            RateLimit(options.rate),
        )
    outcomes = run_screen(
        inputs, warehouse, screen, targets=targets, cache=cache, feed=feed
    )
    for outcome in outcomes:
        counts = f"{outcome.n_pages} pages, {outcome.n_rejected} rejected, {outcome.n_ideas} ideas"
        print(
            f"{outcome.report.target}: {outcome.status} ({counts}) {outcome.error or ''}".rstrip()
        )
    if outcomes[0].cache_fault:
        print(f"{CACHE_TABLE}: not refreshed (its {outcomes[0].cache_fault} failed)")
    return int(any(outcome.error for outcome in outcomes))


def _run_backfill(
    spark: SparkSession, screen: Screen, options: argparse.Namespace
) -> int:
    days = None
    if options.days:
        start_date, end_date = options.days
        days = [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ]
    warehouse = Warehouse.at(spark, options.warehouse)
    print(
        backfill(
            Inputs(spark, options.inputs),
            warehouse,
            screen,
            days=days,
            rebuild=options.rebuild,
        ).path
    )
    return 0


def _run_query(spark: SparkSession, screen: Screen, options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    available_kwargs = {"screen": screen, "warehouse": options.warehouse}
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        options.inputs,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in query_params
        },
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strikesieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, handler, summary: str, needs_warehouse: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--inputs", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="the shared folder for what is stored",
        )
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the run's time in UTC (default: now)",
        )
        subparser.add_argument("--min-price", type=float, default=Screen.min_price)
        subparser.add_argument("--volume-above", type=int, default=Screen.volume_above)
        subparser.add_argument(
            "--any-date",
            action="store_true",
            help="accept any date spelling in report files",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        return subparser

    publish_parser = add_command(
        "publish",
        _run_publish,
        "take captured pages to the three published tables",
        needs_warehouse=True,
    )
    publish_parser.add_argument(
        "--database",
        help="a file of JDBC settings; the cache and the targets are then tables there",
    )
    publish_parser.add_argument(
        "--provider",
        help="a URL with {symbol} in it, asked for fundamentals that the cache lacks",
    )
    publish_parser.add_argument(
        "--rate",
        type=float,
        default=5,
        help="requests per second to the provider (default: 5)",
    )
    backfill_parser = add_command(
        "backfill",
        _run_backfill,
        "build what past days would have published",
        needs_warehouse=True,
    )
    backfill_parser.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    backfill_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="also replace days whose input is unchanged",
    )
    query_parser = add_command(
        "query", _run_query, "run a named query", needs_warehouse=False
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strikesieve").setLevel(logging.INFO)
    screen = Screen(
        options.as_of or datetime.now(UTC),
        options.min_price,
        options.volume_above,
        options.any_date,
    )
    settings = dict(setting.split("=", 1) for setting in options.conf)
    return options.run(
        SparkSession.getActiveSession() or build_session(settings=settings),
        screen,
        options,
    )
