import re
import shutil
from datetime import date, datetime
from math import nan

import pytest

from strikesieve import Inputs, Screen, cli
from strikesieve.operators.columns import ColumnError
from strikesieve.plans import queries
from strikesieve.plans.pages import filter_by_report, materialize_validated_pages
from strikesieve.plans.reports import build_report, get_invalid_rows
from strikesieve.plans.specs import (
    GENERIC_CLEANING,
    COVERED_CALLS,
    CREDIT_SPREADS,
    REPORTS,
    SHORT_PUTS,
)
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN
from strikesieve.sources import schemas
from tests import brute_force
from tests.awkward import write_tables
from tests.building import make_df, make_source_df
from tests.comparing import STATEMENTS, assert_same_rows, collect_rows, run_sql

# symbol -> (unusual-volume rows as (price, volume), number of liquidity rows, EBITDA)
STOCKS = {
    "INSIDE": ([(15.0, 1001)], 1, 5.0),
    "CHEAP": ([(14.99, 5000)], 1, 5.0),
    "QUIET": ([(40.0, 1000)], 1, 5.0),
    "FOURFOLD": ([(40.0, 2000), (41.0, 3000)], 2, 5.0),
    "ILLIQUID": ([(40.0, 2000)], 0, 5.0),
    "BREAKEVEN": ([(40.0, 2000)], 1, 0.0),
    "UNKNOWN": ([(40.0, 2000)], 1, nan),
    "HALFWAY": ([(40.0, 900), (10.0, 2000), (nan, 2000)], 1, 5.0),
    "UNSEEN": ([], 1, 5.0),
}


def make_universe(spark, screen: Screen = DEFAULT_SCREEN) -> Universe:
    volume_rows = [
        (symbol, *observation)
        for symbol, stock in STOCKS.items()
        for observation in stock[0]
    ]
    return Universe(
        make_df(spark, "symbol string, price double, volume bigint", volume_rows),
        make_df(
            spark,
            "symbol string",
            [(symbol,) for symbol, stock in STOCKS.items() for _ in range(stock[1])],
        ),
        make_df(
            spark,
            "symbol string, ebitda double",
            [(symbol, stock[2]) for symbol, stock in STOCKS.items()],
        ),
        screen,
    )


def test_idea_is_published_once_per_universe_row(spark):
    raw_df = make_source_df(
        spark,
        schemas.CREDIT_SPREADS,
        [{"symbol": symbol, "price": "$1"} for symbol in [*STOCKS, None]],
    )

    def get_published_symbols(
        screen: Screen = DEFAULT_SCREEN, once: bool = False
    ) -> list[str]:
        report_df = build_report(
            raw_df, CREDIT_SPREADS, make_universe(spark, screen).sizes(), once=once
        )
        rows = collect_rows(report_df.select("id", "symbol"))
        return [dict(rows)[row_id] for row_id in range(1, len(rows) + 1)]

    assert get_published_symbols() == ["INSIDE", *["FOURFOLD"] * 4]
    assert get_published_symbols(once=True) == ["INSIDE", "FOURFOLD"]
    assert get_published_symbols(
        Screen(DEFAULT_SCREEN.as_of, min_price=20, volume_above=999), once=True
    ) == ["QUIET", "FOURFOLD"]


def test_generic_report_preserves_source_columns_in_order(spark):
    schema = "`Yield p.a.` double, Comment int, Symbol string, src_pos bigint, Expiry string, copies string"
    raw_df = make_df(
        spark,
        schema,
        [
            (0.5, 7, "INSIDE", 1, "3/9/2025", "mine"),
            (0.1, 7, "UNSEEN", 2, "weekly", None),
        ],
    )
    report_df = build_report(raw_df, GENERIC_CLEANING, make_universe(spark).sizes())

    source_columns = ["yield_p.a.", "comment", "symbol", "expiry", "copies"]
    assert report_df.columns == [
        *source_columns,
        "on_date",
        "is_active",
        "is_featured",
        "id",
    ]
    assert collect_rows(report_df) == [
        (0.5, " ", "INSIDE", datetime(2025, 3, 9), "mine", " ", True, True, 1)
    ]
    assert collect_rows(
        get_invalid_rows(raw_df, GENERIC_CLEANING).select("symbol", "reason")
    ) == [("UNSEEN", "unreadable expiry")]
    with pytest.raises(ColumnError, match="expiry"):
        build_report(
            raw_df.drop("Expiry"), GENERIC_CLEANING, make_universe(spark).sizes()
        )


def test_publishes_from_csv_only_inputs(spark, tmp_path, warehouse):
    files = {
        "unusual_volume.csv": "volume,symbol,price\n2000,NA,20\n3000,NA,21\n2000,ZZ,20\n",
        "liquidity.csv": "symbol,liquidity\nNA,1\nZZ,2\n",
        "credit_spread.csv": 'Symbol,Price,Prem/Width,IV Rank\nZZ,"$1,200.50",40%,14%\nNA,halted,1%,1%\nNA,,30%,5%\n',
        "ticker_cache.csv": ",".join(schemas.CACHE.types)
        + "\n1,NA,,,,5,,,,,2025-03-28\n",
        "fundamentals_feed.csv": 'answer_id,symbol,answered_at,payload\n1,ZZ,2025-03-28T10:00:00,"{""ebitda"": 1}"\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)

    report_df = queries.credit_spread_report(
        spark, str(tmp_path), warehouse=warehouse.root
    )
    assert report_df.columns == ["symbol", "price", "prem_width", "rank", "id"]
    assert_same_rows(
        report_df,
        [
            ("ZZ", 1200.5, "40%", 14.0, 1),
            ("NA", None, "30%", 5.0, 2),
            ("NA", None, "30%", 5.0, 3),
        ],
    )
    quarantined_df = warehouse.quarantine("credit_spreads").read()
    assert collect_rows(quarantined_df.select("price", "reason")) == [
        ("halted", "unreadable price")
    ]


def test_cli_runs_query_with_custom_thresholds(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "out")
    options = [
        "--inputs",
        awkward_dir,
        "--as-of",
        "2025-03-28T22:00",
        "--min-price",
        "25",
        "--output",
        output,
    ]
    assert cli.main(["query", "screen_universe", *options]) == 0
    expected = run_sql(
        awkward_dir, STATEMENTS["screen_universe"] + " WHERE price >= 25"
    )
    assert_same_rows(spark.read.parquet(output), expected)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_from_snapshot_matches_report_from_source_table(
    spark, awkward_dir, warehouse, report
):
    inputs = Inputs(spark, awkward_dir)
    snapshot = warehouse.snapshot(report.source.csv_name)
    # CSV can't distinguish empty strings from nulls.
    raw_df = inputs.table(report.source).replace("", None)
    universe_sizes = Universe.of(inputs, DEFAULT_SCREEN).sizes()
    snapshot.replace(raw_df)
    snapshot.replace(raw_df)
    snapshot_df = Inputs(spark, warehouse.path("snapshots", "")).table(report.source)
    assert_same_rows(
        build_report(snapshot_df, report, universe_sizes),
        build_report(raw_df, report, universe_sizes),
    )


def test_report_filter_prunes_validated_page_partitions(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    report_pages_df = filter_by_report(
        materialize_validated_pages(Inputs(spark, awkward_dir).pages), SHORT_PUTS
    ).select("page_id", "status")
    plan = report_pages_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"PartitionFilters: .*shelf#\d+ = shortPuts.*struct<page_id:bigint,status:string>",
        plan,
    )


def test_corrupt_cache_is_reported_without_failing_the_run(
    spark, awkward_dir, warehouse, tmp_path, capsys
):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "inputs")
    # Deliberately corrupt the cache file.
    (input_dir / "ticker_cache.parquet").write_bytes(b"not parquet")
    assert (
        cli.main(
            [
                "publish",
                "--inputs",
                str(input_dir),
                "--warehouse",
                warehouse.root,
                "--as-of",
                "2025-03-28",
            ]
        )
        == 0
    )
    assert (
        "investing_ticker_data: not refreshed (its read failed)"
        in capsys.readouterr().out
    )
    assert not queries.screen_universe(spark, str(input_dir)).isEmpty()
    assert {
        row.source
        for row in queries.resolve_fundamentals(spark, str(input_dir)).collect()
    } == {"feed", "none"}


def test_report_supports_lenient_date_parsing(spark):
    date_strings = ["March 21, 2025 4 PM", "3/7/2025", "weekly"]
    raw_df = make_source_df(
        spark,
        schemas.SHORT_PUTS,
        [{"symbol": "INSIDE", "expiry": expiry} for expiry in date_strings],
    )
    lenient_spec = SHORT_PUTS.with_any_date_spelling()
    report_df = build_report(raw_df, lenient_spec, make_universe(spark).sizes())
    assert_same_rows(
        report_df.select("id", "expiry"),
        [(1, datetime(2025, 3, 21, 16)), (2, datetime(2025, 3, 7))],
    )
    assert_same_rows(
        get_invalid_rows(raw_df, lenient_spec).select("expiry"), [("weekly",)]
    )
    assert get_invalid_rows(raw_df, SHORT_PUTS).count() == 2


def test_snapshots_preserve_all_page_columns(spark, any_dir):
    expected = []
    for report in REPORTS:
        report_pages = (
            page
            for page in brute_force.checked_pages(any_dir)
            if page["report"] == report.table_id
        )
        snapshot_pages = [
            page
            for page in report_pages
            if page["status"] in ("ok", "missing_column", "bad_value")
        ]
        column_names = [
            brute_force.column_name(header)
            for page in snapshot_pages
            for header in page["headers"]
            if header
        ]
        for name in set(column_names):
            values = [
                idea.get(name) for page in snapshot_pages for idea in page["ideas"]
            ]
            stats = (
                column_names.count(name),
                len(values),
                sum(map(bool, values)),
                sum(map(len, filter(None, values))),
            )
            expected.append((report.table_id, name, name not in report.columns, *stats))
    assert_same_rows(queries.snapshot_all_columns(spark, any_dir), expected)


def test_republishing_run_overwrites_only_its_valid_reports(spark, tmp_path, warehouse):
    def publish(
        files: dict[tuple[int, str], str], screen: Screen = DEFAULT_SCREEN
    ) -> list[tuple]:
        for run_id in {run_id for run_id, _ in files}:
            files[run_id, "liquidity.csv"] = "symbol\nA"
            files[run_id, "unusual_volume.csv"] = "symbol,price,volume\nA,20,2000"
        rows = [
            dict(zip(schemas.FILES.types, (index, *key, text)))
            for index, (key, text) in enumerate(files.items())
        ]
        cache_rows = [
            {"id": 1, "symbol": "A", "ebitda": 1.0, "fetched_date": date(2025, 3, 28)}
        ]
        input_dir = write_tables(
            tmp_path, {"run_files": rows, "ticker_cache": cache_rows}
        )
        queries.publish_run_folders(spark, input_dir, screen, warehouse.root)
        return sorted(
            collect_rows(
                warehouse.table("run_reports")
                .read()
                .select("run_id", "file_name", "price", "comment")
            )
        )

    header = "Symbol,Stock Price,Expiry\n"
    initial_files = {
        (1, "shortput.csv"): header + "A,$1,",
        (1, "covered_calls.csv"): header + "A,$2,",
    }
    initial_files[2, "shortput.csv"] = header + "A,3,"
    unchanged_rows = [
        (1, "covered_calls.csv", 2.0, "comment"),
        (2, "shortput.csv", 3.0, " "),
    ]
    assert publish(initial_files) == sorted(
        [*unchanged_rows, (1, "shortput.csv", 1.0, " ")]
    )

    updated_files = {
        (1, "shortput.csv"): header,
        (1, "covered_calls.csv"): header + "A,$4,21 March 2025",
    }
    assert publish(updated_files) == unchanged_rows
    reasons_df = (
        warehouse.quarantine("run_reports")
        .read()
        .filter("run_id = 1")
        .select("file_name", "reason")
    )
    assert_same_rows(
        reasons_df,
        [("covered_calls.csv", "bad_expiry"), ("credit_spread.csv", "missing")],
    )
    assert (
        publish(updated_files, Screen(DEFAULT_SCREEN.as_of, any_date_spelling=True))[0][
            2
        ]
        == 4.0
    )
