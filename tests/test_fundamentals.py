from datetime import date, datetime
from pathlib import Path

import pytest

from strikesieve.plans import fundamentals, queries
from strikesieve.sources import schemas
from tests.building import SimulatedCrash, make_df, make_source_df, stop_at_commit
from tests.comparing import assert_same_rows, collect_rows

AS_OF = datetime(2025, 3, 28, 22)
TODAY = date(2025, 3, 28)
YESTERDAY = date(2025, 3, 27)
CACHE_ROWS = [
    (1, "FRESH", None, TODAY),
    (2, "FRESH", 1.0, YESTERDAY),
    (3, "EMPTY", 1.0, YESTERDAY),
    (4, "EMPTY", 2.0, YESTERDAY),
    (5, "FAILS", 1.0, YESTERDAY),
    (6, "UNWANTED", 1.0, date(2025, 2, 25)),
]
FEED_ROWS = [
    ("FRESH", AS_OF, '{"ebitda": 9}'),
    ("EMPTY", AS_OF, "{}"),
    ("FAILS", AS_OF, '{"ebitda": 9}'),
    ("FAILS", AS_OF, "try again"),
    ("NEW", datetime(2025, 3, 28), '{"ebitda": 7}'),
    ("LATE", datetime(2025, 3, 27, 23, 59), '{"ebitda": 9}'),
    ("UNWANTED", AS_OF, '{"ebitda": 9}'),
]
EXPECTED_RESOLVED = [
    ("FRESH", "cache", None),
    ("EMPTY", "feed", None),
    ("FAILS", "none", None),
    ("NEW", "feed", 7.0),
    ("LATE", "none", None),
]
COMPARED_COLUMNS = ("id", "symbol", "ebitda", "fetched_date")


@pytest.fixture
def cache(spark, warehouse):
    table = warehouse.table("cache")
    table.replace(
        make_source_df(
            spark,
            schemas.CACHE,
            [dict(zip(COMPARED_COLUMNS, row)) for row in CACHE_ROWS],
        )
    )
    return table


@pytest.fixture
def refresh(spark):
    symbols_df = make_df(spark, "symbol string", [row[:1] for row in EXPECTED_RESOLVED])
    feed_records = [
        {"symbol": symbol, "answered_at": answered_at, "payload": payload}
        for symbol, answered_at, payload in FEED_ROWS
    ]
    feed_df = make_source_df(spark, schemas.FEED, feed_records)

    def run_refresh(cache) -> tuple[list[tuple], str | None]:
        result = fundamentals.refresh_cache(symbols_df, cache, feed_df, AS_OF)
        return (
            sorted(
                collect_rows(result.fundamentals.select("symbol", "source", "ebitda"))
            ),
            result.fault,
        )

    return run_refresh


def test_refresh_upserts_only_symbols_with_provider_response(cache, refresh):
    assert refresh(cache) == (sorted(EXPECTED_RESOLVED), None)
    stored_df = cache.read().select(*COMPARED_COLUMNS)
    assert_same_rows(
        stored_df.filter("id <= 6"), [row for row in CACHE_ROWS if row[1] != "EMPTY"]
    )
    assert_same_rows(
        stored_df.filter("id IN (7, 8)").drop("id"),
        [("EMPTY", None, TODAY), ("NEW", 7.0, TODAY)],
    )


def test_second_refresh_hits_cache_and_skips_write(cache, refresh):
    refresh(cache)
    folders_before = cache.folders()
    expected = [
        (symbol, source.replace("feed", "cache"), ebitda)
        for symbol, source, ebitda in EXPECTED_RESOLVED
    ]
    assert refresh(cache) == (sorted(expected), None)
    assert cache.folders() == folders_before


def test_first_refresh_creates_cache(warehouse, refresh):
    refresh(warehouse.table("new"))
    assert_same_rows(warehouse.table("new").read().select("id"), [(1,), (2,), (3,)])


def test_write_failure_is_reported_and_leaves_cache_unchanged(cache, refresh):
    with stop_at_commit(0, OSError):
        assert refresh(cache) == (sorted(EXPECTED_RESOLVED), "write")
    assert_same_rows(cache.read().select(*COMPARED_COLUMNS), CACHE_ROWS)


def test_read_failure_is_reported_and_skips_write(cache, refresh):
    folders_before = cache.folders()
    for part_file in Path(folders_before[0]).glob("*.parquet"):
        # Deliberately corrupt the file to trigger a read failure.
        part_file.write_bytes(b"not parquet")
    assert refresh(cache) == (
        sorted([("FRESH", "feed", 9.0), *EXPECTED_RESOLVED[1:]]),
        "read",
    )
    assert cache.folders() == folders_before


@pytest.mark.parametrize("stop", [0, 1])
def test_interrupted_compaction_loses_no_rows_and_completes_on_retry(
    cache, warehouse, stop
):
    archive = warehouse.table("archive")
    with stop_at_commit(stop), pytest.raises(SimulatedCrash):
        fundamentals.compact_cache(cache, archive, TODAY)
    assert_same_rows(cache.read().select(*COMPARED_COLUMNS), CACHE_ROWS)

    for _ in range(2):
        fundamentals.compact_cache(cache, archive, TODAY)
        assert_same_rows(cache.read().select("id"), [(1,), (4,), (5,)])
        archived_df = archive.read().select("id", "ebitda", "fate")
        assert_same_rows(
            archived_df,
            [(2, 1.0, "superseded"), (3, 1.0, "superseded"), (6, 1.0, "expired")],
        )
