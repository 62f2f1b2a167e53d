"""Incremental loads produce the same tables regardless of batch boundaries, replays or interruptions."""

from datetime import date
from pathlib import Path

import pytest

from strikesieve import Inputs
from strikesieve.plans.backfill import backfill
from strikesieve.plans.incremental import TradeBook, VolumeArchive, split_into_batches
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN
from strikesieve.sources.schemas import SIGHTING_COLUMNS
from tests.building import SimulatedCrash, make_df, spoiled, stop_at_commit
from tests.comparing import STATEMENTS, assert_same_rows, collect_rows, run_sql


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


def test_trade_merge_is_idempotent_and_order_independent(
    inputs, awkward_dir, warehouse
):
    book = TradeBook(warehouse)
    universe_sizes = Universe.of(inputs, DEFAULT_SCREEN).sizes()
    first, second, third = split_into_batches(inputs.short_puts, 3)
    book.merge(third, universe_sizes)
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        book.merge(second, universe_sizes)
    book.merge(first.union(third), universe_sizes)
    book.merge(second, universe_sizes)

    assert_same_rows(
        book.read(DEFAULT_SCREEN),
        run_sql(awkward_dir, STATEMENTS["merge_published_ideas"]),
    )
    null_key_filter = "WHERE report = 'short_puts' AND (symbol IS NULL OR expiry IS NULL OR strike IS NULL)"
    expected = run_sql(
        awkward_dir, f"{STATEMENTS['typed_ideas']} {null_key_filter}"
    ).select(["src_pos"])
    assert_same_rows(book.quarantine.read().select("src_pos"), expected)


def test_archive_load_is_idempotent_and_leaves_other_partitions_untouched(
    inputs, awkward_dir, warehouse
):
    archive = VolumeArchive(warehouse)
    first, second, third = split_into_batches(inputs.volume, 3)
    archive.load(first)
    with stop_at_commit(0), pytest.raises(SimulatedCrash):
        archive.load(second)
    for batch in (second.filter("symbol = 'HOT'"), second, first, third):
        archive.load(batch)
    assert_same_rows(
        archive.summary(), run_sql(awkward_dir, STATEMENTS["archive_volume_by_day"])
    )

    files_before = set(archive.read().inputFiles())
    existing_df = third.filter("symbol IS NOT NULL").orderBy("src_pos").limit(1)
    late_df = existing_df.selectExpr(
        "* EXCEPT (multiple, src_pos)", "99L AS multiple", "1L AS src_pos"
    )
    archive.load(late_df.unionByName(second))
    (added_file,) = set(archive.read().inputFiles()) ^ files_before
    assert Path(added_file).parent.name == f"day={late_df.first().seen_at.date()}"


def test_backfill_resumes_and_rebuilds_single_days(
    spark, inputs, awkward_dir, warehouse
):
    expected = collect_rows(run_sql(awkward_dir, STATEMENTS["backfill_daily_reports"]))
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        backfill(inputs, warehouse, DEFAULT_SCREEN, days_per_commit=5)
    committed_partitions = warehouse.table("daily_reports").folders()

    table = backfill(inputs, warehouse, DEFAULT_SCREEN)
    assert len(committed_partitions) == 5 and set(committed_partitions) < set(
        table.folders()
    )
    assert_same_rows(table.read(), expected)

    day = date(2025, 3, 9)
    inputs_without_volume = Inputs(
        spark, awkward_dir, unusual_volume=inputs.volume.limit(0)
    )
    backfill(inputs_without_volume, warehouse, DEFAULT_SCREEN, days=[day], rebuild=True)
    assert_same_rows(table.read(), [row for row in expected if row[1] != day])
    backfill(inputs, warehouse, DEFAULT_SCREEN, days=[day], rebuild=True)
    assert_same_rows(table.read(), expected)

    statement = STATEMENTS["checked_ideas"] + " WHERE is_unreadable"
    expected_quarantined = run_sql(awkward_dir, statement).select(["report", "src_pos"])
    assert_same_rows(
        warehouse.quarantine("daily_reports").read().select("report", "src_pos"),
        expected_quarantined,
    )


def test_backfill_rerun_rebuilds_only_days_with_late_arriving_rows(
    spark, inputs, awkward_dir, warehouse
):
    partial_sources = {
        "unusual_volume": inputs.volume.filter(
            "to_date(seen_at) != '2025-03-09' OR src_pos % 2 = 0"
        ),
        "short_puts": inputs.short_puts.filter("to_date(captured_at) != '2025-03-10'"),
    }
    table = backfill(
        Inputs(spark, awkward_dir, **partial_sources), warehouse, DEFAULT_SCREEN
    )
    partitions_before = set(table.folders())
    backfill(inputs, warehouse, DEFAULT_SCREEN)
    assert {
        Path(folder).name for folder in set(table.folders()) - partitions_before
    } == {"day=2025-03-09", "day=2025-03-10"}
    assert_same_rows(
        table.read(), run_sql(awkward_dir, STATEMENTS["backfill_daily_reports"])
    )


def test_csv_files_without_src_pos_are_deduplicated_by_content(
    spark, tmp_path, warehouse
):
    book = TradeBook(warehouse)
    archive = VolumeArchive(warehouse)
    universe_sizes = make_df(spark, "symbol string", [("A",)])
    for amount in (1, 2, 1):
        (tmp_path / "shortput.csv").write_text(
            f"symbol,stock_price,expiry,strike_price,premium,captured_at\nA,9,4/4/2025,5,{amount},2025-03-03 10:00:00\n"
        )
        (tmp_path / "unusual_volume.csv").write_text(
            f"{','.join(SIGHTING_COLUMNS)}\nA,{amount},,,,,,,2025-03-03\n"
        )
        book.merge(Inputs(spark, str(tmp_path)).short_puts, universe_sizes)
        archive.load(Inputs(spark, str(tmp_path)).volume)
    assert collect_rows(book.read(DEFAULT_SCREEN).select("n_listings", "premium")) == [
        (2, 2.0)
    ]
    assert collect_rows(archive.summary().select("n_stored", "n_repeats")) == [(2, 0)]


def test_batch_reads_history_only_from_its_own_day_partition(
    inputs, awkward_dir, warehouse
):
    book = TradeBook(warehouse)
    archive = VolumeArchive(warehouse)
    universe_sizes = Universe.of(inputs, DEFAULT_SCREEN).sizes()
    book.merge(
        inputs.short_puts.filter(
            "to_date(captured_at) != '2025-03-10' OR src_pos % 2 = 0"
        ),
        universe_sizes,
    )
    archive.load(inputs.volume)
    with spoiled(
        warehouse.root,
        lambda path: path.parent.name.endswith("2025-03-10")
        or "expiry_month" in str(path),
    ):
        book.merge(
            inputs.short_puts.filter("to_date(captured_at) = '2025-03-10'"),
            universe_sizes,
        )
        archive.load(inputs.volume.filter("to_date(seen_at) = '2025-03-10'"))
    assert_same_rows(
        book.read(DEFAULT_SCREEN),
        run_sql(awkward_dir, STATEMENTS["merge_published_ideas"]),
    )
    assert_same_rows(
        archive.summary(), run_sql(awkward_dir, STATEMENTS["archive_volume_by_day"])
    )
