"""Backfill the reports that past daily runs would have published."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.times import is_in_date_range
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.numbering import repeat_rows_with_ids
from strikesieve.plans.ideas import (
    idea_rejection_reason,
    load_raw_ideas,
    load_valid_ideas,
)
from strikesieve.plans.universe import Universe, passes_limits
from strikesieve.settings import Screen
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.stored import StoredTable, empty_dataframe
from strikesieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_NAME = "daily_reports"
_SCHEMA = (
    "report string, day date, id bigint, src_pos bigint, symbol string, price double"
)


def backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    screen: Screen,
    *,
    days: Iterable[date] | None = None,
    rebuild: bool = False,
    days_per_commit: int = 31,
) -> StoredTable:
    """Screen each day's ideas against that day's volume and write them to a table partitioned by day and report.

    All days use the liquidity and fundamentals as of `screen.as_of`. `days` defaults to all days with ideas.
    Days are committed in batches, along with a fingerprint of their input. Unchanged days are skipped unless `rebuild`
    is set, so an interrupted backfill resumes where it stopped and a late-arriving row rebuilds only its own day.
    """
    table = warehouse.table(_NAME, partition_by=["day", "report"], prearranged=True)
    empty_df, stored_fingerprints, current_fingerprints = (
        empty_dataframe(inputs.spark, _SCHEMA),
        table.notes(),
        _compute_daily_fingerprints(inputs, screen),
    )
    requested_days = set(current_fingerprints if days is None else days)
    pending_days = sorted(
        day
        for day in requested_days
        if rebuild or stored_fingerprints.get(str(day)) != current_fingerprints.get(day)
    )
    if not pending_days:
        if not table.exists():
            table.replace(empty_df)
        return table

    _quarantine_invalid_ideas(inputs, pending_days, warehouse.quarantine(_NAME))
    screened_df = materialize(_screen_ideas_by_day(inputs, pending_days, screen))
    for batch_days in batched(pending_days, days_per_commit):
        batch_df = repeat_rows_with_ids(
            screened_df.filter(F.col("day").isin(*batch_days)),
            "copies",
            ["src_pos"],
            ["report", "day"],
        )
        stored_fingerprints |= {
            str(day): current_fingerprints.get(day) for day in batch_days
        }
        table.replace_partitions(
            batch_df.select(*empty_df.columns), batch_days, notes=stored_fingerprints
        )
        log.info("backfilled %s to %s", batch_days[0], batch_days[-1])
    return table


def _compute_daily_fingerprints(inputs: Inputs, screen: Screen) -> dict[date, str]:
    """For each day with ideas, return a fingerprint of its ideas, its qualifying volume rows and the screen limits."""
    idea_hashes_df = load_raw_ideas(inputs).selectExpr(
        "to_date(captured_at) AS day", "xxhash64(*) AS mark", "true AS is_idea"
    )
    qualifying_volume_df = inputs.volume.filter(passes_limits(screen))
    hashes_by_day = idea_hashes_df.union(
        qualifying_volume_df.selectExpr("to_date(seen_at)", "xxhash64(symbol)", "false")
    ).groupBy("day")
    checksums = hashes_by_day.agg(
        F.expr("sum(CAST(mark AS DECIMAL(20)))"), F.max("is_idea")
    ).collect()
    return {
        day: f"{checksum} {screen.min_price:g} {screen.volume_above}"
        for day, checksum, has_ideas in checksums
        if has_ideas
    }


def _filter_by_capture_days(ideas_df: DataFrame, days: Sequence[date]) -> DataFrame:
    in_range_df = ideas_df.filter(is_in_date_range("captured_at", days[0], days[-1]))
    return in_range_df.withColumn("day", F.to_date("captured_at")).filter(
        F.col("day").isin(*days)
    )


def _quarantine_invalid_ideas(
    inputs: Inputs, days: Sequence[date], quarantine: StoredTable
) -> None:
    invalid_df = (
        _filter_by_capture_days(load_raw_ideas(inputs), days)
        .withColumn("reason", idea_rejection_reason())
        .filter("reason IS NOT NULL")
    )
    quarantine.merge(
        invalid_df,
        lambda existing_df: existing_df.filter(~F.col("day").isin(*days)).unionByName(
            invalid_df
        ),
    )


def _screen_ideas_by_day(
    inputs: Inputs, days: Sequence[date], screen: Screen
) -> DataFrame:
    """Return the valid ideas for `days` with `copies`, the number of universe rows for each idea's symbol and day."""
    universe = Universe.of(inputs, screen)
    universe = replace(
        universe,
        volume=universe.volume.filter(is_in_date_range("seen_at", days[0], days[-1])),
    )
    universe_counts_df = universe.sizes(F.to_date("seen_at").alias("day"))
    screened_df = skew_aware_join(
        _filter_by_capture_days(load_valid_ideas(inputs), days),
        universe_counts_df,
        ["symbol", "day"],
    )
    return screened_df.select("report", "day", "src_pos", "symbol", "price", "copies")
