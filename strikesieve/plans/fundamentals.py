"""Look up company fundamentals through a cache with a one-day TTL."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.functions.payloads import FIELD_TYPES
from strikesieve.functions.times import timestamp_ntz_literal, oldest_fresh_date
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join, upsert_rows
from strikesieve.operators.numbering import assign_ids
from strikesieve.operators.picking import last_per_key
from strikesieve.sources import schemas
from strikesieve.sources.feed import (
    RESPONSE_ORDER,
    FIELDS,
    filter_responses_by_day,
    parse_responses,
)
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.provider import Provider, RateLimit, ask_provider
from strikesieve.sources.stored import StoredTable, Table, empty_dataframe

log = logging.getLogger(__name__)

CACHE_COLUMNS = tuple(schemas.CACHE.types)
CACHE_TABLE = "investing_ticker_data"
_ROWS_PER_ID_BUCKET = 2**16


def get_candidate_symbols(volume_df: DataFrame, liquidity_df: DataFrame) -> DataFrame:
    """Return the symbols to look up: liquid ones with unusual volume, whether or not they pass the screen limits."""
    return (
        volume_df.select("symbol")
        .distinct()
        .join(liquidity_df.select("symbol").distinct(), "symbol")
    )


def project_fundamentals(
    df: DataFrame, columns: Sequence[str] = CACHE_COLUMNS
) -> DataFrame:
    """Select the given cache columns, replacing NaN with null."""
    return df.selectExpr(
        *(
            (
                f"nanvl({name}, NULL) AS {name}"
                if FIELD_TYPES.get(name) == "double"
                else name
            )
            for name in columns
        )
    )


def filter_fresh_rows(cache_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the unexpired cache rows. The filter is one date comparison, so it pushes down to the scan or database."""
    return cache_df.filter(
        F.col("fetched_date") >= oldest_fresh_date(timestamp_ntz_literal(as_of))
    )


def get_latest_cache_rows(cache_df: DataFrame) -> DataFrame:
    """Return the latest cache row for each symbol."""
    return last_per_key(cache_df, ["symbol"], ["fetched_date", "id"])


def find_cache_misses(
    symbols_df: DataFrame, cache_df: DataFrame, as_of: datetime
) -> DataFrame:
    return symbols_df.join(
        filter_fresh_rows(cache_df, as_of).select("symbol").distinct(),
        "symbol",
        "left_anti",
    )


def coalesce_fundamentals(
    cache_df: DataFrame,
    feed_df: DataFrame,
    as_of: datetime,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return each symbol's `source` and fields from its fresh cache row, or else its latest provider response that day.

    A fresh row takes precedence even if its fields are null. Without one, the symbol is omitted if the day's latest
    response is a failure: stale rows and earlier responses are never used. One aggregation resolves both sources.
    """
    cached_df = project_fundamentals(
        filter_fresh_rows(cache_df, as_of), ["id", "symbol", "fetched_date", *fields]
    ).selectExpr(
        "symbol",
        "true AS is_cached",
        "CAST(fetched_date AS TIMESTAMP_NTZ) AS answered_at",
        "id AS answer_id",
        "true AS answered",
        *fields,
    )
    responses_df = parse_responses(
        filter_responses_by_day(feed_df, as_of.date())
    ).selectExpr("symbol", "false AS is_cached", *RESPONSE_ORDER, "answered", *fields)
    preferred_df = last_per_key(
        cached_df.unionByName(responses_df), ["symbol"], ["is_cached", *RESPONSE_ORDER]
    )
    return preferred_df.filter("answered").selectExpr(
        "symbol", "if(is_cached, 'cache', 'feed') AS source", *fields
    )


def load_fundamentals(
    inputs: Inputs, as_of: datetime, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Apply `coalesce_fundamentals` to the inputs. If the cache is unreadable, log a warning and use only the feed."""
    try:
        cache_df = materialize(
            filter_fresh_rows(inputs.cache, as_of).select(
                "id", "symbol", "fetched_date", *fields
            )
        )
    except Exception as error:
        log.warning(
            "the fundamentals cache can't be read; using the provider alone: %s", error
        )
        cache_df = empty_dataframe(inputs.spark, schemas.CACHE.schema)
    return coalesce_fundamentals(cache_df, inputs.feed, as_of, fields)


def lookup_fundamentals(symbols_df: DataFrame, fundamentals_df: DataFrame) -> DataFrame:
    """Left join fundamentals onto the distinct symbols in `symbols_df`. Unmatched symbols get `source` = `none`."""
    return symbols_df.join(fundamentals_df, "symbol", "left").fillna("none", "source")


def resolve_symbols(
    symbols_df: DataFrame,
    cache_df: DataFrame,
    feed_df: DataFrame,
    as_of: datetime,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return one row for each of the distinct symbols in `symbols_df`, with `source` set to `cache`, `feed` or `none`."""
    return lookup_fundamentals(
        symbols_df, coalesce_fundamentals(cache_df, feed_df, as_of, fields)
    )


def get_max_id(df: DataFrame, id_column: str = "id") -> int:
    return df.agg(F.max(id_column)).first()[0] or 0


def with_new_ids(df: DataFrame, last_id: int, n_rows: int) -> DataFrame:
    """Assign unique ids just above `last_id` to `n_rows` rows with distinct symbols. Ids are stable across task retries.

    Rows are hashed into n buckets, and each bucket takes every nth id. This needs one shuffle and leaves a few gaps.
    """
    n_buckets = 1 + n_rows // _ROWS_PER_ID_BUCKET
    bucket = F.pmod(F.xxhash64("symbol"), n_buckets)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("symbol")).cast("long")
    )
    return df.withColumn("id", last_id + (row_number - 1) * n_buckets + bucket + 1)


def _with_response_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive `answer_id` values, starting at `last_id` + 1, to rows with distinct symbols."""
    numbered_df = assign_ids(
        df.withColumn("_slot", F.expr("shiftright(xxhash64(symbol), 32)")),
        ["_slot", "symbol"],
    )
    return numbered_df.withColumn("answer_id", F.col("id") + last_id).drop(
        "_slot", "id"
    )


def stamp_fetch_date(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn("fetched_date", F.to_date(timestamp_ntz_literal(as_of)))


@dataclass(frozen=True)
class LiveFeed:
    """A provider that is queried on demand, and the landing table for its responses."""

    table: StoredTable
    provider: Provider
    limit: RateLimit

    def fetch(self, symbols_df: DataFrame, as_of: datetime) -> DataFrame:
        """Query the provider, append its responses (failures have a null payload), and return the whole feed.

        Responses are committed in batches. Symbols that the feed already resolves for that day are skipped, so a
        rerun resumes after the last committed batch and retries the failures.
        """
        spark = symbols_df.sparkSession
        batch_size = self.limit.symbols_per_wave
        if not self.table.exists():
            self.table.replace(empty_dataframe(spark, schemas.FEED.schema))
        feed_df = self.table.read()
        resolved_df = coalesce_fundamentals(
            empty_dataframe(spark, schemas.CACHE.schema), feed_df, as_of, fields=()
        )
        last_id = get_max_id(feed_df, "answer_id")
        unresolved_df = materialize(symbols_df.join(resolved_df, "symbol", "left_anti"))
        pending_df = materialize(_with_response_ids(unresolved_df, last_id))
        for start_id in range(
            last_id + 1, last_id + 1 + pending_df.count(), batch_size
        ):
            batch_df = pending_df.filter(
                F.col("answer_id").between(start_id, start_id + batch_size - 1)
            )
            self.table.append(
                ask_provider(batch_df, self.provider, self.limit).withColumn(
                    "answered_at", timestamp_ntz_literal(as_of)
                )
            )
        return self.table.read()


@dataclass(frozen=True)
class RefreshResult:
    """The resolved fundamentals. `fault` is `read` or `write` if that cache operation failed."""

    fundamentals: DataFrame
    fault: str | None = None


def refresh_cache(
    symbols_df: DataFrame,
    cache: Table,
    feed: DataFrame | LiveFeed,
    as_of: datetime,
    seed: Callable[[], DataFrame] | None = None,
) -> RefreshResult:
    """Resolve symbols and upsert the successful provider responses into the cache in a single commit.

    `feed` is either stored responses or a live provider. It is used only for cache misses, so a repeated refresh
    writes nothing. Cache failures are logged and don't fail the run; an unreadable cache is never written to.
    If the cache doesn't exist yet, it is initialized with the rows returned by `seed`.
    """

    def resolve_with_cache(fresh_cache_df: DataFrame) -> DataFrame:
        if isinstance(feed, LiveFeed):
            responses_df = feed.fetch(
                find_cache_misses(symbols_df, fresh_cache_df, as_of), as_of
            )
        else:
            responses_df = skew_aware_join(
                feed,
                fresh_cache_df.select("symbol").distinct(),
                ["symbol"],
                "left_anti",
            )
        return materialize(
            resolve_symbols(symbols_df, fresh_cache_df, responses_df, as_of)
        )

    empty_df = empty_dataframe(symbols_df.sparkSession, schemas.CACHE.schema)
    try:
        is_new = not cache.exists()
        existing_df = (seed() if seed else empty_df) if is_new else cache.read()
        fresh_df = materialize(filter_fresh_rows(existing_df, as_of))
    except Exception as error:
        log.warning(
            "the fundamentals cache can't be read; using the provider alone: %s", error
        )
        return RefreshResult(resolve_with_cache(empty_df), "read")

    resolved_df = resolve_with_cache(fresh_df)
    fetched_df = stamp_fetch_date(resolved_df.filter("source = 'feed'"), as_of).select(
        *CACHE_COLUMNS[1:]
    )
    try:
        n_fetched = fetched_df.count()
        if n_fetched and not cache.generates_ids():
            fetched_df = with_new_ids(
                fetched_df, get_max_id(existing_df), n_fetched
            ).select(*CACHE_COLUMNS)
        if is_new:
            cache.replace(
                upsert_rows(existing_df, fetched_df, ["symbol"]).select(
                    *existing_df.columns
                )
            )
        elif n_fetched:
            cache.upsert(fetched_df, ["symbol"])
    except Exception as error:
        log.warning(
            "the fundamentals cache can't be written and stays as it was: %s", error
        )
        return RefreshResult(resolved_df, "write")
    return RefreshResult(resolved_df)


def compact_cache(
    cache: Table, archive: StoredTable, today: date, retention_days: int = 30
) -> None:
    """Keep each symbol's latest row unless it is older than `retention_days`, and move the rest to the archive.

    The `fate` column records why a row was archived: `superseded` or `expired`. The archive is written first and the
    append is idempotent, so an interruption loses no data and a rerun completes the move.
    """
    cache_df = cache.read()
    latest_ids_df = get_latest_cache_rows(
        cache_df.select("symbol", "fetched_date", "id")
    ).selectExpr("id", "true AS is_current")
    is_expired = F.col("fetched_date") < F.lit(today - timedelta(days=retention_days))
    archive_reason = F.when(F.isnull("is_current"), "superseded").when(
        is_expired, "expired"
    )
    classified_df = materialize(
        cache_df.join(latest_ids_df, "id", "left").select(
            *cache_df.columns, archive_reason.alias("fate")
        )
    )
    evicted_df = classified_df.filter("fate IS NOT NULL")
    if archive.exists() and evicted_df.isEmpty():
        return
    archive.append_new(evicted_df, ["id", "symbol", "fetched_date"])
    cache.replace(classified_df.filter("fate IS NULL").drop("fate"))
