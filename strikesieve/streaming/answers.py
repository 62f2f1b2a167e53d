"""Streaming jobs that consume the provider's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.analytics.companies import (
    get_ebitda_readings,
    detect_profitability_changes,
)
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.plans.fundamentals import CACHE_COLUMNS, get_max_id, with_new_ids
from strikesieve.sources import schemas
from strikesieve.sources.feed import RESPONSE_ORDER, FIELDS, parse_responses
from strikesieve.sources.stored import (
    BatchIds,
    StoredTable,
    hash_partition_expr,
    empty_dataframe,
)
from strikesieve.sources.warehouse import Warehouse
from strikesieve.streaming.job import StreamingJob
from strikesieve.streaming.newest import HighWaterMarks


class CacheUpdater(StreamingJob):
    """Upserts each symbol's latest valid response into the cache, unless the cache has a row with a later date."""

    name = "newest_answers"
    divided_by = hash_partition_expr("symbol")

    def __init__(self, warehouse: Warehouse, cache: StoredTable):
        super().__init__(warehouse)
        self.cache = cache
        self.quarantine = warehouse.quarantine("failed_answers")
        self._answers = HighWaterMarks(self.table, "symbol", RESPONSE_ORDER)

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        responses_df = materialize(
            parse_responses(df).withColumn(
                "payload", F.expr("if(answered, NULL, payload)")
            )
        )
        reason_expr = "nvl2(payload, 'not a JSON object', 'no payload') AS reason"
        self.quarantine.append(
            responses_df.filter("NOT answered").selectExpr(*df.columns, reason_expr),
            batch,
        )

        latest_df = self._answers.news_in(
            responses_df.filter("answered").select("symbol", *RESPONSE_ORDER, *FIELDS)
        )
        cached_df = (
            self.cache.near(latest_df)
            if self.cache.exists()
            else empty_dataframe(df.sparkSession, schemas.CACHE.schema)
        )
        cached_days_df = cached_df.groupBy("symbol").agg(
            F.max("fetched_date").alias("cached_day")
        )
        joined_df = latest_df.withColumn("fetched_date", F.to_date("answered_at")).join(
            cached_days_df, "symbol", "left"
        )
        updates_df = materialize(
            joined_df.filter("cached_day IS NULL OR cached_day <= fetched_date")
        )
        last_id = self._last_id()
        with_ids_df = materialize(
            with_new_ids(updates_df, last_id, updates_df.count()).select(*CACHE_COLUMNS)
        )
        self.cache.upsert(
            with_ids_df,
            ["symbol"],
            batch,
            notes={"last_id": max(last_id, get_max_id(with_ids_df))},
        )
        self._answers.record(latest_df, batch)

    def _last_id(self) -> int:
        """Return the last assigned ID, scanning the cache only if another writer changed it since the last batch."""
        recorded_id = self.cache.notes().get("last_id")
        return (
            get_max_id(self.cache.read())
            if recorded_id is None and self.cache.exists()
            else recorded_id or 0
        )

    def result(self) -> DataFrame:
        return self.cache.read()


class ProfitabilityTracker(StreamingJob):
    """Tracks the responses in which a symbol becomes profitable or unprofitable.

    A late response can add or retract a change at any point in the past, so all readings are retained and the
    changes are recomputed from the full history of each symbol in the batch.
    """

    name = "profitability_flips"
    divided_by = hash_partition_expr("symbol")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.readings = warehouse.table("ebitda_readings", divided_by=self.divided_by)

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        incoming_df = materialize(get_ebitda_readings(df))
        self.readings.append_new(incoming_df, ["answer_id"], batch)
        symbols_df = incoming_df.select("symbol").distinct()
        changes_df = detect_profitability_changes(
            skew_aware_join(self.readings.near(symbols_df), symbols_df, ["symbol"])
        )
        self.table.upsert(changes_df, ["symbol"], batch, cleared=symbols_df)
