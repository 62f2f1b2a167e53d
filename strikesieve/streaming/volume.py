"""Streaming jobs that consume volume sightings. None of them drops late data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.functions.text import option_type
from strikesieve.functions.times import time_bucket
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.running import AggregateFn
from strikesieve.plans.universe import get_eligible_symbols, passes_limits
from strikesieve.settings import Screen
from strikesieve.sources.schemas import SIGHTING_COLUMNS
from strikesieve.sources.stored import BatchIds, hash_partition_expr, empty_dataframe
from strikesieve.sources.warehouse import Warehouse
from strikesieve.streaming.job import StreamingJob

# Maps each output column to its aggregate function and per-sighting input expression.
Measures = dict[str, tuple[AggregateFn, str]]

_ACTIVITY_MEASURES: Measures = {
    "first_seen": (F.min, "seen_at"),
    "last_seen": (F.max, "seen_at"),
    "n_sightings": (F.sum, "1"),
    "max_volume": (F.max, "volume"),
}


def _aggregate_sightings(measures: Measures) -> list[Column]:
    return [
        agg_fn(F.expr(expr)).alias(name) for name, (agg_fn, expr) in measures.items()
    ]


def _aggregate_subtotals(measures: Measures) -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]


class LiveUniverse(StreamingJob):
    """Maintains one row per symbol in the universe, given a static liquidity list and static fundamentals.

    The state store holds one row per symbol, and only the symbols updated by a batch are screened.
    """

    name = "live_universe"
    divided_by = hash_partition_expr("symbol")
    output_mode = "update"

    def __init__(
        self,
        warehouse: Warehouse,
        liquidity: DataFrame,
        fundamentals_df: DataFrame,
        screen: Screen,
    ):
        super().__init__(warehouse)
        self._eligible = materialize(get_eligible_symbols(liquidity, fundamentals_df))
        self._screen = screen

    def plan(self, volume_df: DataFrame) -> DataFrame:
        return (
            volume_df.filter(passes_limits(self._screen))
            .groupBy("symbol")
            .agg(*_aggregate_sightings(_ACTIVITY_MEASURES))
        )

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        changed_df = materialize(df).join(self._eligible, "symbol")
        updates_df = changed_df.selectExpr(
            "symbol",
            "n_sightings * n_listings AS n_rows",
            "first_seen",
            "last_seen",
            "max_volume",
        )
        self.table.upsert(updates_df, ["symbol"], batch)


class _WindowedMeasures(StreamingJob):
    """Aggregates measures by symbol and event-time window.

    Windows never close, so Spark's state store would grow without bound. They are kept in the table instead,
    partitioned by day, and each batch's partial aggregates are merged into only the affected partitions.
    """

    partition_by = ("day",)
    length: str
    measures: Measures

    def plan(self, volume_df: DataFrame) -> DataFrame:
        window_cols = {
            "window_start": F.window("seen_at", self.length).start,
            "day": F.to_date("seen_at"),
        }
        return volume_df.filter("symbol IS NOT NULL").withColumns(window_cols)

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        group_keys = ["symbol", "window_start", "day"]
        subtotals_df = df.groupBy(*group_keys).agg(*_aggregate_sightings(self.measures))

        def merge_subtotals(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(subtotals_df)
                .groupBy(*group_keys)
                .agg(*_aggregate_subtotals(self.measures))
            )

        self.table.merge(subtotals_df, merge_subtotals, batch)


class HourlyVolume(_WindowedMeasures):
    """Aggregates each symbol's call and put sightings in hourly tumbling windows."""

    name = "hourly_volume"
    length = "1 hour"
    measures = {
        "n_sightings": (F.sum, "1"),
        "n_calls": (F.sum, "if(lower(type) = 'call', 1, 0)"),
        "n_puts": (F.sum, "if(lower(type) = 'put', 1, 0)"),
        "max_volume": (F.max, "volume"),
        "max_multiple": (F.max, "multiple"),
    }


class ActivitySessions(_WindowedMeasures):
    """Sessionizes each symbol's sightings, starting a new session after more than 30 minutes of inactivity.

    Sightings in the same 30-minute tumbling window always share a session, so the stream maintains only those windows.
    Unlike session windows, they are partially aggregated before the shuffle, and a late row updates just one of them.
    """

    name = "activity_windows"
    length = "30 minutes"
    measures = _ACTIVITY_MEASURES

    def result(self) -> DataFrame:
        window_spec = Window.partitionBy("symbol").orderBy("window_start")
        gap = F.col("first_seen") - F.lag("last_seen").over(window_spec)
        windows_df = self.table.read().withColumn(
            "starts_burst", gap > F.expr(f"INTERVAL {self.length}")
        )
        sessionized_df = windows_df.withColumn(
            "burst", F.count_if("starts_burst").over(window_spec)
        )
        return (
            sessionized_df.groupBy("symbol", "burst")
            .agg(*_aggregate_subtotals(self.measures))
            .drop("burst")
        )


class SightingDeduplicator(StreamingJob):
    """Removes duplicate sightings.

    Each batch is deduplicated against the output table, reading only the day partitions it touches. Duplicates are
    therefore detected however late they arrive, without unbounded streaming state.
    """

    name = "distinct_sightings"
    partition_by = ("day",)

    def plan(self, volume_df: DataFrame) -> DataFrame:
        return volume_df.select(*SIGHTING_COLUMNS, F.to_date("seen_at").alias("day"))

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        if self.table.exists():
            existing_df = self.table.read(self.table.partitions_of(df)).withColumn(
                "is_stored", F.lit(True)
            )
            grouped = df.unionByName(existing_df, allowMissingColumns=True).groupBy(
                *df.columns
            )
            new_df = (
                grouped.agg(F.expr("count(is_stored) = 0 AS is_new"))
                .filter("is_new")
                .drop("is_new")
            )
        else:
            new_df = df.distinct()
        self.table.append(new_df, batch)


class PutAlerts(StreamingJob):
    """Joins each short put to heavy put trading in the same stock during the hour after its capture.

    Either side may arrive first or arbitrarily late, so no event can be evicted. Both sides are kept in a table
    partitioned by day rather than in the state store, and each batch is joined on symbol and hour to itself and the
    partitions it touches. As this is a regular batch join, AQE can split a skewed key on both sides across many tasks.
    """

    name = "put_alerts"

    def __init__(self, warehouse: Warehouse, screen: Screen):
        super().__init__(warehouse)
        self.events = warehouse.table("put_events", partition_by=["day"])
        self._screen = screen

    def plan(self, short_puts_df: DataFrame, volume_df: DataFrame) -> DataFrame:
        """Union both inputs into one event stream. Each idea is exploded into the two hourly buckets it overlaps."""
        ideas_df = short_puts_df.selectExpr(
            "true AS is_idea", "src_pos", "symbol", "captured_at AS at"
        )
        ideas_df = ideas_df.withColumn(
            "within", F.expr("explode(array(at, at + INTERVAL 1 HOUR))")
        )
        sightings_df = volume_df.filter(
            (option_type("type") == "Put") & passes_limits(self._screen)
        ).selectExpr(
            "false AS is_idea",
            "src_pos",
            "symbol",
            "seen_at AS at",
            "seen_at AS within",
            "volume",
        )
        events_df = ideas_df.unionByName(sightings_df, allowMissingColumns=True).dropna(
            subset=["symbol", "at"]
        )
        return events_df.withColumns(
            {"hour": time_bucket("within", 3600), "day": F.to_date("within")}
        ).drop("within")

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        # Commit alerts before events, so a replay that finds its own events already stored skips the alert write.
        incoming_df = materialize(df)
        existing_df = (
            self.events.near(incoming_df)
            if self.events.exists()
            else empty_dataframe(self.events.spark, df.schema)
        )
        self.table.append(self.new_alerts(existing_df, incoming_df), batch)
        self.events.append(incoming_df, batch)

    @staticmethod
    def new_alerts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the matching idea-sighting pairs in which at least one event comes from `incoming_df`."""
        events_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        ideas_df = events_df.filter("is_idea").selectExpr(
            "symbol", "hour", "struct(src_pos, at, is_new) AS idea"
        )
        joined_df = skew_aware_join(
            events_df.filter("NOT is_idea"), ideas_df, ["symbol", "hour"]
        )
        alerts_df = joined_df.filter(
            "(is_new OR idea.is_new) AND at BETWEEN idea.at AND idea.at + INTERVAL 1 HOUR"
        )
        position_exprs = "idea.src_pos AS idea_pos", "src_pos AS sighting_pos"
        return alerts_df.selectExpr(
            *position_exprs, "symbol", "at AS seen_at", "volume"
        )
