"""Incrementally loaded tables: short-put trades and the archive of volume observations.

Both identify a source row by `origin` and `src_pos`, so loads are idempotent: batches may be replayed, overlap, or be
retried after a partial failure. A row's timestamp is immutable, so duplicate checks only scan the days in the batch.
"""

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import date_text, money
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.plans.ideas import TRADE_KEY
from strikesieve.settings import Screen
from strikesieve.sources.csv_files import has_synthetic_positions
from strikesieve.sources.filesystem import Folder
from strikesieve.sources.schemas import SIGHTING_COLUMNS, VOLUME
from strikesieve.sources.stored import day_partition_expr, empty_dataframe
from strikesieve.sources.warehouse import Warehouse

_SOURCE_POSITION_KEY = ["origin", "src_pos"]


def with_origin(df: DataFrame) -> DataFrame:
    """Add `origin` if absent: 0 if the source provides its own row positions, otherwise a checksum of the source file."""
    if "origin" in df.columns:
        return df
    checksum = (
        df.selectExpr("bit_xor(xxhash64(*))").first()[0]
        if has_synthetic_positions(df)
        else 0
    )
    return df.withColumn("origin", F.lit(checksum or 0).cast("long"))


def split_into_batches(df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a backlog into batches of consecutive `src_pos` ranges that together cover every row."""
    df = with_origin(df)
    min_pos, max_pos = df.selectExpr(
        "coalesce(min(src_pos), 0)", "coalesce(max(src_pos), 0)"
    ).first()
    range_size = (max_pos - min_pos) // n_batches + 1
    for start in range(min_pos, max_pos + 1, range_size):
        yield df.filter(
            F.col("src_pos").between(start, min(start + range_size - 1, max_pos))
        )


class TradeBook:
    """A table with one row per short-put trade, regardless of how often or in what order it was listed.

    New listings are first appended to a journal under a sequential step number, then all unapplied steps are merged
    into the trades table. Trades are partitioned by expiry month, so a batch rewrites only the affected partitions.
    """

    def __init__(self, warehouse: Warehouse):
        self.trades = warehouse.table("short_put_trades", partition_by=["expiry_month"])
        self.journal = warehouse.table(
            "short_put_listings", divided_by=day_partition_expr("captured_at")
        )
        self.quarantine = warehouse.quarantine(
            "short_put_trades", divided_by=day_partition_expr("captured_at")
        )

    def merge(self, short_puts: DataFrame, universe_symbols: DataFrame) -> None:
        """Merge a batch of raw short puts, filtered to the symbols in `universe_symbols`."""
        short_puts = with_origin(short_puts)
        key_exprs = {
            "symbol": F.col("symbol"),
            "expiry": date_text("expiry"),
            "strike": money("strike_price"),
        }
        reason = F.coalesce(
            *(F.when(value.isNull(), f"no {name}") for name, value in key_exprs.items())
        )
        self.quarantine.append_new(
            short_puts.withColumn("reason", reason).filter("reason IS NOT NULL"),
            _SOURCE_POSITION_KEY,
        )

        step = self.journal.applied().get("step", 0) + 1
        # Synthetic positions restart in each file, so use the step number to order rows across files.
        arrival_order = F.when(F.col("origin") != 0, step).otherwise(0).alias("arrival")
        amounts = (money(name).alias(name) for name in ("stock_price", "premium"))
        quote = F.struct("captured_at", arrival_order, "src_pos", *amounts)
        listings = short_puts.withColumns(
            {**key_exprs, "quote": quote, "step": F.lit(step)}
        ).dropna(subset=TRADE_KEY)
        listings = listings.select(
            *_SOURCE_POSITION_KEY, *TRADE_KEY, "captured_at", "quote", "step"
        )
        screened_df = materialize(
            skew_aware_join(listings, universe_symbols, ["symbol"], "left_semi")
        )
        self.journal.append_new(screened_df, _SOURCE_POSITION_KEY, {"step": step})

        last_applied_step = self.trades.applied().get("step", 0)
        pending_df = self.journal.read(after=last_applied_step).filter(
            F.col("step") > last_applied_step
        )
        updates_df = self._combine(
            pending_df.selectExpr(
                "*", "quote.captured_at AS first_seen", "1L AS n_listings"
            )
        )
        self.trades.merge(
            updates_df,
            lambda existing_df: self._combine(existing_df.unionByName(updates_df)),
            {"step": step},
        )

    @staticmethod
    def _combine(listings: DataFrame) -> DataFrame:
        """Aggregate listings by trade key. The aggregates are associative, so batch boundaries don't affect the result."""
        trades = listings.groupBy(*TRADE_KEY).agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("n_listings").alias("n_listings"),
            F.max("quote").alias("quote"),
        )
        return trades.withColumn(
            "expiry_month", F.expr("year(expiry) * 100 + month(expiry)")
        )

    def read(self, screen: Screen) -> DataFrame:
        """Return each trade with its latest quote. `is_active` is true if it expires on or after the run date."""
        trades = self.trades.read().selectExpr(
            *TRADE_KEY,
            "first_seen",
            "quote.captured_at AS last_seen",
            "n_listings",
            "quote.stock_price",
            "quote.premium",
        )
        return trades.withColumn("is_active", F.col("expiry") >= F.lit(screen.day))


class VolumeArchive:
    """Deduplicated volume observations, stored as append-only Parquet partitioned by day.

    Rows with a null symbol go to `quarantine`, and the source positions of duplicates are recorded in `repeats`.
    """

    _NAME = "volume_archive"
    _SCHEMA = f"{VOLUME.schema}, origin long, day date"

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.path = warehouse.path("tables", self._NAME)
        self.quarantine = warehouse.quarantine(
            self._NAME, divided_by=day_partition_expr("day")
        )
        self.repeats = warehouse.table(
            "volume_repeats", divided_by=day_partition_expr("day")
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole archive, or only the partitions for `days` without listing files in any others."""
        folder = Folder(self._spark, self.path)
        subdirs = list(
            filter(folder.has, [""] if days is None else (f"day={day}" for day in days))
        )
        if not subdirs:
            return empty_dataframe(self._spark, self._SCHEMA)
        reader = self._spark.read.schema(self._SCHEMA).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{subdir}" for subdir in subdirs))

    def load(self, volume_df: DataFrame) -> None:
        """Deduplicate and append a batch, reading only its day partitions. Batches must be loaded in arrival order."""
        batch_df = with_origin(volume_df).select(
            *VOLUME.types, "origin", F.to_date("seen_at").alias("day")
        )
        self.quarantine.append_new(
            batch_df.filter("symbol IS NULL").withColumn("reason", F.lit("no symbol")),
            _SOURCE_POSITION_KEY,
        )

        valid_df = batch_df.filter("symbol IS NOT NULL")
        days = [day for (day,) in valid_df.select("day").distinct().collect()]
        existing_df = self.read(days).withColumn("is_new", F.lit(False))
        grouped = (
            valid_df.withColumn("is_new", F.lit(True))
            .unionByName(existing_df)
            .groupBy(*SIGHTING_COLUMNS, "day")
        )
        deduped_df = grouped.agg(
            F.min(F.struct("is_new", *_SOURCE_POSITION_KEY)).alias("first"),
            F.max("is_new").alias("in_batch"),
        )
        deduped_df = materialize(
            deduped_df.filter("in_batch").select(*SIGHTING_COLUMNS, "day", "first.*")
        )
        self.repeats.append_new(
            materialize(
                valid_df.select(*_SOURCE_POSITION_KEY, "day").join(
                    deduped_df, _SOURCE_POSITION_KEY, "left_anti"
                )
            ),
            _SOURCE_POSITION_KEY,
        )

        new_df = deduped_df.filter("is_new").select(*batch_df.columns)
        new_df.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(
            self.path
        )

    def summary(self) -> DataFrame:
        """Return daily statistics on stored, quarantined and duplicate rows."""
        quarantined_df = self.quarantine.read().selectExpr(
            "day", "'quarantined' AS fate"
        )
        excluded_df = quarantined_df.union(
            self.repeats.read().selectExpr("day", "'repeat'")
        )
        combined_df = self.read().unionByName(excluded_df, allowMissingColumns=True)
        return combined_df.groupBy("day").agg(
            F.expr("count(src_pos) AS n_stored"),
            F.expr("count(DISTINCT symbol) AS n_symbols"),
            F.expr("min(src_pos) AS first_pos"),
            F.expr("max(src_pos) AS last_pos"),
            F.expr("count_if(fate = 'quarantined') AS n_quarantined"),
            F.expr("count_if(fate = 'repeat') AS n_repeats"),
        )
