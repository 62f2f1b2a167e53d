"""Daily data quality and lateness metrics for the unusual-volume source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.numbers import is_finite_positive
from strikesieve.functions.text import date_text
from strikesieve.operators.running import POSITION_TIERS, with_running_aggregates
from strikesieve.sources.schemas import SIGHTING_COLUMNS

_LATENESS_THRESHOLDS_SECONDS = {
    "n_over_minute": 60,
    "n_over_hour": 3600,
    "n_over_day": 86400,
}


def compute_daily_quality(volume: DataFrame) -> DataFrame:
    """Return daily counts of volume rows with missing or invalid values, and of duplicate rows."""

    def count_invalid(is_valid: Column) -> Column:
        return F.sum(F.when(is_valid, 0).otherwise(F.col("copies")))

    day = F.to_date("seen_at")
    deduplicated = volume.groupBy(*SIGHTING_COLUMNS).agg(F.expr("count(*) AS copies"))
    return deduplicated.groupBy(day.alias("day")).agg(
        F.expr("sum(copies) AS n_rows"),
        count_invalid(F.isnotnull("symbol")).alias("n_no_symbol"),
        count_invalid(is_finite_positive("price")).alias("n_bad_price"),
        count_invalid(F.expr("volume > 0")).alias("n_bad_volume"),
        count_invalid(F.expr("type IN ('Call', 'Put')")).alias("n_bad_type"),
        count_invalid(date_text("expiry") >= day).alias("n_bad_expiry"),
        F.expr("sum(copies - 1) AS n_repeats"),
    )


def compute_daily_lateness(volume: DataFrame) -> DataFrame:
    """Return daily lateness metrics, measuring each row against the maximum event time of earlier arrivals."""
    arrivals = with_running_aggregates(
        volume.select("src_pos", "seen_at"),
        {"newest": (F.max, "seen_at")},
        order_by=["src_pos"],
        tiers=POSITION_TIERS,
    )
    lags = arrivals.selectExpr(
        "to_date(seen_at) AS day",
        "bigint(greatest(newest, seen_at) - seen_at) AS seconds",
    )
    return lags.groupBy("day").agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(f"count_if(seconds > {threshold}) AS {name}")
            for name, threshold in _LATENESS_THRESHOLDS_SECONDS.items()
        ),
        F.expr("max(seconds) AS max_late_seconds"),
    )
