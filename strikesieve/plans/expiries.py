"""Parse expiry dates from sources that don't declare their date format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions import spellings
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.joins import broadcast_if_small, skew_aware_join

_EPOCH_MICROS_SUFFIX = " microseconds after 1970"


def infer_timestamps(df: DataFrame, text: str, source: str) -> DataFrame:
    """Parse the `text` column, adding `instant` (the UTC timestamp) and `reading` (how it was interpreted).

    `reading` is `certain`, `month_first`, `day_first`, `epoch`, `unreadable` or, for null, `missing`. Ambiguous dates
    such as 04/03/2025 follow the majority of the unambiguous dates with the same source and separator, and default
    to month-first if there is no majority. Each distinct string is parsed once.
    """
    values_df = (
        df.filter(F.isnotnull(text))
        .groupBy(source, text)
        .agg(F.expr("count(*) AS n_rows"))
    )
    values_df = with_column_no_pushdown(
        values_df, "simple", spellings.normalize_datetime_text(text)
    )
    values_df = with_column_no_pushdown(
        values_df, "parts", spellings.extract_date_parts("simple")
    )
    values_df = values_df.withColumns(
        {**spellings.readings("parts"), "separator": F.col("parts.separator")}
    )

    day_first_vote = (
        "n_rows * (int(day_first IS NOT NULL) - int(month_first IS NOT NULL))"
    )
    date_order_df = values_df.groupBy(source, "separator").agg(
        F.expr(f"sum({day_first_vote}) > 0 AS puts_day_first")
    )
    resolved_df = skew_aware_join(
        values_df, date_order_df, [source, "separator"]
    ).selectExpr(
        source,
        text,
        "simple",
        """inline(array(CASE
            WHEN certain IS NOT NULL THEN struct('certain' AS reading, certain AS day)
            WHEN day_first IS NOT NULL AND (puts_day_first OR month_first IS NULL)
                THEN struct('day_first' AS reading, day_first AS day)
            WHEN month_first IS NOT NULL THEN struct('month_first' AS reading, month_first AS day)
            ELSE struct('epoch' AS reading, date(NULL) AS day) END))""",
    )
    timestamp = F.coalesce(
        spellings.parse_timestamp_on_date("day", "simple"),
        spellings.parse_epoch_timestamp("simple"),
    )
    lookup_df = broadcast_if_small(
        resolved_df.select(source, text, "reading", timestamp.alias("instant"))
    )
    parsed_df = skew_aware_join(df, lookup_df, [source, text], "left")
    parse_status = (
        F.when(F.isnull(text), "missing")
        .when(F.isnull("instant"), "unreadable")
        .otherwise(F.col("reading"))
    )
    return parsed_df.select(*df.columns, parse_status.alias("reading"), "instant")


def normalize_expiries(df: DataFrame) -> DataFrame:
    """Normalize one source's `expiry` strings to the format `respelt_instant` parses. Unparseable ones are kept as is."""
    packed_df = df.select(
        F.struct("*").alias("row"), "expiry", F.lit(0).alias("source")
    )
    normalized_expiry = F.coalesce(
        F.concat(F.unix_micros("instant"), F.lit(_EPOCH_MICROS_SUFFIX)), "expiry"
    )
    parsed_df = infer_timestamps(packed_df, "expiry", "source")
    return parsed_df.select(
        F.col("row").withField("expiry", normalized_expiry).alias("row")
    ).select("row.*")


def respelt_instant(text: Column | str) -> Column:
    return F.timestamp_micros(
        F.regexp_extract(text, rf"\A(-?[0-9]+){_EPOCH_MICROS_SUFFIX}\z", 1).try_cast(
            "long"
        )
    )
