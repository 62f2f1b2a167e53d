"""Read and parse the responses ingested from the market-data provider."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.payloads import (
    FIELD_TYPES,
    extract_payload_values,
    cast_payload_fields,
)
from strikesieve.functions.times import is_in_date_range
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.picking import last_per_key

FIELDS = tuple(FIELD_TYPES)
RESPONSE_ORDER = ("answered_at", "answer_id")


def filter_responses_by_day(feed_df: DataFrame, day: date) -> DataFrame:
    return feed_df.filter(is_in_date_range("answered_at", day, day))


def parse_responses(feed_df: DataFrame) -> DataFrame:
    """Parse `payload` into eight typed fields and add `answered`, true for a single JSON object (including `{}`)."""
    parsed_df = with_column_no_pushdown(
        feed_df, "_values", extract_payload_values("payload")
    )
    return parsed_df.withColumns(
        {"answered": F.isnotnull("_values"), **cast_payload_fields("_values")}
    ).drop("_values")


def get_valid_responses(
    feed_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the successful responses with the given fields, keeping duplicates."""
    return (
        parse_responses(feed_df)
        .filter("answered")
        .select("symbol", *RESPONSE_ORDER, *fields)
    )


def latest_answers(feed_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the latest valid response for each symbol."""
    return last_per_key(
        get_valid_responses(feed_df, fields), ["symbol"], RESPONSE_ORDER
    )
