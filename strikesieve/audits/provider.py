"""Audits of provider responses and of drift between the cache and the provider."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.payloads import extract_key_types
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.running import aggregate_as_of
from strikesieve.plans.fundamentals import get_latest_cache_rows
from strikesieve.sources.feed import (
    RESPONSE_ORDER,
    get_valid_responses,
    latest_answers,
    parse_responses,
)


def detect_cache_drift(cache: DataFrame, feed: DataFrame, today: date) -> DataFrame:
    """Compare each symbol's latest cached and provider EBITDA, flagging disagreements on profitability."""
    latest_cached = get_latest_cache_rows(
        cache.selectExpr(
            "symbol", "fetched_date", "id", "nanvl(ebitda, NULL) AS cached_ebitda"
        )
    )
    latest_responses = latest_answers(feed, ["ebitda"]).withColumnRenamed(
        "ebitda", "feed_ebitda"
    )
    return latest_cached.join(latest_responses, "symbol", "full").selectExpr(
        "symbol",
        """CASE WHEN answer_id IS NULL THEN 'cache_only'
                WHEN id IS NULL THEN 'feed_only'
                WHEN cached_ebitda <=> feed_ebitda THEN 'same'
                ELSE 'differs' END AS state""",
        "cached_ebitda",
        "feed_ebitda",
        f"bigint(datediff(DATE '{today}', fetched_date)) AS age_days",
        """id IS NOT NULL AND answer_id IS NOT NULL
           AND (coalesce(cached_ebitda, 0) > 0) != (coalesce(feed_ebitda, 0) > 0) AS changes_screen""",
    )


def profile_payload_keys(feed: DataFrame) -> DataFrame:
    """Return response and symbol counts and first and last seen times for each top-level key and JSON type.

    Most responses for a symbol share the same schema (keys and types), so they are pre-aggregated by schema before
    it is exploded into one row per key.
    """
    parsed = with_column_no_pushdown(feed, "keys", extract_key_types("payload")).filter(
        "keys IS NOT NULL"
    )
    deduplicated_keys = (
        "filter(keys, (key, i) -> key.field IS DISTINCT FROM get(keys, i + 1).field)"
    )
    schema_expr = f"transform({deduplicated_keys}, key -> struct(key.field, key.json_type)) AS shape"
    responses = parsed.selectExpr(
        "answer_id", "symbol", "answered_at", schema_expr
    ).distinct()
    schema_stats = responses.groupBy("symbol", "shape").agg(
        F.expr("count(*) AS n_answers"),
        F.expr("min(answered_at) AS first_seen"),
        F.expr("max(answered_at) AS last_seen"),
    )
    key_stats = schema_stats.selectExpr("* EXCEPT (shape)", "inline(shape)")
    return key_stats.groupBy("field", "json_type").agg(
        F.expr("sum(n_answers) AS n_answers"),
        F.expr("count(DISTINCT symbol) AS n_symbols"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def compute_daily_reliability(feed: DataFrame) -> DataFrame:
    """Return daily counts of responses, duplicate deliveries, failures and affected symbols.

    A symbol counts toward `n_unresolved` if its last response of the day failed, and also toward `n_spoiled` if an
    earlier response that day succeeded.
    """
    responses = (
        parse_responses(feed).groupBy("symbol", *RESPONSE_ORDER, "answered").count()
    )
    daily_symbol_stats = responses.groupBy(
        "symbol", F.to_date("answered_at").alias("day")
    ).agg(
        F.expr("count(*) AS n_answers"),
        F.expr("sum(count - 1) AS n_redelivered"),
        F.expr("count_if(NOT answered) AS n_failed"),
        F.max_by("answered", F.struct(*RESPONSE_ORDER)).alias("is_resolved"),
    )
    return daily_symbol_stats.groupBy("day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_answers", "n_redelivered", "n_failed")
        ),
        F.expr("count(*) AS n_symbols"),
        F.expr("count_if(NOT is_resolved) AS n_unresolved"),
        F.expr("count_if(NOT is_resolved AND n_failed < n_answers) AS n_spoiled"),
    )


def compute_staleness_by_age(feed: DataFrame, ages_in_days: Sequence[int]) -> DataFrame:
    """Measure staleness for candidate cache TTLs by comparing each response with the latest one as of N days earlier.

    For each age, count the responses that have such a predecessor, those whose EBITDA differs from it, and those for
    which the stale value would have changed the screening result.
    """
    responses = materialize(get_valid_responses(feed, ["ebitda"]).distinct())
    response_counts = responses.groupBy("symbol", "answered_at", "ebitda").count()
    counts_by_age = response_counts.withColumn(
        "age_days", F.explode(F.lit(list(ages_in_days)).cast("array<bigint>"))
    )
    lookups = counts_by_age.withColumn(
        "at", F.expr("answered_at - age_days * INTERVAL 1 DAY")
    )
    history = responses.selectExpr(
        "symbol",
        "answered_at AS at",
        "struct(answered_at, answer_id, ebitda) AS cached",
    )
    cached_as_of = aggregate_as_of(lookups, history, "symbol", "at", {"cached": F.max})
    compared = skew_aware_join(
        lookups, cached_as_of.filter("cached IS NOT NULL"), ["symbol", "at"]
    )
    return compared.groupBy("age_days").agg(
        F.expr("sum(count) AS n_compared"),
        F.expr("sum(if(ebitda <=> cached.ebitda, 0, count)) AS n_changed"),
        F.expr(
            "sum(if((nvl(ebitda, 0) > 0) = (nvl(cached.ebitda, 0) > 0), 0, count)) AS n_misleading"
        ),
    )
