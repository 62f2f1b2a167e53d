"""Running aggregates over ordered groups of any size.

A plain window function processes each group in a single task. This module instead splits the sort order into buckets,
aggregates each bucket, and accumulates the bucket totals. Each bucket's window then starts from a seed row holding the
total of all preceding buckets. When there may be many totals, they are accumulated recursively in the same way.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.functions.times import time_bucket
from strikesieve.operators.execution import materialize, get_shuffle_partitions
from strikesieve.operators.hot_keys import split_hot_keys

# An aggregate function that can be reapplied to its own partial results, such as sum, min or max.
AggregateFn = Callable[[Column | str], Column]
# Order-preserving bucketing functions. Each tier is applied to the buckets produced by the previous tier.
BucketTiers = Sequence[Callable[[str], Column]]


def _magnitude_bucket(name: str) -> Column:
    log_bucket = f"floor((least(log2(abs({name})), 1025) + 1075) * 1024)"
    return F.expr(
        f"CASE WHEN {name} > 0 THEN {log_bucket} WHEN {name} < 0 THEN -{log_bucket} ELSE 0 END"
    )


# For 64-bit positions: 2**16 positions per bucket, and at most 2**24 totals per window for any distribution.
POSITION_TIERS: BucketTiers = (
    lambda name: F.shiftright(name, 16),
    lambda name: F.shiftright(name, 24),
)
# For TIMESTAMP_NTZ values: a group has at most one total per calendar minute.
MINUTE_TIERS: BucketTiers = (lambda name: time_bucket(name, 60),)
# For doubles: buckets are 0.07% wide, so a group has fewer than 2**23 totals.
MAGNITUDE_TIERS: BucketTiers = (_magnitude_bucket,)


def time_position_tiers(position_col: str) -> BucketTiers:
    """Return tiers for ordering by timestamp and then 64-bit position. Any number of rows may share a timestamp."""
    return (
        lambda name: F.struct(
            F.col(name).alias("time"), F.shiftright(position_col, 16).alias("positions")
        ),
        lambda name: time_bucket(f"{name}.time", 60),
    )


def with_running_aggregates(
    df: DataFrame,
    aggs: Mapping[str, tuple[AggregateFn, str]],
    *,
    order_by: Sequence[str],
    tiers: BucketTiers,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over all preceding rows in each row's group. They are null for the first row.

    `aggs` maps each output column to an aggregate function and its input column. `order_by` must be unique within a
    group, and its first column, which `tiers` buckets, must not be null. `df` is scanned twice.
    """
    if not tiers:
        window = (
            Window.partitionBy(*group_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: agg_fn(input_col).over(window)
                for name, (agg_fn, input_col) in aggs.items()
            }
        )

    bucket_col = f"_bucket{len(tiers)}"
    bucketed_df = df.withColumn(bucket_col, tiers[0](order_by[0]))
    totals_df = bucketed_df.groupBy(*group_by, bucket_col).agg(
        *(agg_fn(input_col).alias(input_col) for agg_fn, input_col in aggs.values())
    )
    running_totals_df = with_running_aggregates(
        totals_df, aggs, order_by=[bucket_col], tiers=tiers[1:], group_by=group_by
    )
    seeds_df = running_totals_df.selectExpr(
        *group_by,
        bucket_col,
        *(f"{name} AS {input_col}" for name, (_, input_col) in aggs.items()),
    )
    seeded_df = bucketed_df.unionByName(seeds_df, allowMissingColumns=True)
    aggregated_df = with_running_aggregates(
        seeded_df, aggs, order_by=order_by, tiers=(), group_by=[*group_by, bucket_col]
    )
    return aggregated_df.filter(F.isnotnull(order_by[0])).drop(bucket_col)


def with_previous_row(
    df: DataFrame,
    value_cols: Sequence[str],
    *,
    order_by: Sequence[str],
    tiers: BucketTiers,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `order_by` and `value_cols` columns, similar to `lag`."""
    packed_df = df.withColumn("_entry", F.struct(*order_by, *value_cols))
    aggs = {"previous": (F.max, "_entry")}
    return with_running_aggregates(
        packed_df, aggs, order_by=order_by, tiers=tiers, group_by=group_by
    ).drop("_entry")


def aggregate_as_of(
    queries_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    aggs: Mapping[str, AggregateFn],
    *,
    computed: Mapping[str, Column] | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """For each distinct `key` and `time_col` in `queries_df`, aggregate the key's events up to that time, inclusive.

    `aggs` maps event columns to aggregate functions: `max` of a struct that starts with the time gives an as-of join,
    and `sum` a running count. Results are null if there are no such events. `computed` derives extra event columns
    without widening the shuffled rows. The `carried` query columns are passed through, and queries that differ in
    them are treated as distinct.

    Queries and events are unioned into one timeline rather than joined. Each timestamp has one entry for all of its
    events, followed by one for its queries. Non-hot keys need one shuffle and one window; only hot keys are bucketed.
    Both inputs are scanned up to three times, so materialize them if they are expensive to compute.
    """
    value_exprs = {name: (computed or {}).get(name, F.col(name)) for name in aggs}
    event_aggs = [
        agg_fn(F.when(F.isnull("_asked"), value_exprs[name])).alias(f"_{name}")
        for name, agg_fn in aggs.items()
    ]
    running_aggs = {name: (agg_fn, f"_{name}") for name, agg_fn in aggs.items()}
    order_cols = [time_col, "_asked", *carried]

    def build_timeline(df: DataFrame) -> DataFrame:
        return df.groupBy(key, *order_cols).agg(*event_aggs)

    def evaluate_queries(timeline_df: DataFrame, tiers: BucketTiers) -> DataFrame:
        aggregated_df = with_running_aggregates(
            timeline_df, running_aggs, order_by=order_cols, tiers=tiers, group_by=[key]
        )
        return aggregated_df.filter("_asked").select(key, time_col, *carried, *aggs)

    combined_df = queries_df.selectExpr(
        key, time_col, "true AS _asked", *carried
    ).unionByName(events_df, allowMissingColumns=True)
    non_hot_df, hot_df = split_hot_keys(combined_df.dropna(subset=[key, time_col]), key)
    # These rows compress so well that letting AQE coalesce partitions by shuffle size would make the sorts too large.
    non_hot_result_df = evaluate_queries(
        build_timeline(
            non_hot_df.repartition(get_shuffle_partitions(queries_df.sparkSession), key)
        ),
        tiers=(),
    )
    hot_result_df = evaluate_queries(
        materialize(build_timeline(hot_df)), tiers=MINUTE_TIERS
    )
    return non_hot_result_df.unionByName(hot_result_df)
