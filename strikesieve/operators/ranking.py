"""Exact ranks and medians for groups of any size. Spark's built-in `median` buffers a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.joins import broadcast_if_small, skew_aware_join
from strikesieve.operators.running import MAGNITUDE_TIERS, with_running_aggregates


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and distinct non-null value, count the rows equal to it (`n_equal`) and below it (`n_below`)."""
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(F.expr("count(*) AS n_equal"))
    )
    aggs = {"n_below": (F.sum, "n_equal")}
    return with_running_aggregates(
        counts_df, aggs, order_by=[value_col], tiers=MAGNITUDE_TIERS, group_by=group_by
    ).fillna(0, "n_below")


def compute_group_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return `n_values` and `median` for each group with non-null keys. Even counts average the middle two values."""
    group_sizes_df = broadcast_if_small(
        df.groupBy(*group_by).agg(F.count(value_col).alias("n_values"))
    )
    is_middle = "n_below <= n_values DIV 2 AND n_below + n_equal > (n_values - 1) DIV 2"
    middle_values_df = skew_aware_join(
        compute_value_ranks(df, group_by, value_col), group_sizes_df, group_by
    ).filter(is_middle)
    return broadcast_if_small(
        middle_values_df.groupBy(*group_by, "n_values").agg(
            F.avg(value_col).alias("median")
        )
    )
