"""Consecutive row ids without a global sort, including for rows that are expanded by a repeat count.

Assigning ids scans the input twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import get_parallelism
from strikesieve.operators.running import (
    POSITION_TIERS,
    BucketTiers,
    with_running_aggregates,
)

# Copies are generated in chunks of this size to keep the exploded arrays small.
_COPIES_PER_CHUNK = 2048


def assign_ids(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add an `id` column numbered 1..N within each group. The first `order_by` column must be a 64-bit position."""
    return _with_first_id(
        df.withColumn("_one", F.lit(1)), "_one", order_by, group_by, POSITION_TIERS
    ).drop("_one")


def repeat_rows_with_ids(
    df: DataFrame,
    count_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    tiers: BucketTiers = POSITION_TIERS,
) -> DataFrame:
    """Like `repeat_rows` followed by `assign_ids`, but assigns ids first so that the copies are never shuffled.

    Adjacent ids end up in the same partition. `tiers` can be empty if the groups are known to be small.
    """
    numbered_df = _with_first_id(df, count_col, order_by, group_by, tiers)
    return _explode_with_counter(
        numbered_df,
        "id",
        count_col,
        deal_by=[*group_by, F.expr(f"id DIV {_COPIES_PER_CHUNK}")],
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in `count_col`, which must be at least 1, and drop that column."""
    return _explode_with_counter(
        df.withColumn("_copy", F.expr("1L")), "_copy", count_col, deal_by=[]
    ).drop("_copy")


def _with_first_id(
    df: DataFrame,
    count_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str],
    tiers: BucketTiers,
) -> DataFrame:
    offsets_df = with_running_aggregates(
        df,
        {"_before": (F.sum, count_col)},
        order_by=order_by,
        tiers=tiers,
        group_by=group_by,
    )
    return offsets_df.withColumn("id", F.expr("coalesce(_before, 0) + 1")).drop(
        "_before"
    )


def _explode_with_counter(
    df: DataFrame, index_col: str, count_col: str, deal_by: Sequence[Column | str]
) -> DataFrame:
    """Repeat rows, incrementing `index_col`. Large counts are split into ranges and repartitioned by `deal_by`."""
    n_partitions = get_parallelism(df.sparkSession)
    last_index = F.expr(f"{index_col} + {count_col} - 1")
    range_size = F.expr(
        f"greatest({_COPIES_PER_CHUNK}, {count_col} DIV {32 * n_partitions})"
    )
    return (
        df.withColumns({"_last": last_index, "_share": range_size})
        .withColumn(index_col, F.expr(f"explode(sequence({index_col}, _last, _share))"))
        .withColumn("_last", F.expr(f"least(_last, {index_col} + _share - 1)"))
        .repartition(n_partitions, *deal_by)
        .withColumn(
            index_col,
            F.expr(f"explode(sequence({index_col}, _last, {_COPIES_PER_CHUNK}))"),
        )
        .withColumn(
            index_col,
            F.expr(
                f"explode(sequence({index_col}, least(_last, {index_col} + {_COPIES_PER_CHUNK - 1})))"
            ),
        )
        .drop(count_col, "_last", "_share")
    )
