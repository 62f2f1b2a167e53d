"""Isolate hot keys that are too large for one task, so that only they incur the cost of skew handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import get_shuffle_partitions

MAX_HOT_KEYS = 20_000
_MERGE_GROUPS = 64


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (non-hot rows, hot rows). A hot key would fill over a quarter of a shuffle partition.

    All rows of a key, including null, land in the same output. Counts come from an approximate sketch, so a key near
    the threshold may land in either. `df` is scanned once for the sketch, and once more per output that can have rows.
    """
    key_hash = F.xxhash64(key)
    max_keys = min(4 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    is_hot = key_hash.isin(
        _find_frequent_items(df.select(key_hash.alias("item")), max_keys)
    )
    return df.filter(~is_hot), df.filter(is_hot)


def _find_frequent_items(items_df: DataFrame, k: int) -> list[int]:
    """Return the values of `item` whose estimated share of the rows exceeds 1 / `k`."""
    max_items_tracked = 10 * k
    partial_sketches_df = items_df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr("count(*) AS n"),
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant to skip tasks that have no sketch, which would make the merge fail.
    merged_sketch_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.expr("sum(n) AS n"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    estimates_df = merged_sketch_df.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {k}))"
    )
    return [row.item for row in estimates_df.filter(f"count * {k} > n").collect()]
