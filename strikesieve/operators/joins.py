"""Join helpers that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# A hash table of narrow rows takes several times their measured size in memory.
MAX_HASHED_BYTES = 32 * 2**20


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark broadcasts `right_df` if its runtime size is small. Otherwise AQE splits skewed partitions, but only when
    both sides come directly from a shuffle and nothing downstream reuses their partitioning. That excludes the most
    common case here, a join to a per-key aggregate. Adding the keys' hash as a join key guarantees both conditions.
    """
    key_hash = F.xxhash64(*keys)
    left = left_df.withColumn("_key_hash", key_hash)
    right = right_df.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure the right side of a `skew_aware_join`, and add a broadcast hint if it is small.

    Without the hint, Spark switches to a broadcast only after shuffling the large side, which caps parallelism at the
    number of distinct keys. Use this when the join key may have low cardinality.
    """
    df = materialize(df)
    return F.broadcast(df) if _size_in_bytes(df) <= MAX_BROADCAST_BYTES else df


def shuffle_hash_if_fits(df: DataFrame) -> DataFrame:
    """Materialize and measure the right side of a `skew_aware_join`, and make it a hash join's build side if it fits.

    A sort-merge join buffers all of a task's rows, so its memory grows with the hottest key; a hash join streams them.
    `df`, which must not be skewed itself, gets a broadcast hint if it is small and a shuffle hash hint otherwise. Hash
    tables can't spill, so if even a single partition would be too large, the join strategy is left to Spark.
    """
    df = materialize(df)
    n_bytes = _size_in_bytes(df)
    if n_bytes <= MAX_HASHED_BYTES:
        return F.broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if n_bytes <= n_partitions * MAX_HASHED_BYTES else df


def _size_in_bytes(df: DataFrame) -> int:
    return df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    cleared: DataFrame | None = None,
) -> DataFrame:
    """Return `updates_df` plus the target rows whose key is not in `cleared`, which defaults to `updates_df`."""
    delete_keys_df = (
        (updates_df if cleared is None else cleared).select(*keys).distinct()
    )
    return updates_df.unionByName(
        skew_aware_join(target_df, delete_keys_df, keys, "left_anti"),
        allowMissingColumns=True,
    )
