"""Per-key high-water marks for filtering out late and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize
from strikesieve.operators.picking import last_per_key
from strikesieve.sources.stored import BatchIds, StoredTable


class HighWaterMarks:
    """Tracks the `order_by` values of the latest applied row for each value of `key`.

    Call `record` last in a batch, so that if the job stops earlier, the replay still treats the same rows as new.
    """

    def __init__(self, table: StoredTable, key: str, order_by: Sequence[str]):
        self._table = table
        self._key = key
        self._order_by = order_by

    def news_in(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key, unless it is at or below the key's high-water mark."""
        latest_df = last_per_key(df, [self._key], self._order_by)
        if self._table.exists():
            sort_key = F.struct(*self._order_by)
            high_water_marks_df = self._table.near(df).select(
                self._key, sort_key.alias("_seen")
            )
            is_newer = F.isnull("_seen") | (sort_key > F.col("_seen"))
            latest_df = (
                latest_df.join(high_water_marks_df, self._key, "left")
                .filter(is_newer)
                .drop("_seen")
            )
        return materialize(latest_df)

    def record(self, latest_df: DataFrame, batch: BatchIds) -> None:
        self._table.upsert(
            latest_df.select(self._key, *self._order_by), [self._key], batch
        )
