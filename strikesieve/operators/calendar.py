"""A calendar of the days on which a source has data, numbered consecutively across weekends and holidays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_active_day_calendar(
    df: DataFrame, timestamp_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `day` that has data, with a 1-based `day_no` and `next_day` (null for the last day).

    The result size depends on the number of days, not the size of the source, so a single-partition window and a
    broadcast are both safe.
    """
    days_df = df.select(*group_by, F.to_date(timestamp_column).alias("day")).distinct()
    day_window = Window.partitionBy(*group_by).orderBy("day")
    calendar_df = days_df.withColumns(
        {
            "day_no": F.row_number().over(day_window),
            "next_day": F.lead("day").over(day_window),
        }
    )
    return F.broadcast(calendar_df)
