"""Simulate executor loss by dropping shuffle output before a later stage fetches it."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_stages: int) -> Iterator[None]:
    """Unregister all shuffle output every `every_stages` stages and assert that at least one stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_output() -> set[int]:
        seen_stage_ids, next_drop_stage_id = set(), 0
        while not stop_event.wait(0.005):
            seen_stage_ids.update(status_tracker.getActiveStageIds())
            if seen_stage_ids and max(seen_stage_ids) >= next_drop_stage_id:
                map_output_tracker.removeOutputsOnExecutor("driver")
                next_drop_stage_id = max(seen_stage_ids) + every_stages
        return seen_stage_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    stages = filter(None, map(status_tracker.getStageInfo, future.result()))
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no stage missed the lost output"
