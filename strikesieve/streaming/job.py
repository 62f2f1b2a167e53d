"""Base class for streaming jobs: output table, checkpoint, trigger and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strikesieve.sources.stored import BatchIds, empty_dataframe
from strikesieve.sources.warehouse import Warehouse


class StreamingJob(ABC):
    """Incrementally updates the warehouse table `name`, and possibly others, from one or more streams.

    On restart, Spark replays the last unfinished micro-batch. Every table commits the batch ID atomically with the
    data, so a replayed batch is skipped by the tables that already committed it and applied to the others.
    """

    name: str
    partition_by: Sequence[str] = ()
    divided_by: str | None = None
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            self.name, self.partition_by, divided_by=self.divided_by
        )
        self.checkpoint = warehouse.path("checkpoints", self.name)

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformations, including any stateful operators."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        """Update the tables with one micro-batch of the plan's output.

        If the plan is stateful, materialize `df` first: state advances only when it is evaluated, once and in full.
        """

    def result(self) -> DataFrame:
        """Read the current result from the tables."""
        return self.table.read().drop(*self.partition_by)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every`, or if unset, process available input and stop."""

        def process_batch(df: DataFrame, batch_id: int) -> None:
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(df, {query_id: batch_id})

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        if not self.table.exists():
            self.apply(
                empty_dataframe(self.table.spark, self.plan(*streams).schema), batch={}
            )
        return self.result()
