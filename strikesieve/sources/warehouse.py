"""Directory layout for job outputs."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from strikesieve.operators.execution import get_checkpoint_dir
from strikesieve.sources.plain import CsvSnapshot, PlainTable
from strikesieve.sources.stored import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """Published tables, snapshots, quarantined rows, models and streaming checkpoints under one shared `root`."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at `root`, or a new, empty one under the cluster's shared checkpoint directory."""
        return cls(
            spark,
            str(root or f"{get_checkpoint_dir(spark)}/strikesieve-{uuid.uuid4().hex}"),
        )

    def published(self, name: str) -> PlainTable:
        """Return a table that is fully overwritten on each write and readable by any tool."""
        return PlainTable(self.spark, self.path("tables", name))

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        prearranged: bool = False,
        divided_by: str | None = None,
    ) -> StoredTable:
        """Return a versioned table that jobs update incrementally."""
        return StoredTable(
            self.spark, self.path("tables", name), partition_by, prearranged, divided_by
        )

    def quarantine(self, name: str, divided_by: str | None = None) -> StoredTable:
        return StoredTable(
            self.spark, self.path("quarantine", name), divided_by=divided_by
        )

    def snapshot(self, name: str) -> CsvSnapshot:
        return CsvSnapshot(self.spark, self.path("snapshots", name))

    def path(self, subdir: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{subdir}/{name}"
