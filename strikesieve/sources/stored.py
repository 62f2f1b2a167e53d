"""File-based tables with atomic commits.

Spark's overwrite mode deletes the target before the new rows exist. Here every write goes to a new folder, and
only after it succeeds is a small version file committed that lists the table's folders. Readers never see a
failed write, and a table can be overwritten with data read from itself. A single writer per table is assumed. The
data folders live under a hidden directory, so reading the table's path directly can't mix versions.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikesieve.operators.columns import ColumnError, quoted
from strikesieve.operators.joins import upsert_rows
from strikesieve.sources.filesystem import Folder

# Identifies a batch for idempotent writes: maps each writer ID to a monotonically increasing batch ID.
BatchIds = Mapping[str, int]

_PARTITION_COLUMN = "stored_part"
# An append whose version is a multiple of N compacts the last N writes, so a row is rewritten at most twice.
_GATHERED_WRITES = (1024, 32, 1)


def hash_partition_expr(key: str, num_partitions: int = 64) -> str:
    """Return a SQL expression that hash-partitions rows by `key` into a fixed number of partitions."""
    return f"pmod(xxhash64({key}), {num_partitions})"


def day_partition_expr(timestamp_col: str) -> str:
    """Return a SQL expression that partitions rows by date; null timestamps go to the 1970-01-01 partition."""
    return f"coalesce(to_date({timestamp_col}), DATE '1970-01-01')"


class Table(Protocol):
    """Interface that jobs require of a target or cache, whether backed by files or a database table."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, df: DataFrame) -> None: ...

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None: ...

    def generates_ids(self) -> bool: ...


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike one from `createDataFrame`."""
    return spark.read.schema(schema).parquet().limit(0)


class VersionLog:
    """A commit log of numbered version files; the highest number is the current version."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @staticmethod
    def _name(version: int) -> str:
        return f"_versions/{version:012d}.json"

    def is_empty(self) -> bool:
        return not self._folder.has(self._name(1))

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its metadata, or `(0, {})`. Versions have no gaps, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.has(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, (
            json.loads(self._folder.read_text(self._name(version))) if version else {}
        )

    def commit(self, after: int, metadata: dict) -> None:
        self._folder.create_text(self._name(after + 1), json.dumps(metadata, indent=1))


class StoredTable:
    """A versioned Parquet table, optionally partitioned by the `partition_by` columns.

    The first partition column must be a non-null date or integer; its partitions can be read and overwritten
    individually. Rows are rebalanced before a partitioned write, so a small partition gets a single file and a large
    one is split across tasks; `prearranged` skips this step. Writing an already committed `batch` is a no-op.

    Alternatively, `divided_by` may give a SQL partition expression, such as `hash_partition_expr("symbol")`. It is
    saved in the table metadata, so that upserts and lookups touch only the partitions of the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        prearranged: bool = False,
        divided_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = VersionLog(Folder(spark, self.path))
        self._data = Folder(spark, f"{self.path}/_data")
        self._divided_by = divided_by or self._versions.latest()[1].get("divided_by")
        self.partition_by = (
            (_PARTITION_COLUMN,) if self._divided_by else tuple(partition_by)
        )
        self._rebalances = bool(self.partition_by) and not prearranged

    def generates_ids(self) -> bool:
        return False

    def notes(self) -> dict:
        """Return the custom metadata attached to the latest commit."""
        return self._versions.latest()[1].get("notes") or {}

    def exists(self) -> bool:
        return not self._versions.is_empty()

    def applied(self) -> BatchIds:
        """Return the highest committed batch ID for each writer."""
        return self._versions.latest()[1].get("applied", {})

    def folders(self) -> list[str]:
        """Return the data folders of the current version, for readers that don't use this library."""
        return [f"{self._data.path}/{name}" for name in self._current()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return folders orphaned by old versions and failed writes. Safe to delete while no job uses the table."""
        active_folders = set(self._current()["folders"])
        write_dirs = [
            name for name in self._data.names_in() if name.startswith("write=")
        ]
        all_folders = (
            name
            for write_dir in write_dirs
            for name in self._folders_of(write_dir) or [write_dir]
        )
        return [
            f"{self._data.path}/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def read(self, partitions: Iterable | None = None, after: int = 0) -> DataFrame:
        """Read the current version, optionally limited to `partitions` and to data written after version `after`.

        The result is a snapshot and isn't affected by later writes.
        """
        metadata = self._current()
        schema = StructType.fromJson(metadata["schema"])
        folders = (
            metadata["folders"]
            if partitions is None
            else _filter_by_partitions(metadata["folders"], partitions)
        )
        folders = _filter_written_after(folders, after)
        if not folders:
            return empty_dataframe(self.spark, schema).drop(_PARTITION_COLUMN)
        reader = self.spark.read.schema(schema)
        paths = [f"{self._data.path}/{name}" for name in folders]
        if not metadata["partition_by"]:
            return reader.parquet(*paths)
        df = reader.option("basePath", self._data.path).parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names)).drop(_PARTITION_COLUMN)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that `df` touches, or the whole table if it isn't stored with that partitioning."""
        return self.read(self.partitions_of(df) if self._is_partitioned() else None)

    def replace(self, df: DataFrame, batch: BatchIds | None = None) -> None:
        """Overwrite the table's data and schema."""
        self._write(df, batch, replaced=lambda folders: folders)

    def append(self, df: DataFrame, batch: BatchIds | None = None) -> None:
        """Append rows, periodically compacting recent writes so that a stream leaves few folders."""
        version, metadata = self._versions.latest()
        compact_after = (
            version
            + 1
            - next(size for size in _GATHERED_WRITES if (version + 1) % size == 0)
        )
        if compact_after < version:
            df = (
                self._in_stored_layout(self._with_part(df), metadata)
                .drop(_PARTITION_COLUMN)
                .union(self.read(after=compact_after))
            )
        self._write(
            df,
            batch,
            replaced=lambda folders: _filter_written_after(folders, compact_after),
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch: BatchIds | None = None
    ) -> None:
        """Append the rows whose keys aren't in the table yet. All rows of a key must belong to one partition."""
        self.append(
            df.join(self.near(df), list(keys), "left_anti") if self.exists() else df,
            batch,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        batch: BatchIds | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite only the given partitions, including those for which `df` has no rows."""
        self._write(
            df,
            batch,
            replaced=lambda folders: _filter_by_partitions(folders, partitions),
            notes=notes,
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values of `df`."""
        return [
            row[0]
            for row in df.selectExpr(self._divided_by or self.partition_by[0])
            .distinct()
            .collect()
        ]

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchIds | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions that `df` touches with `merge_fn(existing rows)`; a new table just gets `df`."""
        if self._is_partitioned():
            affected_partitions = self.partitions_of(df)
            self.replace_partitions(
                merge_fn(self.read(affected_partitions)),
                affected_partitions,
                batch,
                notes,
            )
        else:
            self._write(
                merge_fn(self.read()) if self.exists() else df,
                batch,
                lambda folders: folders,
                notes,
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch: BatchIds | None = None,
        cleared: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Delete all existing rows whose keys appear in `df` (or in `cleared`, if given), then insert `df`."""
        affected_df = cleared if cleared is not None and self.exists() else df
        self.merge(
            affected_df,
            lambda existing_df: upsert_rows(existing_df, df, keys, cleared),
            batch,
            notes,
        )

    def compact(self) -> None:
        """Compact the small files left by many appends into a few evenly sized ones."""
        df = self.read()
        self.replace(df if self.partition_by else df.hint("rebalance"))

    def _current(self) -> dict:
        metadata = self._versions.latest()[1]
        if not metadata:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return metadata

    def _is_partitioned(self) -> bool:
        """Return whether the table exists and is partitioned the way this instance is configured."""
        metadata = self._versions.latest()[1]
        stored_partitioning = metadata.get("partition_by"), metadata.get("divided_by")
        return bool(self.partition_by) and stored_partitioning == (
            list(self.partition_by),
            self._divided_by,
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._data.names_in(write_dir)
            if "=" in name
        ]

    def _write(
        self,
        df: DataFrame,
        batch: BatchIds | None,
        replaced: Callable[[list], list],
        notes: dict | None = None,
    ) -> None:
        version, old_metadata = self._versions.latest()
        applied_batches = old_metadata.get("applied", {})
        if batch and all(
            applied_batches.get(writer_id, -1) >= batch_id
            for writer_id, batch_id in batch.items()
        ):
            return
        retained_folders = sorted(
            set(old_metadata.get("folders", []))
            - set(replaced(old_metadata.get("folders", [])))
        )
        df = self._with_part(df)
        if retained_folders:
            df = self._in_stored_layout(df, old_metadata)
        write_dir = f"write={version + 1}-{uuid.uuid4().hex[:12]}"
        self._save(df, f"{self._data.path}/{write_dir}")
        new_metadata = {
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "divided_by": self._divided_by,
            "notes": notes,
            "folders": retained_folders
            + (self._folders_of(write_dir) if self.partition_by else [write_dir]),
            "applied": {**applied_batches, **(batch or {})},
        }
        self._versions.commit(version, new_metadata)

    def _with_part(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_PARTITION_COLUMN, F.expr(self._divided_by))
            if self._divided_by
            else df
        )

    def _in_stored_layout(self, df: DataFrame, metadata: dict) -> DataFrame:
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(metadata["schema"])
        }
        if (
            dict(df.dtypes) != dtypes
            or (self.partition_by or metadata["partition_by"])
            and not self._is_partitioned()
        ):
            raise ColumnError(
                f"the new rows don't have the columns and partitions of {self.path}"
            )
        return df.selectExpr(*map(quoted, dtypes))

    def _save(self, df: DataFrame, path: str) -> None:
        output_df = df.hint("rebalance", *self.partition_by) if self._rebalances else df
        output_df.write.partitionBy(*self.partition_by).parquet(path)


def _filter_by_partitions(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = set(map(str, partitions))
    return [name for name in folders if name.rpartition("=")[2] in partition_values]


def _filter_written_after(folders: list[str], version: int) -> list[str]:
    return [
        name
        for name in folders
        if int(name.removeprefix("write=").partition("-")[0]) > version
    ]
