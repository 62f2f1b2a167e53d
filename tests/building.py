"""Test helpers for building small DataFrames and injecting failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikesieve.sources.schemas import Source
from strikesieve.sources.stored import VersionLog
from tests.awkward import to_arrow_table


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_source_df(spark: SparkSession, source: Source, rows: list[dict]) -> DataFrame:
    """Build a source DataFrame from partial rows. A bigint first column defaults to 1, 2, 3, ...; others to null."""
    first_column, dtype = next(iter(source.types.items()))
    defaults = (
        {first_column: row_id} if dtype == "bigint" else {}
        for row_id in range(1, len(rows) + 1)
    )
    filled_rows = [default | row for default, row in zip(defaults, rows)]
    return spark.createDataFrame(to_arrow_table(source, filled_rows), source.schema)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(
    number: int, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Make commit `number` (zero-based) and all later commits in this context fail after their rows are written."""
    original_commit = VersionLog.commit
    call_counter = count()

    def failing_commit(*args) -> None:
        if next(call_counter) >= number:
            raise error("made up failure")
        original_commit(*args)

    with patch.object(VersionLog, "commit", failing_commit):
        yield


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row that raises an error when evaluated."""
    failing_df = (
        df.sparkSession.range(1)
        .where("raise_error('made up failure') IS NULL")
        .select()
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


@contextmanager
def spoiled(root: str, spared: Callable[[Path], bool]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under `root` so that reads fail, except those matching `spared`."""
    backups = {
        path: path.read_bytes()
        for path in Path(root).rglob("*.parquet")
        if not spared(path)
    }
    assert backups
    for path, content in backups.items():
        # Deliberately corrupt the file by overwriting it with zeros.
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)
