"""Published tables and snapshots: directories at a fixed path that contain only the last successful write.

Any tool can read them. Each write goes to a staging directory and is swapped into place once it succeeds. Staged
writes and previous versions remain in the hidden sibling directory `_<name>` for a retention job to clean up.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strikesieve.operators.columns import ColumnError
from strikesieve.operators.joins import upsert_rows
from strikesieve.sources.csv_files import CSV_OPTIONS
from strikesieve.sources.filesystem import Folder
from strikesieve.sources.stored import VersionLog


class PlainTable:
    """A table of Parquet files directly under `path`. Assumes a single writer; a write invalidates in-flight reads."""

    format = "parquet"
    options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        parent, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent)
        self._versions = VersionLog(Folder(spark, f"{parent}/_{self._name}"))

    def exists(self) -> bool:
        return not self._versions.is_empty()

    def read(self) -> DataFrame:
        return self._load(self._schema())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        version, _ = self._settled()
        staging_dir = f"_{self._name}/draft-{uuid.uuid4().hex[:12]}"
        self._save(df, f"{self._parent.path}/{staging_dir}")
        self._versions.commit(
            version, {"schema": df.schema.jsonValue(), "draft": staging_dir}
        )
        self._settled()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.replace(upsert_rows(self.read(), df, keys) if self.exists() else df)

    def generates_ids(self) -> bool:
        return False

    def _settled(self) -> tuple[int, dict]:
        """Return the current version and its metadata, first completing any pending swap (e.g. after a crash)."""
        version, metadata = self._versions.latest()
        if metadata and self._parent.has(metadata["draft"]):
            if self._parent.has(self._name):
                self._parent.move(self._name, f"_{self._name}/before-{version}")
            self._parent.move(metadata["draft"], self._name)
        return version, metadata

    def _schema(self) -> StructType:
        _, metadata = self._settled()
        if not metadata:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(metadata["schema"])

    def _load(self, schema: StructType | str) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self.options)
            .schema(schema)
            .load(self.path)
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.format(self.format).options(**self.options).save(path)


class CsvSnapshot(PlainTable):
    """A table stored as standard UTF-8 CSV. Data round-trips unchanged, except that empty strings become null."""

    format = "csv"
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }

    def read_as(self, schema: StructType | str) -> DataFrame:
        """Read with an explicit schema, raising if the stored columns differ. Each file's header is also validated."""
        stored_cols = self._schema().names
        df = self._load(schema)
        if df.columns != stored_cols:
            raise ColumnError(
                f"the snapshot {self.path} has the header {','.join(stored_cols)}"
            )
        return df
