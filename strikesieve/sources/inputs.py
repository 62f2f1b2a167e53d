"""Load the input tables for a run."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikesieve.operators.columns import normalize_headers, require_columns
from strikesieve.operators.execution import repartition_for_parsing
from strikesieve.sources import schemas
from strikesieve.sources.csv_files import read_csv
from strikesieve.sources.documents import read_csv_documents, read_html_documents
from strikesieve.sources.filesystem import Folder
from strikesieve.sources.schemas import Source

_DOCUMENT_READERS = {
    schemas.FILES.name: read_csv_documents,
    schemas.PAGES.name: read_html_documents,
}


class Inputs:
    """The input tables in a directory, each stored as `<name>.parquet` or CSV, in a single file or as part files.

    `report_pages` and `run_files` may also be directories of the raw pages and files. A DataFrame passed by
    keyword, such as `unusual_volume=df`, overrides the stored table. Tables are loaded lazily on first access,
    which fails if the table or a required column is missing.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._folder = None if folder is None else Folder(spark, folder)
        self._tables = tables

    def table(self, source: Source) -> DataFrame:
        if source.name not in self._tables:
            self._tables[source.name] = self._open(source)
        df = require_columns(
            normalize_headers(self._tables[source.name]), source.needed, source.name
        )
        cols_to_cast = [
            name for name, dtype in df.dtypes if source.types.get(name, dtype) != dtype
        ]
        return (
            df.withColumns(
                {name: F.col(name).cast(source.types[name]) for name in cols_to_cast}
            )
            if cols_to_cast
            else df
        )

    def has(self, source: Source) -> bool:
        return source.name in self._tables or self._stored_name(source) is not None

    def stream(self, source: Source, files_per_batch: int = 1000) -> DataFrame:
        """Read a Parquet table as a streaming file source, using its declared schema."""
        if self._stored_name(source) != f"{source.name}.parquet":
            raise FileNotFoundError(
                f"there is no Parquet input {source.name} to stream"
            )
        reader = self.spark.readStream.schema(source.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self._folder.path}/{{{source.name}.parquet}}")

    def _stored_name(self, source: Source) -> str | None:
        candidate_names = [f"{source.name}.parquet", source.csv_name]
        if source.name in _DOCUMENT_READERS:
            candidate_names.append(source.name)
        return (
            next(filter(self._folder.has, candidate_names), None)
            if self._folder
            else None
        )

    def _open(self, source: Source) -> DataFrame:
        name = self._stored_name(source)
        if name is None:
            location = self._folder.path if self._folder else "the given tables"
            raise FileNotFoundError(
                f"the input {source.name} is missing from {location}"
            )
        path = f"{self._folder.path}/{name}"
        if name == source.csv_name:
            return read_csv(
                self.spark,
                path,
                source.types,
                multi_line=False if source is schemas.VOLUME else None,
            )
        if name == source.name:
            return _DOCUMENT_READERS[name](self.spark, path)
        return self.spark.read.schema(
            _get_parquet_schema(self.spark, path, self._folder.modified(name))
        ).parquet(path)

    @property
    def volume(self) -> DataFrame:
        return self.table(schemas.VOLUME)

    @property
    def liquidity(self) -> DataFrame:
        return self.table(schemas.LIQUIDITY)

    @property
    def credit_spreads(self) -> DataFrame:
        return self.table(schemas.CREDIT_SPREADS)

    @property
    def covered_calls(self) -> DataFrame:
        return self.table(schemas.COVERED_CALLS)

    @property
    def short_puts(self) -> DataFrame:
        return self.table(schemas.SHORT_PUTS)

    @property
    def pages(self) -> DataFrame:
        return repartition_for_parsing(self.table(schemas.PAGES))

    @property
    def files(self) -> DataFrame:
        return repartition_for_parsing(self.table(schemas.FILES))

    @property
    def cache(self) -> DataFrame:
        return self.table(schemas.CACHE)

    @property
    def feed(self) -> DataFrame:
        return self.table(schemas.FEED)

    @property
    def signals(self) -> DataFrame:
        return self.table(schemas.SIGNALS)

    @property
    def closes(self) -> DataFrame:
        return self.table(schemas.CLOSES)


@lru_cache(maxsize=128)
def _get_parquet_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Return a Parquet table's schema. Inference runs a Spark job, so the result is cached until `modified` changes."""
    return spark.read.parquet(path).schema
