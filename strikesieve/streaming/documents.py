"""Streaming jobs that consume captured pages and incoming CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators import grids
from strikesieve.operators.execution import materialize, repartition_for_parsing
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.numbering import repeat_rows_with_ids
from strikesieve.plans import pages
from strikesieve.plans.run_files import get_unreadable_files
from strikesieve.sources.stored import BatchIds, hash_partition_expr
from strikesieve.sources.warehouse import Warehouse
from strikesieve.streaming.job import StreamingJob
from strikesieve.streaming.newest import HighWaterMarks


class WatchListPublisher(StreamingJob):
    """Publishes the rows of each URL's latest valid page. Failed and late captures leave the output unchanged.

    `sizes_df` is the result of `Universe.sizes()`.
    """

    name = "watch_lists"
    divided_by = hash_partition_expr("url")

    def __init__(self, warehouse: Warehouse, sizes_df: DataFrame):
        super().__init__(warehouse)
        self.quarantine = warehouse.quarantine(self.name)
        captures_table = warehouse.table("newest_captures", divided_by=self.divided_by)
        self._captures = HighWaterMarks(
            captures_table, "url", ["captured_at", "page_id"]
        )
        self._sizes = materialize(sizes_df.select("symbol", "copies"))

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        validated_df = materialize(
            pages.drop_accepted_html(pages.validate_pages(repartition_for_parsing(df)))
        )
        self.quarantine.append(pages.get_rejected_pages(validated_df), batch)
        accepted_df = validated_df.filter(F.col("status") == pages.ACCEPTED)
        latest_df = self._captures.news_in(
            accepted_df.select(
                "url", "captured_at", "page_id", "report", "names", "records"
            )
        )
        self.table.upsert(self._published(latest_df), ["url"], batch, cleared=latest_df)
        self._captures.record(latest_df, batch)

    def _published(self, pages_df: DataFrame) -> DataFrame:
        records_df = grids.explode_records(
            pages_df, ["url", "page_id", "report", "names"]
        )
        ideas_df = records_df.withColumns(
            {
                "symbol": grids.get_cell("record", "symbol"),
                "price": pages.stock_price("record"),
            }
        )
        # A URL's ideas all come from a single page, so one window is enough to assign their IDs.
        with_ids_df = repeat_rows_with_ids(
            skew_aware_join(ideas_df, self._sizes, ["symbol"]),
            "copies",
            ["row_no"],
            ["url"],
            tiers=(),
        )
        return with_ids_df.select("url", "id", "page_id", "row_no", "symbol", "price")


class FileIngest(StreamingJob):
    """Appends the records of every readable file to a table and logs all files in an ingestion ledger."""

    name = "file_records"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.ledger = warehouse.table("file_ledger")
        self.quarantine = warehouse.quarantine(self.name)

    def apply(self, df: DataFrame, batch: BatchIds) -> None:
        files_df = materialize(
            grids.parse_csv_grids(repartition_for_parsing(df)).withColumn(
                "content", F.expr("nvl2(problem, content, NULL)")
            )
        )
        self.table.append(grids.explode_records(files_df, ["file_id"]), batch)
        self.quarantine.append(get_unreadable_files(files_df), batch)
        status_expr = "nvl2(problem, 'unreadable', 'loaded') AS status"
        self.ledger.append(
            files_df.selectExpr(
                "file_id", "run_id", "file_name", status_expr, "headers"
            ),
            batch,
        )

    def result(self) -> DataFrame:
        """Return the ledger with the number of records and non-null values ingested from each file."""
        count_exprs = [
            F.expr("count(*) AS n_records"),
            F.expr("sum(size(array_compact(record))) AS n_values"),
        ]
        counts_df = self.table.read().groupBy("file_id").agg(*count_exprs)
        files_df = self.ledger.read().selectExpr(
            "* EXCEPT (headers)", "bigint(array_size(headers)) AS n_columns"
        )
        return files_df.join(counts_df, "file_id", "left").fillna(
            0, ["n_records", "n_values"]
        )
