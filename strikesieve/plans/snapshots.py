"""Snapshots that preserve every column of the captured pages, so no data is lost when a source adds a column."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators import grids
from strikesieve.operators.columns import quoted
from strikesieve.operators.execution import materialize
from strikesieve.plans import pages
from strikesieve.plans.specs import REPORTS, ReportSpec
from strikesieve.sources.plain import CsvSnapshot
from strikesieve.sources.warehouse import Warehouse

# Statuses of pages with unambiguous column names, whether or not the pages can be published.
_USABLE_STATUSES = (pages.ACCEPTED, "missing_column", "bad_value")
# These output names can't collide with page columns, whose normalized names never contain spaces.
_POSITION_COLUMNS = {"page_id": "page id", "row_no": "row no"}


def snapshot_all_columns(raw_pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each report's snapshot under `snapshots/all_columns` and return column statistics for the written data.

    Excluded pages are written to the `unsnapshotted_pages` quarantine.
    """
    validated_df = pages.materialize_validated_pages(raw_pages)
    is_usable = F.col("status").isin(*_USABLE_STATUSES)
    warehouse.quarantine("unsnapshotted_pages").replace(
        pages.get_rejected_pages(validated_df.filter(~is_usable))
    )
    page_columns_df = validated_df.filter(is_usable).select(
        "report", F.explode(F.array_compact("names")).alias("name")
    )
    page_counts = materialize(
        page_columns_df.groupBy("report", "name").agg(F.count("*").alias("n_pages"))
    )

    def write_and_profile(report: ReportSpec) -> DataFrame:
        report_columns_df = page_counts.filter(F.col("report") == report.table_id)
        column_names = sorted(
            name for (name,) in report_columns_df.select("name").collect()
        )
        snapshot = warehouse.snapshot(f"all_columns/{report.source.csv_name}")
        _write(
            pages.filter_by_report(validated_df, report).filter(is_usable),
            column_names,
            snapshot,
        )
        stats_df = report_columns_df.join(
            _compute_column_stats(snapshot.read(), column_names), "name", "left"
        ).fillna(0)
        is_extra = ~F.col("name").isin(report.columns)
        return stats_df.select(
            "report",
            "name",
            is_extra.alias("is_extra"),
            "n_pages",
            "n_rows",
            "n_values",
            "n_chars",
        )

    return reduce(DataFrame.union, map(write_and_profile, REPORTS))


def _write(
    usable_pages: DataFrame, column_names: list[str], snapshot: CsvSnapshot
) -> None:
    records = grids.explode_records(usable_pages, ["page_id", "names"])
    output_df = records.select(
        *_POSITION_COLUMNS, *(grids.get_cell("record", name) for name in column_names)
    )
    snapshot.replace(output_df.toDF(*_POSITION_COLUMNS.values(), *column_names))


def _compute_column_stats(df: DataFrame, column_names: list[str]) -> DataFrame:
    length_map = F.create_map(
        *(
            expr
            for name in column_names
            for expr in (F.lit(name), F.length(quoted(name)))
        )
    )
    cell_lengths = df.select(
        F.explode(length_map.cast("map<string,int>")).alias("name", "length")
    )
    return cell_lengths.groupBy("name").agg(
        F.count("*").alias("n_rows"),
        F.count("length").alias("n_values"),
        F.sum("length").alias("n_chars"),
    )
