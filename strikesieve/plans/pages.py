"""Table extraction and validation for captured report pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import money
from strikesieve.operators import grids
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.execution import materialize_as_parquet
from strikesieve.plans.specs import REPORTS, ReportSpec

ACCEPTED, UNKNOWN_REPORT = "ok", "unknown_report"


def extract_tables(pages: DataFrame) -> DataFrame:
    """Parse each page's report table into a grid and drop the last row, which is expected to be a footer."""
    return grids.drop_last_record(grids.parse_html_grids(pages, "report"))


def value_by_report(build_expr: Callable[[ReportSpec], Column]) -> Column:
    """Return the result of `build_expr` for each page's report, or null if the report is unknown."""
    return F.coalesce(
        *(
            F.when(F.col("report") == report.table_id, build_expr(report))
            for report in REPORTS
        )
    )


def stock_price(record: Column | str) -> Column:
    """Parse the stock price from a page record."""
    return money(
        value_by_report(lambda report: grids.get_cell(record, report.price_column))
    )


def _page_status(report: ReportSpec) -> Column:
    def is_invalid(record: Column) -> Column:
        return F.isnotnull(report.problem(lambda name: grids.get_cell(record, name)))

    return F.coalesce(
        "problem",
        F.when(grids.has_name_collision(), "name_collision")
        .when(
            F.size(F.array_except(F.lit(list(report.needed)), "names")) > 0,
            "missing_column",
        )
        .when(F.exists("records", is_invalid), "bad_value")
        .otherwise(ACCEPTED),
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's table and add `status`: `ok`, or the first error, which rejects the whole page.

    Each page is validated within a single row, so no shuffle is needed.
    """
    status = F.coalesce(value_by_report(_page_status), F.lit(UNKNOWN_REPORT))
    return with_column_no_pushdown(
        grids.with_normalized_names(extract_tables(pages)), "status", status
    )


def drop_accepted_html(validated_df: DataFrame) -> DataFrame:
    """Null out accepted pages' HTML and drop unused columns before materializing. Only the quarantine needs HTML."""
    return validated_df.withColumn(
        "html", F.when(F.col("status") != ACCEPTED, F.col("html"))
    ).drop("headers", "last_record")


def materialize_validated_pages(pages: DataFrame) -> DataFrame:
    """Validate all pages once and materialize them, partitioned by `shelf` (the report, or `unknown_report`)."""
    partition_expr = F.when(
        F.col("status") == UNKNOWN_REPORT, UNKNOWN_REPORT
    ).otherwise(F.col("report"))
    n_ideas = F.when(F.col("status") == ACCEPTED, F.size("records")).otherwise(0)
    validated_df = drop_accepted_html(validate_pages(pages)).withColumns(
        {"n_ideas": n_ideas, "shelf": partition_expr}
    )
    return materialize_as_parquet(validated_df, "shelf")


def filter_by_report(validated_df: DataFrame, report: ReportSpec) -> DataFrame:
    """Filter the output of `materialize_validated_pages` to one report. Partition pruning skips the others."""
    return validated_df.filter(F.col("shelf") == report.table_id)


def get_rejected_pages(validated_df: DataFrame) -> DataFrame:
    """Return the rejected pages with their original columns and a `reason`."""
    rejected_df = validated_df.filter(F.col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )
    return rejected_df.drop(
        "headers", "names", "records", "last_record", "problem", "n_ideas", "shelf"
    )
