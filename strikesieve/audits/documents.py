"""Audits of captured pages and CSV files: validation status, header drift and type drift."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import DECIMAL_PATTERN, column_name, whole_number
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.execution import materialize
from strikesieve.operators.grids import parse_csv_grids
from strikesieve.operators.joins import skew_aware_join
from strikesieve.plans.pages import ACCEPTED, validate_pages, stock_price
from strikesieve.plans.specs import REPORTS


def audit_page_captures(pages: DataFrame) -> DataFrame:
    """Return each page's status and row count, and whether its dropped last row was a real idea (had a price)."""
    return validate_pages(pages).select(
        "page_id",
        "report",
        "status",
        F.expr(
            "CASE WHEN status != 'unknown_report' THEN bigint(array_size(records)) END AS n_rows"
        ),
        F.when(
            F.col("status") == ACCEPTED, F.isnotnull(stock_price("last_record"))
        ).alias("lost_idea"),
    )


def compute_watch_list_health(pages: DataFrame, today: date) -> DataFrame:
    """Return each URL's latest capture status, the age of its last accepted capture, and the failure count since."""
    captures = materialize(
        validate_pages(pages).selectExpr(
            "url", "status", "struct(captured_at, page_id) AS capture"
        )
    )
    last_accepted = (
        captures.filter(F.col("status") == ACCEPTED)
        .groupBy("url")
        .agg(F.max("capture").alias("good"))
    )
    health = (
        skew_aware_join(captures, last_accepted, ["url"], "left")
        .groupBy("url")
        .agg(
            F.expr("count(*) AS n_captures"),
            F.expr("max_by(status, capture) AS last_status"),
            F.expr("count_if(good IS NULL OR capture > good) AS n_failed_since"),
            F.expr("max(good.captured_at) AS last_good_at"),
        )
    )
    return health.withColumn(
        "age_days", F.datediff(F.lit(today), F.to_date("last_good_at")).cast("bigint")
    )


def _infer_type(values_col: str) -> Column:
    def all_match(pattern: str) -> Column:
        return F.forall(values_col, lambda value: value.rlike(rf"\A *+{pattern} *+\z"))

    fits_bigint = F.forall(values_col, lambda value: F.isnotnull(whole_number(value)))
    return (
        F.when(F.size(values_col) == 0, "empty")
        .when(all_match("[+-]?+[0-9]++") & fits_bigint, "bigint")
        .when(all_match(f"{DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?"), "double")
        .when(all_match("(?i:true|false)"), "boolean")
        .otherwise("string")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each parseable file, without a shuffle."""
    columns = parse_csv_grids(files).selectExpr(
        "file_id", "file_name", "records", "posexplode(headers) AS (place, header)"
    )
    non_null_values = F.expr(
        "array_compact(transform(records, record -> get(record, place)))"
    )
    typed = with_column_no_pushdown(columns, "texts", non_null_values).withColumn(
        "inferred_type", _infer_type("texts")
    )
    return typed.selectExpr(
        "file_id",
        "place + 1L AS col_no",
        "file_name",
        "header",
        "inferred_type",
        "bigint(size(texts)) AS n_values",
        "bigint(size(records) - size(texts)) AS n_nulls",
    )


def _normalize_header(header: Column | str) -> Column:
    name = column_name(header)
    rename_cases = (
        F.when(
            (F.col("file_name") == report.source.csv_name) & (name == old_name),
            new_name,
        )
        for report in REPORTS
        for old_name, new_name in report.renames.items()
    )
    return F.coalesce(*rename_cases, name)


def audit_header_names(files: DataFrame) -> DataFrame:
    """Return the normalized name, file count and name collision count for each file name and raw header."""
    normalized = with_column_no_pushdown(
        parse_csv_grids(files), "names", F.transform("headers", _normalize_header)
    )
    headers = normalized.selectExpr(
        "file_name",
        "names",
        "explode(array_distinct(array_compact(headers))) AS header",
    )
    occurrences = headers.withColumn("name", _normalize_header("header"))
    return occurrences.groupBy("file_name", "header", "name").agg(
        F.expr("count(*) AS n_files"),
        F.expr(
            "count_if(size(names) - size(array_remove(names, name)) > 1) AS n_collisions"
        ),
    )
