"""Parsing and flattening of documents that each contain one small table.

A *grid* is a row with `headers` (an array of strings) and `records` (an array of string arrays). HTML pages and CSV
files are both parsed into grids, so each document can be validated without a shuffle before it is exploded into rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions import csv_text, html_tables
from strikesieve.functions.text import column_name
from strikesieve.operators.columns import MAX_TEXT_LENGTH, with_column_no_pushdown


def parse_html_grids(
    pages_df: DataFrame, table_id: Column | str, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Parse the first visible table with the given id from each page's `html`.

    If no grid can be parsed, `problem` is set to `no_html`, `no_table` or `no_header`.
    """
    pages_df = with_column_no_pushdown(
        pages_df, "_markup", html_tables.extract_simple_table_markup("html", table_id)
    )
    pages_df = with_column_no_pushdown(
        pages_df, "_plain", html_tables.parse_simple_table_rows("_markup", max_length)
    )
    fallback_html = F.expr("CASE WHEN size(_plain) = 0 THEN html END")
    pages_df = with_column_no_pushdown(
        pages_df,
        "_parsed",
        html_tables.parse_table_column(fallback_html, table_id, max_length),
    )
    return pages_df.selectExpr(
        "* EXCEPT (_markup, _plain, _parsed)",
        "coalesce(get(_plain, 0), _parsed.headers) AS headers",
        """CASE WHEN size(_plain) > 0 THEN slice(_plain, 2, size(_plain))
                WHEN _parsed.headers IS NOT NULL THEN _parsed.records END AS records""",
        """CASE WHEN size(_plain) > 0 THEN NULL
                WHEN html IS NULL THEN 'no_html'
                WHEN _parsed IS NULL THEN 'no_table'
                WHEN _parsed.headers IS NULL THEN 'no_header' END AS problem""",
    )


def parse_csv_grids(files_df: DataFrame) -> DataFrame:
    """Parse each file's `content` as CSV with a header row.

    If no grid can be parsed, `problem` is set to `no_content`, `no_record`, `open_quote` or `long_record`.
    """
    files_df = with_column_no_pushdown(
        files_df, "_lines", csv_text.split_records("content")
    )
    files_df = with_column_no_pushdown(
        files_df, "_fields", F.transform("_lines", csv_text.split_fields)
    )
    parse_error = F.expr(
        """CASE WHEN content IS NULL THEN 'no_content'
                WHEN size(_lines) = 0 THEN 'no_record'
                WHEN try_element_at(_lines, -1) = '' THEN 'open_quote'
                WHEN exists(_fields, fields -> size(fields) > size(get(_fields, 0))) THEN 'long_record' END"""
    )
    return with_column_no_pushdown(files_df, "problem", parse_error).selectExpr(
        "* EXCEPT (_lines, _fields)",
        "CASE WHEN problem IS NULL THEN get(_fields, 0) END AS headers",
        "CASE WHEN problem IS NULL THEN slice(_fields, 2, size(_fields)) END AS records",
    )


def drop_last_record(grids_df: DataFrame) -> DataFrame:
    """Move each grid's last record to the `last_record` column, regardless of its contents."""
    return grids_df.withColumn(
        "last_record", F.expr("try_element_at(records, -1)")
    ).withColumn("records", F.expr("slice(records, 1, greatest(size(records) - 1, 0))"))


def with_normalized_names(grids_df: DataFrame) -> DataFrame:
    """Add `names`, an array with the normalized column name of each header."""
    return with_column_no_pushdown(
        grids_df, "names", F.transform("headers", column_name)
    )


def has_name_collision() -> Column:
    return F.expr(
        "size(array_distinct(array_compact(names))) < size(array_compact(names))"
    )


def get_cell(record: Column | str, name: str, names: str = "names") -> Column:
    """Return the value under the first header called `name`, or null if it is missing or the record is too short."""
    return F.get(record, F.array_position(names, name).cast("int") - 1)


def explode_records(grids_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode grids into one row per `record`, with a 1-based `row_no`."""
    exploded_df = grids_df.selectExpr(
        *keep_columns, "posexplode(records) AS (_row, record)"
    )
    return exploded_df.selectExpr(*keep_columns, "_row + 1L AS row_no", "record")


def explode_named_rows(
    grids_df: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str],
    names: str = "names",
) -> DataFrame:
    """Explode grids into one row per record, with `row_no` and a string column for each name in `columns`."""
    records_df = explode_records(grids_df, [*keep_columns, names])
    return records_df.select(
        *keep_columns,
        "row_no",
        *(get_cell("record", name, names).alias(name) for name in columns)
    )


def explode_cells(grids_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode grids into one row per record and header, with `row_no`, `col_no`, `header` and `value`."""
    records_df = explode_records(grids_df, [*keep_columns, "headers"])
    exploded_df = records_df.selectExpr(
        *keep_columns, "row_no", "record", "posexplode(headers) AS (_column, header)"
    )
    return exploded_df.selectExpr(
        *keep_columns,
        "row_no",
        "_column + 1L AS col_no",
        "header",
        "get(record, _column) AS value"
    )
