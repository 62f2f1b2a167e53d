"""Read CSV files that share a schema into a DataFrame."""

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikesieve.operators.columns import (
    ColumnError,
    normalize_headers,
    normalize_name,
    quoted,
)
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.numbering import assign_ids

log = logging.getLogger(__name__)

# Standard CSV: header row, doubled quotes, untrimmed fields. Each header is validated, and malformed values raise.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # By default this is the NUL character, which the reader would then drop next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# Sort key for the rows of a page snapshot.
PAGE_ORDER = ("page_id", "row_no")
_SYNTHETIC_POSITION_METADATA = {"made_up": True}
# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_BITS = 33


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    multi_line: bool | None = None,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and normalize the column names.

    `column_types` is matched by name rather than position, and undeclared columns are read as strings; if omitted,
    the schema is inferred. If the files have no `src_pos`, one is generated in file and record order. For a page
    snapshot it is derived from, and replaces, `page_id` and `row_no`. Large files are split across tasks unless a
    field contains a line break; an extra scan detects this when `multi_line` is not specified.
    `fallback`, if given, is returned when the file is missing or has no valid header.
    """
    try:
        options = {
            **CSV_OPTIONS,
            "multiLine": (
                _has_multiline_records(spark, path)
                if multi_line is None
                else multi_line
            ),
        }
        df = spark.read.options(**options, inferSchema=column_types is None).csv(path)
        if not normalize_headers(df).columns:
            raise ColumnError(f"{path} has no header")
    except (AnalysisException, ColumnError) as error:
        if fallback is None:
            raise
        log.warning("using the fallback for %s: %s", path, error)
        return fallback
    if column_types is not None:
        ddl_fields = (
            f"{quoted(header)} {column_types.get(normalize_name(header), 'string')}"
            for header in df.columns
        )
        df = spark.read.options(**options).schema(", ".join(ddl_fields)).csv(path)
    column_names = normalize_headers(df).columns
    if "src_pos" in column_names:
        return normalize_headers(df)
    indexed_df = (
        _with_page_order_position(df.toDF(*column_names))
        if {*PAGE_ORDER} <= {*column_names}
        else _with_source_position(df)
    )
    return normalize_headers(indexed_df).withMetadata(
        "src_pos", _SYNTHETIC_POSITION_METADATA
    )


def has_synthetic_positions(df: DataFrame) -> bool:
    """Return whether `src_pos` was generated by `read_csv`, and so starts at the same value for each file read."""
    return df.schema["src_pos"].metadata == _SYNTHETIC_POSITION_METADATA


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field."""
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _with_page_order_position(df: DataFrame) -> DataFrame:
    data_struct = F.struct(
        *(quoted(name) for name in df.columns if name not in PAGE_ORDER)
    )
    keyed_df = df.select(
        *(F.col(name).cast("long") for name in PAGE_ORDER), data_struct.alias("row")
    )
    return assign_ids(keyed_df, PAGE_ORDER).selectExpr("id AS src_pos", "row.*")


def _with_source_position(scan_df: DataFrame) -> DataFrame:
    """Prepend `src_pos`, with the file split's rank in the high bits and the partition row index in the low bits."""
    split_exprs = [
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
    ]
    split_ranks_df = (
        scan_df.selectExpr(*split_exprs)
        .distinct()
        .withColumn("_rank", F.rank().over(Window.orderBy("_file", "_start")))
    )
    indexed_df = scan_df.selectExpr(
        "*",
        *split_exprs,
        f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1} AS _place",
    )
    return skew_aware_join(indexed_df, split_ranks_df, ["_file", "_start"]).selectExpr(
        f"shiftleft(bigint(_rank), {_ROW_BITS}) + _place AS src_pos",
        *map(quoted, scan_df.columns),
    )
