"""Transform a raw report for publishing: validate, clean, screen and assign IDs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.columns import (
    normalize_headers,
    quoted,
    rename_columns,
    require_columns,
)
from strikesieve.operators.execution import materialize, run_concurrently
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.numbering import assign_ids, repeat_rows_with_ids
from strikesieve.operators.running import POSITION_TIERS, BucketTiers
from strikesieve.plans.expiries import normalize_expiries
from strikesieve.plans.specs import METADATA_COLUMNS, CleaningSpec
from strikesieve.sources.stored import Table

SOURCE_POSITION_ORDER = ("src_pos",)


def _prepare_raw_rows(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    df = require_columns(normalize_headers(raw_df), spec.needed, "the report")
    return normalize_expiries(df) if spec.respells_expiries else df


def get_invalid_rows(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the raw rows that fail validation, with a `reason`, whether or not they would pass the screen."""
    return (
        _prepare_raw_rows(raw_df, spec)
        .withColumn("reason", spec.problem())
        .filter("reason IS NOT NULL")
    )


def set_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Append constant columns. An existing column with the same name is overwritten and keeps its position."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def clean_report(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Convert the valid rows to the published schema. Columns not named in `spec` pass through in order."""
    valid_df = _prepare_raw_rows(raw_df, spec).filter(F.isnull(spec.problem()))
    parsed_df = valid_df.withColumns(
        {name: parser(name) for name, parser in spec.readers.items()}
    )
    return set_constants(rename_columns(parsed_df, spec.renames), spec.constants)


def build_report(
    raw_df: DataFrame,
    spec: CleaningSpec,
    symbol_counts: DataFrame,
    *,
    order_by: Sequence[str] = SOURCE_POSITION_ORDER,
    tiers: BucketTiers = POSITION_TIERS,
    once: bool = False,
) -> DataFrame:
    """Build the rows to publish: each valid idea once per universe row with its symbol, with `id` from 1 to N.

    `symbol_counts` is the output of `Universe.sizes()`. With `once`, an idea appears only once regardless of how many
    universe rows match. The screening join runs eagerly; ID assignment and row replication are lazy.
    """
    cleaned_df = require_columns(clean_report(raw_df, spec), order_by, "the report")
    repeat_counts = symbol_counts.selectExpr("symbol", "copies AS _universe_rows")
    screened_df = materialize(skew_aware_join(cleaned_df, repeat_counts, ["symbol"]))
    if once:
        numbered_df = assign_ids(screened_df, order_by)
    else:
        numbered_df = repeat_rows_with_ids(
            screened_df, "_universe_rows", order_by, tiers=tiers
        )
    output_columns = dict.fromkeys(
        name
        for name in [*cleaned_df.columns, "id"]
        if name not in (*METADATA_COLUMNS, *order_by)
    )
    return numbered_df.selectExpr(*map(quoted, output_columns))


def compute_table_stats(df: DataFrame) -> DataFrame:
    """Return a single row with the row count (`n_rows`) and distinct symbol count (`n_symbols`)."""
    return df.selectExpr("count(*) AS n_rows", "count(DISTINCT symbol) AS n_symbols")


def publish_report(
    raw_df: DataFrame,
    spec: CleaningSpec,
    symbol_counts: DataFrame,
    target: Table,
    quarantine: Table,
    order_by: Sequence[str] = SOURCE_POSITION_ORDER,
) -> None:
    """Publish a report table or snapshot, overwriting `target` with the result and `quarantine` with invalid rows."""
    report_df, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: build_report(raw_df, spec, symbol_counts, order_by=order_by),
        lambda: quarantine.replace(get_invalid_rows(raw_df, spec)),
    )
    target.replace(report_df)
