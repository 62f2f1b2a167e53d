"""Jobs that process CSV files across multiple run directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import is_unreadable, number, whole_number
from strikesieve.operators import grids
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.plans.pages import extract_tables
from strikesieve.plans.specs import ReportSpec
from strikesieve.plans.universe import is_profitable, passes_limits
from strikesieve.settings import Screen
from strikesieve.sources.schemas import LIQUIDITY, VOLUME

_VOLUME_PARSERS = {"price": number, "volume": whole_number}


@dataclass(frozen=True)
class RunResults:
    """Output of a multi-run job: `rows` for all runs, and `troubles` with one row and `reason` per run with errors."""

    rows: DataFrame
    troubles: DataFrame


def get_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that `parse_csv_grids` failed to parse, with a `reason`."""
    return (
        parsed_files.filter("problem IS NOT NULL")
        .withColumnRenamed("problem", "reason")
        .drop("headers", "records")
    )


def get_latest_documents(
    documents: DataFrame, id_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the document with the highest ID per group. Only IDs are aggregated, and joining on them avoids skew."""
    latest_ids = documents.groupBy(*group_by).agg(F.max(id_column).alias(id_column))
    return documents.join(latest_ids.select(id_column), id_column, "left_semi")


def _universe_file_error() -> Column:
    """Return the validation error for a volume or liquidity file, or null if the file is valid."""

    def has_invalid_header(required_columns: Sequence[str]) -> Column:
        return F.exists(
            F.lit(list(required_columns)),
            lambda name: F.size(F.filter("headers", lambda header: header == name))
            != 1,
        )

    def has_invalid_value(name: str) -> Column:
        parser = _VOLUME_PARSERS[name]
        return F.exists(
            "records",
            lambda record: is_unreadable(
                grids.get_cell(record, name, "headers"), parser
            ),
        )

    is_volume = F.col("file_name") == VOLUME.csv_name
    return F.coalesce(
        "problem",
        F.when(
            F.when(is_volume, has_invalid_header(VOLUME.needed)).otherwise(
                has_invalid_header(LIQUIDITY.needed)
            ),
            "bad_header",
        ),
        *(
            F.when(is_volume & has_invalid_value(name), f"bad_{name}")
            for name in _VOLUME_PARSERS
        ),
    )


def build_universes_from_files(
    files: DataFrame, fundamentals: DataFrame, screen: Screen
) -> RunResults:
    """Build each run's universe from its volume and liquidity files. Runs with a missing or invalid file yield no rows."""
    file_names = (VOLUME.csv_name, LIQUIDITY.csv_name)
    latest_files = get_latest_documents(
        files.filter(F.col("file_name").isin(*file_names)),
        "file_id",
        ["run_id", "file_name"],
    )
    parsed_files = grids.parse_csv_grids(latest_files).withColumn(
        "problem", _universe_file_error()
    )
    parsed_files = materialize(
        parsed_files.select("run_id", "file_name", "problem", "headers", "records")
    )

    def get_records(file_name: str, columns: Sequence[str]) -> DataFrame:
        valid_files = parsed_files.filter(
            (F.col("file_name") == file_name) & F.isnull("problem")
        )
        return grids.explode_named_rows(
            valid_files, ["run_id"], columns, names="headers"
        )

    volume_df = get_records(VOLUME.csv_name, VOLUME.needed)
    volume_df = volume_df.withColumns(
        {name: parser(name) for name, parser in _VOLUME_PARSERS.items()}
    )
    profitable_df = fundamentals.filter(is_profitable()).select("symbol", "ebitda")
    liquidity_df = skew_aware_join(
        get_records(LIQUIDITY.csv_name, ["symbol"]).drop("row_no"),
        profitable_df,
        ["symbol"],
    )
    universe_df = skew_aware_join(
        volume_df.filter(passes_limits(screen)), liquidity_df, ["run_id", "symbol"]
    )

    expected_files = (
        files.select("run_id")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(list(file_names))))
    )
    found_files = parsed_files.selectExpr(
        "run_id", "file_name", "coalesce(problem, 'ok') AS state"
    )
    status_df = expected_files.join(
        found_files, ["run_id", "file_name"], "left"
    ).fillna("missing", "state")
    errors_df = (
        status_df.filter("state != 'ok'")
        .groupBy("run_id")
        .agg(F.expr("max(file_name || ': ' || state) AS reason"))
    )
    return RunResults(
        universe_df.select("run_id", "row_no", *VOLUME.needed, "ebitda"), errors_df
    )


def read_snapshots_or_pages(
    files: DataFrame, pages: DataFrame, report: ReportSpec
) -> RunResults:
    """Read each run's raw report from its snapshot file if readable (even if empty), falling back to its page.

    Pages are parsed only for runs that need the fallback. `troubles` lists those runs with the `source` that was
    used: `page` or `none`.
    """
    grid_columns = ["run_id", "problem", "headers", "records"]
    snapshots = get_latest_documents(
        files.filter(F.col("file_name") == report.source.csv_name),
        "file_id",
        ["run_id"],
    )
    snapshots = materialize(grids.parse_csv_grids(snapshots).select(*grid_columns))
    valid_snapshots = snapshots.filter("problem IS NULL")

    latest_pages = get_latest_documents(
        pages.filter(F.col("report") == report.table_id), "page_id", ["run_id"]
    )
    fallback_pages = latest_pages.join(
        valid_snapshots.select("run_id"), "run_id", "left_anti"
    )
    fallback_grids = materialize(
        extract_tables(fallback_pages).select(*grid_columns).filter("problem IS NULL")
    )

    sources = valid_snapshots.withColumn("source", F.lit("file")).unionByName(
        fallback_grids.withColumn("source", F.lit("page"))
    )
    records_df = grids.explode_named_rows(
        grids.with_normalized_names(sources), ["run_id", "source"], report.columns
    )

    run_ids = files.select("run_id").union(pages.select("run_id")).distinct()
    errors_df = (
        run_ids.join(sources.select("run_id", "source"), "run_id", "left")
        .join(snapshots.selectExpr("run_id", "problem AS reason"), "run_id", "left")
        .fillna({"source": "none", "reason": "missing"})
        .filter("source != 'file'")
    )
    return RunResults(
        records_df.select("run_id", "row_no", "source", *report.columns), errors_df
    )
