"""Publish reports for multiple runs in one job, each read from its own directory and screened by its own universe."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import column_name, money, percent
from strikesieve.functions.times import expiry_to_utc
from strikesieve.operators import grids
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.numbering import repeat_rows_with_ids
from strikesieve.plans.expiries import infer_timestamps
from strikesieve.plans.run_files import RunResults, get_latest_documents
from strikesieve.plans.specs import (
    CREDIT_SPREADS,
    PUBLISH_DEFAULTS,
    REPORTS,
    ReportSpec,
)
from strikesieve.sources.stored import hash_partition_expr
from strikesieve.sources.warehouse import Warehouse

_NAME = "run_reports"
_FILE_KEY = ["run_id", "file_name"]
_FILE_NAMES = [report.source.csv_name for report in REPORTS]
_PARSED_COLUMNS = ("price", "rank", "expiry")


def publish_runs(
    files: DataFrame,
    universes: RunResults,
    warehouse: Warehouse,
    *,
    any_date_spelling: bool = False,
) -> DataFrame:
    """Overwrite the stored rows of each valid (run, report) pair in one commit, even if its new result is empty.

    A report that is missing or invalid, or whose run has no universe, keeps its existing rows and is quarantined
    with a reason. Returns the stored rows for the given runs, plus unmatched records with a null `id`. A report's
    remaining columns are stored in `others` as name/value pairs, in file order.
    """
    reports = materialize(_parse_report_grids(files))
    records = materialize(
        _parse_records(reports.filter("problem IS NULL"), any_date_spelling)
    )
    run_ids = files.select("run_id").distinct()
    status_df = materialize(
        _get_report_statuses(run_ids, reports, records, universes.troubles)
    )
    valid_keys = status_df.filter("reason IS NULL").select(*_FILE_KEY)

    symbol_counts = universes.rows.groupBy("run_id", "symbol").agg(
        F.count("*").alias("copies")
    )
    screened_df = materialize(
        skew_aware_join(
            records.drop("problem").join(valid_keys, _FILE_KEY),
            symbol_counts,
            ["run_id", "symbol"],
            "left",
        )
    )
    # Each group holds only one file's records, so a single window is enough to assign IDs.
    published_df = repeat_rows_with_ids(
        screened_df.filter("copies IS NOT NULL"),
        "copies",
        ["row_no"],
        _FILE_KEY,
        tiers=(),
    )
    table = warehouse.table(_NAME, divided_by=hash_partition_expr("run_id"))
    table.upsert(published_df, _FILE_KEY, cleared=valid_keys)
    warehouse.quarantine(_NAME).upsert(
        status_df.filter("reason IS NOT NULL"), _FILE_KEY, cleared=status_df
    )

    unmatched_df = screened_df.filter("copies IS NULL").drop("copies")
    return (
        table.near(run_ids)
        .join(run_ids, "run_id", "left_semi")
        .unionByName(unmatched_df, allowMissingColumns=True)
    )


def _value_by_report(build_expr: Callable[[ReportSpec], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("file_name") == report.source.csv_name, build_expr(report))
            for report in REPORTS
        )
    )


def _parse_report_grids(files: DataFrame) -> DataFrame:
    def to_published_name(header: Column) -> Column:
        is_renamed = (F.col("file_name") == CREDIT_SPREADS.source.csv_name) & (
            column_name(header) == "iv_rank"
        )
        return F.when(is_renamed, CREDIT_SPREADS.renames["iv_rank"]).otherwise(
            column_name(header)
        )

    latest_files = get_latest_documents(
        files.filter(F.col("file_name").isin(_FILE_NAMES)), "file_id", _FILE_KEY
    )
    required_columns = _value_by_report(
        lambda report: F.lit([report.renames.get(name, name) for name in report.needed])
    )
    parsed_files = with_column_no_pushdown(
        grids.parse_csv_grids(latest_files),
        "names",
        F.transform("headers", to_published_name),
    )
    error = F.coalesce(
        "problem",
        F.when(grids.has_name_collision(), "name_collision"),
        F.when(F.size(F.array_except(required_columns, "names")) > 0, "missing_column"),
    )
    return parsed_files.select(
        *_FILE_KEY,
        "file_id",
        "names",
        "records",
        required_columns.alias("needed"),
        error.alias("problem"),
    )


def _parse_records(reports: DataFrame, any_date_spelling: bool) -> DataFrame:
    """Convert each record to the published schema, setting `problem` if a required column fails to parse."""

    def get_cell_if_required(name: str) -> Column:
        return F.when(F.array_contains("needed", name), grids.get_cell("record", name))

    cells_sql = (
        "transform(names, (name, at) -> struct(name AS name, get(record, at) AS value))"
    )
    raw_df = grids.explode_records(
        reports, [*_FILE_KEY, "file_id", "names", "needed"]
    ).select(
        *_FILE_KEY,
        "file_id",
        "row_no",
        grids.get_cell("record", "symbol").alias("symbol"),
        F.coalesce(
            get_cell_if_required("price"), get_cell_if_required("stock_price")
        ).alias("price_text"),
        get_cell_if_required("rank").alias("rank_text"),
        get_cell_if_required("expiry").alias("expiry_text"),
        F.expr(
            f"filter({cells_sql}, cell -> NOT array_contains(needed, cell.name)) AS others"
        ),
    )
    if any_date_spelling:
        with_expiry_df = infer_timestamps(
            raw_df, "expiry_text", source="file_id"
        ).withColumnRenamed("instant", "expiry")
    else:
        with_expiry_df = raw_df.withColumn("expiry", expiry_to_utc("expiry_text"))
    parsed_df = with_expiry_df.withColumns(
        {"price": money("price_text"), "rank": percent("rank_text")}
    )
    error = F.coalesce(
        *(
            F.when(F.isnotnull(f"{name}_text") & F.isnull(name), f"bad_{name}")
            for name in _PARSED_COLUMNS
        )
    )

    def build_constant_column(name: str) -> Column:
        return _value_by_report(lambda report: F.lit(report.constants.get(name))).alias(
            name
        )

    constant_columns = map(build_constant_column, PUBLISH_DEFAULTS)
    return parsed_df.select(
        *_FILE_KEY,
        "row_no",
        "symbol",
        *_PARSED_COLUMNS,
        "others",
        *constant_columns,
        error.alias("problem"),
    )


def _get_report_statuses(
    run_ids: DataFrame,
    reports: DataFrame,
    records: DataFrame,
    failed_universes: DataFrame,
) -> DataFrame:
    """Return one row per run and report, with a non-null `reason` if the report can't be published."""
    parse_errors = (
        records.filter("problem IS NOT NULL")
        .groupBy(*_FILE_KEY)
        .agg(F.min("problem").alias("bad_value"))
    )
    return (
        run_ids.withColumn("file_name", F.explode(F.lit(_FILE_NAMES)))
        .join(reports.select(*_FILE_KEY, "file_id", "problem"), _FILE_KEY, "left")
        .join(parse_errors, _FILE_KEY, "left")
        .join(failed_universes, "run_id", "left")
        .selectExpr(
            *_FILE_KEY,
            "coalesce(nvl2(file_id, problem, 'missing'), bad_value, reason) AS reason",
        )
    )
