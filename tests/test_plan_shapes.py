"""Tests for physical plan properties that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.catalog import QUERIES
from strikesieve.operators import execution, joins
from tests.comparing import STATEMENTS, assert_same_table, collect_rows, run_sql

NATIVE_QUERIES = [
    *(
        "screen_universe",
        "generic_report",
        "screened_ideas_once",
        "resolve_fundamentals",
        "extract_payload_fields",
    ),
    *(
        "screen_funnel",
        "fanout_audit",
        "threshold_sweep",
        "late_arrival_audit",
        "csv_type_inference",
    ),
    *(
        "best_spreads_daily",
        "idea_price_check",
        "idea_outcomes",
        "spread_strike_activity",
        "volume_spikes",
    ),
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operators_above_scan(df: DataFrame, scan: str) -> str:
    """Return the physical operators between the plan root and the first matching scan."""
    ancestors = {}
    for line in get_executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: operator for level, operator in ancestors.items() if level < depth
        }
        if scan in line:
            return "\n".join(ancestors.values())
        ancestors[depth] = line
    raise AssertionError(f"the plan has no {scan}")


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch):
    """Provide a function that returns a query's final plan along with the plans of its intermediate checkpoints."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def get_all_plans(name: str) -> str:
        result_df = QUERIES[name](spark, data_dir)
        return "\n".join([*plans, get_executed_plan(result_df)])

    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return get_all_plans


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_uses_only_equi_joins_and_no_python_udfs(plans_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plans_of(name))


def test_report_volume_scan_prunes_columns_and_pushes_down_filters(plans_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall("FileScan .*unusual_volume.*", plans_of("generic_report"))
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(price,15.0), GreaterThan(volume,1000)" in scan
        assert scan.endswith("struct<symbol:string,price:double,volume:bigint>")


def test_daily_top_ten_limit_is_applied_before_shuffle(plans_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plans_of("best_spreads_daily"))


@pytest.mark.parametrize("n_rows, is_broadcast", [(10, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_small(
    spark, configure, monkeypatch, n_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    joined_df = joins.skew_aware_join(
        spark.range(5), joins.broadcast_if_small(spark.range(n_rows)), ["id"]
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 5


@pytest.mark.parametrize(
    "n_rows, join", [(10, "BroadcastHash"), (500, "ShuffledHash"), (5000, "SortMerge")]
)
def test_uses_hash_join_only_when_build_side_fits(
    spark, configure, monkeypatch, n_rows, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 1000)
    joined_df = joins.skew_aware_join(
        spark.range(5), joins.shuffle_hash_if_fits(spark.range(n_rows)), ["id"]
    )
    assert join in get_executed_plan(joined_df)
    assert sorted(collect_rows(joined_df)) == [(number,) for number in range(5)]


@pytest.mark.parametrize("max_bytes, n_shuffles", [(2**20, 0), (100, 1)])
@pytest.mark.parametrize(
    "name", ["join_liquid", "enrich_ebitda", "filter_profitable", "screen_universe"]
)
def test_volume_rows_are_joined_to_listings_without_sorting(
    spark, awkward_dir, configure, monkeypatch, name, max_bytes, n_shuffles
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    monkeypatch.setitem(vars(joins), "MAX_HASHED_BYTES", max_bytes)
    result_df = QUERIES[name](spark, awkward_dir)
    operators = get_operators_above_scan(result_df, "FileScan parquet [src_pos")
    assert "Sort" not in operators
    assert operators.count("Exchange") == n_shuffles
    assert_same_table(result_df, run_sql(awkward_dir, STATEMENTS[name]))


def test_scan_with_enough_splits_is_not_repartitioned(spark):
    partitioned_df = spark.range(0, 1000, 1, 2 * spark.sparkContext.defaultParallelism)
    assert execution.repartition_for_parsing(partitioned_df) is partitioned_df
    partition_ids_df = (
        execution.repartition_for_parsing(spark.range(0, 1000, 1, 1))
        .select(F.spark_partition_id())
        .distinct()
    )
    assert len(collect_rows(partition_ids_df)) == spark.sparkContext.defaultParallelism


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_path = (
        execution.materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(session)
