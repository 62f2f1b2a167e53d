import uuid
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from strikesieve import Inputs
from strikesieve.operators.columns import ColumnError
from strikesieve.plans.fundamentals import filter_fresh_rows
from strikesieve.sources.filesystem import Folder
from strikesieve.sources.stored import VersionLog, hash_partition_expr
from tests.building import SimulatedCrash, make_df, stop_at_commit
from tests.comparing import assert_same_rows

SCHEMA = "id bigint, symbol string, note string"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (24, 25, 26))


@pytest.fixture(params=["files", "published", "database"])
def table(request, warehouse, database):
    if request.param == "files":
        return warehouse.table("ideas")
    if request.param == "published":
        return warehouse.published("ideas")
    return database.table("ideas", column_types="symbol VARCHAR(9)")


def test_replace_preserves_reader_snapshot_and_old_files(spark, warehouse):
    table = warehouse.table("ideas")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    assert table.unused_folders() == old_folders


def test_direct_parquet_read_never_mixes_versions(spark, warehouse):
    published = warehouse.published("report")
    versioned = warehouse.table("log")
    for n_rows in (3, 5):
        published.replace(spark.range(n_rows))
        versioned.replace(spark.range(n_rows))
    assert spark.read.parquet(published.path).count() == 5
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(versioned.path)


def test_interrupted_swap_completes_on_next_access(spark, warehouse):
    table = warehouse.published("report")
    table.replace(spark.range(3))
    with patch.object(Folder, "move", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.replace(spark.range(5))
    assert (spark.read.parquet(table.path).count(), table.read().count()) == (3, 5)


def test_hash_partitioning_is_applied_on_first_upsert_and_persists(spark, warehouse):
    warehouse.table("keys").replace(spark.range(20))
    warehouse.table("keys", divided_by=hash_partition_expr("id", 4)).upsert(
        spark.range(21), ["id"]
    )
    old_folders = set(warehouse.table("keys").folders())
    warehouse.table("keys").upsert(spark.range(30, 31), ["id"])
    assert (
        len(old_folders) == 4
        and len(old_folders - set(warehouse.table("keys").folders())) == 1
    )
    assert_same_rows(
        warehouse.table("keys").read(), [(key,) for key in (*range(21), 30)]
    )


def test_batch_append_is_idempotent_across_compaction(spark, warehouse):
    table = warehouse.table("log")
    for batch in ({"a": 0}, {"a": 1}, {"a": 0}, {"b": 0}, {"a": 1}):
        table.append(spark.range(1), batch)
    table.compact()
    table.append(spark.range(1), {"b": 0})
    assert (table.read().count(), len(table.folders())) == (3, 1)
    with pytest.raises(ColumnError):
        table.append(spark.range(1).toDF("other"))


@pytest.mark.parametrize("divided_by", [None, "id div 100"])
def test_appends_are_compacted_without_losing_or_duplicating_rows(
    spark, warehouse, divided_by
):
    table = warehouse.table("log", divided_by=divided_by)
    folder_counts = []
    with patch("strikesieve.sources.stored._GATHERED_WRITES", (4, 2, 1)):
        for batch_id in range(7):
            for _ in range(2):
                table.append(spark.range(batch_id, batch_id + 1), {"writer": batch_id})
            folder_counts.append(len(table.folders()))
        with stop_at_commit(0), pytest.raises(SimulatedCrash):
            table.append(spark.range(1))
        with pytest.raises(ColumnError):
            table.append(spark.range(1).selectExpr("int(id) AS id"))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3]
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(7)])


def test_partitions_are_replaced_and_read_independently(spark, warehouse):
    table = warehouse.table("daily", ["day"])
    schema = "day date, n int"
    table.replace(make_df(spark, schema, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]))
    monday_files = table.read([MONDAY]).inputFiles()

    table.replace_partitions(
        make_df(spark, schema, [(TUESDAY, 4)]), [TUESDAY, WEDNESDAY]
    )
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 4)])
    assert table.read([MONDAY, WEDNESDAY]).inputFiles() == monday_files
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"day={TUESDAY}",
        f"day={WEDNESDAY}",
    ]


def test_upsert_deletes_keys_in_partitions_without_new_rows(spark, warehouse):
    table = warehouse.table("daily", ["day"])
    schema = "day date, n int"
    table.replace(make_df(spark, schema, [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3)]))
    delete_keys_df = make_df(spark, schema, [(MONDAY, 1), (WEDNESDAY, 4)])
    table.upsert(delete_keys_df.filter("n = 4"), ["n"], cleared=delete_keys_df)
    assert_same_rows(table.read(), [(MONDAY, 2), (TUESDAY, 3), (WEDNESDAY, 4)])


def test_versions_are_found_without_listing_and_never_overwritten(spark, tmp_path):
    version_log = VersionLog(Folder(spark, str(tmp_path)))
    for version in range(20):
        assert version_log.latest() == (version, {"n": version} if version else {})
        version_log.commit(version, {"n": version + 1})
    with pytest.raises(FileExistsError):
        version_log.commit(19, {})


def test_missing_input_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="liquidity"):
        Inputs(spark, str(tmp_path)).liquidity.count()
    make_df(spark, "symbol string, price double", []).write.parquet(
        str(tmp_path / "unusual_volume.parquet")
    )
    with pytest.raises(ColumnError, match="lacks the columns volume"):
        Inputs(spark, str(tmp_path)).volume.count()
