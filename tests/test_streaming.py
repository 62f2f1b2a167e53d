"""Test that streaming results match batch results regardless of arrival order, micro-batching and crashes."""

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikesieve import Inputs
from strikesieve.operators.execution import materialize
from strikesieve.settings import DEFAULT_SCREEN
from strikesieve.sources import schemas
from strikesieve.streaming import queries
from strikesieve.streaming.volume import HourlyVolume, PutAlerts
from tests import brute_force
from tests.comparing import STATEMENTS, assert_same_rows, collect_rows, run_sql

PARTS = 3
LATE_ANSWER = {
    "answer_id": 77,
    "symbol": "HOT",
    "answered_at": datetime(2025, 5, 1),
    "payload": '{"ebitda": -3}',
}
LATE_PAGE = {
    "page_id": 77,
    "report": "shortPuts",
    "captured_at": datetime(2025, 5, 1),
    "html": '<table id="shortPuts"><thead><tr><th>Symbol</th><th>Stock Price</th><th>Expiry</th></tr></thead>'
    "<tbody><tr><td>HOT</td></tr><tr><td>End</td></tr></tbody></table>",
}


class StreamingInputSimulator:
    """Copy the input tables and deliver the streamed ones in random row order, one part file at a time."""

    def __init__(self, data_dir: str, folder: Path, streamed_tables: list[str]):
        shutil.copytree(
            data_dir,
            folder,
            ignore=shutil.ignore_patterns(
                *(f"{name}.parquet" for name in streamed_tables)
            ),
        )
        self.folder = str(folder)
        self._tables = {
            folder / f"{name}.parquet": pq.read_table(f"{data_dir}/{name}.parquet")
            for name in streamed_tables
        }
        for path in self._tables:
            path.mkdir()

    def land(self, part: int) -> None:
        for path, table in self._tables.items():
            shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
            pq.write_table(table.take(shuffled_indices[part::PARTS]), path / f"_{part}")
            (path / f"_{part}").rename(path / f"{part}.parquet")


def get_expected_rows(data_dir: str, query_name: str):
    return (
        brute_force.watch_lists(data_dir)
        if query_name == "stream_publish_pages"
        else run_sql(data_dir, STATEMENTS[query_name])
    )


def test_publishes_watch_lists_and_quarantines_invalid_pages(
    spark, data_dir, warehouse
):
    published_df = queries.stream_publish_pages(
        spark, data_dir, warehouse=warehouse.root
    )
    assert_same_rows(published_df, brute_force.watch_lists(data_dir))
    pages = brute_force.checked_pages(data_dir)
    rejected = [
        (page["page_id"], page["status"]) for page in pages if page["status"] != "ok"
    ]
    assert_same_rows(
        warehouse.quarantine("watch_lists").read().select("page_id", "reason"), rejected
    )


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path, warehouse):
    simulator = StreamingInputSimulator(
        awkward_dir, tmp_path / "inputs", ["unusual_volume"]
    )
    job = HourlyVolume(warehouse)
    simulator.land(0)
    volume_stream = Inputs(spark, simulator.folder).stream(
        schemas.VOLUME, files_per_batch=1
    )
    query = job.start(volume_stream, every="100 milliseconds")
    try:
        for part in range(1, PARTS):
            simulator.land(part)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), get_expected_rows(awkward_dir, "stream_volume_windows")
    )


def test_alerts_use_no_stateful_operators(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    job = PutAlerts(warehouse, DEFAULT_SCREEN)
    query = job.start(inputs.stream(schemas.SHORT_PUTS), inputs.stream(schemas.VOLUME))
    query.awaitTermination()
    assert query.recentProgress and not any(
        progress.stateOperators for progress in query.recentProgress
    )


def test_alert_join_splits_skewed_symbol_hour_across_tasks(spark, warehouse, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    common_exprs = ("id AS src_pos", "'HOT' AS symbol")
    noon = "TIMESTAMP_NTZ '2025-03-03 12:00:00'"
    ideas_df = spark.range(1).selectExpr(*common_exprs, f"{noon} AS captured_at")
    volume_exprs = (
        "'Put' AS type",
        "20D AS price",
        "2000L AS volume",
        f"{noon} AS seen_at",
    )
    events_df = PutAlerts(warehouse, DEFAULT_SCREEN).plan(
        ideas_df, spark.range(0, 80_000, 1, 8).selectExpr(*common_exprs, *volume_exprs)
    )
    events_df = materialize(events_df)
    alerts_df = PutAlerts.new_alerts(events_df.limit(0), events_df)
    partition_id_by_pos = dict(
        collect_rows(alerts_df.selectExpr("sighting_pos", "spark_partition_id()"))
    )
    assert (
        len(partition_id_by_pos) == 80_000
        and len(set(partition_id_by_pos.values())) > 4
    )
