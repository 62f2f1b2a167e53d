import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from strikesieve import Inputs
from strikesieve.operators import grids
from strikesieve.operators.columns import ColumnError
from strikesieve.plans import queries
from strikesieve.plans.specs import CREDIT_SPREADS
from strikesieve.sources import schemas
from strikesieve.sources.csv_files import read_csv
from tests import brute_force
from tests.building import with_failing_row, make_df, make_source_df
from tests.comparing import assert_same_rows, collect_rows

BYTE_ORDER_MARK = chr(0xFEFF)


def random_texts(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "NA",
        "NULL",
        "📉",
        "'",
        "\x00",
    ]
    return [
        None,
        *(
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            for _ in range(count - 1)
        ),
    ]


def reference_parse_csv(content: str | None) -> list[list[str | None]] | None:
    try:
        lines = io.StringIO((content or "").removeprefix(BYTE_ORDER_MARK), newline="\n")
        records = [
            [field or None for field in record]
            for record in csv.reader(lines, strict=True)
            if record
        ]
    except csv.Error:
        return None
    return records if records and max(map(len, records)) == len(records[0]) else None


def make_grids_df(spark, contents: list[str | None]):
    return grids.parse_csv_grids(
        make_source_df(
            spark, schemas.FILES, [{"content": content} for content in contents]
        )
    )


def test_parsing_matches_stdlib_csv(spark):
    rng = random.Random(2)
    values = random_texts(300, seed=1)
    contents = []
    for _ in range(1500):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.randrange(2)
        )
        writer.writerows(
            rng.choices(values, k=rng.choice([0, 1, 3, 3, 3]))
            for _ in range(rng.randrange(5))
        )
        # These files are synthetic test data, and some are deliberately truncated.
        truncate_at = rng.choice([None, None, rng.randrange(40)])
        contents.append(
            rng.choice(["", BYTE_ORDER_MARK])
            + buffer.getvalue()[:truncate_at].rstrip("\r")
        )
    actual_df = make_grids_df(spark, contents).selectExpr(
        "content", "array_prepend(records, headers)"
    )
    assert_same_rows(
        actual_df, [(content, reference_parse_csv(content)) for content in contents]
    )


def test_reports_parse_failure_reason(spark):
    expected = {
        None: "no_content",
        "": "no_record",
        BYTE_ORDER_MARK + "\r\n\n": "no_record",
        'a\n"b""': "open_quote",
        "a\nb,": "long_record",
        'a,b\n5" wide,x\ry': None,
    }
    assert (
        dict(
            collect_rows(
                make_grids_df(spark, list(expected)).select("content", "problem")
            )
        )
        == expected
    )


def test_parses_large_file_without_truncation(spark):
    content = "a,b\n" + '"x""y",z\n' * 50_000 + '"' + 'long""' * 50_000 + '",end'
    sizes_df = make_grids_df(spark, [content]).selectExpr(
        "size(records)", "length(records[50000][0])"
    )
    assert collect_rows(sizes_df) == [(50_001, 250_000)]


def test_scans_directory_of_files_like_stored_content(spark, tmp_path, warehouse):
    files = {
        "run 1/a+b.csv": "x\n1\n",
        "run 1/empty.csv": "",
        "run2/a+b.csv": BYTE_ORDER_MARK + "y\n2",
        "run2/note.txt": "z\n3",
    }
    for name, content in files.items():
        (tmp_path / "run_files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "run_files" / name).write_text(content)

    cells_df = queries.csv_scan(spark, str(tmp_path), warehouse.root)
    assert_same_rows(cells_df.select("header", "value"), [("x", "1"), ("y", "2")])
    quarantined_df = warehouse.quarantine("run_files").read()
    assert_same_rows(
        quarantined_df.select("file_name", "reason"), [("empty.csv", "no_record")]
    )
    runs_df = (
        Inputs(spark, str(tmp_path)).files.groupBy("run_id").agg({"file_name": "min"})
    )
    assert [name for _, name in collect_rows(runs_df)] == ["a+b.csv"] * 2


def test_runs_without_readable_snapshot_fall_back_to_page(spark, any_dir, warehouse):
    files = sorted(
        brute_force.read_rows(any_dir, "run_files"), key=lambda file: file["file_id"]
    )
    snapshots = {
        file["run_id"]: reference_parse_csv(file["content"])
        for file in files
        if file["file_name"] == "credit_spread.csv"
    }
    captures = (
        page
        for page in brute_force.checked_pages(any_dir)
        if page["report"] == "CreditSpreadFile"
    )
    pages = {page["run_id"]: page for page in captures}
    expected = []
    for run_id in {*snapshots, *pages}:
        source = "page"
        ideas = pages.get(run_id, {}).get("ideas", [])
        if snapshots.get(run_id):
            column_names = [
                brute_force.column_name(header) for header in snapshots[run_id][0]
            ]
            padded = (
                record + [None] * (len(column_names) - len(record))
                for record in snapshots[run_id][1:]
            )
            source = "file"
            ideas = [
                dict(zip(reversed(column_names), reversed(record))) for record in padded
            ]
        for row_no, idea in enumerate(ideas, start=1):
            expected.append(
                (run_id, row_no, source, *map(idea.get, CREDIT_SPREADS.columns))
            )

    assert_same_rows(
        queries.csv_scan_fallback(spark, any_dir, warehouse.root), expected
    )
    all_run_ids = {row["run_id"] for row in files + brute_force.checked_pages(any_dir)}
    quarantined_df = (
        warehouse.quarantine("runs_without_snapshot").read().select("run_id")
    )
    assert_same_rows(
        quarantined_df,
        [(run_id,) for run_id in all_run_ids if not snapshots.get(run_id)],
    )


def test_snapshot_round_trips_as_standard_csv(spark, warehouse):
    schema = "first string, n bigint, at timestamp_ntz, last string"
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (a, n, timestamp, b)
        for n, (a, b) in enumerate(
            zip(random_texts(3000, seed=3), random_texts(3000, seed=4))
        )
    ]
    snapshot = warehouse.snapshot("ideas.csv")
    snapshot.replace(make_df(spark, "earlier string", [("gone",)]))
    snapshot.replace(make_df(spark, schema, rows))
    with pytest.raises(Exception, match="made up failure"):
        snapshot.replace(with_failing_row(make_df(spark, "later string", [("never",)])))

    assert_same_rows(
        snapshot.read_as(schema),
        [(a or None, n, ts, b or None) for a, n, ts, b in rows],
    )
    parts = [
        reference_parse_csv(part.read_bytes().decode())
        for part in Path(snapshot.path).rglob("*.csv")
    ]
    assert {tuple(records[0]) for records in parts} == {("first", "n", "at", "last")}
    written = [(record[0], record[3]) for records in parts for record in records[1:]]
    assert_same_rows(written, [(a or None, b or None) for a, _, _, b in rows])
    with pytest.raises(ColumnError):
        snapshot.read_as("last string, n bigint, at timestamp_ntz, first string")


def test_applies_declared_types_by_header_and_preserves_row_order(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, numbers in {"a.csv": range(100), "b.csv": range(100, 1500)}.items():
        (tmp_path / name).write_text(
            "Net Change,Symbol\n" + "".join(f"{n},NA\n" for n in numbers)
        )
    df = read_csv(
        spark,
        str(tmp_path),
        {"symbol": "string", "net_change": "double"},
        multi_line=False,
    )
    assert collect_rows(df.orderBy("src_pos").drop("src_pos")) == [
        (float(n), "NA") for n in range(1500)
    ]
    assert read_csv(spark, str(tmp_path)).dtypes[1:] == [
        ("net_change", "int"),
        ("symbol", "string"),
    ]


def test_malformed_value_in_declared_column_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price\ncheap\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), {"price": "double"}).collect()


@pytest.mark.parametrize("content", [None, "", "A B,A/B\n1,2\n"])
def test_returns_fallback_for_missing_or_invalid_file(spark, tmp_path, content):
    path = tmp_path / "report.csv"
    fallback_df = spark.range(2)
    if content is not None:
        path.write_text(content)
    assert read_csv(spark, str(path), fallback=fallback_df) is fallback_df
    with pytest.raises(Exception, match="PATH_NOT_FOUND|no header|several columns"):
        read_csv(spark, str(path))
