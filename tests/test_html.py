import random
from collections import defaultdict

import pytest

from strikesieve.functions import html_parser
from strikesieve.audits.queries import page_capture_audit, watch_list_health
from strikesieve.functions.html_tables import extract_simple_table_markup
from strikesieve.operators import grids
from strikesieve.plans.queries import html_table_extract
from strikesieve.plans.steps import drop_last_row
from strikesieve.settings import DEFAULT_SCREEN
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

TABLE_HEAD = "<thead><tr><th>A</th><th>B</th></tr></thead>"


def table(body: str, attributes: str = ' id="t"') -> str:
    return f"<table{attributes}>{TABLE_HEAD}<tbody>{body}</tbody></table>"


def make_pages_df(spark, htmls: list[str]):
    return make_df(
        spark,
        "page_id bigint, report string, html string",
        [(n, "t", html) for n, html in enumerate(htmls)],
    )


DECOY_TABLE = table("<tr><td>decoy</td></tr>")
TARGET_TABLE = table("<tr><td>real</td></tr>")


@pytest.mark.parametrize(
    "html, records",
    [
        (
            f"<!-- {DECOY_TABLE} --><script>x = '{DECOY_TABLE}'</script><div style='DISPLAY : none'><div></div>{DECOY_TABLE}</div>{TARGET_TABLE}",
            [["real"]],
        ),
        (
            table("<tr><td>decoy</td></tr>", ' data-id="t" id="T"')
            + TARGET_TABLE
            + DECOY_TABLE,
            [["real"]],
        ),
        (f"<table><tr><td>{TARGET_TABLE}</td></tr></table>", [["real"]]),
        (TARGET_TABLE.replace('id="t"', 'id="&#116;"') + DECOY_TABLE, [["real"]]),
        (
            table(
                '<tr><td> a<br>b&nbsp;<a title="1 > 0"><b>c</b></a></td><td>&amp;lt;</td></tr>'
            ),
            [["a b c", "&lt;"]],
        ),
        (table("<TR><TD>&euro;&#x35;</TD><TH> </TH></TR>", " ID=t"), [["€5", None]]),
        (
            table('<tr><td rowspan="2" colspan="2">x</td></tr><tr><td>y</td></tr>'),
            [["x", "x"], ["x", "x", "y"]],
        ),
        (
            table('<tr><td>x</td><td rowspan="0">y</td></tr><tr></tr>'),
            [["x", "y"], [None, "y"]],
        ),
        (
            table('<tr><td colspan="0">x</td><td colspan="wide">y</td></tr>'),
            [["x", "y"]],
        ),
        (
            table(
                f"<tr><td>({TARGET_TABLE})</td><td><img style='display:none'>z</td></tr>"
            ),
            [["(ABreal)", "z"]],
        ),
        (
            f'<table id="t"><tfoot><tr><td>foot</td></tr></tfoot>{TABLE_HEAD}<tr><td>body</td></tr></table>',
            [["body"], ["foot"]],
        ),
        (table(f"<tr><td>{'📉' * 300}</td></tr>"), [["📉" * 255]]),
        ("<![if IE]><![odd]>" + TARGET_TABLE, [["real"]]),
    ],
)
def test_parses_first_visible_table(spark, html, records):
    parsed_df = grids.parse_html_grids(make_pages_df(spark, [html]), "report")
    assert collect_rows(parsed_df.select("headers", "records")) == [
        (["A", "B"], records)
    ]


def test_reports_parse_failure_reason(spark):
    without_head = '<table id="t"><tr><td>1</td></tr></table>'
    with_empty_head = '<table id="t"><thead></thead></table>'
    htmls = [None, "", "<p>Sign in</p>", without_head, with_empty_head]
    problems_df = grids.parse_html_grids(make_pages_df(spark, htmls), "report").select(
        "page_id", "problem"
    )
    assert_same_rows(
        problems_df,
        list(enumerate(["no_html", "no_table", "no_table", "no_header", None])),
    )


def random_page(rng: random.Random) -> str:
    is_simple = rng.random() < 0.5
    texts = ["x", " y ", "&amp;", "&lt;b&gt;", "&#36;5", "&nbsp;", "\n"]
    texts += ["<br>", "<b>z</b>", '<a href="a>b">l</a>', "2", ">"]
    attributes = [
        "",
        "",
        ' class="c"',
        ' colspan="2"',
        ' class="c" colspan="3" data-x="colspan"',
    ]
    if not is_simple:
        hidden = '<i style="display:none"><i>h</i>h</i>'
        texts += [
            "&eacute;",
            "<!-- <td>c</td> -->",
            hidden,
            DECOY_TABLE,
            "<br/>",
            "<p>p</p>",
        ]
        attributes += [' rowspan="2"', ' rowspan="3" colspan="2"']
        attributes += [' style="color:red; display: none"', ' style="color:red"']

    def make_row() -> str:
        tags = rng.choices(["td", "th"], k=rng.randrange(5))
        cells = (
            f"<{tag}{rng.choice(attributes)}>{''.join(rng.choices(texts, k=rng.randrange(4)))}</{tag}>"
            for tag in tags
        )
        return f"<tr>{rng.choice(['', ' ']).join(cells)}</tr>\n"

    def make_section(tag: str) -> str:
        return f"<{tag}>{''.join(make_row() for _ in range(rng.randrange(4)))}</{tag}>"

    sections = [make_section("tbody") for _ in range(rng.randrange(3))] + [
        make_section("tfoot")
    ] * rng.randrange(2)
    other_table = table("<tr><td>other</td></tr>", ' data-id="t" id="t2"')
    prefix = rng.choice(
        [
            "",
            "<p>a &copy; b</p>",
            other_table,
            f"<!-- {DECOY_TABLE} -->",
            f"<script>s = '{DECOY_TABLE}'</script>",
        ]
    )
    target_table = f'<table class="grid" id="t"><thead>{make_row()}</thead>{"".join(sections)}</table>'
    return f'{prefix}<div class="bar">{target_table}</div>'


def test_fast_path_and_fallback_match_dom_parser(spark):
    rng = random.Random(5)
    htmls = [random_page(rng) for _ in range(1500)]
    pages_df = make_pages_df(spark, htmls)
    assert (
        700
        < pages_df.filter(extract_simple_table_markup("html", "report") != "").count()
        < 1000
    )

    tables = [brute_force.extract_table(html, "t") for html in htmls]
    expected = [
        (page_id, row_no, col_no, header, value)
        for page_id, (_, headers, records) in enumerate(tables)
        for row_no, record in enumerate(records, start=1)
        for col_no, (header, value) in enumerate(zip(headers, record), start=1)
    ]
    assert_same_rows(
        grids.explode_cells(grids.parse_html_grids(pages_df, "report"), ["page_id"]),
        expected,
    )


def test_large_page_is_not_truncated(spark):
    html = table("<tr><td>a&amp;b</td><td><b>c</b></td></tr>" * 30_000)
    sizes_df = grids.parse_html_grids(
        make_pages_df(spark, [html, f"<!---->{html}"]), "report"
    ).selectExpr("size(records)")
    assert collect_rows(sizes_df) == [(30_000,)] * 2


def test_extracted_cells(spark, any_dir):
    records = [
        (page, row_no, record)
        for page in brute_force.checked_pages(any_dir)
        for row_no, record in enumerate(page["records"], start=1)
    ]
    expected_cells = [
        (page["page_id"], row_no, col_no, header, value)
        for page, row_no, record in records
        for col_no, (header, value) in enumerate(zip(page["headers"], record), start=1)
    ]
    assert_same_rows(html_table_extract(spark, any_dir), expected_cells)
    expected_rows = [
        (page["page_id"], row_no, " | ".join(value or "" for value in record))
        for page, row_no, record in records
    ]
    assert_same_rows(drop_last_row(spark, any_dir), expected_rows)


def test_large_rowspan_and_colspan_fill_all_covered_cells():
    body = (
        f'<tr><td rowspan="70000">x</td><td colspan="{"9" * 5000}">y</td></tr>'
        + "<tr></tr>" * 70_000
    )
    parsed = html_parser.parse_table(
        f'<table id="t"><thead><tr><th colspan="1500">h</th></tr></thead>{body}', "t", 9
    )
    assert parsed["headers"] == ["h"] * 1500
    assert parsed["records"] == [["x", *["y"] * 1499], *[["x"]] * 69_999, []]


def test_capture_audit(spark, any_dir):
    def build_expected_row(page: dict) -> tuple:
        has_rows = page["status"] not in (
            "unknown_report",
            "no_html",
            "no_table",
            "no_header",
        )
        has_data_loss = page["status"] == "ok" or None
        has_data_loss = has_data_loss and any(
            brute_force.stock_price(page, idea) is not None for idea in page["dropped"]
        )
        return (
            page["page_id"],
            page["report"],
            page["status"],
            len(page["records"]) if has_rows else None,
            has_data_loss,
        )

    assert_same_rows(
        page_capture_audit(spark, any_dir),
        [build_expected_row(page) for page in brute_force.checked_pages(any_dir)],
    )


def test_watch_list_health(spark, any_dir):
    captures_by_url, expected = defaultdict(list), []
    for page in sorted(
        brute_force.checked_pages(any_dir), key=lambda page: page["captured_at"]
    ):
        captures_by_url[page["url"]].insert(0, page)
    for url, newest_first in captures_by_url.items():
        n_failed = [*(page["status"] for page in newest_first), "ok"].index("ok")
        last_success_at = (
            newest_first[n_failed]["captured_at"]
            if n_failed < len(newest_first)
            else None
        )
        age_days = (
            last_success_at and (DEFAULT_SCREEN.day - last_success_at.date()).days
        )
        expected.append(
            (
                url,
                len(newest_first),
                newest_first[0]["status"],
                n_failed,
                last_success_at,
                age_days,
            )
        )
    assert_same_rows(watch_list_health(spark, any_dir), expected)
