import html
import re

import pytest

from strikesieve.llm import queries
from strikesieve.llm.main_text import LineBlockExtractor, with_main_text
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_prose, read_table_rows, with_conflicting_columns

ONE = random_prose(1, 80)
TWO = random_prose(2, 70)
NOISE = random_prose(3, 25)
MENU_HTML = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(8))


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NOISE}</div><ul>{MENU_HTML}</ul><div><h1>Title</h1><p>{ONE}<p>So.<p>{TWO}</div><div>{NOISE}</div>",
        f"<div><h1>Title</h1></div><section><p>{ONE}</p><p>So.</p></section><section><p>{TWO}</p></section>",
        f"<table><tr><td><ul>{MENU_HTML}</ul><td><h1>Title</h1>{ONE}<br>So.<br>{TWO}<td>{NOISE}</table>",
        f"<header><h1>Site</h1></header><main><h2>Title</h2><p>{ONE}</p><div class='ad-slot'>{NOISE}</div><p>So.</p>"
        f"<p>{TWO}</p></main><section id=comments><article><p>{random_prose(4, 900)}</p></article></section>",
        f"<article><header><h1>Title</h1>By A.</header><div><div><p>{ONE}</div></div><aside>{NOISE}</aside><p>So."
        f"<ul>{MENU_HTML}</ul><div><p>{TWO}</div><form>Sign up</form><article>{NOISE}</article></article><p>{random_prose(4, 300)}",
        f'<form><div class="sidebar-layout"><h1>Title</h1><p>{ONE}<p hidden>x<p>So.<p>{TWO}</div></form>',
        f'<div class="cookieNotice">{NOISE}</div><div class="has-sidebar"><h2>Title</h2><p>{ONE}<p>So.<p>{TWO}</div>'
        f"<article><p>{NOISE}</article>",
        f"<SCRIPT>if (a<b) x('</p><p>')</script ><!-- <p>old --><h1 title='a>b'>Ti<b>tle</b></h1><p>{ONE}"
        f"<p>&#83;o&#x2e;<span style='display: none'>x</span><p>{TWO}<script>never closed",
    ],
)
def test_extracts_article_across_layouts(page):
    assert LineBlockExtractor().main_text(page) == f"Title {ONE} So. {TWO}"


@pytest.mark.parametrize("outer", ["main", "div role=main", "div"])
@pytest.mark.parametrize("inner", ["section", "div"])
def test_keeps_all_sections_when_lengths_are_skewed(outer, inner):
    parts = [ONE, "Short.", random_prose(6, 3000), "So.", TWO]
    sections = "".join(f"<{inner}><p>{part}</p></{inner}>" for part in parts)
    page = f"<div><p>{NOISE}</div><{outer}>{sections}</{outer.split()[0]}><div><p>{random_prose(7, 60)}</div>"
    assert LineBlockExtractor().main_text(page) == " ".join(parts)


def test_keeps_sections_adjacent_to_long_subsection():
    long_text = random_prose(6, 3000)
    page = f"<section><section><p>{long_text}</section><section><p>{ONE}</section></section><section><p>{TWO}</section>"
    assert LineBlockExtractor().main_text(page) == f"{long_text} {ONE} {TWO}"


def test_handles_edge_case_pages(spark):
    long_text = random_prose(5, 60_000)
    cases = [
        *(
            (page, "")
            for page in (
                None,
                "",
                "<nav>Only a menu</nav>",
                "<!-- never closed <p>x",
                "<a " * 30_000,
            )
        ),
        ("1 < 2 &amp;&amp;\n 3 &gt; 2 &lt;p&gt;", "1 < 2 && 3 > 2 <p>"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("<p>" + long_text.replace(". ", ".</p><p>"), long_text),
        *[("<p>twice", "twice")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [(None, page, "old") for page, _ in cases],
        "page_id long, html string, text string",
    )
    actual_df = with_main_text(with_conflicting_columns(pages_df)).select(
        "page_id", "text", "row"
    )
    assert_same_rows(actual_df, [(None, text, "mine") for _, text in cases])
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_text_density_determines_boundaries_within_article_tag():
    body = f"<div><p>{ONE}</div><div>So.</div><div><p>{random_prose(6, 3000)}</div><div>{TWO}</div>"
    page = f"<article><div>Filed under news</div><div><h1>Title</h1></div>{body}<div><div>Print</div></div></article>"
    assert (
        LineBlockExtractor().main_text(page)
        == f"Title {ONE} So. {random_prose(6, 3000)} {TWO}"
    )


@pytest.mark.parametrize(
    "short",
    ["<div><p>So.</div>", "<section>So.</section>", "<ul><li>So.</ul>", "<b>So.</b>"],
)
def test_keeps_short_leading_and_trailing_prose_within_article_tag(short):
    page = f"<article>{short}<div><div><p>{ONE}</div></div>{short}</article>"
    assert LineBlockExtractor().main_text(page) == f"So. {ONE} So."
