"""Slow, pure-Python reference implementations of logic that SQL can't express, independent of the library code."""

import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache
from html.parser import HTMLParser

import pyarrow.parquet as pq

from tests.comparing import STATEMENTS, run_sql


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_sql_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, STATEMENTS[name]).to_pylist()


def number(text: str | None, ignored_chars: str = "") -> float | None:
    digits = "".join(char for char in text or "" if char not in ignored_chars).strip(
        " "
    )
    try:
        return float(digits) if set(digits) <= set("0123456789+-.") else None
    except ValueError:
        return None


def money(text: str | None) -> float | None:
    return number(text, "$,")


def percent(text: str | None) -> float | None:
    return number(text, "%")


def date_text(text: str | None) -> date | None:
    for pattern, date_format in [
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ]:
        if re.fullmatch(pattern, (text or "").strip(" "), re.ASCII):
            try:
                return datetime.strptime(text.strip(" "), date_format).date()
            except ValueError:
                return None
    return None


def midnight(text: str | None) -> datetime | None:
    day = date_text(text)
    return day and datetime(day.year, day.month, day.day)


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def shown(self) -> list:
        def is_hidden(child) -> bool:
            rules = (
                "".join((child.attributes.get("style") or "").lower().split())
                .replace("!important", "")
                .split(";")
            )
            return child.tag in ("script", "style") or "display:none" in rules

        return [
            child
            for child in self.children
            if isinstance(child, str) or not is_hidden(child)
        ]

    def own(self, *tags: str) -> list["Element"]:
        return [
            child
            for child in self.shown()
            if isinstance(child, Element) and (not tags or child.tag in tags)
        ]

    def descendants(self):
        for child in self.own():
            yield child
            yield from child.descendants()

    def text(self) -> str:
        return (
            " "
            if self.tag == "br"
            else "".join(c if isinstance(c, str) else c.text() for c in self.shown())
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("root", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.stack[-1].children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "col"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _expand_cell_spans(rows: list[Element]) -> list[dict[int, str | None]]:
    grid = {}
    for row_idx, row in enumerate(rows):
        for cell in row.own("td", "th"):
            col_idx = next(
                column for column in range(10**6) if (row_idx, column) not in grid
            )
            rowspan, colspan = (
                int(cell.attributes.get(name, 1)) for name in ("rowspan", "colspan")
            )
            for position in (
                (row_idx + i, col_idx + j)
                for i in range(rowspan)
                for j in range(colspan)
            ):
                grid.setdefault(position, " ".join(cell.text().split())[:255] or None)
    return [
        {column: text for (row, column), text in grid.items() if row == row_idx}
        for row_idx in range(len(rows))
    ]


def extract_table(
    html: str | None, table_id: str
) -> tuple[str | None, list, list[list]]:
    """Return the error code (or None), the headers and all records, padded or truncated to the header length."""
    if html is None:
        return "no_html", [], []
    builder = _TreeBuilder()
    builder.feed(html)
    elements = builder.stack[0].descendants()
    tables = [
        element
        for element in elements
        if element.tag == "table" and element.attributes.get("id") == table_id
    ]
    if not tables or not tables[0].own("thead"):
        return "no_header" if tables else "no_table", [], []
    table = tables[0]
    header_row = next(iter(_expand_cell_spans(table.own("thead")[0].own("tr"))), {})
    sections = [
        section.own("tr")
        for section in [*table.own("tbody"), table, *table.own("tfoot")]
    ]
    records = [
        [row.get(column) for column in range(len(header_row))]
        for section in sections
        for row in _expand_cell_spans(section)
    ]
    return None, [header_row[column] for column in range(len(header_row))], records


_SINGLE_OPTION_CONVERSIONS = {"stock_price": money, "expiry": midnight}
CONVERSIONS = {
    "CreditSpreadFile": {"price": money, "iv_rank": percent},
    "shortPuts": _SINGLE_OPTION_CONVERSIONS,
    "coveredCalls": _SINGLE_OPTION_CONVERSIONS,
}


def column_name(header: str | None) -> str | None:
    return header and re.sub("[ /]", "_", header.lower())


@cache
def checked_pages(data_dir: str) -> list[dict]:
    """Parse and validate the report pages, ordered by `page_id`.

    Each page gains `status`, `headers`, `records` (excluding the last record), `ideas` (those records as dicts keyed
    by column name) and `dropped` (the excluded record).
    """
    pages = sorted(
        read_rows(data_dir, "report_pages"), key=lambda page: page["page_id"]
    )
    for page in pages:
        error, headers, records = extract_table(page["html"], page["report"])
        names, parsers = [column_name(header) for header in headers], CONVERSIONS.get(
            page["report"]
        )
        rows = [dict(zip(reversed(names), reversed(record))) for record in records]
        if not parsers or error:
            status = error if parsers else "unknown_report"
        elif any(name and count > 1 for name, count in Counter(names).items()):
            status = "name_collision"
        elif not {"symbol", *parsers} <= set(names):
            status = "missing_column"
        elif any(
            row[name] is not None and parse(row[name]) is None
            for row in rows[:-1]
            for name, parse in parsers.items()
        ):
            status = "bad_value"
        else:
            status = "ok"
        page.update(
            status=status,
            headers=headers,
            records=records[:-1],
            ideas=rows[:-1],
            dropped=rows[-1:],
        )
    return pages


def stock_price(page: dict, idea: dict) -> float | None:
    return money(idea[next(iter(CONVERSIONS[page["report"]]))])


@cache
def universe_sizes(data_dir: str) -> Counter:
    return Counter(row["symbol"] for row in query_sql_rows(data_dir, "screen_universe"))


def expected_report_from_pages(data_dir: str, report) -> list[tuple]:
    parsers = CONVERSIONS[report.table_id]
    flags = {
        "shortPuts": (" ", " ", True, True),
        "coveredCalls": ("comment", " ", True, True),
    }.get(report.table_id, ())
    rows = [
        (
            *(
                parsers.get(name, lambda text: text)(idea.get(name))
                for name in report.columns
            ),
            *flags,
        )
        for page in checked_pages(data_dir)
        if page["report"] == report.table_id and page["status"] == "ok"
        for idea in page["ideas"]
        for _ in range(universe_sizes(data_dir)[idea["symbol"]])
    ]
    return [(*row, position) for position, row in enumerate(rows, start=1)]


def watch_lists(data_dir: str) -> list[tuple]:
    sorted_pages = sorted(
        checked_pages(data_dir), key=lambda page: (page["captured_at"], page["page_id"])
    )
    result = []
    for url, page in {
        page["url"]: page for page in sorted_pages if page["status"] == "ok"
    }.items():
        rows = [
            (page["page_id"], row_no, idea["symbol"], stock_price(page, idea))
            for row_no, idea in enumerate(page["ideas"], start=1)
            for _ in range(universe_sizes(data_dir)[idea["symbol"]])
        ]
        result += [(url, position, *row) for position, row in enumerate(rows, start=1)]
    return result
