"""Column expressions that parse an HTML table into headers and records.

Most captured pages are *simple*: the target table is not nested, nothing is hidden, and only common entities are
used. These are matched by one strict regex and parsed in the JVM. Only the rest fall back to a Python UDF.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strikesieve.functions.html_parser import parse_table

# Entities allowed in a simple table. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#36;": "$",
    "&amp;": "&",
}
_INLINE_TAGS = "a|b|i|em|strong|small|span|br"
_PAGE_TAGS = f"html|head|meta|link|body|div|p|form|label|input|table|thead|tbody|tfoot|tr|td|th|{_INLINE_TAGS}"

_ATTRIBUTE_PATTERN = r' (?!style=|rowspan=|colspan=)[a-z-]++="[^"<]*+"'
_ATTRIBUTES_PATTERN = f"(?:{_ATTRIBUTE_PATTERN})*+"
_TEXT_PATTERN = rf"(?:[^<&\x01-\x03]++|</(?:{_INLINE_TAGS})>|<(?:{_INLINE_TAGS}){_ATTRIBUTES_PATTERN}>|{'|'.join(_ENTITIES)})*+"
_CELL_PATTERN = rf'<t[dh]{_ATTRIBUTES_PATTERN}(?: colspan="[0-9]{{1,3}}"{_ATTRIBUTES_PATTERN})?+>{_TEXT_PATTERN}</t[dh]>\s*+'
_ROW_PATTERN = rf"<tr{_ATTRIBUTES_PATTERN}>\s*+(?:{_CELL_PATTERN})*+</tr>\s*+"
_SECTIONS_PATTERN = (
    rf"<thead>\s*+{_ROW_PATTERN}</thead>\s*+"
    rf"(?:<tbody>\s*+(?:{_ROW_PATTERN})*+</tbody>\s*+)*+"
    rf"(?:<tfoot>\s*+(?:{_ROW_PATTERN})*+</tfoot>\s*+)?+"
)

# The target id is prepended to the page on its own line and captured as group 1, so one compiled regex serves every id.
_TABLE_ID_PREFIX_PATTERN = rf'<table(?:(?! id=){_ATTRIBUTE_PATTERN})*+ id="'
_PREAMBLE_PATTERNS = (
    r"[^<]++",
    r"<!DOCTYPE html>",
    r"<title>[^<]*+</title>",
    r"<!--(?![->])(?:[^-]++|-(?!-))*+-->",
    rf"<script{_ATTRIBUTES_PATTERN}>(?:[^<]++|<(?!/\s*+(?i:script)))*+</script>",
    rf'(?!{_TABLE_ID_PREFIX_PATTERN}(?:\1"|[^"&]*+&))<(?:{_PAGE_TAGS}){_ATTRIBUTES_PATTERN}>',
    rf"</(?:{_PAGE_TAGS})>",
)
_SIMPLE_PAGE_PATTERN = rf'\A([\w-]++)\n(?:{"|".join(_PREAMBLE_PATTERNS)})*+{_TABLE_ID_PREFIX_PATTERN}\1"{_ATTRIBUTES_PATTERN}>\s*+({_SECTIONS_PATTERN})</table>'

# Control characters used as delimiters, since they cannot appear in the text of a simple table.
_ROW_END = "\x01"
_CELL_END = "\x02"
_SPAN_END = "\x03"

_TABLE_TYPE = pa.struct(
    [("headers", pa.list_(pa.string())), ("records", pa.list_(pa.list_(pa.string())))]
)


def extract_simple_table_markup(html: Column | str, table_id: Column | str) -> Column:
    """Return the inner HTML of the target table if the page is simple, otherwise an empty string."""
    simple_id = F.regexp_extract(table_id, r"\A[\w-]++\z", 0)
    return F.regexp_extract(F.concat_ws("\n", simple_id, html), _SIMPLE_PAGE_PATTERN, 2)


def parse_simple_table_rows(markup: Column | str, max_length: int) -> Column:
    """Parse a simple table into an array of rows of cell text, with the header row first."""
    text = F.replace(markup, F.lit("</td><td>"), F.lit(_CELL_END))
    text = F.regexp_replace(text, r"</t[dh]>\s*+", _CELL_END)
    text = F.replace(
        F.replace(text, F.lit("</tr>"), F.lit(_ROW_END)), F.lit("<br"), F.lit(" <br")
    )
    text = F.regexp_replace(
        text,
        rf'<t[dh]{_ATTRIBUTES_PATTERN} colspan="([0-9]++)"{_ATTRIBUTES_PATTERN}>',
        f"$1{_SPAN_END}",
    )
    text = F.regexp_replace(text, r'<(?:[^>"]++|"[^"]*+")*+>', "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    text = F.regexp_replace(text, r"(?U)\s++", " ")

    def clean_cell(cell: Column) -> Column:
        return F.when(~cell.isin("", " "), F.substring(F.trim(cell), 1, max_length))

    def expand_colspan(cell: Column) -> Column:
        span = F.when(
            cell.contains(_SPAN_END), F.substring_index(cell, _SPAN_END, 1).cast("int")
        )
        return F.array_repeat(
            F.substring_index(cell, _SPAN_END, -1), F.greatest(span, F.lit(1))
        )

    def parse_row(row: Column) -> Column:
        cells = _split_on_terminator(row, _CELL_END)
        expanded = F.when(
            row.contains(_SPAN_END), F.flatten(F.transform(cells, expand_colspan))
        ).otherwise(cells)
        return F.transform(expanded, clean_cell)

    return F.transform(_split_on_terminator(text, _ROW_END), parse_row)


def _split_on_terminator(text: Column, terminator: str) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"\G([^{terminator}]*+){terminator}"), 1)


def parse_table_column(
    html: Column | str, table_id: Column | str, max_length: int
) -> Column:
    """Parse arbitrary HTML into a struct of `headers` and `records`; null if the page or its table is missing."""

    @F.arrow_udf("struct<headers:array<string>,records:array<array<string>>>")
    def parse_tables(pages: pa.Array, table_ids: pa.Array) -> pa.Array:
        pairs = zip(pages.to_pylist(), table_ids.to_pylist())
        return pa.array(
            [
                parse_table(*pair, max_length) if None not in pair else None
                for pair in pairs
            ],
            _TABLE_TYPE,
        )

    return parse_tables(html, table_id)
