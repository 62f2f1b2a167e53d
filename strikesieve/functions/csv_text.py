"""Parse CSV text stored in a column, for collections of files with different headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
# Skips a byte-order mark and empty lines. The last alternative consumes the remaining text after an unclosed quote.
_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?=\r?\n|\z)|(?s:.++))"


def split_records(content: Column | str) -> Column:
    """Split CSV content into an array of records. If the content has an unclosed quote, the last element is empty."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields; empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
