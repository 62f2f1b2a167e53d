"""Column parsers for the text formats found in reports.

Each parser returns null for null or malformed input and never raises. Only ASCII digits are accepted,
and leading and trailing spaces are ignored.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
ColumnParser = Callable[[ColumnOrName], Column]

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A *+({DECIMAL_PATTERN}) *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?+[0-9]++) *+\z"

_YEAR_PATTERN = r"((?!0000)[0-9]{4})"
_MONTH_FIRST_PATTERN = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR_PATTERN}"
_YEAR_FIRST_PATTERN = rf"{_YEAR_PATTERN}-([0-9]{{2}})-([0-9]{{2}})"
# The last alternative is a catch-all that leaves every capture group empty, so the date cast returns null.
_DATE_PATTERN = (
    rf"\A(?: *+(?:{_MONTH_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN}) *+\z|(?s:.*))"
)


def _remove_chars(text: ColumnOrName, characters: str) -> Column:
    return reduce(F.replace, map(F.lit, characters), text)


def number(text: ColumnOrName) -> Column:
    """Parse a signed decimal number without an exponent as a double."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")


def whole_number(text: ColumnOrName) -> Column:
    """Parse a signed 64-bit integer."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def money(text: ColumnOrName) -> Column:
    """Parse a currency amount as a double, ignoring dollar signs and commas."""
    return number(_remove_chars(text, "$,"))


def percent(text: ColumnOrName) -> Column:
    """Parse a percentage as percentage points: `14%` becomes 14.0."""
    return number(_remove_chars(text, "%"))


def money_digits(text: ColumnOrName) -> Column:
    """Extract a currency amount as a plain decimal string, or an empty string if it is malformed."""
    return F.regexp_extract(_remove_chars(text, "$,"), _NUMBER_PATTERN, 1)


def percent_digits(text: ColumnOrName) -> Column:
    """Extract a percentage as a plain decimal string, or an empty string if it is malformed."""
    return F.regexp_extract(_remove_chars(text, "%"), _NUMBER_PATTERN, 1)


def date_text(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in M/d/yyyy or yyyy-MM-dd format."""
    return F.regexp_replace(text, _DATE_PATTERN, "$3$4-$1$5-$2$6").try_cast("date")


def earnings_date(text: ColumnOrName) -> Column:
    """Return the first token that parses as a date, in text such as `AM 04/01/2025 (4)`."""
    return F.get(F.array_compact(F.transform(F.split(text, " "), date_text)), 0)


def option_type(text: ColumnOrName) -> Column:
    """Parse the option type case-insensitively as `Call` or `Put`."""
    lowered = F.lower(text)
    return F.when(lowered == "call", "Call").when(lowered == "put", "Put")


def column_name(header: ColumnOrName) -> Column:
    """Normalize a raw header to its output column name: lowercase, with spaces and slashes replaced by underscores."""
    return F.translate(F.lower(header), " /", "__")


def is_unreadable(text: ColumnOrName, parser: ColumnParser) -> Column:
    """Check whether `parser` fails on non-null text. Null counts as missing rather than malformed."""
    return F.isnotnull(text) & F.isnull(parser(text))
