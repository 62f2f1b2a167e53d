"""Parsing of dates whose format is unknown.

Supports numeric dates in any field order separated by `/ - .` or spaces, two-digit years, `yyyyMMdd`, `yyMMdd` and
`MMddyyyy`, English month names, ordinals, weekdays, a month without a day (resolved to its standard expiry, the
third Friday), a trailing note in parentheses, a time of day with a time zone, and epoch seconds or milliseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_MONTH_NAME_PATTERN = (
    r"\b(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\b"
)
_NOISE_PATTERN = (
    r"\([^()]*+\)|(?<=[0-9])(?:st|nd|rd|th)\b|\b(?:the|of|at)\b"
    r"|\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
)
# Time zones of the major options exchanges, by region ID and by abbreviation.
_REGION_ZONE_IDS = """America/New_York America/Chicago America/Denver America/Los_Angeles America/Toronto America/Sao_Paulo
    US/Eastern US/Central US/Mountain US/Pacific Europe/London Europe/Amsterdam Europe/Berlin Europe/Paris Europe/Zurich
    Asia/Kolkata Asia/Hong_Kong Asia/Shanghai Asia/Singapore Asia/Seoul Asia/Tokyo Australia/Sydney Etc/UTC""".split()
_TIME_ZONE_ALIASES = {
    "z": "Z",
    "utc": "Z",
    "gmt": "Z",
    "et": "America/New_York",
    "est": "-05:00",
    "edt": "-04:00",
    "ct": "America/Chicago",
    "cst": "-06:00",
    "cdt": "-05:00",
    "mt": "America/Denver",
    "mst": "-07:00",
    "mdt": "-06:00",
    "pt": "America/Los_Angeles",
    "pst": "-08:00",
    "pdt": "-07:00",
    "bst": "+01:00",
    "cet": "+01:00",
    "cest": "+02:00",
    "hkt": "+08:00",
    "jst": "+09:00",
    **{region.lower(): region for region in _REGION_ZONE_IDS},
}
_UTC_OFFSET_PATTERN = r"[+-](?:0[0-9]|1[0-4])(?::?[0-5][0-9])?"
_TIME_PATTERN = (
    r"(?:(?<=[0-9])t|(?<![0-9]))([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}(?:\.[0-9]{1,6})?)[0-9]*+)?"
    rf" *(?:([ap])\.?m\.?)? *(?:(?:utc|gmt)?({_UTC_OFFSET_PATTERN})|({'|'.join(_TIME_ZONE_ALIASES)}))?(?![a-z0-9:])"
)
_SHORTHAND_REPLACEMENTS = {
    r"(?<=[0-9]t)([0-9]{2})([0-9]{2})([0-9]{2})(?![0-9])": "$1:$2:$3",
    r"(?<=[0-9]t)([0-9]{2})([0-9]{2})(?![0-9])": "$1:$2",
    r"(?<= )([0-9]{1,2})(?= ?[ap]\.?m\b)": "$1:00",
    # Must be `MMddyyyy`: parsed as `yyyyMMdd`, the month would be 19 or 20.
    r"\A([0-9]{2})([0-9]{2})((?:19|20)[0-9]{2})(?![0-9])": "$1 $2 $3",
}


def normalize_datetime_text(text: Column | str) -> Column:
    """Lowercase the text, remove noise tokens, collapse whitespace and expand shorthand so every time has minutes."""
    normalized = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(text), _NOISE_PATTERN, " "), r"(?U)\s++", " "
        )
    )
    for pattern, replacement in _SHORTHAND_REPLACEMENTS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return normalized


def extract_date_parts(normalized_col: str) -> Column:
    """Split the output of `normalize_datetime_text` into a struct of `month`, `numbers` and `separator`.

    `month` is set if the text contains a month name. `numbers` holds the remaining date parts as digit strings,
    and is null if any other text remains. `separator` is the first delimiter between parts.
    """
    date_text = F.regexp_replace(normalized_col, _TIME_PATTERN, " ")
    tokenized = F.regexp_replace(
        date_text, r"[ ,./'-]++|(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9])", " "
    )
    month = F.array_position(
        F.lit(_MONTHS),
        F.substring(F.regexp_extract(tokenized, _MONTH_NAME_PATTERN, 1), 1, 3),
    )
    remainder = F.trim(
        F.regexp_replace(tokenized, rf"\A(.*?){_MONTH_NAME_PATTERN}", "$1")
    )
    return F.struct(
        F.when(month > 0, month.cast("int")).alias("month"),
        F.when(remainder.rlike(r"\A[0-9 ]++\z"), F.split(remainder, " +")).alias(
            "numbers"
        ),
        F.regexp_extract(normalized_col, r"[0-9]([ ./-])", 1).alias("separator"),
    )


def readings(parts_col: str) -> dict[str, Column]:
    """Return the candidate dates for the output of `extract_date_parts`.

    `certain` is set if the format is unambiguous. Otherwise `month_first` and `day_first` hold whichever of
    the two interpretations are valid dates.
    """
    first, second, third = (f"get({parts_col}.numbers, {index})" for index in range(3))
    month = f"{parts_col}.month"
    count = f"size({parts_col}.numbers)"

    def date_sql(year: str, month: str, day: str) -> str:
        full_year = f"CASE length({year}) WHEN 2 THEN 2000 + int({year}) WHEN 4 THEN nullif(int({year}), 0) END"
        return f"try_cast(lpad({full_year}, 4, '0') || '-' || {month} || '-' || {day} AS DATE)"

    compact_date = date_sql(
        f"left({first}, length({first}) - 4)",
        f"substr({first}, -4, 2)",
        f"right({first}, 2)",
    )
    unambiguous_date = f"""CASE
        WHEN {month} IS NULL AND {count} = 1 THEN {compact_date}
        WHEN {month} IS NULL AND {count} = 3 AND length({first}) = 4 THEN {date_sql(first, second, third)}
        WHEN {count} = 2 AND length({first}) = 4 THEN {date_sql(first, month, second)}
        WHEN {count} = 2 THEN {date_sql(second, month, first)}
        WHEN {count} = 1 AND length({first}) = 4 THEN next_day({date_sql(first, month, "14")}, 'FRI')
    END"""
    is_ambiguous = f"{month} IS NULL AND {count} = 3 AND length({first}) <= 2"
    return {
        "certain": F.expr(unambiguous_date),
        "month_first": F.expr(
            f"CASE WHEN {is_ambiguous} THEN {date_sql(third, first, second)} END"
        ),
        "day_first": F.expr(
            f"CASE WHEN {is_ambiguous} THEN {date_sql(third, second, first)} END"
        ),
    }


def parse_timestamp_on_date(date_col: str, normalized_col: str) -> Column:
    """Combine a date with the time and zone in `normalize_datetime_text` output, defaulting to midnight and UTC."""
    hour, minute, second, am_pm, offset, zone = (
        F.regexp_extract(normalized_col, _TIME_PATTERN, group) for group in range(1, 7)
    )
    hour, minute, second = (
        F.concat(F.lit("0"), digits).cast("decimal(9,6)")
        for digits in (hour, minute, second)
    )
    hour = F.when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    named_zone = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(_TIME_ZONE_ALIASES)), F.lit(list(_TIME_ZONE_ALIASES.values()))
        ),
        zone,
    )
    zone_id = F.coalesce(named_zone, F.when(offset != "", offset), F.lit("Z"))
    date_fields = (F.year(date_col), F.month(date_col), F.day(date_col))
    time_fields = (hour.cast("int"), minute.cast("int"), second)
    return F.try_make_timestamp(*date_fields, *time_fields, zone_id)


def parse_epoch_timestamp(normalized_col: str) -> Column:
    """Parse 10 digits as Unix epoch seconds, or 13 digits as epoch milliseconds."""
    is_epoch = F.regexp_like(normalized_col, F.lit(r"\A[0-9]{10}(?:[0-9]{3})?\z"))
    return F.when(
        is_epoch, F.timestamp_millis(F.rpad(normalized_col, 13, "0").cast("bigint"))
    )
