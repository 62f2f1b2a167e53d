"""Strict parsing of the market-data provider's JSON responses.

Spark's JSON parser is lenient in two ways that matter here. When read as strings, `5` and `"5"` are
indistinguishable, so every JSON string is prefixed with a marker before parsing. It also ignores trailing content
after the first value, so the payload is wrapped in an array whose final sentinel element must parse too.

A *marked value* is a decoded JSON string prefixed with the marker, or the raw JSON text of any other value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "_"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Provider keys to extract, with their Spark SQL types. Each column name is the lowercased key.
PAYLOAD_KEYS = {
    "overallRisk": "bigint",
    "sharesShort": "bigint",
    "enterpriseToEbitda": "double",
    "ebitda": "double",
    "quickRatio": "double",
    "currentRatio": "double",
    "revenueGrowth": "double",
    "industry": "string",
}
FIELD_TYPES = {key.lower(): data_type for key, data_type in PAYLOAD_KEYS.items()}


def _parse_object(payload: Column | str, element_type: str) -> Column:
    marked_json = F.regexp_replace(
        payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    parsed = F.from_json(
        F.concat(F.lit("["), marked_json, F.lit(',{"end":""}]')),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )
    # Every payload key is prefixed with the marker, so a payload can't spoof the sentinel element.
    validated = F.transform(
        F.array(parsed),
        lambda pair: F.when(F.get(pair, 1)["end"] == "", F.get(pair, 0)),
    )
    # A parse failure costs far more than a successful parse, and checking the last character catches most of them.
    ends_with_brace = F.substring_index(payload, "}", -1).rlike(r"\A\s*+\z")
    return F.when(ends_with_brace, F.get(validated, 0))


def extract_payload_values(payload: Column | str) -> Column:
    """Return a struct of marked values for `PAYLOAD_KEYS`, or null if the payload is not a single JSON object."""
    fields = ",".join(f"{_STRING_MARKER}{key}:string" for key in PAYLOAD_KEYS)
    return _parse_object(payload, f"struct<{fields},end:string>")


def cast_payload_fields(values_col: str) -> dict[str, Column]:
    """Cast the output of `extract_payload_values` to typed columns. Values of the wrong JSON type become null."""
    cast_templates = {
        "bigint": "try_cast({value} AS BIGINT)",
        "double": "CASE WHEN abs(try_cast({value} AS DOUBLE)) < double('inf') THEN try_cast({value} AS DOUBLE) END",
        "string": "CASE WHEN startswith({value}, '{mark}') THEN substr({value}, 2) END",
    }
    return {
        key.lower(): F.expr(
            cast_templates[data_type].format(
                value=f"{values_col}.{_STRING_MARKER}{key}", mark=_STRING_MARKER
            )
        )
        for key, data_type in PAYLOAD_KEYS.items()
    }


def extract_key_types(payload: Column | str) -> Column:
    """Return a sorted `(field, place, json_type)` array of top-level keys, or null if not a single JSON object."""

    def describe_entry(entry: Column, position: Column) -> Column:
        field = F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1))
        return F.struct(
            field.alias("field"),
            position.alias("place"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    return F.sort_array(
        F.transform(
            F.map_entries(_parse_object(payload, "map<string,string>")), describe_entry
        )
    )


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(F.isnull(value), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
