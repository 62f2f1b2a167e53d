"""Helpers for renaming, validating and transforming DataFrame columns."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Published strings are truncated to this many code points.
MAX_TEXT_LENGTH = 255


class ColumnError(ValueError):
    """Raised when a required column is missing or column names are duplicated."""


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can be selected even if it contains special characters."""
    return "`" + name.replace("`", "``") + "`"


def normalize_name(header: str) -> str:
    """Lowercase a header and replace spaces and slashes with underscores."""
    return header.lower().translate(str.maketrans(" /", "__"))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising `ColumnError` on a name collision."""
    return _with_column_names(df, [normalize_name(header) for header in df.columns])


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order and ignoring missing ones. Raises `ColumnError` on a name collision."""
    return _with_column_names(df, [renames.get(name, name) for name in df.columns])


def _with_column_names(df: DataFrame, names: list[str]) -> DataFrame:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ColumnError(f"several columns would be named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str
) -> DataFrame:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ColumnError(f"{source_name} lacks the columns {', '.join(missing)}")
    return df


def truncate_strings(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Truncate every string column to `max_length` code points."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: F.substring(quoted(name), 1, max_length) for name in string_columns}
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain `withColumn`, predicate pushdown would copy the expression into every filter on the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
