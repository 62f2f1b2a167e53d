"""Composite document keys for data whose ids may be null or duplicated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc", "variant"]


def document_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the key columns that identify and sort a document: its id (nulls last) and a hash of its text."""
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))
    return [doc_id.alias("doc"), F.xxhash64(text_column).alias("variant")]
