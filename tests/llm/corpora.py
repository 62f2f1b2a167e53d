"""Synthetic texts and tables for testing the corpus operators."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc variant id node digest bucket spans score leaks ids n_tokens tokens before tile key".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wü".split()


def random_prose(seed: int, n_words: int) -> str:
    """Generate random text with roughly realistic rates of stop words and punctuation."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in"])
        return (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            + rng.choices(["", ",", "."], [12, 1, 1])[0]
        )

    return " ".join(random_word() for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of `(doc_id, text)` rows, plus extra columns whose names conflict with internal ones."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
