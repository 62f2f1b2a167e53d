"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All but the last return the `documents` schema; extra columns are dropped, regardless of their
names. Any column may contain nulls, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikesieve.llm import bpe
from strikesieve.llm.decontamination import split_question_answer, with_leaks
from strikesieve.llm.minhash import drop_near_duplicates
from strikesieve.llm.pieces import SentencePieceModel
from strikesieve.llm.quality import with_quality_score
from strikesieve.llm.queries import (
    MIN_QUALITY_SCORE,
    TOKENIZER_FILENAME,
    train_quality_classifier,
    read_table,
)
from strikesieve.llm.repeats import with_repeated_spans, remove_repeated_spans
from strikesieve.operators.execution import materialize_as_parquet

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null texts, empty texts and duplicate rows are kept."""
    docs = docs.select(OUTPUT_COLUMNS)
    scored = with_quality_score(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored.filter(F.col("score") >= MIN_QUALITY_SCORE).select(OUTPUT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near and exact duplicates, keeping the smallest id. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 100 bytes and drop documents emptied as a result. Null texts become empty."""
    deduped = remove_repeated_spans(
        with_repeated_spans(docs.select(OUTPUT_COLUMNS))
    ).filter("text != '' OR size(repeated_spans) = 0")
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(
        OUTPUT_COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark_items = split_question_answer(read_table(spark, sf_dir, "benchmark"))
    return (
        with_leaks(docs.select(OUTPUT_COLUMNS), benchmark_items)
        .filter("size(leaks) = 0")
        .select(OUTPUT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token `ids` and flag whether it round-trips losslessly. Null and empty texts have no ids."""
    encoded = bpe.encode(
        docs.select(OUTPUT_COLUMNS),
        SentencePieceModel.load(TOKENIZER_FILENAME),
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality_classifier", keep_good_text),
    ("minhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
