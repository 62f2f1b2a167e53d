"""Queries that run each corpus operator on a full Parquet table, with output small enough to compare across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikesieve.llm import bpe, chat
from strikesieve.llm.decontamination import split_question_answer, with_leaks
from strikesieve.llm.embeddings import find_near_duplicate_vectors
from strikesieve.llm.licenses import with_licenses
from strikesieve.llm.main_text import with_main_text
from strikesieve.llm.minhash import MinHash, find_near_duplicates
from strikesieve.llm.pieces import SentencePieceModel
from strikesieve.llm.quality import QualityModel, fit_quality_model, with_quality_score
from strikesieve.llm.repeats import with_kept_bytes, with_repeated_spans
from strikesieve.llm.token_counts import with_token_counts
from strikesieve.operators.execution import repartition_for_parsing

TOKENIZER_FILENAME = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier whose positives are the documents labelled good and never bad, excluding the holdout set."""
    train_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return fit_quality_model(documents, train_labels.filter("quality = 1"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and overlap scores."""
    items = split_question_answer(read_table(spark, folder, "benchmark"))
    return with_leaks(_read_texts(spark, folder), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(leaks.score), 0) AS score",
        "coalesce(array_max(leaks.question_overlap), 0) AS question_overlap",
        "coalesce(array_max(leaks.answer_overlap), 0) AS answer_overlap",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicates(_read_texts(spark, folder), MinHash(shingle_words=4))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then parse the windows to hash each conversation's turns and loss targets.

    SHA-256 can't be computed from partial aggregates, so unlike formatting this needs each conversation in one row.
    """
    regular_digests, large_digests = map(
        _digest_windows, chat.format_windows_by_size(turns)
    )
    return regular_digests.union(large_digests)


def _digest_windows(windows: DataFrame) -> DataFrame:
    parsed = windows.withColumn(
        "turns", chat.parse_new_turns(F.col("text"), F.col("n_repeated"))
    )
    transcript = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    targets = chat.extract_target_texts(F.col("text"), F.col("loss_spans"))
    window_struct = F.struct(
        "position",
        F.array_join(transcript, "").alias("turns"),
        F.array_join(targets, "").alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(window_struct)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(
        _read_texts(spark, folder),
        SentencePieceModel.load(TOKENIZER_FILENAME, tokenizer_folder),
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license key phrase positions and the labels assigned by phrases and rules."""

    def join_labels_sql(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return with_licenses(_read_texts(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        f"{join_labels_sql('mentions.label')} AS base_labels",
        f"{join_labels_sql('concat(mentions.label, detections.label)')} AS labels",
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_for_parsing(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens, treating the tokenizer's pieces and scores as a unigram model."""
    return with_token_counts(
        _read_texts(spark, folder),
        SentencePieceModel.load(TOKENIZER_FILENAME, tokenizer_folder),
    ).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    texts = _read_texts(spark, folder)
    scored = with_quality_score(
        texts, train_quality_classifier(texts, read_table(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on repeated substrings of at least 100 bytes, and a digest of the remaining bytes."""
    return with_kept_bytes(with_repeated_spans(_read_texts(spark, folder))).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
