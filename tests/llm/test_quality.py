import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strikesieve.llm import queries
from strikesieve.llm.quality import QualityModel, fit_quality_model, with_quality_score
from strikesieve.llm.text_features import extract_text_features
from tests.llm.corpora import make_documents_df, random_prose, read_table_rows


def corrupted_prose(seed: int) -> str:
    """Return prose deliberately corrupted in one of three ways, selected by the seed."""
    words = random_prose(seed, 100).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)][
        seed % 3
    ]


def test_accuracy_on_held_out_labels(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, input_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    labeled_rows = [
        (label["quality"], scored[label["doc_id"]])
        for label in read_table_rows(input_dir, "labels")
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            row.predicted == quality
            for label, row in labeled_rows
            if row.held_out and label == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 50


def test_training_ignores_held_out_and_negative_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", F.abs(queries.is_held_out().cast("int") - labels_df.quality)
    )
    flipped_model = queries.train_quality_classifier(
        docs_df.repartition(5), flipped_df.filter("quality = 1")
    )
    assert (
        flipped_model.weights.tolist()
        == queries.train_quality_classifier(docs_df, labels_df).weights.tolist()
    )


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(good_share):
    n_positive = int(1500 * good_share)
    positives = extract_text_features(
        pa.array([random_prose(seed, 100) for seed in range(5000, 6000)])
    )
    unlabeled = extract_text_features(
        pa.array(
            [
                random_prose(seed, 100) if seed < n_positive else corrupted_prose(seed)
                for seed in range(1500)
            ]
        )
    )
    model = QualityModel.fit(positives, unlabeled)
    assert good_share - 0.08 < model.prior < good_share + 0.01
    assert (
        model.scores(unlabeled[n_positive:]).max()
        < 0.3
        < model.scores(unlabeled[:n_positive]).min()
    )


def test_scores_edge_case_rows_with_limited_training_sample(spark):
    long_text = random_prose(1, 60_000)
    edge_case_rows = [
        (None, None),
        (None, ""),
        (-1, " \n"),
        (-2, long_text),
        (-2, long_text),
        (-3, "spam " * 100_000),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *(
                (i, random_prose(i, 100) if i % 4 else corrupted_prose(i))
                for i in range(800)
            ),
            *edge_case_rows,
        ],
    )
    model = fit_quality_model(
        docs_df, docs_df.filter("doc_id % 4 = 1 OR doc_id IS NULL"), sample_rows=300
    )
    scored = with_quality_score(
        make_documents_df(spark, edge_case_rows), model
    ).collect()
    assert [row.score >= 0.3 for row in scored] == [True] * 5 + [False]
    assert (
        scored[0].score == scored[1].score
        and scored[3].score == scored[4].score
        and scored[0].key == "mine"
    )


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, [(1, "text")])
    assert (
        with_quality_score(single_row_df, fit_quality_model(single_row_df, empty_df))
        .first()
        .score
        == 0.5
    )
    assert (
        with_quality_score(empty_df, fit_quality_model(empty_df, empty_df)).collect()
        == []
    )
