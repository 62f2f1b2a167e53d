"""Test that operators that shuffle return the same rows when shuffle output is lost mid-job."""

import pytest

from strikesieve.llm import queries
from tests.comparing import assert_same_rows
from tests.losses import losing_shuffle_output


def formatted_chats(spark, folder):
    return queries.chat_digests(queries.read_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    ("query", "every_stages"),
    [
        (queries.near_duplicate_documents, 12),
        (queries.near_duplicate_embeddings, 8),
        (queries.repeated_passages, 6),
        (queries.benchmark_leaks, 1),
        (queries.quality_scores, 1),
        (formatted_chats, 1),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, query, every_stages
):
    baseline = query(spark, data_dir).toArrow()
    with losing_shuffle_output(spark, every_stages):
        assert_same_rows(query(spark, data_dir), baseline)
