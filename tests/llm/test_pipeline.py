import pytest

import corpus_pipeline
from strikesieve.llm import queries
from strikesieve.llm.pieces import SentencePieceModel
from strikesieve.operators.execution import materialize_as_parquet
from tests.llm.corpora import random_prose, read_table_rows, with_conflicting_columns
from tests.llm.test_minhash import brute_force_dedup
from tests.llm.test_repeats import brute_force_repeated_spans


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    long_text = random_prose(1, 30_000)
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        *[(-3, long_text, None, "a", len(long_text))] * 2,
    ]
    stage_dfs = [docs_df.union(spark.createDataFrame(edge_case_rows, docs_df.schema))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_as_parquet(
                stage(spark, with_conflicting_columns(stage_dfs[-1]), data_dir)
            )
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, trimmed, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    labels = read_table_rows(data_dir, "labels")
    assert filtered.items() < raw.items()
    assert sum(
        (label["doc_id"] in filtered) == label["quality"] for label in labels
    ) > 0.97 * len(labels)

    assert deduplicated == {
        doc_id: filtered[doc_id]
        for doc_id, *_, is_kept in brute_force_dedup(filtered, 5)
        if is_kept
    }
    assert stage_dfs[2].count() == len(deduplicated)

    for doc_id, spans in brute_force_repeated_spans(deduplicated, 100).items():
        data, bounds = (deduplicated[doc_id] or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        remaining = "".join(
            data[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        assert trimmed.get(doc_id) == (remaining if remaining or not spans else None)
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    passages = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    assert decontaminated.items() < trimmed.items() and not any(
        passage in text for text in decontaminated.values() for passage in passages
    )
    assert all(
        any(passage in raw[doc_id] for passage in passages)
        for doc_id in trimmed.keys() - decontaminated.keys()
    )

    tokenizer = SentencePieceModel.load(queries.TOKENIZER_FILENAME).processor
    encoded = {
        row.doc_id: row.ids
        for row in stage_dfs[-1].filter("lossless AND n_tokens = size(ids)").collect()
    }
    assert encoded == {
        doc_id: tokenizer.encode(text) for doc_id, text in decontaminated.items()
    }
    assert {-1, -2, -3} <= encoded.keys()


@pytest.mark.parametrize("n_rows", [0, 1])
def test_handles_empty_and_all_null_tables(spark, data_dir, tmp_path, n_rows):
    for name in ("documents", "labels", "benchmark"):
        schema = queries.read_table(spark, data_dir, name).schema
        spark.createDataFrame([[None] * len(schema)] * n_rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).collect()
        == [(None, None, None, [], 0, True)] * n_rows
    )
