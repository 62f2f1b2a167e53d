import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from strikesieve.llm import bpe, queries
from strikesieve.llm.pieces import SentencePieceModel
from strikesieve.llm.token_counts import UnigramCounter, with_token_counts
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, random_prose, read_texts_by_id

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  a",
        "a▁b",
        "▁",
        "\n a\t\x00",
        "<s> </s>",
        "�😀𒀀\U0010ffff",
        "漢字かな交じり文 2025",
    ),
    *("x" + " " * size + "y" for size in range(2, 40)),
    *(
        "a" * 30_001,
        " " * 20_003,
        "=-" * 5000,
        random_prose(1, 8000).replace(" ", ""),
        random_prose(2, 40_000),
    ),
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.text("aeht \n▁-=0é", max_size=300), min_size=1, max_size=8
)


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel.load(queries.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def encoder(model) -> bpe.Encoder:
    return bpe.Encoder(model)


@pytest.fixture(scope="module")
def unigram(model) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *model.scores.items()], 0, True)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_matches_sentencepiece_on_sample_documents(spark, data_dir, model):
    ids_by_doc = {
        doc_id: model.processor.encode(text)
        for doc_id, text in read_texts_by_id(data_dir).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(model.processor.decode(ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.token_digests(spark, data_dir), expected)


def test_round_trip_matches_sentencepiece_on_edge_case_texts(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    actual_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), model), model
    ).select("doc_id", "ids", "decoded", "tokens")
    encoded = ((doc_id, model.processor.encode(text or "")) for doc_id, text in rows)
    assert_same_rows(
        actual_df,
        [(doc_id, ids, model.processor.decode(ids), "mine") for doc_id, ids in encoded],
    )


@settings(deadline=None, max_examples=150, database=None)
@given(texts=TEXTS_STRATEGY)
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, encoder, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        model.processor.encode(text) for text in texts
    ]


def test_decoding_matches_sentencepiece_on_arbitrary_ids(model):
    rng = random.Random(1)
    decoder = bpe.Decoder(model)
    candidate_ids = [0, *range(3, 400, 3), 28705]
    sequences = [
        [1] * rng.randrange(2) + rng.choices(candidate_ids, k=rng.randrange(8)) + [2]
        for _ in range(3000)
    ]
    assert decoder(pa.array(sequences)) == [
        model.processor.decode(ids) for ids in sequences
    ]
    assert decoder(pa.array([None, [None], [-1], [10**6]])) == [
        "",
        *[model.processor.decode([0])] * 3,
    ]


def test_token_counts_match_unigram_tokenizer_on_sample_documents(
    spark, data_dir, model, unigram
):
    texts = read_texts_by_id(data_dir)
    expected = [
        (doc_id, len(unigram.tokenize(model.processor.normalize(text))))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_token_counts_match_unigram_tokenizer_on_edge_case_texts(spark, model, unigram):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    expected = [
        (doc_id, len(unigram.tokenize(model.processor.normalize(text or ""))), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(
        with_token_counts(make_documents_df(spark, rows), model).select(
            "doc_id", "n_tokens", "ids"
        ),
        expected,
    )


@pytest.mark.parametrize("seed", range(20))
def test_token_counts_match_unigram_tokenizer_on_ties_and_unknown_runs(seed):
    rng = random.Random(seed)
    pieces = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)}
    )
    # Scores proportional to piece length make most segmentations tie.
    scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
    counter = UnigramCounter(scores, byte_fallback=False)
    tokenizer = Unigram([("?", 0.0), *scores.items()], 0, False)
    words = [
        "".join(rng.choices("abcz", [5, 5, 5, 2], k=rng.randint(1, 14)))
        for _ in range(300)
    ]
    assert [counter.count(word) for word in words] == [
        len(tokenizer.tokenize(word)) for word in words
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, model, rows):
    actual_df = with_token_counts(
        bpe.encode(make_documents_df(spark, rows), model, decoded=True), model
    )
    assert actual_df.select("ids", "decoded", "n_tokens").collect() == [
        ([], "", 0)
    ] * len(rows)
