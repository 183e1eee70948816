"""Tests that segmented, cached encoding matches the tokenizer libraries' output on full texts."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelmill.llm.token_counts import count_tokens
from panelmill.llm.tokenization import Encoder, TokenizerFile, default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, sort_rows, generate_text
from tests.support import get_physical_plan, values

FRAGMENTS = [
    *"aeZ09'st.,!<|>= \t\n\réÉßİΣ×̸́  ▁日😀",
    " word",
    "'ll",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(
    max_size=20
)


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_segmentation_preserves_token_ids(name):
    path = default_tokenizer_path(name)
    encoder = Encoder(TokenizerFile.read(path), segment_bytes=3)
    reference_encode = load_reference_encoder(path)
    assert len(next(encoder.encode(pa.array(["some words to cut"])))[1].pieces) == 4

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=5))
    @example(["one", " two", "and ", "a"])
    def assert_matches_reference(texts):
        [(_, encoded)] = encoder.encode(pa.array(texts))
        expected = [reference_encode(text) for text in texts]
        assert encoded.lengths().tolist() == list(map(len, expected))
        assert encoded.ids().tolist() == sum(expected, [])

    assert_matches_reference()


def test_text_is_not_segmented_when_tokens_can_span_words():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "two words": 1}, unk_token="?")
    )
    encoder = Encoder(
        TokenizerFile(".json", tokenizer.to_str().encode()), segment_bytes=1
    )
    assert next(encoder.encode(pa.array(["two words"])))[1].ids().tolist() == [1]


def test_edge_case_and_long_texts_are_counted_without_truncation(spark, tokenizer_path):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 150_000, line_words=9))]
    encode = load_reference_encoder(tokenizer_path)
    expected = (
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )
    assert values(count_tokens(make_corpus(spark, rows), tokenizer_path)) == sort_rows(
        expected
    )


def test_plan_has_no_shuffle_and_empty_input_returns_no_rows(spark, tokenizer_path):
    docs = (
        spark.range(5).filter("id < 0").selectExpr("id AS doc_id", "string(id) AS text")
    )
    counts_df = count_tokens(docs, tokenizer_path)
    assert "Exchange" not in get_physical_plan(counts_df) and values(counts_df) == []
