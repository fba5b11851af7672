"""Test token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from appvitals.llm import queries
from appvitals.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    read_rows,
    add_conflicting_columns,
)

# Appended to a serialized SentencePiece model, this sets its trainer's model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece()


def get_reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str | None]
) -> list[int]:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    model, normalize = Unigram(pieces, 0, vocabulary.byte_fallback), str
    if proto := vocabulary.normalizer:
        normalize = sentencepiece.SentencePieceProcessor(model_proto=proto).normalize
    return [len(model.tokenize(normalize(text or ""))) for text in texts]


@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.lists(st.text("ab é語😀", max_size=40), max_size=5),
)
@settings(deadline=None, max_examples=300)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, texts
):
    synthetic_vocab = UnigramVocabulary(
        {p: float(score) for p, score in scores.items()}, byte_fallback
    )
    assert TokenCounter(synthetic_vocab).count(
        texts
    ).tolist() == get_reference_token_counts(synthetic_vocab, texts)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -2.0, "abc": -2.0, "cd": -2.0}
    assert TokenCounter(UnigramVocabulary(scores)).count(["abcd"]).tolist() == [3]


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir, vocabulary):
    ids, texts = zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = dict(zip(ids, get_reference_token_counts(vocabulary, texts)))
    assert dict(queries.token_counts(spark, sample_dir).collect()) == expected


def test_matches_sentencepiece_when_scores_fit_single_precision(
    sample_dir, vocabulary, tmp_path
):
    texts = [text for (text,) in read_rows(sample_dir, "documents", "text")]
    clamped_proto = vocabulary.normalizer.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(clamped_proto + UNIGRAM_MODEL_OVERRIDE)
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    counter = TokenCounter(UnigramVocabulary.from_sentencepiece(str(path)))
    assert counter.count(texts).tolist() == list(map(len, expected))


def test_counts_tokens_for_each_edge_case_row(spark, vocabulary):
    result = count_tokens(
        add_conflicting_columns(make_documents(spark, make_edge_case_rows())),
        vocabulary,
    )
    texts, counts = zip(*result.select("text", "n_tokens").collect())
    assert list(counts) == get_reference_token_counts(vocabulary, texts) and len(
        texts
    ) == len(make_edge_case_rows())
    assert_extra_columns_preserved(result)


def test_invalid_utf8_counts_as_replacement_character(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    row = count_tokens(docs, vocabulary).select("n_tokens").first()
    assert list(row) == get_reference_token_counts(vocabulary, ["a�b"])
