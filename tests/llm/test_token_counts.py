"""Test token counts from the shared forward pass against exhaustive segmentation and a reference unigram tokenizer."""

import os
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from fitloom.llm import token_counts
from fitloom.llm.token_counts import WORD_START, UnigramVocabulary, with_token_counts
from tests.llm.corpora import assert_extra_columns_preserved, make_edge_case_documents
from tests.support import read


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def count_independently(vocabulary):
    byte_fallbacks = [(f"<0x{byte:02X}>", vocabulary.byte_score) for byte in range(256)]
    model = Unigram(
        [("<unk>", vocabulary.byte_score), *byte_fallbacks, *vocabulary.scores.items()],
        0,
        True,
    )
    return lambda text: (
        sum(len(model.tokenize(WORD_START + word)) for word in text.split(" "))
        if text
        else 0
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-20, -1), max_size=12
    ),
    st.lists(st.text("abé", max_size=7), max_size=12),
)
def test_counts_match_an_optimal_segmentation(scores, words):
    def score_segmentations(word: str):
        for splits in (
            splits
            for size in range(len(word))
            for splits in combinations(range(1, len(word)), size)
        ):
            pieces = [
                word[start:end] for start, end in pairwise([0, *splits, len(word)])
            ]
            if all(piece in scores or len(piece) == 1 for piece in pieces):
                tokens = [
                    t
                    for piece in pieces
                    for t in ([piece] if piece in scores else piece.encode())
                ]
                yield sum(scores.get(token, -9) for token in tokens), len(tokens)

    vocabulary = UnigramVocabulary(scores, byte_score=-9)
    counts = vocabulary.count_pre_tokens(pa.array(words, pa.string()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "LONG_PRE_TOKEN", 2)
        assert (
            vocabulary.count_pre_tokens(pa.array(words, pa.string())) == counts
        ).all()
    for word, count in zip(words, counts):
        candidates = set(score_segmentations(word)) or {(0, 0)}
        assert (max(candidates)[0], count) in candidates


def test_sample_document_counts_match_reference_tokenizer(
    vocabulary, count_independently, data
):
    texts = read(data, "documents").text[:300].tolist()
    assert vocabulary.count_texts(pa.array(texts)).to_pylist() == list(
        map(count_independently, texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, count_independently):
    docs = make_edge_case_documents(spark).withColumnRenamed("n_chars", "n_tokens")
    result_df = with_token_counts(docs, vocabulary)
    rows = result_df.collect()
    assert [row.n_tokens for row in rows] == [
        count_independently(row.text) for row in docs.collect()
    ]
    assert_extra_columns_preserved(result_df)
    assert with_token_counts(docs.filter("doc_id = -1"), vocabulary).collect() == []
