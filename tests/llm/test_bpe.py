"""Test the BPE lexicon, merges and codec against the ``tokenizers`` reference implementation."""

import os
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from fitloom.llm.bpe import BpeCodec, BpeVocabulary
from fitloom.llm.bpe.lexicon import Lexicon, compile_lexicon
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    extract_words,
)


def _tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary() -> BpeVocabulary:
    return BpeVocabulary(_tokenizer_path())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(_tokenizer_path())


EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\u00a0",
    "\x1c",
    "\u0301",
    "Σ",
    "İ",
    "ha" * 30,
    "!" * 70,
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=6)
        | st.text("thein", max_size=12),
        max_size=12,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(vocabulary, library, fragments):
    text = "".join(fragments)
    ids = vocabulary.encode_words(extract_words(text)).flatten().to_pylist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_token_ids_match_reference_for_first_two_unicode_planes(vocabulary, library):
    text = " ".join(
        f"a{chr(code_point)}b"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    ids = vocabulary.encode_words(extract_words(text)).flatten().to_pylist()
    assert ids == library.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5),
        st.lists(st.integers(0, 2), max_size=3),
        max_size=25,
    ),
    st.lists(st.text("abé", max_size=5), max_size=10),
)
def test_lexicon_is_exact_and_minimal(tmp_path_factory, entries, extra_words):
    path = tmp_path_factory.mktemp("lexicon") / "words.arrow"
    path.write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(path))
    words = [*extra_words, *entries]
    is_known, ids = lexicon.look_up(pa.array(words, pa.string()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]

    utf8_entries = {
        word.encode(): tuple(token_ids) for word, token_ids in entries.items()
    }

    def get_state_signature(prefix: bytes) -> frozenset:
        suffixes = {
            word[len(prefix) :]: token_ids
            for word, token_ids in utf8_entries.items()
            if word.startswith(prefix)
        }
        common_output_len = len(commonprefix(list(suffixes.values())))
        return frozenset(
            (suffix, token_ids[common_output_len:])
            for suffix, token_ids in suffixes.items()
        )

    minimal_states = {
        get_state_signature(word[:end])
        for word in utf8_entries
        for end in range(len(word) + 1)
    }
    assert len(set(lexicon.keys >> 8)) == len(minimal_states)


@pytest.mark.parametrize("lexicon_rows", ["true", "false"])
def test_edge_cases_round_trip_with_populated_or_empty_lexicon(
    spark, vocabulary, library, lexicon_rows
):
    docs = make_edge_case_documents(spark)
    codec = BpeCodec.compile(docs.filter(lexicon_rows), vocabulary)
    is_known, _ = Lexicon(SparkFiles.get(codec.lexicon_name)).look_up(
        pa.array(["again", "nameless"])
    )
    assert is_known.tolist() == [lexicon_rows == "true", False]
    decoded = codec.decode(codec.encode(docs))
    rows = decoded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
    assert_extra_columns_preserved(decoded)
    assert codec.decode(codec.encode(docs.filter("doc_id = -1"))).collect() == []


def test_decoding_skips_null_and_unknown_ids(vocabulary):
    ids = pa.array([None, [], [320, None, 10**6, -4, 49407]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["", "", "a</w> <|endoftext|>"]


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="drops white space"):
        BpeVocabulary(_tokenizer_path("byte_bpe_50k.json"))
