"""Batch functions receive slices of Spark's Arrow batches and must handle them like standalone arrays."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.llm import batches
from fitloom.llm.jaccard import Similarity
from fitloom.llm.token_counts import UnigramVocabulary
from fitloom.llm.toxicity.stems import extract_letter_words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@given(st.lists(st.integers(0, 30)), st.integers(1, 50))
def test_slices_cover_all_items_within_size_limit(sizes, limit):
    slices = batches.slice_by_size(np.array(sizes, int), limit)
    assert [size for chunk in slices for size in sizes[chunk]] == sizes
    assert all(sum(sizes[chunk][:-1]) <= limit for chunk in slices)


def _decode_words(words: batches.Words) -> list[list[str]]:
    return batches.to_list_array(
        words.distinct.take(words.codes), words.bounds
    ).to_pylist()


@pytest.mark.parametrize(
    "function",
    [
        lambda texts: _decode_words(batches.Words.of(texts)),
        lambda texts: _decode_words(extract_letter_words(texts)),
        lambda texts: Similarity().signatures(Similarity().shingles(texts)).tolist(),
        lambda texts: UnigramVocabulary({"ba": -1, "ke": -2, "▁di": -3}, -9)
        .count_texts(texts)
        .to_pylist(),
    ],
    ids=["words", "letter words", "signatures", "token counts"],
)
def test_results_are_independent_of_chunk_size(function, monkeypatch):
    texts = pa.array(
        [*(generate_text(seed, seed) for seed in range(40)), *EDGE_CASE_TEXTS]
    )
    (full_batch,) = batches.iter_text_chunks(texts)
    monkeypatch.setattr(batches, "PIECE_BYTES", 500)
    assert [
        result
        for chunk in batches.iter_text_chunks(texts)
        for result in function(chunk)
    ] == function(full_batch)


@pytest.mark.parametrize(
    ("chosen", "largest"), [(None, batches.DEFAULT_BATCH_BYTES), ("8m", 8 * 2**20)]
)
def test_arrow_batch_size_uses_default_unless_configured(spark, chosen, largest):
    session = spark.newSession()
    if chosen:
        session.conf.set(batches.BATCH_BYTES_SETTING, chosen)
    texts = session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) as text"
    )
    sizes = batches.map_batches(
        texts,
        lambda inputs: (pa.record_batch({"n": [b.nbytes]}) for b in inputs),
        "n bigint",
    )
    assert max(row.n for row in sizes.collect()) == pytest.approx(largest, rel=0.02)
