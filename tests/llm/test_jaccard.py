"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from fitloom.llm.jaccard import Similarity, drop_near_duplicates, similarity_classes
from fitloom.llm.jaccard.components import connected_components
from fitloom.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    extract_words,
)


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(extract_words(text and text.lower()))
        for doc_id, text in texts.items()
    }

    def is_similar(left: set, right: set) -> bool:
        return (overlap := len(left & right)) > 0 and 5 * overlap >= 4 * (
            len(left) + len(right) - overlap
        )

    neighbours = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    clusters, previous = {doc_id: doc_id for doc_id in shingles}, None
    while clusters != previous:
        clusters, previous = {
            a: min(clusters[b] for b in [a, *neighbours[a]]) for a in shingles
        }, clusters
    return sorted(
        (doc_id, clusters[doc_id], len(neighbours[doc_id])) for doc_id in shingles
    )


def _make_near_duplicate_texts() -> dict[int, str | None]:
    """Build near-duplicate test cases keyed by document ID.

    Covers skew from exact duplicates, many pairs near the threshold, a long transitive chain, a shared passage
    and a pair with a Jaccard similarity of exactly 0.8.
    """
    rng = np.random.default_rng(0)
    base = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()

    def replace_random_words(num_edits: int) -> str:
        return " ".join(
            np.where(rng.permutation(len(base)) < num_edits, "changed", base)
        )

    texts = [
        *[" ".join(base)] * 100,
        " \n".join(base).upper(),
        *(replace_random_words(1 + index % 4) for index in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 15)}"
            for seed in range(100, 130)
        ),
        *(
            " ".join(generate_text(4, 14).split()[:num_words])
            for num_words in (14, 12, 9)
        ),
        "two words",
        "Two  words",
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(zip((rng.permutation(len(texts)) - 50).tolist(), texts))


@pytest.mark.parametrize(
    ("session", "block_texts"), [("spark", 2000), ("spark_at_scale", 16)]
)
def test_clusters_and_neighbour_counts_match_brute_force(request, session, block_texts):
    texts = _make_near_duplicate_texts()
    docs = documents(
        request.getfixturevalue(session), list(texts.values()), list(texts)
    )
    assert sorted(
        similarity_classes(docs, block_texts=block_texts).collect()
    ) == brute_force_clusters(texts)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = Similarity()
    word_lists = [generate_text(seed, 204).split() for seed in range(300)]
    texts = [
        " ".join(words[:length]) for words in word_lists for length in (204, 164, 94)
    ]
    signatures = similarity.signatures(similarity.shingles(pa.array(texts)))
    base_indices = np.arange(0, 900, 3)
    match_rates = (signatures[base_indices] == signatures[base_indices + 1]).mean(
        axis=1
    )
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, math.sqrt(0.8 * 0.2 / 160)), abs=0.006
    )
    assert (
        similarity.prune(signatures, np.stack([base_indices, base_indices + 1])).shape[
            1
        ]
        == 300
    )
    assert (
        similarity.prune(signatures, np.stack([base_indices, base_indices + 2])).shape[
            1
        ]
        == 0
    )


@pytest.mark.parametrize(("jaccard", "promised"), [(0.8, 1e-5), (0.85, 1e-7)])
def test_false_negative_rate_is_within_documented_bound(jaccard, promised):
    similarity = Similarity()
    lsh_miss_prob = (1 - jaccard**similarity.band_size) ** similarity.bands
    pruned = [
        (n, k)
        for n, min_matches in similarity.matches_needed.items()
        for k in range(min_matches)
    ]
    assert (
        lsh_miss_prob
        + sum(
            math.comb(n, k) * jaccard**k * (1 - jaccard) ** (n - k) for n, k in pruned
        )
        < promised
    )


def test_connected_components_of_long_shuffled_chain(spark):
    chain = np.random.default_rng(1).permutation(200).tolist()
    edges = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        (501, 500),
        (501, 500),
        (600, 600),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "node bigint, root bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | {501: 500}


def test_deduplication_keeps_one_row_per_id_and_all_null_ids(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents(spark))
    ids = [row.doc_id for row in deduped_df.orderBy("doc_id").collect()]
    assert ids == [None, None, -7, *range(len(EDGE_CASE_TEXTS)), 2**62]
    assert_extra_columns_preserved(deduped_df)


def test_duplicate_id_keeps_text_used_for_comparison(spark):
    texts = (generate_text(seed, 60) for seed in range(4))
    doc3_text, doc4_text, *duplicates = sorted(
        texts, key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    docs = documents(
        spark,
        [*duplicates, duplicates[0], doc3_text, doc4_text, duplicates[1]],
        [1, 2, 3, 3, 4, 4],
    )
    deduped_df = drop_near_duplicates(
        docs.withColumn("tags", create_map(lit("lang"), "lang"))
    )
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == [
        *duplicates,
        doc3_text,
        doc4_text,
    ]


def test_deduplication_avoids_shuffling_output_when_ids_are_unique(spark, capsys):
    deduped_df = drop_near_duplicates(
        documents(spark, [generate_text(seed % 3, 60) for seed in range(6)])
    )
    deduped_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
