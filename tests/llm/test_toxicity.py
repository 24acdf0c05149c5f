"""Test the label model on simulated votes and the classifier on held-out texts. The toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from fitloom.llm.toxicity import ENGLISH_VOTERS, ToxicityClassifier
from fitloom.llm.toxicity.label_model import LabelModel
from fitloom.llm.toxicity.stems import StemCounts, extract_letter_words
from fitloom.llm.toxicity.voters import vote_bitmask
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import fetch


def test_label_model_recovers_accuracies_without_double_counting_correlated_voters():
    rng, n_rows = np.random.default_rng(0), 100_000
    is_toxic = rng.random(n_rows) < 0.15
    rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.02, 0.01, 0.03, 0.02, 0.06]
    )
    votes = rng.random((n_rows, 5)) < rates
    votes = np.column_stack(
        [votes, votes[:, [4, 4]] & (rng.random((n_rows, 2)) < 0.9)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(vote_patterns), np.nan))

    assert model.toxic_share == pytest.approx(0.15, abs=0.02)
    assert model.accuracies == pytest.approx(
        is_toxic @ votes / votes.sum(axis=0), abs=0.05
    )
    assert model.parents[5:].tolist() == [4, 4]
    correlated_prob, independent_prob = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_prob < 0.2 and independent_prob > 0.9


def test_three_high_precision_voters_are_treated_as_independent():
    votes = np.arange(8)[:, None] >> np.arange(3) & 1
    model = LabelModel.fit(
        votes, np.array([750, 10, 10, 25, 10, 30, 25, 40]), np.full(8, np.nan)
    )
    assert (model.parents == -1).all() and (model.posterior(votes[1:]) > 0.8).all()


def test_stems_match_whole_words_or_proper_prefixes():
    counts = StemCounts.of(
        extract_letter_words(pa.array(["Grük, GRÜKS! «grüken» agrük", ""])),
        pa.array(["grük*", "grük"]),
    )
    assert np.column_stack(counts[:3]).tolist() == [[0, 0, 2], [0, 1, 1]]


def test_each_voter_matches_only_its_category(spark):
    texts = [
        "Idiots.",
        "a loser",
        "vile",
        "bullshit",
        "you're just a",
        "Shut up",
        "should die",
        "sh*t",
        "NOW!!",
        "hi",
    ]
    votes = [
        row[0]
        for row in documents(spark, texts)
        .select(vote_bitmask(ENGLISH_VOTERS, "text"))
        .collect()
    ]
    assert votes == [*(1 << bit for bit in range(len(ENGLISH_VOTERS))), 0]


def _make_corpus(spark, toxic_words: list[str], ids: range):
    """Build a corpus in which every sixth document contains four words sampled from `toxic_words`."""
    suffixes = {
        seed: " ".join(np.random.default_rng(seed).choice(toxic_words, 4))
        for seed in ids
        if seed % 6 == 0
    }
    return documents(
        spark,
        [
            f"{generate_text(seed, 40 + seed % 100)} {suffixes.get(seed, '')}"
            for seed in ids
        ],
        ids,
    )


def _held_out_accuracy(
    spark, model: ToxicityClassifier, toxic_words: list[str]
) -> float:
    scored = fetch(
        _make_corpus(spark, toxic_words, range(5000, 5300)).withColumn(
            "score", model.score("text")
        )
    )
    return ((scored.score >= 0.3) == (scored.doc_id % 6 == 0)).mean()


def test_classifier_learns_words_not_covered_by_voters_without_labels(spark):
    model = ToxicityClassifier.fit(
        _make_corpus(spark, ["idiot", "loser", "scum", "zorgle"], range(900))
    )
    assert _held_out_accuracy(spark, model, ["zorgle", "scum"]) >= 0.98
    assert model.stem_weights["zorgle"] > 0


def test_classifier_learns_language_not_covered_by_voters_from_few_labels(spark):
    inflected_words = [f"grük{suffix}" for suffix in SYLLABLES]
    docs = _make_corpus(spark, inflected_words[:8], range(900))
    noisy_labels = docs.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id % 6 = 0 or doc_id % 97 = 1) as toxic"
    )
    model = ToxicityClassifier.fit(docs, noisy_labels, examples_per_class=120)
    assert _held_out_accuracy(spark, model, inflected_words[8:]) >= 0.98


@pytest.mark.parametrize("condition", ["true", "false"])
def test_non_toxic_texts_score_low_after_fit_on_edge_case_or_empty_input(
    spark, condition
):
    docs = make_edge_case_documents(spark)
    labels = docs.select("doc_id", when(col("lang") == "en", 0).alias("toxic"), "label")
    model = ToxicityClassifier.fit(docs.filter(condition), labels.filter(condition))
    scores = fetch(docs.select(model.score("text").alias("score"))).score
    assert len(scores) == docs.count() and scores.between(0, 0.1).all()
