"""Train a linear classifier on word stems, using soft labels inferred from weak supervision votes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitloom.llm.batches import map_texts
from fitloom.llm.optimize import minimize
from fitloom.llm.toxicity.examples import Examples
from fitloom.llm.toxicity.label_model import LabelModel, unpack_votes
from fitloom.llm.toxicity.stems import StemCounts, extract_letter_words
from fitloom.llm.toxicity.voters import (
    ENGLISH_VOTERS,
    LexiconVoter,
    Voter,
    vote_bitmask,
)
from fitloom.operators.lookup import Lookup
from fitloom.workspace import materialize, create_small_dataframe

L2_PENALTY = 0.05

# (min_hits, min_share) thresholds for the lexicon learned from known labels. Each pair defines one voter.
_LEARNED_VOTER_LEVELS = ((2, 0.004), (2, 0.01), (4, 0.01))


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression on stem strengths, along with the voters and label model used to train it.

    Each score depends only on the document's full text. Texts that are null, empty or have no letters
    score the same as a text with no feature stems. A model fitted on an empty corpus classifies every
    text as non-toxic.
    """

    stem_weights: dict[str, float]
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = ENGLISH_VOTERS,
        examples_per_class: int = 4000,
    ) -> "ToxicityClassifier":
        """Apply the voters to all documents, fit the label model, and train on its posteriors.

        Optional ground-truth ``labels`` (``doc_id`` and ``toxic``) constrain the label model and are used
        to learn a lexicon for languages and slang that the given voters miss. Null labels and IDs are
        ignored, and conflicting labels for an ID resolve to toxic. The lexicon and the classifier are
        each fitted on at most ``examples_per_class`` documents per class.
        """
        if labels is None:
            labels = docs.select("doc_id", lit(0).alias("toxic")).limit(0)
        known_labels = labels.select(
            "doc_id", col("toxic").cast("double").alias("label")
        ).dropna()
        known_labels = materialize(
            known_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        )
        if lexicon := Examples.draw(
            docs, known_labels, examples_per_class
        ).covering_stems():
            levels = enumerate(_LEARNED_VOTER_LEVELS, 1)
            voters = [
                *voters,
                *(
                    LexiconVoter(f"learned_{idx}", lexicon, *thresholds)
                    for idx, thresholds in levels
                ),
            ]
        votes_df = materialize(
            docs.select("doc_id", vote_bitmask(voters, "text").alias("votes"))
        )
        label_model, posteriors = _fit_label_model(votes_df, known_labels, len(voters))
        examples = Examples.draw(
            docs, posteriors.filter("doc_id is not null"), examples_per_class
        )
        *weights, intercept = _fit_logistic_weights(
            examples, label_model.toxic_share
        ).tolist()
        return cls(dict(zip(examples.stems, weights)), intercept, voters, label_model)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        stems = list(self.stem_weights)
        weights = np.array([*self.stem_weights.values()])
        intercept = self.intercept

        def score_texts(texts: pa.Array) -> pa.Array:
            counts = StemCounts.of(
                extract_letter_words(texts), pa.array(stems, pa.string())
            )
            margins = np.bincount(
                counts.text, counts.strength * weights[counts.stem], len(texts)
            )
            return pa.array(_sigmoid(margins + intercept))

        return map_texts(score_texts, text, "double")


def _fit_label_model(
    votes_df: DataFrame, known_labels: DataFrame, n_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and ``votes_df`` with the posterior added as ``label``."""
    groups = (
        votes_df.join(known_labels, "doc_id", "left")
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    groups = groups.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = groups["votes"].to_numpy()
    model = LabelModel.fit(
        unpack_votes(votes, n_voters),
        groups["count"].to_numpy(),
        groups["label"].to_numpy(),
    )
    votes = np.unique(votes)
    rows = zip(votes.tolist(), model.posterior(unpack_votes(votes, n_voters)).tolist())
    posteriors = Lookup(
        create_small_dataframe(votes_df.sparkSession, rows, "votes int, label double"),
        is_small=True,
    )
    return model, posteriors.attach(votes_df, ["votes"])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic_weights(examples: Examples, toxic_share: float) -> np.ndarray:
    """Return the stem weights and intercept that minimize the L2-regularized log loss on soft labels."""
    prior = np.append(
        np.zeros(len(examples.stems)), np.log(toxic_share / (1 - toxic_share))
    )
    sample_weights = examples.weights / examples.weights.min(initial=np.inf)

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        margins = examples.margins(delta) + delta[-1] + prior[-1]
        errors = sample_weights * (_sigmoid(margins) - examples.labels)
        loss = sample_weights @ (np.logaddexp(0, margins) - examples.labels * margins)
        gradient = np.append(
            examples.per_stem(errors[examples.text] * examples.strength), errors.sum()
        )
        return loss + L2_PENALTY * (delta @ delta) / 2, gradient + L2_PENALTY * delta

    return prior + minimize(loss_and_gradient, len(prior), passes=300, tolerance=1e-5)
