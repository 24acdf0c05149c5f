"""A generative model of votes given the latent label, fitted by expectation-maximization (EM).

Each voter depends on the label and on at most one other voter, following a Chow-Liu tree of their
within-class correlations. This avoids double-counting correlated voters. Fitting requires only
the document count for each combination of votes.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS, TOLERANCE = 500, 1e-5

# EM initialization: assume texts with no votes are rarely toxic and each voter's precision is above 0.5.
SILENT_TOXIC_SHARE, FIRST_PRECISION = 0.01, 0.7

# Upweight known labels to at least this fraction of the corpus size so that unlabelled data cannot dominate.
MIN_LABELLED_SHARE = 0.2


def unpack_votes(bitmasks: np.ndarray, n_voters: int) -> np.ndarray:
    return bitmasks[:, None] >> np.arange(n_voters) & 1


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of the votes.

    ``rates[label, voter, parent_vote]`` is the probability that a voter fires. ``parents`` holds each
    voter's parent index, or -1 if it has none. ``accuracies`` holds each voter's estimated precision.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, doc_counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit on document groups, each with a row of binary votes, a count and a label (0, 1 or NaN if unknown).

        With few voters, correlations alone can explain the votes as well as the label does. They are
        therefore kept only if they improve on the independent model under the Bayesian information
        criterion (BIC).
        """
        is_labelled = ~np.isnan(labels)
        labelled_weight = max(
            MIN_LABELLED_SHARE
            * doc_counts.sum()
            / max(doc_counts[is_labelled].sum(), 1),
            1,
        )
        weights = doc_counts * np.where(is_labelled, labelled_weight, 1.0)

        def run_em(with_correlations: bool) -> "LabelModel":
            posteriors = 1 - (1 - SILENT_TOXIC_SHARE) * (
                1 - FIRST_PRECISION
            ) ** votes.sum(axis=1)
            for _ in range(MAX_ITERATIONS):
                soft_labels = np.where(is_labelled, labels, posteriors)
                counts = np.stack([1 - soft_labels, soft_labels]) * weights
                parents = (
                    _fit_dependency_tree(votes, counts)
                    if with_correlations
                    else np.full(votes.shape[1], -1)
                )
                model = cls._most_likely(votes, counts, parents)
                previous = posteriors
                posteriors = model.posterior(votes)
                if np.abs(posteriors - previous).max(initial=0) < TOLERANCE:
                    break
            return model

        def compute_bic_score(model: "LabelModel") -> float:
            likelihoods = (model._joint(votes) * [labels != 1, labels != 0]).sum(axis=0)
            return weights @ np.log(likelihoods) - np.count_nonzero(
                model.parents >= 0
            ) * np.log1p(weights.sum())

        return max(map(run_em, (False, True)), key=compute_bic_score)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, counts: np.ndarray, parents: np.ndarray
    ) -> "LabelModel":
        """Run the M-step. ``counts[label]`` holds each group's expected document count for that label."""
        parent_votes = _parent_votes(votes, parents)
        totals = np.stack(
            [counts @ (parent_votes == value) for value in (0, 1)], axis=-1
        )
        positives = np.stack(
            [counts @ ((parent_votes == value) * votes) for value in (0, 1)], axis=-1
        )

        # Smooth towards the rate pooled over both classes so that a voter is neutral where there is no evidence.
        pooled_rates = (positives.sum(axis=0) + 0.5) / (totals.sum(axis=0) + 1)
        toxic_share = (counts[1].sum() + SILENT_TOXIC_SHARE) / (counts.sum() + 1)
        accuracies = (positives[1].sum(axis=1) + toxic_share) / (
            positives.sum(axis=(0, 2)) + 1
        )
        return cls(
            toxic_share, parents, (positives + pooled_rates) / (totals + 1), accuracies
        )

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each label and each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        return np.where(votes, rates, 1 - rates).prod(axis=2) * [
            [1 - self.toxic_share],
            [self.toxic_share],
        ]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        p_clean, p_toxic = self._joint(votes)
        return p_toxic / (p_clean + p_toxic)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _fit_dependency_tree(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of mutual information given the label.

    Edges that do not exceed the BIC penalty are excluded.
    """
    n_voters = votes.shape[1]
    outcomes = np.concatenate([1 - votes, votes], axis=1).astype(float)
    mutual_info = np.zeros((n_voters, n_voters))
    for weights in counts:
        joint = (outcomes.T * weights) @ outcomes
        marginal = weights @ outcomes
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = joint * np.log(joint * weights.sum() / np.outer(marginal, marginal))
        mutual_info += (
            np.where(np.isfinite(terms), terms, 0)
            .reshape(2, n_voters, 2, n_voters)
            .sum(axis=(0, 2))
        )

    parents = np.full(n_voters, -1)
    best_weights = np.full(n_voters, np.log1p(counts.sum()))
    is_unvisited = np.ones(n_voters, bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_weights, -1).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (mutual_info[node] > best_weights)
        parents[is_better], best_weights[is_better] = node, mutual_info[node, is_better]
    return parents
