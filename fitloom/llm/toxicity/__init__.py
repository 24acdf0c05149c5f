"""A toxicity classifier trained by weak supervision (Ratner et al., 2017).

Lexicon and regex labelling functions (voters) are applied to every document. A generative label
model estimates their accuracies and correlations from their agreement, and its posteriors are used
as soft labels to train a linear classifier.
"""

from fitloom.llm.toxicity.classifier import ToxicityClassifier
from fitloom.llm.toxicity.voters import ENGLISH_VOTERS, LexiconVoter, PatternVoter

__all__ = ["ENGLISH_VOTERS", "LexiconVoter", "PatternVoter", "ToxicityClassifier"]
