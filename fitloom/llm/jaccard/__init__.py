"""A self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian candidate pruning."""

from fitloom.llm.jaccard.join import drop_near_duplicates, similarity_classes
from fitloom.llm.jaccard.sketches import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similarity_classes"]
