"""Byte-pair encoding and decoding with a precompiled lexicon of the corpus's frequent words."""

from fitloom.llm.bpe.codec import BpeCodec
from fitloom.llm.bpe.vocabulary import BpeVocabulary

__all__ = ["BpeCodec", "BpeVocabulary"]
