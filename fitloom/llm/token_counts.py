"""Count unigram tokenizer tokens without materializing them.

The best segmentation of a prefix does not depend on the characters that follow it. Each task
therefore builds a trie of the distinct pre-tokens in a batch and runs the Viterbi forward pass
once per trie node, vectorized over all nodes at the same depth. A pre-token's count is read from
its terminal node. No shuffle is required.
"""

import math
from collections import deque
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fitloom.llm.batches import (
    Words,
    lengths_to_offsets,
    code_points,
    concat_strings,
    find_sorted,
    map_texts,
    null_if_empty,
)

# SentencePiece marker for the space before a word.
WORD_START = "▁"

# Pre-tokens longer than this form unbranched chains in the trie, where a scalar loop is faster.
LONG_PRE_TOKEN = 200

_CODE_BITS = 21
_UTF8_LIMITS = np.array([0, 0x80, 0x800, 0x10000])
_NO_MATCH = -1


class _TrieLevel(NamedTuple):
    """Viterbi state for the trie nodes at one depth.

    Column k describes the ancestor k characters back; column 0 is the node itself. ``scores`` and
    ``tokens`` hold the score and token count of the best segmentation up to that ancestor.
    ``matches`` holds the ID of the piece prefix that matches the last k characters.
    """

    matches: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray


class UnigramVocabulary:
    """Pieces and their log-probabilities. Out-of-vocabulary characters score ``byte_score`` per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float], byte_score: float):
        self.scores = dict(scores)
        self.byte_score = byte_score
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)} | {""}
        )
        ids = {prefix: prefix_id for prefix_id, prefix in enumerate(prefixes)}
        transitions = sorted(
            (ids[prefix[:-1]] << _CODE_BITS | ord(prefix[-1]), ids[prefix])
            for prefix in prefixes[1:]
        )
        self._longest_piece = max(map(len, scores), default=1)
        self._step_keys = np.array([key for key, _ in transitions], np.int64)
        self._step_targets = np.array(
            [*(target for _, target in transitions), _NO_MATCH]
        )
        self._piece_scores = np.array(
            [*(scores.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model file.

        BPE models store integer ranks instead of log-probabilities, so these are converted using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            idx
            for idx in range(len(model))
            if not any(check(idx) for check in special_checks)
        ]
        scores = {model.id_to_piece(idx): model.get_score(idx) for idx in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, byte_score=min(scores.values()) - 10)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        pre_tokens = Words.from_lists(pc.split_pattern(null_if_empty(texts), " "))
        prefixed = pc.binary_join_element_wise(WORD_START, pre_tokens.distinct, "")
        return pa.array(pre_tokens.totals(self.count_pre_tokens(prefixed)))

    def count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in the most likely segmentation of each string."""
        chars = code_points(concat_strings(pre_tokens))
        offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        token_counts = np.zeros(len(pre_tokens), np.int64)
        level = _TrieLevel(
            np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        )
        is_long = np.diff(offsets) > LONG_PRE_TOKEN
        token_counts[is_long] = list(
            map(self._count_alone, pre_tokens.filter(is_long).to_pylist())
        )
        active = np.flatnonzero(np.diff(offsets) * ~is_long)
        nodes = np.zeros_like(active)
        positions = offsets[active]
        while len(active):
            edges, nodes = np.unique(
                nodes << _CODE_BITS | chars[positions], return_inverse=True
            )
            level = self._extend(level, *np.divmod(edges, 1 << _CODE_BITS))
            token_counts[active] = level.tokens[nodes, 0]
            has_next = positions + 1 < offsets[active + 1]
            active = active[has_next]
            nodes = nodes[has_next]
            positions = positions[has_next] + 1
        return token_counts

    def _extend(
        self, level: _TrieLevel, parents: np.ndarray, chars: np.ndarray
    ) -> _TrieLevel:
        """Run one Viterbi forward step to build the next trie level. Ties prefer the shorter final piece."""
        matches, scores, tokens = (column[parents] for column in level)
        node, lookback = np.nonzero(matches != _NO_MATCH)
        transitions = find_sorted(
            self._step_keys, matches[node, lookback] << _CODE_BITS | chars[node]
        )
        matches[node, lookback] = self._step_targets[transitions]
        candidates = scores + self._piece_scores[matches]

        fallback_bytes = np.where(
            np.isinf(candidates[:, 0]), _UTF8_LIMITS.searchsorted(chars, "right"), 0
        )
        candidates[:, 0] = np.where(
            fallback_bytes,
            scores[:, 0] + fallback_bytes * self.byte_score,
            candidates[:, 0],
        )
        best = np.arange(len(chars)), candidates.argmax(axis=1)
        best_tokens = tokens[best] + np.where(
            best[1] == 0, np.maximum(fallback_bytes, 1), 1
        )

        width = lookback[transitions >= 0].max(initial=-1) + 1
        state = (np.zeros_like(chars), candidates[best], best_tokens)
        return _TrieLevel(
            *(
                np.column_stack([new, old[:, :width]])
                for new, old in zip(state, (matches, scores, tokens))
            )
        )

    def _count_alone(self, pre_token: str) -> int:
        """Count one string's tokens with a scalar Viterbi pass over a sliding window of (score, tokens) states."""
        states = deque([(0.0, 0)], maxlen=self._longest_piece)
        for end, char in enumerate(pre_token, 1):
            (score, tokens), n_bytes = states[0], len(char.encode())
            candidates = (
                []
                if char in self.scores
                else [(score + n_bytes * self.byte_score, tokens + n_bytes)]
            )
            for lookback, (score, tokens) in enumerate(states, 1):
                if (piece := pre_token[end - lookback : end]) in self.scores:
                    candidates.append((score + self.scores[piece], tokens + 1))
            states.appendleft(max(candidates, key=itemgetter(0)))
        return states[0][1]


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the most likely segmentation of each full text.

    As in SentencePiece, a pre-token begins at every space and at the start of the text, and
    out-of-vocabulary characters fall back to bytes. Null and empty texts have no tokens. Rows are
    processed independently, so duplicates and empty DataFrames need no special handling. Runtime is
    linear in text and word length.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(
        "n_tokens",
        map_texts(lambda texts: vocab_bc.value.count_texts(texts), "text", "bigint"),
    )
