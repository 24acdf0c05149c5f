"""Count stems in texts. A stem is a lowercase word, or a prefix followed by ``*`` (one or more further letters)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.batches import Words

PREFIX_LENGTHS = range(3, 9)

# A stem's strength saturates at 1 when it occurs at least twice in a text and at least once per this many words.
FULL_STRENGTH_WORDS = 100


def extract_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, splitting on non-letter characters."""
    words = Words.of(pc.replace_substring_regex(texts, r"[^\pL\pM ]+", " "))
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and one array of stems per prefix length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words)
    prefixes = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in PREFIX_LENGTHS
    ]
    return [
        words,
        *(
            pc.if_else(pc.greater(lengths, n), stems, None)
            for n, stems in zip(PREFIX_LENGTHS, prefixes)
        ),
    ]


class StemCounts(NamedTuple):
    """A sparse text-by-stem matrix sorted by ``text``. ``strength`` is the length-normalized count, capped at 1."""

    text: np.ndarray
    stem: np.ndarray
    occurrences: np.ndarray
    strength: np.ndarray

    @classmethod
    def of(cls, words: Words, stems: pa.Array) -> "StemCounts":
        """Count the occurrences of each stem in each text. ``stems`` must be distinct."""
        prefixes = [
            pc.utf8_slice_codeunits(strings, 0, PREFIX_LENGTHS[0])
            for strings in (words.distinct, stems)
        ]
        is_candidate = pc.is_in(*prefixes).to_numpy(zero_copy_only=False)
        word_stems = extract_stems(words.distinct.filter(is_candidate))
        matches = (
            pc.index_in(pa.concat_arrays(word_stems), stems)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(word_stems), -1)
        )

        positions = np.flatnonzero(is_candidate[words.codes])
        word_text_idx = words.bounds.searchsorted(positions, "right") - 1
        codes = (np.cumsum(is_candidate) - 1)[words.codes[positions]]
        flat_idx = [
            (word_text_idx * len(stems) + idx)[idx >= 0]
            for idx in (row[codes] for row in matches)
        ]
        flat_idx, occurrences = np.unique(np.concatenate(flat_idx), return_counts=True)
        text_idx, stem_idx = np.divmod(flat_idx, max(len(stems), 1))
        strength = occurrences / np.maximum(
            words.per_text[text_idx] / FULL_STRENGTH_WORDS, 2
        )
        return cls(text_idx, stem_idx, occurrences, np.minimum(strength, 1))
