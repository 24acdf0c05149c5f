"""A byte-level BPE vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` JSON file."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    code_points,
    joined,
    list_offsets,
)
from fitloom.llm.bpe.merges import MergeTable

# Number of words joined by spaces for each call to the normaliser and pre-tokenizer.
WORDS_PER_CALL = 500


class BpeVocabulary:
    """Encodes words without a lexicon and decodes token ids.

    Uses the file's own normaliser and pre-tokenizer, so every Unicode character is classified as it
    was by the tokenizer used in model training. These must drop whitespace, so that a text's tokens
    equal the concatenated tokens of its words.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        vocab = tokenizer.get_vocab()
        word_suffix = model.get("end_of_word_suffix")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if (
            not word_suffix
            or tokenizer.decoder
            or self._normalizer is None
            or self._splitter.pre_tokenize_str(" ")
        ):
            raise ValueError(
                f"{path} is not a BPE vocabulary that marks word ends and drops white space."
            )
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids, self._last_ids = np.zeros(
            (2, ord(max(ByteLevel.alphabet())) + 1), np.int32
        )
        for symbol in ByteLevel.alphabet():
            self._inner_ids[ord(symbol)], self._last_ids[ord(symbol)] = (
                vocab[symbol],
                vocab[symbol + word_suffix],
            )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words that contain no ASCII whitespace. Added tokens are matched anywhere within a word."""
        longest_first = sorted(self._added, key=len, reverse=True)
        added_token_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        if not self._added or not added_token_pattern.search(" ".join(words)):
            return self._encode_plain(words)
        parts = pa.array([added_token_pattern.split(word) for word in words])
        flat_parts = parts.flatten().to_pylist()
        plain_ids = self._encode_plain(flat_parts).to_pylist()
        token_ids = [
            [self._added[part]] if part in self._added else ids
            for part, ids in zip(flat_parts, plain_ids)
        ]
        return joined(pa.array(token_ids, pa.list_(pa.int32())), list_offsets(parts))

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        pretokens = []
        pretoken_counts = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            normalized = self._normalize(
                words[batch_start : batch_start + WORDS_PER_CALL]
            )
            splits = self._splitter.pre_tokenize_str(" ".join(normalized))
            word_starts = lengths_to_offsets(
                np.array([len(word) + 1 for word in normalized])
            )
            pretoken_counts.append(
                np.diff(
                    np.searchsorted([start for _, (start, _) in splits], word_starts)
                )
            )
            pretokens += [pretoken for pretoken, _ in splits]
        char_codes = code_points("".join(pretokens))
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        symbols = self._inner_ids[char_codes]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._last_ids[char_codes[last_positions]]
        return joined(
            self._merges.apply(symbols, lengths),
            lengths_to_offsets(np.concatenate(pretoken_counts)),
        )

    def _normalize(self, words: list[str]) -> list[str]:
        """Normalise all words in a single call where possible.

        Falls back to one call per word if an empty word or Unicode whitespace would make boundaries ambiguous.
        """
        joined_words = " ".join(words)
        if joined_words.split() == words:
            return self._normalizer.normalize_str(joined_words).split(" ")
        return [self._normalizer.normalize_str(word) for word in words]

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list to space-separated tokens. Null lists count as empty; null and unknown ids are skipped."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(token_ids)
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        if not is_known.all():
            flat_ids = flat_ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        return pc.binary_join(to_list_array(self._tokens.take(flat_ids), offsets), " ")
