"""BPE encoding and decoding for DataFrames of documents."""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from fitloom.llm.batches import (
    PIECE_BYTES,
    Words,
    slice_by_size,
    joined,
    list_offsets,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from fitloom.llm.bpe.lexicon import Lexicon, compile_lexicon
from fitloom.llm.bpe.vocabulary import BpeVocabulary
from fitloom.sources import files
from fitloom.workspace import materialize_and_measure, scratch_folder

MAX_LEXICON_WORD_LENGTH = 64

# Break-even point: compiling a word costs about as much as running its BPE merges this many times.
MIN_OCCURRENCES = 10


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder backed by a broadcast vocabulary and a lexicon file on the executors.

    Words missing from the lexicon fall back to BPE merging. Both paths give the same ids, so the lexicon
    affects only speed and may come from another corpus. Rows are encoded independently and never
    truncated. Null is treated as an empty text and produces no token ids.
    """

    vocabulary: Broadcast
    lexicon_name: str

    @classmethod
    def compile(
        cls, docs: DataFrame, vocabulary: BpeVocabulary, max_words: int = 2_000_000
    ) -> "BpeCodec":
        """Build a codec with a lexicon of the corpus's frequent words.

        A word needs a relative frequency of at least ``1 / max_words``, which caps the lexicon at ``max_words``.
        """
        spark = docs.sparkSession
        words = _collect_frequent_words(docs, max_words)
        path = scratch_folder(spark, "lexicon") + ".arrow"
        files.create(
            spark,
            path,
            compile_lexicon(
                dict(zip(words, vocabulary.encode_words(words).to_pylist()))
            ),
        )
        spark.sparkContext.addFile(path)
        return cls(spark.sparkContext.broadcast(vocabulary), posixpath.basename(path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column with the encoding of ``text``."""
        return docs.withColumn(
            "token_ids", map_texts(self.encode_batch, "text", "array<int>")
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the space-separated tokens of ``token_ids``, keeping end-of-word suffixes."""

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in batches:
                for chunk_slice in slice_by_size(
                    np.diff(list_offsets(token_ids)), PIECE_BYTES // 4
                ):
                    yield self.decode_batch(token_ids[chunk_slice])

        return encoded.withColumn("decoded", decode_udf("token_ids"))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        in_lexicon, lexicon_ids = Lexicon(SparkFiles.get(self.lexicon_name)).look_up(
            words.distinct
        )
        fallback_ids = self.vocabulary.value.encode_words(
            words.distinct.filter(~in_lexicon).to_pylist()
        )
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return joined(
            pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices[words.codes]),
            words.bounds,
        )

    def decode_batch(self, token_ids: pa.ListArray) -> pa.Array:
        return self.vocabulary.value.decode(token_ids)


def _collect_frequent_words(docs: DataFrame, max_words: int) -> list[str]:
    partial_counts = map_batches(
        docs.select("text"), _count_words, "word string, occurrences bigint"
    )
    counts = (
        partial_counts.filter(octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .sum()
    )
    counts, (total,) = materialize_and_measure(
        counts.toDF("word", "occurrences"), F.sum("occurrences")
    )
    frequent_words = counts.filter(
        col("occurrences") >= max((total or 0) / max_words, MIN_OCCURRENCES)
    )
    return frequent_words.select("word").toArrow()["word"].to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield lossy per-chunk word counts over all texts.

    Most distinct words occur only once in their chunk; these are dropped to reduce the shuffle size.
    """
    for batch in batches:
        for words in map(Words.of, iter_text_chunks(batch["text"])):
            occurrences = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": occurrences}
            ).filter(occurrences > 1)
