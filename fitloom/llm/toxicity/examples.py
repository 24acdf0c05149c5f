"""Build a bounded training sample of labelled documents, using stems that predict toxicity as features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, xxhash64

from fitloom.llm.batches import (
    to_list_array,
    slice_by_size,
    list_offsets,
    map_batches,
    map_texts,
)
from fitloom.llm.columns import empty_if_null, hash_uniform
from fitloom.llm.toxicity.stems import StemCounts, extract_letter_words, extract_stems
from fitloom.workspace import materialize_and_measure

# Select the top MAX_STEMS stems whose mean strength in toxic texts exceeds MIN_LIFT times that in other texts.
MIN_LIFT = 8
MAX_STEMS = 2000

# Keep batches small: expanding every word into its stems takes far more memory than the raw text.
_SCREENING_BATCH_BYTES = 1024 * 1024

# Total strength at which a lexicon fully covers a toxic text, and the minimum gain required to add a stem
# (absolute, and relative to the number of toxic examples).
_FULL_COVER = 2.0
_MIN_COVER = 1.25
_MIN_COVER_SHARE = 0.002


@dataclass(frozen=True)
class Examples:
    """Training examples with soft labels in [0, 1], sample weights, and a sparse matrix of stem strengths."""

    stems: list[str]
    labels: np.ndarray
    weights: np.ndarray
    text: np.ndarray
    stem: np.ndarray
    strength: np.ndarray

    @classmethod
    def draw(cls, docs: DataFrame, labels: DataFrame, per_class: int) -> "Examples":
        """Sample and featurize at most ``per_class`` full documents per class, split on ``label > 0.5``."""
        texts_df = docs.select("doc_id", empty_if_null("text").alias("text"))
        sample, (toxic_share,) = materialize_and_measure(
            texts_df.join(broadcast(_stratified_sample(labels, per_class)), "doc_id")
            .groupBy("text")
            .agg(avg("label").alias("label"), avg("weight").alias("weight")),
            avg("label"),
        )
        stems = _select_predictive_stems(sample, toxic_share or 0.0)

        def extract_features(texts: pa.Array) -> pa.Array:
            counts = StemCounts.of(
                extract_letter_words(texts), pa.array(stems, pa.string())
            )
            entries = [counts.stem.astype(np.int16), counts.strength.astype(np.float32)]
            offsets = counts.text.searchsorted(np.arange(len(texts) + 1))
            return to_list_array(
                pa.StructArray.from_arrays(entries, ["stem", "strength"]), offsets
            )

        features = map_texts(
            extract_features, "text", "array<struct<stem: smallint, strength: float>>"
        )
        features_df = sample.select(
            xxhash64("text").alias("order"),
            "label",
            "weight",
            features.alias("features"),
        )
        table = features_df.toArrow().sort_by("order")
        feature_lists = table["features"].combine_chunks()
        text_idx = np.repeat(
            np.arange(len(table)), np.diff(list_offsets(feature_lists))
        )
        stem_idx, strength = (
            column.to_numpy() for column in feature_lists.flatten().flatten()
        )
        return cls(
            stems,
            table["label"].to_numpy(),
            table["weight"].to_numpy(),
            text_idx,
            stem_idx,
            strength,
        )

    def margins(self, stem_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.text, self.strength * stem_weights[self.stem], len(self.labels)
        )

    def per_stem(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by stem, given one value per sparse matrix entry."""
        return np.bincount(self.stem, values, len(self.stems))

    def covering_stems(self) -> list[str]:
        """Greedily select a small lexicon that covers the toxic texts while penalizing false positives.

        No word matches more than one selected stem.
        """
        toxic = self.labels[self.text]
        uncovered = np.full(len(self.labels), _FULL_COVER)
        penalty = self.per_stem((1 - toxic) * self.strength)
        min_gain = max(_MIN_COVER, _MIN_COVER_SHARE * self.labels.sum())
        lexicon = []
        while True:
            gains = (
                self.per_stem(toxic * np.minimum(self.strength, uncovered[self.text]))
                - penalty
            )
            if gains.max(initial=0) < min_gain:
                return lexicon
            best = gains.argmax()
            lexicon.append(self.stems[best])
            uncovered = np.maximum(
                uncovered - self.margins(np.arange(len(self.stems)) == best), 0
            )
            penalty[
                [
                    _subsumes(stem, lexicon[-1]) or _subsumes(lexicon[-1], stem)
                    for stem in self.stems
                ]
            ] = np.inf


def _subsumes(stem: str, other: str) -> bool:
    """Return whether every word that matches ``other`` also matches ``stem``."""
    return (
        stem == other
        or stem.endswith("*")
        and other.startswith(stem[:-1])
        and len(other) >= len(stem)
    )


def _stratified_sample(labels: DataFrame, per_class: int) -> DataFrame:
    """Sample the first IDs of each class in hash order. A loose prefilter on the hash keeps the sort small."""
    id_hash = hash_uniform("doc_id")
    class_filters = (col("label") > 0.5, col("label") <= 0.5)

    def sample_class(in_class: Column, size: int) -> DataFrame:
        ranked = (
            labels.filter(in_class & (id_hash * size < 2 * per_class))
            .orderBy(id_hash, "doc_id")
            .limit(per_class)
        )
        return ranked.select(
            "doc_id", "label", lit(max(size / per_class, 1.0)).alias("weight")
        )

    return DataFrame.unionByName(
        *map(
            sample_class,
            class_filters,
            labels.agg(*map(count_if, class_filters)).first(),
        )
    )


def _select_predictive_stems(sample: DataFrame, toxic_share: float) -> list[str]:
    partial_sums = map_batches(
        sample,
        _sum_strengths,
        "stem string, toxic double, clean double, toxic_texts double",
    )
    sums = partial_sums.groupBy("stem").sum().toDF(*partial_sums.columns)
    has_high_lift = (
        col("toxic") * (1 - toxic_share) > MIN_LIFT * col("clean") * toxic_share
    )
    ranked = sums.filter(has_high_lift & (col("toxic_texts") > 1)).orderBy(
        F.round("toxic", 6).desc(), "stem"
    )
    return [row.stem for row in ranked.take(MAX_STEMS)]


def _sum_strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SCREENING_BATCH_BYTES
        ):
            words = extract_letter_words(batch["text"][chunk].cast(pa.string()))
            stems = pa.concat_arrays(extract_stems(words.distinct)).drop_null().unique()
            text_idx, stem_idx, _, strength = StemCounts.of(words, stems)
            labels = batch["label"][chunk].to_numpy()[text_idx]
            metrics = {
                "toxic": labels * strength,
                "clean": (1 - labels) * strength,
                "toxic_texts": labels > 0.5,
            }
            sums = {
                name: np.bincount(stem_idx, values, len(stems)).astype(float)
                for name, values in metrics.items()
            }
            yield pa.record_batch({"stem": stems, **sums})
