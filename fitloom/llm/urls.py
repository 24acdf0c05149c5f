"""Classify URLs with explicit rules, falling back to logistic regression on character n-grams.

Features, gradients and scores are all column expressions. Classification is a single projection.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from fitloom.functions.vectors import array_literal, sigmoid
from fitloom.llm.columns import bind_once, empty_if_null
from fitloom.llm.optimize import minimize
from fitloom.workspace import materialize_and_measure

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
ENTRIES_PER_TASK = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no match.
    """
    host = regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 2)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _hashed_features(host: Column, path: Column, buckets: int) -> Column:
    """Return hashed n-gram features as an array of (bucket, value) structs, with the intercept last.

    Host and path are hashed and L2-normalized separately so that a long path cannot dominate the host.
    """

    def to_feature(bucket: Column, value: Column) -> Column:
        return struct(bucket.alias("bucket"), value.alias("value"))

    def hash_component(name: str, component: Column) -> Column:
        padded = concat(lit("^"), component, lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
                for n in NGRAM_LENGTHS
            )
        )
        hashed = array_distinct(
            transform(
                ngrams, lambda ngram: pmod(F.hash(lit(name), ngram), lit(buckets))
            )
        )
        return bind_once(
            hashed,
            lambda ids: transform(
                ids, lambda bucket: to_feature(bucket, 1 / sqrt(size(ids)))
            ),
        )

    return concat(
        hash_component("host", host),
        hash_component("path", path),
        array(to_feature(lit(buckets), lit(1.0))),
    )


def _loss_and_gradient(
    entries: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute log loss and its gradient in one pass over (``example``, ``blocked``, ``bucket``, ``value``) rows.

    The weights are passed as a scalar subquery. An inline literal would bloat the query plan logged on every pass.
    """
    weights_col = array_literal(weights.tolist(), "array<double>").alias("weights")
    weights_df = entries.sparkSession.sql("values (0)").select(weights_col)
    margins = F.sum(get(weights_df.scalar(), "bucket") * col("value")).over(
        Window.partitionBy("example")
    )
    margin = col("margin")
    label = col("blocked")
    is_intercept = col("bucket") == len(weights) - 1
    loss = when(
        is_intercept,
        greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin,
    )
    bucket_ids, gradients, total_loss = (
        entries.withColumn("margin", margins)
        .groupBy("bucket")
        .agg(
            F.sum((sigmoid(margin) - label) * col("value")).alias("slope"),
            F.sum(loss).alias("loss"),
        )
        .agg(collect_list("bucket"), collect_list("slope"), F.sum("loss"))
        .first()
    )
    return total_loss or 0.0, np.bincount(
        np.array(bucket_ids, int), gradients, len(weights)
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed URL n-grams, with one weight per bucket followed by the intercept."""

    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        buckets: int = 2**15,
        penalty: float = 0.05,
        passes: int = 40,
    ) -> "UrlClassifier":
        """Fit on ``url`` and boolean ``blocked`` columns with an L2 ``penalty``, using one aggregation per pass.

        Rows with a null in either column are dropped, and duplicates are kept. With no training
        rows, the model predicts 0.5 for every URL.
        """
        features = _hashed_features(extract_host("url"), extract_path("url"), buckets)
        examples = (
            train_df.select("url", "blocked")
            .dropna()
            .withColumn("example", monotonically_increasing_id())
        )
        entries = examples.select(
            "example", col("blocked").cast("double"), inline(features)
        )
        entries, (count,) = materialize_and_measure(entries, F.count("*"))
        entries = entries.coalesce(math.ceil((count or 1) / ENTRIES_PER_TASK))

        def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _loss_and_gradient(entries, weights)
            return (
                loss + penalty * (weights @ weights) / 2,
                gradient + penalty * weights,
            )

        return cls(
            minimize(evaluate_objective, buckets + 1, passes, tolerance=0.005).tolist()
        )

    def block_chance(self, host: Column, path: Column) -> Column:
        features = _hashed_features(host, path, len(self.weights) - 1)
        weights = array_literal(self.weights, "array<double>")
        return sigmoid(
            aggregate(
                features, lit(0.0), lambda acc, x: acc + weights[x.bucket] * x.value
            )
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``block_chance`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties resolved in favour of blocking. Only URLs
    that match no rule are scored, and they are blocked if the score exceeds ``threshold``. A URL that
    is null or lacks ``://`` is treated as having an empty host and path. Rows are classified
    independently, in time linear in URL length.
    """
    host = col("host")
    path = col("path")
    score = col("block_chance")
    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))
    matched = coalesce(
        *(when(rule.fits(host, path), rule.name) for rule in ordered),
        lit(None).cast("string"),
    )
    is_blocked = col("rule").isin(
        [rule.name for rule in rules if rule.verdict == BLOCK]
    ) | (score > threshold)
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", matched)
        .withColumn(
            "block_chance", when(isnull("rule"), classifier.block_chance(host, path))
        )
        .withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    )
