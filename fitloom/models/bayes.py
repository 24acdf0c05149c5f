"""Bernoulli naive Bayes implemented with count tables and joins, so vocabulary size is unbounded.

Unlike Spark ML's estimator, this implementation does not smooth the priors.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat,
    exp,
    explode_outer,
    expr,
    get,
    lit,
    log,
    posexplode,
    struct,
    transform,
    zip_with,
)

from fitloom.functions.vectors import array_literal, argmax_label
from fitloom.operators.folds import NO_FOLD
from fitloom.operators.levels import collect_levels
from fitloom.operators.lookup import Lookup
from fitloom.workspace import create_small_dataframe

# Posteriors within this relative tolerance are treated as tied, to allow for rounding error.
TIE_TOLERANCE = 1e-10

COUNT_SCHEMA = "fold int, category string, documents bigint"


@dataclass(frozen=True)
class BernoulliBayes:
    """Document counts by fold and category, both overall (``sizes``) and per term (``terms``).

    The model for each held-out fold is derived from the other folds' counts, so one scan fits them all.
    """

    sizes: list[Row]
    terms: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, by_fold: bool = False) -> "BernoulliBayes":
        """Fit on ``terms`` and ``category`` columns. Documents with a null category only extend the vocabulary."""
        docs = docs if by_fold else docs.withColumn("fold", lit(1))
        doc_count = F.count("*").alias("documents")
        sizes = (
            docs.filter("category is not null")
            .groupBy("fold", "category")
            .agg(doc_count)
        )
        terms = (
            _explode_terms(docs)
            .filter("term is not null")
            .groupBy("term", "fold", "category")
            .agg(doc_count)
            .groupBy("term")
            .agg(collect_list(struct(*sizes.columns)).alias("counts"))
        )
        per_category = sizes.groupBy("category").agg(
            collect_list(struct(*sizes.columns)).alias("folds")
        )
        return cls(
            [
                size
                for row in collect_levels(per_category, "category")
                for size in row.folds
            ],
            terms,
        )

    def save(self, path: str) -> None:
        create_small_dataframe(
            self.terms.sparkSession, self.sizes, COUNT_SCHEMA
        ).write.parquet(f"{path}/categories")
        self.terms.write.parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BernoulliBayes":
        return cls(
            spark.read.parquet(f"{path}/categories").collect(),
            spark.read.parquet(f"{path}/terms"),
        )

    @property
    def categories(self) -> list[str]:
        return sorted({row.category for row in self.sizes})

    def documents(self, held_out: int = NO_FOLD) -> list[int]:
        """Return the training document count per category, excluding the ``held_out`` fold."""
        totals = Counter()
        for fold, category, doc_count in self.sizes:
            totals[category] += doc_count if fold != held_out else 0
        return [totals[category] for category in self.categories]

    def holders(self, held_out: int = NO_FOLD) -> Column:
        """Return the document frequency per category for each row of ``terms``, excluding the ``held_out`` fold."""

        def count_documents(category: Column) -> Column:
            matching = F.filter(
                "counts",
                lambda entry: (entry["fold"] != held_out)
                & (entry["category"] == category),
            )
            return aggregate(
                matching["documents"], lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        return transform(
            array_literal(self.categories, "array<string>"), count_documents
        )

    def table(self, smoothings: Mapping[str, float]) -> DataFrame:
        """Return the model parameters, with one row per ``category`` and ``term``.

        Each row has ``documents`` (category size), ``holders`` (document frequency), ``prior`` and
        one conditional probability per smoothing value.
        """
        doc_freqs = self.terms.select(
            "term", posexplode(self.holders()).alias("index", "holders")
        )
        doc_count = get(array_literal(self.documents(), "array<bigint>"), "index")
        return doc_freqs.select(
            get(array_literal(self.categories, "array<string>"), "index").alias(
                "category"
            ),
            "term",
            doc_count.alias("documents"),
            "holders",
            (doc_count / sum(self.documents())).alias("prior"),
            *(
                ((col("holders") + alpha) / (doc_count + 2 * alpha)).alias(name)
                for name, alpha in smoothings.items()
            ),
        )


class BayesScorer:
    """Computes posteriors for each named smoothing value, using out-of-fold models if ``folds`` is set.

    A document's log score is that of an empty document plus the log odds of each term present, so
    the cost scales with document length rather than vocabulary size. Scores are stored in arrays
    with one slot per held-out fold, smoothing value and category.
    """

    def __init__(
        self, model: BernoulliBayes, smoothings: Mapping[str, float], folds: int = 0
    ):
        self.categories = model.categories
        self._names = list(smoothings)
        self._slots_per_fold = len(self.categories) * len(smoothings)
        self._first_slot = f"(fold - 1) * {self._slots_per_fold}" if folds else "0"
        variants = [
            (fold, alpha)
            for fold in range(1, folds + 1) or [NO_FOLD]
            for alpha in smoothings.values()
        ]

        def compute_log_odds(fold: int, alpha: float) -> Column:
            totals = array_literal(model.documents(fold), "array<bigint>")
            return zip_with(
                model.holders(fold),
                totals,
                lambda freq, n: log((freq + alpha) / (n - freq + alpha)),
            )

        all_log_odds = concat(*(compute_log_odds(*variant) for variant in variants))
        self._log_odds = Lookup.of(
            model.terms.select("term", all_log_odds.alias("log_odds"))
        )
        per_slot = self._log_odds.table.selectExpr(
            "posexplode(log_odds) as (slot, log_odds)"
        ).groupBy("slot")
        log_all_absent = dict(
            per_slot.agg(expr("-sum(log1p(exp(log_odds)))")).collect()
        )
        log_priors = [
            prior
            for fold, _ in variants
            for prior in _log_proportions(model.documents(fold))
        ]
        self._empty_scores = [
            prior + log_all_absent.get(slot, 0) for slot, prior in enumerate(log_priors)
        ]

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Replace ``terms`` with one posterior array per smoothing value. The other columns must form a unique key."""
        keys = docs.drop("terms").columns
        n_categories = len(self.categories)
        sums = [
            f"coalesce(sum(log_odds[{self._first_slot} + {slot}]), 0)"
            for slot in range(self._slots_per_fold)
        ]
        total_log_odds = expr(
            f"cast(array({', '.join(sums)}) as array<double>) as _gains"
        )
        scored = (
            self._log_odds.attach(_explode_terms(docs), ["term"])
            .groupBy(*keys)
            .agg(total_log_odds)
        )
        base_scores = array_literal(self._empty_scores, "array<double>")
        scores = transform(
            "_gains",
            lambda log_odds, slot: log_odds
            + base_scores[expr(self._first_slot) + slot],
        )
        scored = scored.withColumn("_scores", scores)
        for index, name in enumerate(self._names):
            scored = _softmax(
                scored.withColumn(
                    name, F.slice("_scores", index * n_categories + 1, n_categories)
                ),
                name,
            )
        return scored.select(*keys, *self._names)

    def winner(self, posteriors: Column) -> Column:
        """Return the most likely category, choosing the first in code point order on ties."""
        is_max = transform(
            posteriors, lambda p: p >= array_max(posteriors) * (1 - TIE_TOLERANCE)
        )
        return argmax_label(is_max, self.categories)


def _explode_terms(docs: DataFrame) -> DataFrame:
    """Explode to one row per document and distinct term. Documents with no terms get one row with a null term."""
    return docs.withColumn("term", explode_outer(array_distinct("terms"))).drop("terms")


def _log_proportions(counts: list[int]) -> list[float]:
    total = sum(counts)
    return [math.log(count / total) if count else -math.inf for count in counts]


def _softmax(df: DataFrame, col_name: str) -> DataFrame:
    """Apply softmax to an array column, subtracting the maximum first to avoid underflow on long documents."""
    df = df.withColumn(
        col_name, transform(col_name, lambda score: exp(score - array_max(col_name)))
    )
    total = aggregate(col_name, lit(0.0), lambda acc, x: acc + x)
    return df.withColumn(col_name, transform(col_name, lambda x: x / total))
