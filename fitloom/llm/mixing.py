"""Mix sources to target token counts using entropy balancing (Hainmueller, 2012).

Finds the maximum-entropy sampling rates between 0 and ``max_copies`` that meet each source's token
target while preserving the corpus's token distribution by language or any other stratum. The odds
of these rates are exponentially tilted by one dual variable for the source and one for the
stratum. Source targets are hard constraints; stratum targets are relaxed when the two conflict.

Only column expressions and aggregations are used. Sources stay in a DataFrame, so they scale to
one per host in a web crawl. Document text is not shuffled as long as the source table is small.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fitloom.functions.vectors import array_literal, sigmoid
from fitloom.llm.columns import enrich_with_lookup, hash_uniform
from fitloom.operators.lookup import Lookup, join_lookup
from fitloom.operators.ordering import with_position
from fitloom.workspace import materialize, materialize_and_measure

log = logging.getLogger(__name__)

# Allowed relative deviation from a stratum's target share, per unit of its tilt.
STRATUM_SLACK = 0.02
TOLERANCE = 1e-6
MAX_PASSES = 100

# Each rounding pass narrows a source's cutoff to one of this many priority buckets.
PRIORITY_RANGES = 256

# Maximum documents per source whose rounding may be flipped to correct the error left by a long document.
FLIPS = 4


def round_robin_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_position(sources_df, [asc_nulls_last("source")], "weight")
        weight_index = ((col("weight") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", array_literal(weights, "array<double>")[weight_index]
        )

    return assign_weights


def with_token_targets(
    sources_df: DataFrame, token_budget: float, max_copies: int
) -> DataFrame:
    """Allocate tokens by ``weight``, capped at ``max_copies * source_size``, and redistribute any excess."""
    token_cap = col("source_size") * float(max_copies)
    weight = coalesce("weight", lit(0.0))
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= tokens_per_weight * weight
        capped_tokens, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, token_cap)), F.sum(when(~is_capped, weight))
        ).first()
        new_tokens_per_weight = (
            (token_budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if new_tokens_per_weight <= tokens_per_weight:
            return sources_df.withColumn(
                "target", least(token_cap, tokens_per_weight * weight)
            )
        tokens_per_weight = new_tokens_per_weight


class _DualIterate(NamedTuple):
    """Solver state: the dual variables, their constraint error, and the Newton step for the stratum tilts."""

    sources: DataFrame
    tilts: np.ndarray
    squared_error: float
    is_solved: bool
    step: np.ndarray


@dataclass(frozen=True)
class _DualProblem:
    """The dual problem over a source table with ``target``, ``tilt`` and per-stratum ``tokens`` columns.

    The source block of the Hessian is diagonal, so each source variable is eliminated within its row. One
    pass aggregates a reduced system with one equation per stratum; the next updates the rows from its solution.
    """

    goals: np.ndarray
    max_copies: int

    def solve(self, sources_df: DataFrame) -> _DualIterate:
        fill_ratio = try_divide("target", col("source_size") * self.max_copies)
        initial_tilt = when(fill_ratio >= 1, math.inf).otherwise(
            coalesce(F.log(fill_ratio / (1 - fill_ratio)), lit(-math.inf))
        )
        best = self._evaluate(
            sources_df.withColumn("tilt", initial_tilt), np.zeros(len(self.goals))
        )
        step_size = 1.0
        for _ in range(MAX_PASSES):
            if best.is_solved:
                return best
            candidate = self._advance(best, step_size)
            if candidate.squared_error < best.squared_error:
                best = candidate
                step_size = min(2 * step_size, 1.0)
            else:
                step_size /= 4
        log.warning(
            "The rates have not converged in %d passes; rounding still aims at the targets.",
            MAX_PASSES,
        )
        return best

    def _evaluate(self, sources_df: DataFrame, tilts: np.ndarray) -> _DualIterate:
        """Materialize expected tokens and their derivatives by source and stratum, then solve the reduced system."""
        shares = transform(
            array_literal([*tilts.tolist(), 0.0], "array<double>"),
            lambda t: sigmoid(col("tilt") + t),
        )
        sources_df = (
            sources_df.withColumn(
                "taken",
                zip_with(
                    "tokens", shares, lambda n, share: self.max_copies * n * share
                ),
            )
            .withColumn(
                "slopes",
                zip_with(
                    "taken", shares, lambda expected, share: expected * (1 - share)
                ),
            )
            .withColumns(
                {"slope": _total("slopes"), "excess": _total("taken") - col("target")}
            )
        )
        strata = range(len(tilts))
        pairs = list(combinations_with_replacement(strata, 2))
        agg_exprs = [
            "sum(excess * excess)",
            "max(try_divide(abs(excess), target))",
            *(f"sum(taken[{k}])" for k in strata),
            *(f"sum(slopes[{k}] * try_divide(excess, slope))" for k in strata),
            *(
                f"sum(slopes[{j}] * ({int(j == k)} - try_divide(slopes[{k}], slope)))"
                for j, k in pairs
            ),
        ]
        sources_df, metrics = materialize_and_measure(sources_df, *map(expr, agg_exprs))
        squared_excess, max_relative_error, *stratum_metrics = (
            value or 0.0 for value in metrics
        )
        totals, gradient_correction, curvatures = np.split(
            np.array(stratum_metrics), [len(strata), 2 * len(strata)]
        )
        gradient = totals - self.goals * (1 - STRATUM_SLACK * tilts)
        hessian = np.zeros((len(strata), len(strata)))
        for (j, k), curvature in zip(pairs, curvatures):
            hessian[j, k] = hessian[k, j] = curvature
        step = np.linalg.solve(
            hessian + np.diag(STRATUM_SLACK * self.goals),
            gradient_correction - gradient,
        )
        converged = (
            np.abs(gradient / self.goals).max(initial=max_relative_error) < TOLERANCE
        )
        return _DualIterate(
            sources_df, tilts, squared_excess + gradient @ gradient, converged, step
        )

    def _advance(self, current: _DualIterate, step_size: float) -> _DualIterate:
        residual = sum(
            (col("slopes")[k] * step for k, step in enumerate(current.step.tolist())),
            col("excess"),
        )
        tilt = col("tilt") - step_size * coalesce(
            try_divide(residual, "slope"), lit(0.0)
        )
        return self._evaluate(
            current.sources.withColumn("tilt", tilt),
            current.tilts + step_size * current.step,
        )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that maps each document's ``source``, stratum and ``doc_id`` to a copy count.

    Null is a valid source or stratum, and a null size counts as 0. Sources with no tokens or no
    weight get no copies. Duplicate rows are all counted, and rows with the same ID round the same way.
    """

    sources: Lookup
    stratum: str | None
    stratum_tilts: dict
    max_copies: int
    seed: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        token_count: Column,
        weight_fn: Callable[[DataFrame], DataFrame],
        budget_ratio: float,
        max_copies: int,
        stratum: str | None = None,
        max_strata: int = 8,
        seed: int = 0,
    ) -> "Mixture":
        """Fit a mixture of ``budget_ratio`` times the corpus's tokens. ``weight_fn`` adds ``weight`` to the sources.

        The ``max_strata`` largest strata in the ``stratum`` column keep their individual token shares;
        the rest are pooled. Each rate is rounded up or down, leaving each source within half a document
        of its target, and usually within a few tokens.
        """
        stratum_col = col(stratum) if stratum else lit(0)
        token_count = coalesce(token_count, lit(0))
        doc_sizes_df = docs_df.select(
            "doc_id", "source", stratum_col.alias("stratum"), token_count.alias("size")
        )
        doc_sizes_df, (doc_count,) = materialize_and_measure(doc_sizes_df, count("*"))
        group_sizes_df = doc_sizes_df.groupBy("source", "stratum").agg(
            F.sum("size").alias("size")
        )
        group_sizes_df, (total_tokens,) = materialize_and_measure(
            group_sizes_df, F.sum("size")
        )
        strata_df = (
            group_sizes_df.groupBy("stratum")
            .agg(F.sum("size").alias("size"))
            .filter("size > 0")
        )
        strata = dict(strata_df.orderBy(desc("size"), "stratum").take(max_strata))

        stratum_index = _lookup_by_stratum(
            col("stratum"), dict(zip(strata, range(len(strata)))), len(strata)
        )
        tokens = [
            F.sum(when(stratum_index == k, col("size")).otherwise(0))
            for k in range(len(strata) + 1)
        ]
        sources_df = group_sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), array(*tokens).alias("tokens")
        )
        sources_df = with_token_targets(
            materialize(weight_fn(sources_df)),
            budget_ratio * (total_tokens or 0),
            max_copies,
        )
        total_target = sources_df.agg(F.sum("target")).first()[0]
        stratum_targets = np.array(
            [size / total_tokens * total_target for size in strata.values()]
            if total_target
            else []
        )
        solution = _DualProblem(stratum_targets, max_copies).solve(sources_df)

        sources_df = solution.sources.select("source", "source_size", "target", "tilt")
        mixture = cls(
            Lookup.of(sources_df),
            stratum,
            dict(zip(strata, solution.tilts.tolist())),
            max_copies,
            seed,
        )
        rounded_mixture = mixture._with_per_source(
            mixture._cutoffs(doc_sizes_df, doc_count or 0)
        )
        return rounded_mixture._with_per_source(rounded_mixture._flips(doc_sizes_df))

    def with_copies(self, docs_df: DataFrame) -> DataFrame:
        """Add each document's ``rate`` and integer ``copies``, plus its source's ``source_size`` and ``target``."""
        rate = self._rate(col("row")[self.stratum] if self.stratum else lit(0))
        copies = self._copies(
            col("row.doc_id"), rate, array_contains("flipped", xxhash64("row.doc_id"))
        )
        output_cols = {
            "source_size": col("source_size"),
            "target": col("target"),
            "rate": rate,
            "copies": copies,
        }
        return enrich_with_lookup(
            docs_df, self.sources, {"source": col("source")}, output_cols
        )

    def mix(self, docs_df: DataFrame) -> DataFrame:
        """Repeat each document according to its copy count."""
        keys = dict.fromkeys(filter(None, ["doc_id", "source", self.stratum]))
        copies_df = self.with_copies(
            docs_df.select(*keys, struct("*").alias("document"))
        )
        return copies_df.select(inline(array_repeat("document", col("copies"))))

    def _with_per_source(self, per_source_df: DataFrame) -> "Mixture":
        return replace(
            self,
            sources=Lookup.of(
                join_lookup(self.sources.table, per_source_df, ["source"])
            ),
        )

    def _rate(self, stratum: Column) -> Column:
        return self.max_copies * sigmoid(
            col("tilt") + _lookup_by_stratum(stratum, self.stratum_tilts, 0.0)
        )

    def _copies(
        self, doc_id: Column, rate: Column, is_flipped: Column | bool
    ) -> Column:
        rounds_up = (
            self._priority(doc_id, rate) < coalesce("cutoff", lit(0.0))
        ) != is_flipped
        return coalesce(
            when(rounds_up, ceil(rate)).otherwise(floor(rate)), lit(0)
        ).cast("int")

    def _priority(self, doc_id: Column, rate: Column) -> Column:
        """Return the Pareto sampling priority (Rosén, 1997). Low values round up; larger fractional parts lower it."""
        draw = hash_uniform(lit(self.seed), doc_id)
        fraction = rate % 1
        return draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction)

    def _cutoffs(self, doc_sizes_df: DataFrame, doc_count: int) -> DataFrame:
        """Find each source's priority cutoff, below which rounding up brings its token count closest to the target.

        Avoids sorting a whole source: token sums per priority bucket locate the bucket where the deficit
        (``lacking``) is covered, and only the final, small bucket is scanned document by document.
        """
        rates_df = self.sources.attach(doc_sizes_df, ["source"]).withColumn(
            "rate", self._rate(col("stratum"))
        )
        rates_df = rates_df.withColumn(
            "priority", self._priority(col("doc_id"), col("rate"))
        )
        token_deficit = col("target") - F.sum(col("size") * floor("rate"))
        search_df = rates_df.groupBy("source", "target").agg(
            lit(0).alias("range"), token_deficit.alias("lacking")
        )

        def split_bucket(
            search_df: DataFrame, num_buckets: int, sub_bucket: Column
        ) -> DataFrame:
            """Split the selected bucket into sub-buckets, each with its ``size`` and the deficit before it."""
            bucketed_df = rates_df.select(
                "source",
                "size",
                "priority",
                floor(col("priority") * num_buckets).alias("range"),
            )
            candidates_df = join_lookup(
                bucketed_df, search_df, ["source", "range"]
            ).filter("lacking is not null")
            sub_buckets_df = candidates_df.groupBy(
                "source", "range", "lacking", sub_bucket.alias("step")
            ).agg(F.sum("size").alias("size"))
            preceding_tokens = F.sum("size").over(
                Window.partitionBy("source").orderBy("step")
            ) - col("size")
            return sub_buckets_df.withColumn(
                "lacking", col("lacking") - preceding_tokens
            )

        num_buckets = 1
        while doc_count > num_buckets * PRIORITY_RANGES:
            sub_buckets_df = split_bucket(
                search_df,
                num_buckets,
                floor(col("priority") * (num_buckets * PRIORITY_RANGES)),
            )
            last_bucket_aggs = F.max("step").alias("range"), F.min("lacking").alias(
                "lacking"
            )
            search_df, num_buckets = (
                sub_buckets_df.filter("lacking >= 0")
                .groupBy("source")
                .agg(*last_bucket_aggs),
                num_buckets * PRIORITY_RANGES,
            )
        cutoff = when(col("size") / 2 > col("lacking"), col("step")).otherwise(
            (col("range") + 1) / num_buckets
        )
        return (
            split_bucket(search_df, num_buckets, col("priority"))
            .groupBy("source")
            .agg(F.min(cutoff).alias("cutoff"))
        )

    def _flips(self, doc_sizes_df: DataFrame) -> DataFrame:
        """Return each source's hashed document IDs whose rounding direction is ``flipped``.

        Each iteration greedily picks the flip towards the target that leaves the smallest error. A flip may
        overshoot and be offset by a shorter document in the next iteration, so the best state seen is returned.
        """
        rates_df = self.sources.attach(doc_sizes_df, ["source"]).withColumn(
            "rate", self._rate(col("stratum"))
        )
        tokens, flipped_tokens = (
            F.sum(rates_df.size * self._copies(rates_df.doc_id, rates_df.rate, flip))
            for flip in (False, True)
        )
        grouped_by_id = rates_df.groupBy(
            "source", "target", xxhash64("doc_id").alias("id")
        )
        candidates_df = materialize(
            grouped_by_id.agg(
                tokens.alias("taken"), (flipped_tokens - tokens).alias("change")
            )
        )

        state = expr("struct(abs(gap) as miss, flipped)")
        is_eligible = expr("change * gap > 0 and not array_contains(flipped, id)")
        best_flip = F.min(
            when(is_eligible, expr("struct(abs(gap - change), id, change)"))
        ).alias("step")
        state_updates = {
            "gap": expr("gap - nvl(step.change, 0)"),
            "flipped": array_compact(array_append("flipped", col("step.id"))),
        }
        initial_state = expr("max(target) - sum(taken) as gap"), array().cast(
            "array<bigint>"
        ).alias("flipped")
        search_df = (
            candidates_df.groupBy("source")
            .agg(*initial_state)
            .withColumn("closest", state)
        )
        for _ in range(FLIPS):
            updated_df = (
                join_lookup(candidates_df, search_df, ["source"])
                .groupBy(*search_df.columns)
                .agg(best_flip)
                .withColumns(state_updates)
            )
            search_df = updated_df.withColumn("closest", least("closest", state)).drop(
                "step"
            )
        return search_df.select("source", "closest.flipped")


def _total(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def _lookup_by_stratum(stratum: Column, mapping: dict, default: float) -> Column:
    return coalesce(
        *(when(stratum.eqNullSafe(key), value) for key, value in mapping.items()),
        lit(default),
    )
