"""Unpenalised logistic regression on numeric features and one categorical factor, with standard errors.

The factor is never one-hot encoded. Each level has its own intercept, which makes the information
matrix diagonal except for the few slopes, so a Newton step and the standard errors take time
linear in the number of levels. Cross-validation folds are fitted in the same passes over the data.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, map_from_arrays

from fitloom.functions.codes import ordinal_code
from fitloom.functions.vectors import array_literal, sigmoid
from fitloom.models.blocks import Block, Blocks, add_up, block_count
from fitloom.operators.folds import NO_FOLD
from fitloom.operators.levels import sorted_levels
from fitloom.operators.lookup import Lookup
from fitloom.workspace import materialize_and_measure, create_small_dataframe

MAX_PASSES = 80
STEP_TOLERANCE = 1e-10

# Slopes are unidentifiable if less than this fraction of their information remains after adjusting for levels.
MIN_INFORMATION_SHARE = 1e-11

# Round stored intercepts so that levels with identical data tie exactly.
INTERCEPT_DECIMALS = 12


class NoUniqueOptimumError(ValueError):
    """The likelihood has no unique finite maximum: features are collinear or separate the outcomes."""


@dataclass(frozen=True)
class LogisticModel:
    """Fitted scoring parameters. A level with only one outcome has an infinite intercept and predicts that outcome."""

    factor: str
    base_level: str
    intercepts: dict[str, float]
    slopes: dict[str, float]

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a probability column. Unseen levels fall back to the base level; a null numeric feature yields null."""
        return with_probability_by_fold({NO_FOLD: self}, df, lit(NO_FOLD), output_col)

    def save(self, spark: SparkSession, path: str) -> None:
        create_small_dataframe(
            spark, [[json.dumps(asdict(self))]], "value string"
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        return cls(**json.loads(spark.read.text(path).first().value))


def with_probability_by_fold(
    models: Mapping[int, LogisticModel], df: DataFrame, fold: Column, output_col: str
) -> DataFrame:
    """Score each row with its fold's model. Intercepts are broadcast, since fitting bounds the number of levels."""
    first_model = next(iter(models.values()))
    intercept_rows = [
        (fold_id, *entry)
        for fold_id, model in models.items()
        for entry in model.intercepts.items()
    ]
    intercepts_df = create_small_dataframe(
        df.sparkSession,
        intercept_rows,
        f"_fold int, {first_model.factor} string, _intercept double",
    )
    coefs = [
        [model.intercepts[model.base_level], *model.slopes.values()]
        for model in models.values()
    ]
    fold_coefs = map_from_arrays(
        array_literal(models, "array<int>"),
        array_literal(coefs, "array<array<double>>"),
    )[fold]
    effects = [
        fold_coefs[index] * col(feature)
        for index, feature in enumerate(first_model.slopes, 1)
    ]
    joined_df = Lookup(intercepts_df, is_small=True).attach(
        df.withColumn("_fold", fold), ["_fold", first_model.factor]
    )
    return joined_df.select(
        *df.columns,
        sigmoid(sum(effects, coalesce("_intercept", fold_coefs[0]))).alias(output_col),
    )


class _FitStatistics(NamedTuple):
    """Sums over training rows. A row's design vector is (1, features...); the first two fields are per level."""

    information_by_level: np.ndarray
    score_by_level: np.ndarray
    slope_information: np.ndarray
    deviance: float


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model and its inference statistics. Each term is an (estimate, standard error) pair."""

    model: LogisticModel
    intercept: tuple[float, float]
    numbers: dict[str, tuple[float, float]]
    levels: dict[str, tuple[float, float]]
    samples: int
    null_deviance: float
    residual_deviance: float

    def coefficients(self, spark: SparkSession, level_prefix: str) -> DataFrame:
        """Return estimates with Wald tests. Level effects are relative to the base level; importance is |z|."""
        terms = {"(Intercept)": self.intercept, **self.numbers}
        terms |= {level_prefix + level: values for level, values in self.levels.items()}
        rows = [
            (
                term,
                estimate,
                std_error,
                z := estimate / std_error,
                math.erfc(abs(z) / math.sqrt(2)),
                abs(z),
            )
            for term, (estimate, std_error) in terms.items()
        ]
        schema = "term string, estimate double, std_error double, z_value double, p_value double, importance double"
        return create_small_dataframe(spark, rows, schema)

    def summary(self, spark: SparkSession) -> DataFrame:
        num_coefs = 1 + len(self.numbers) + len(self.levels)
        metrics = (
            self.null_deviance,
            self.residual_deviance,
            self.residual_deviance + 2 * num_coefs,
        )
        schema = (
            "samples bigint, coefficients int, residual_df bigint, "
            "null_deviance double, residual_deviance double, aic double"
        )
        return create_small_dataframe(
            spark,
            [(self.samples, num_coefs, self.samples - num_coefs, *metrics)],
            schema,
        )


def fit_logistic(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    factor_col: str,
    preferred_base: str,
    held_out: Sequence[int] = (NO_FOLD,),
) -> dict[int, LogisticFit]:
    """Fit one maximum-likelihood model per held-out ``fold`` value. Rows with null inputs are dropped.

    A level with only one outcome would have an infinite coefficient, so its rows are excluded from
    the fit. The base level is ``preferred_base`` if it was fitted, otherwise the smallest fitted level.
    """
    spark = df.sparkSession
    fold = lit(1) if list(held_out) == [NO_FOLD] else col("fold")
    feature_exprs = [
        col(name).cast("double").alias(f"x{index}")
        for index, name in enumerate(numeric_cols)
    ]
    counts_df, (num_rows,) = materialize_and_measure(
        df.dropna(subset=[label_col, factor_col, *numeric_cols])
        .groupBy(col(factor_col).alias("level"), fold.alias("fold"), *feature_exprs)
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        ),
        count("*"),
    )
    levels = sorted_levels(counts_df, "level")
    if not levels:
        raise NoUniqueOptimumError("There are no complete rows to fit.")
    encoded_df = counts_df.withColumn("level", ordinal_code(col("level"), levels) - 1)
    with Blocks.of(
        encoded_df.repartition(block_count(spark, num_rows), *encoded_df.columns)
    ) as blocks:
        outcomes = blocks.aggregate(
            partial(_count_outcomes, len(levels), held_out), add_up
        )
        searches = [
            _NewtonSearch(fold, counts, len(numeric_cols))
            for fold, counts in zip(held_out, outcomes)
        ]
        for _ in range(MAX_PASSES):
            if not (active := [search for search in searches if not search.is_done]):
                return {
                    search.held_out: search.result(
                        levels, numeric_cols, factor_col, preferred_base
                    )
                    for search in searches
                }
            for search, stats in zip(
                active, blocks.aggregate(partial(_sum_all, active), add_up)
            ):
                search.advance(_FitStatistics(*stats))
    raise NoUniqueOptimumError(
        "The coefficients grow without bound: the features separate the outcomes."
    )


def _count_outcomes(levels: int, held_out: Sequence[int], block: Block) -> np.ndarray:
    def count_by_level(fold: int, outcome: str) -> np.ndarray:
        return np.bincount(
            block["level"], block[outcome] * (block["fold"] != fold), levels
        )

    return np.array(
        [
            [count_by_level(fold, "positives"), count_by_level(fold, "negatives")]
            for fold in held_out
        ]
    )


def _sum_all(searches: list["_NewtonSearch"], block: Block) -> list[_FitStatistics]:
    return [search.sums(block) for search in searches]


def _identifies_slopes(within_level_info: np.ndarray, total_info: np.ndarray) -> bool:
    scale = np.sqrt(np.outer(total_info.diagonal(), total_info.diagonal()))
    return (
        scale.all()
        and (
            np.linalg.eigvalsh(within_level_info / scale) >= MIN_INFORMATION_SHARE
        ).all()
    )


class _NewtonSearch:
    """Solver state for one fit. ``sums`` runs on executors; the other methods use the aggregated results."""

    def __init__(self, held_out: int, outcomes: np.ndarray, num_slopes: int):
        self.held_out = held_out
        self.outcomes = outcomes
        self.is_fitted = outcomes.all(axis=0)
        if not self.is_fitted.any():
            raise NoUniqueOptimumError("No level has both outcomes.")
        self.intercepts = np.zeros(outcomes.shape[1])
        self.slopes = np.zeros(num_slopes)
        self.deviance, self.is_done = math.inf, False
        self._step = self._level_weight = self._level_means = self._slope_covariance = (
            None
        )

    def sums(self, block: Block) -> _FitStatistics:
        train_mask = (block["fold"] != self.held_out) & self.is_fitted[block["level"]]
        level, positives, negatives = (
            block[name][train_mask] for name in ("level", "positives", "negatives")
        )
        design = np.array(
            [
                np.ones(len(level)),
                *(block[f"x{index}"][train_mask] for index in range(len(self.slopes))),
            ]
        )
        log_odds = self.intercepts[level] + self.slopes @ design[1:]
        log_p = -np.logaddexp(0, -log_odds)
        log_q = -np.logaddexp(0, log_odds)
        weight = (positives + negatives) * np.exp(log_p + log_q)
        residual = positives * np.exp(log_q) - negatives * np.exp(log_p)

        def sum_by_level(values: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(level, values * column, len(self.intercepts))
                    for column in design
                ]
            )

        deviance = -2 * (positives @ log_p + negatives @ log_q)
        return _FitStatistics(
            sum_by_level(weight),
            sum_by_level(residual),
            (design[1:] * weight) @ design[1:].T,
            deviance,
        )

    def advance(self, stats: _FitStatistics) -> None:
        """Take a Newton step, or halve the previous step if it increased the deviance."""
        if not stats.deviance <= self.deviance * (1 + STEP_TOLERANCE):
            self._move(*(-delta / 2 for delta in self._step))
            self._step = [delta / 2 for delta in self._step]
            return
        self.deviance = float(stats.deviance)
        information = stats.information_by_level[:, self.is_fitted]
        score = stats.score_by_level[:, self.is_fitted]
        self._level_weight, self._level_means = (
            information[0],
            information[1:] / information[0],
        )
        within_level_info = (
            stats.slope_information - self._level_means @ information[1:].T
        )
        if not _identifies_slopes(within_level_info, stats.slope_information):
            raise NoUniqueOptimumError(
                "The features are collinear or separate the outcomes."
            )
        self._slope_covariance = np.linalg.inv(within_level_info)
        slope_step = self._slope_covariance @ (
            score[1:].sum(axis=1) - self._level_means @ score[0]
        )
        self._step = [
            score[0] / self._level_weight - slope_step @ self._level_means,
            slope_step,
        ]
        self._move(*self._step)
        self.is_done = np.abs(np.concatenate(self._step)).max() < STEP_TOLERANCE

    def _move(self, intercept_step: np.ndarray, slope_step: np.ndarray) -> None:
        self.intercepts[self.is_fitted] += intercept_step
        self.slopes += slope_step

    def result(
        self,
        levels: list[str],
        numeric_cols: Sequence[str],
        factor_col: str,
        preferred_base: str,
    ) -> LogisticFit:
        fitted_levels = [
            level for level, is_fitted in zip(levels, self.is_fitted) if is_fitted
        ]
        base = (
            fitted_levels.index(preferred_base)
            if preferred_base in fitted_levels
            else 0
        )
        estimates = self.intercepts[self.is_fitted]
        variances = 1 / self._level_weight
        means = self._level_means.T

        def build_term(
            estimate: float, variance: float, direction: np.ndarray
        ) -> tuple[float, float]:
            return float(estimate), math.sqrt(
                variance + direction @ self._slope_covariance @ direction
            )

        contrasts = {
            level: build_term(
                estimates[i] - estimates[base],
                variances[i] + variances[base],
                means[i] - means[base],
            )
            for i, level in enumerate(fitted_levels)
            if i != base
        }
        infinite_intercepts = np.where(self.outcomes[0] > 0, np.inf, -np.inf)
        intercepts = np.where(
            self.is_fitted,
            self.intercepts.round(INTERCEPT_DECIMALS),
            infinite_intercepts,
        ).tolist()
        intercepts_by_level = {
            levels[i]: intercepts[i] for i in np.flatnonzero(self.outcomes.any(axis=0))
        }
        totals = self.outcomes[:, self.is_fitted].sum(axis=1)
        return LogisticFit(
            LogisticModel(
                factor_col,
                fitted_levels[base],
                intercepts_by_level,
                dict(zip(numeric_cols, self.slopes.tolist())),
            ),
            intercept=build_term(estimates[base], variances[base], means[base]),
            numbers={
                name: build_term(self.slopes[i], 0, np.eye(len(numeric_cols))[i])
                for i, name in enumerate(numeric_cols)
            },
            levels=contrasts,
            samples=int(totals.sum()),
            null_deviance=max(
                float(-2 * totals @ np.log(totals / totals.sum())), self.deviance
            ),
            residual_deviance=self.deviance,
        )
