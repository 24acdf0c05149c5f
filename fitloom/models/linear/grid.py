"""Grid search that fits every (setting, held-out fold) pair in shared passes over the data.

One Spark ML estimator per setting, fold and class would launch thousands of jobs. Instead, each pass
aggregates the loss, gradient and Hessian of all unconverged problems, and each takes its own Newton
step, so the whole grid needs a few dozen passes. Suitable for up to a few dozen features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitloom.functions.codes import ordinal_code
from fitloom.functions.vectors import array_literal
from fitloom.models.blocks import Block, Blocks, add_up, block_count
from fitloom.models.linear.losses import (
    CRAMMER_SINGER,
    ONE_VERSUS_REST,
    LossSums,
    crammer_singer,
    one_versus_rest,
)
from fitloom.models.linear.model import LinearModel, predict_class
from fitloom.models.linear.newton import NewtonProblem
from fitloom.operators.folds import NO_FOLD
from fitloom.operators.levels import sorted_levels
from fitloom.operators.metrics import mean_fold_accuracy
from fitloom.workspace import materialize_and_measure

MAX_PASSES = 500
MIN_BLOCK_ROWS = 500

# Evaluate rows in slices small enough for the row-by-problem arrays to fit in the CPU cache.
CELLS_PER_SLICE = 32_000

# Larger blocks do not speed up sliced evaluation, and workers hold several copies of a block while caching it.
BLOCK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """Hyperparameters of one fit, which minimises the penalty plus ``cost`` times the total loss.

    ``loss`` is hinge, squared_hinge or logistic (all one-vs-rest), or crammer_singer.
    ``penalty`` is l2 (half the sum of squared weights) or l1 (the sum of absolute weights).
    """

    loss: str
    penalty: str
    cost: float

    def __post_init__(self):
        if (
            self.loss not in (*ONE_VERSUS_REST, CRAMMER_SINGER)
            or self.penalty not in ("l1", "l2")
            or self.cost <= 0
        ):
            raise ValueError(f"Unsupported {self}.")


class _TrialWeights(NamedTuple):
    """Candidate weight vectors to evaluate for one loss in a pass, with one array element per problem."""

    loss: str
    weights: np.ndarray
    width: np.ndarray
    held_out: np.ndarray
    own_class: np.ndarray


@dataclass(frozen=True)
class LinearGrid:
    """Fitted models keyed by (setting, held-out fold). ``NO_FOLD`` models are trained on all rows.

    ``weights`` has one row per class; the last column is the intercept, which is penalised
    like the other weights. ``scores`` holds each setting's mean cross-validation accuracy.
    """

    features: tuple[str, ...]
    classes: list[str]
    weights: dict[tuple[Setting, int], np.ndarray]
    objectives: dict[tuple[Setting, int], list[float]]
    scores: dict[Setting, Fraction]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        settings: Sequence[Setting],
        folds: int = 0,
    ) -> "LinearGrid":
        """Fit each setting on null-free input. If ``folds`` is set, also fit with each ``fold`` value held out."""
        fold = col("fold") if folds else lit(1)
        feature_exprs = [
            col(name).cast("double").alias(f"x{index}")
            for index, name in enumerate(feature_cols)
        ]
        counts_df = df.groupBy(
            *feature_exprs, col(label_col).alias("label"), fold.alias("fold")
        ).count()
        counts_df, (num_rows,) = materialize_and_measure(counts_df, F.count("*"))
        classes = sorted_levels(counts_df, "label")
        if not classes:
            raise ValueError("There are no labelled rows to train on.")
        encoded_df = counts_df.withColumn(
            "label", ordinal_code(col("label"), classes) - 1
        )
        encoded_df = encoded_df.repartition(
            block_count(df.sparkSession, num_rows, MIN_BLOCK_ROWS), *encoded_df.columns
        )

        model_keys = [
            (setting, held_out)
            for setting in dict.fromkeys(settings)
            for held_out in range(folds + 1)
        ]
        with Blocks.of(
            encoded_df.sortWithinPartitions("fold", "label", *encoded_df.columns),
            max_bytes=BLOCK_BYTES,
        ) as blocks:
            problems = _minimise(
                blocks, model_keys, len(classes), len(feature_cols) + 1
            )
            weights = {
                key: np.reshape(
                    [problem.weights for problem in problems[key]], (len(classes), -1)
                )
                for key in model_keys
            }
            scores = _held_out_scores(blocks, weights) if folds else {}
        objectives = {
            key: [problem.objective for problem in problems[key]] for key in model_keys
        }
        return cls(tuple(feature_cols), classes, weights, objectives, scores)

    def predict(self, setting: Setting, fold: Column | None = None) -> Column:
        """Predict the top-scoring class, out of fold if ``fold`` is given. Ties are broken by class name."""
        weights_by_fold = [
            weights.tolist()
            for (other, _), weights in self.weights.items()
            if other == setting
        ]
        weights = array_literal(weights_by_fold, "array<array<array<double>>>")[
            NO_FOLD if fold is None else fold
        ]
        return predict_class(weights, self.features, self.classes)

    def model(self, setting: Setting) -> LinearModel:
        """Return the model trained on all rows with the given setting."""
        weights = dict(zip(self.classes, self.weights[setting, NO_FOLD].tolist()))
        return LinearModel(self.features, weights, asdict(setting))


def _minimise(
    blocks: Blocks,
    model_keys: list[tuple[Setting, int]],
    num_classes: int,
    num_coefs: int,
) -> dict[tuple[Setting, int], list[NewtonProblem]]:
    """Solve each model's optimisation problems: one per class, or a single joint problem for Crammer-Singer."""

    def build_problems(setting: Setting) -> list[NewtonProblem]:
        sizes = (
            [num_classes * num_coefs]
            if setting.loss == CRAMMER_SINGER
            else [num_coefs] * num_classes
        )
        return [NewtonProblem(size, setting.penalty, setting.cost) for size in sizes]

    problems = {key: build_problems(key[0]) for key in model_keys}
    for _ in range(MAX_PASSES):
        active_by_loss = {}
        for (setting, held_out), model_problems in problems.items():
            for class_index, problem in enumerate(model_problems):
                if not problem.is_done:
                    active_by_loss.setdefault(setting.loss, {})[problem] = (
                        problem.trial,
                        problem.width,
                        held_out,
                        class_index,
                    )
        if not active_by_loss:
            return problems
        trials = [
            _TrialWeights(loss, *map(np.array, zip(*active.values())))
            for loss, active in active_by_loss.items()
        ]
        for active, sums in zip(
            active_by_loss.values(),
            blocks.aggregate(partial(_evaluate, trials), add_up),
        ):
            for problem, *problem_sums in zip(active, *sums):
                problem.advance(*problem_sums)
    raise RuntimeError(f"The linear models did not converge in {MAX_PASSES} passes.")


def _iter_slices(
    block: Block, num_problems: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (fold, label, features, counts) for small slices of consecutive rows with the same fold and label."""
    count = block["count"].astype(float)
    x = np.column_stack(
        [*(block[name] for name in block if name.startswith("x")), np.ones(len(count))]
    )
    boundaries = np.flatnonzero(np.diff(block["fold"]) | np.diff(block["label"])) + 1
    slice_size = max(CELLS_PER_SLICE // num_problems, 64)
    for group_start, group_end in zip([0, *boundaries], [*boundaries, len(count)]):
        for start in range(group_start, group_end, slice_size):
            rows = slice(start, min(start + slice_size, group_end))
            yield block["fold"][start], block["label"][start], x[rows], count[rows]


def _evaluate(all_trials: list[_TrialWeights], block: Block) -> list[LossSums]:
    results = []
    for loss, weights, width, held_out, positive_class in all_trials:
        results.append(LossSums.zeros(*weights.shape))
        for fold, label, x, count in _iter_slices(block, len(weights)):
            if not len(problem_ids := np.flatnonzero(held_out != fold)):
                continue
            if loss == CRAMMER_SINGER:
                sums = crammer_singer(
                    weights[problem_ids], width[problem_ids], label, x, count
                )
            else:
                sums = one_versus_rest(
                    loss,
                    weights[problem_ids],
                    width[problem_ids],
                    positive_class[problem_ids] == label,
                    x,
                    count,
                )
            for total, partial_sum in zip(results[-1], sums):
                total[problem_ids] += partial_sum
    return results


def _held_out_scores(
    blocks: Blocks, weights: dict[tuple[Setting, int], np.ndarray]
) -> dict[Setting, Fraction]:
    stacked_weights = np.array(list(weights.values()))
    held_out = np.array([fold for _, fold in weights])

    def count_correct(block: Block) -> np.ndarray:
        correct_and_total = np.zeros((len(stacked_weights), 2))
        for fold, label, x, count in _iter_slices(block, len(stacked_weights)):
            is_held_out = held_out == fold
            correct_and_total[is_held_out, 0] += (
                (stacked_weights[is_held_out] @ x.T).argmax(axis=1) == label
            ) @ count
            correct_and_total[is_held_out, 1] += count.sum()
        return correct_and_total

    counts_by_setting = {}
    for (setting, _), counts in zip(weights, blocks.aggregate(count_correct, add_up)):
        counts_by_setting.setdefault(setting, []).append(counts)
    return {
        setting: mean_fold_accuracy(counts)
        for setting, counts in counts_by_setting.items()
    }
