"""Gradient boosting training loop.

Each pass over the data grows the current trees of all fits by one level, so cross-validation folds,
hyperparameter candidates and the final model share the same passes.
"""

import json
import statistics
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from fitloom.models.blocks import Blocks
from fitloom.models.boosting.histograms import (
    FinishedTree,
    Histograms,
    OpenTree,
    filter_by_column_sample,
    prepare_rounds,
    summarize,
)
from fitloom.models.boosting.matrix import TrainingMatrix
from fitloom.models.boosting.model import BoostedModel, predict_by_fold
from fitloom.models.boosting.splits import SplitCandidate, SplitSearch, leaf
from fitloom.models.boosting.trees import BoostingParams, Node, Router, Tree
from fitloom.models.draws import make_random_key
from fitloom.operators.folds import FOLDS, NO_FOLD
from fitloom.sources.outputs import CommitStore
from fitloom.workspace import create_small_dataframe

# Cached margins are refreshed at this interval; in between, passes apply the newer trees on the fly.
# Each refresh also precomputes the row samples for the next interval, so passes never read individual rows.
ROUNDS_PER_MARGIN_UPDATE = 5

CURVE_SCHEMA = (
    "round_no int, train_{0}_mean double, train_{0}_std double, "
    "test_{0}_mean double, test_{0}_std double, is_best boolean"
)


@dataclass
class Fit:
    """Training state of one model. Records (training, validation) errors per round if a fold is held out."""

    matrix: TrainingMatrix
    params: BoostingParams
    held_out: int = NO_FOLD
    trees: list[Tree] = field(default_factory=list)
    errors: list[tuple[float | None, float | None]] = field(default_factory=list)

    @property
    def fits(self) -> list["Fit"]:
        return [self]

    @property
    def rounds_done(self) -> int:
        return len(self.trees) // self.matrix.layout.objective.outputs

    @property
    def is_finished(self) -> bool:
        return self.rounds_done >= self.params.rounds

    def next_samples(self, rounds: int) -> list[tuple]:
        """Return the row sampling (key, fraction) of each upcoming round, or an empty list if all rows are used."""
        seed = self.params.seed
        fraction = self.params.row_share
        return [
            (make_random_key(seed, self.rounds_done + i), fraction)
            for i in range(rounds)
            if fraction < 1
        ]

    @property
    def model(self) -> BoostedModel:
        matrix = self.matrix
        origin = json.dumps(
            {**asdict(self.params), "rounds": None, "data": matrix.fingerprint}
        )
        return BoostedModel(
            matrix.layout.objective,
            matrix.features,
            matrix.base_score,
            list(self.trees),
            origin,
        )


class CrossValidation:
    """One fit per fold, with early stopping after ``patience`` rounds without a new best validation error."""

    def __init__(
        self,
        matrix: TrainingMatrix,
        params: BoostingParams,
        patience: int,
        folds: Sequence[int] = FOLDS,
    ):
        self.spark = matrix.spark
        self.params = params
        self.patience = patience
        self.fits = [Fit(matrix, params, held_out=fold) for fold in folds]

    def _errors(self, side: int) -> list[list[float]]:
        """Return the training (0) or validation (1) errors per round, skipping folds with no such rows."""
        errors_by_round = zip(*(fit.errors for fit in self.fits))
        return [
            [pair[side] for pair in pairs if pair[side] is not None]
            for pairs in errors_by_round
        ]

    @property
    def best(self) -> tuple[float, int]:
        """The lowest mean validation error and the earliest round that reached it."""
        means = (
            (statistics.fmean(errors), round_no)
            for round_no, errors in enumerate(self._errors(1), 1)
        )
        return min(means, default=(float("inf"), 0))

    @property
    def best_round(self) -> int:
        return self.best[1]

    @property
    def is_finished(self) -> bool:
        return len(self.fits[0].errors) >= min(
            self.params.rounds, self.best_round + self.patience
        )

    def curve(self, error_name: str) -> DataFrame:
        """Return the learning curve: mean and population standard deviation of the fold errors per round."""

        def mean_and_std(errors: list[float]) -> tuple[float, float]:
            return statistics.fmean(errors), statistics.pstdev(errors)

        best_round = self.best_round
        rows = [
            (
                round_no,
                *mean_and_std(train_errors),
                *mean_and_std(validation_errors),
                round_no == best_round,
            )
            for round_no, (train_errors, validation_errors) in enumerate(
                zip(self._errors(0), self._errors(1)), 1
            )
        ]
        return create_small_dataframe(self.spark, rows, CURVE_SCHEMA.format(error_name))

    def held_out_prediction(self, fold: Column) -> Column:
        """Return each row's out-of-fold prediction at the best round."""
        return predict_by_fold(
            {
                fit.held_out: fit.model.first_rounds(self.best_round)
                for fit in self.fits
            },
            fold,
        )


class _GrowingTree:
    """The tree under construction for one fit and one output in the current round."""

    def __init__(self, number: int, fit: Fit, output: int):
        self.number = number
        self.fit = fit
        self.output = output
        self.nodes = [Node()]
        self.first_open = 0
        self.depth = 0
        self.row_key = make_random_key(fit.params.seed, fit.rounds_done)
        self.column_key = make_random_key(fit.params.seed, fit.rounds_done, output + 1)

    @property
    def open_nodes(self) -> range:
        return range(
            self.first_open,
            len(self.nodes) if self.depth < self.fit.params.max_depth else 0,
        )

    def request(self) -> OpenTree:
        fit = self.fit
        return OpenTree(
            self.number,
            self.output,
            Router.of(self.nodes, fit.matrix.features.names),
            self.first_open,
            fit.held_out,
            self.row_key,
            fit.params.row_share,
            self.column_key,
            fit.params.column_share,
            fit.params.min_child_weight,
            wants_loss=fit.held_out != NO_FOLD
            and self.output == 0
            and len(fit.errors) < fit.rounds_done,
        )

    def settle(self, node_id: int, sums, best: SplitCandidate | None) -> None:
        """Set an open node's value and, if a split was found, append its two children."""
        node = self.nodes[node_id] = leaf(sums, self.fit.params)
        if best:
            node.split, node.yes_child = best.split, len(self.nodes)
            self.nodes += [
                leaf(child_sums, self.fit.params)
                for child_sums in (best.yes_sums, sums - best.yes_sums)
            ]


def _deepen(
    matrix: TrainingMatrix,
    blocks: Blocks,
    trees: list[_GrowingTree],
    newest: list[FinishedTree],
) -> None:
    """Split the open nodes of all trees in a single pass over the data."""
    requests = [tree.request() for tree in trees]
    histograms = blocks.aggregate(
        partial(summarize, matrix.layout, requests, newest), Histograms.merge
    )
    open_nodes = [(tree, node_id) for tree in trees for node_id in tree.open_nodes]
    search = SplitSearch(histograms.totals, [tree.fit.params for tree, _ in open_nodes])
    for feature, runs in histograms.runs(matrix.layout).items():
        evaluate_splits = (
            search.offer_thresholds
            if matrix.layout.is_numeric(feature)
            else search.offer_indicators
        )
        evaluate_splits(
            matrix.features.names[feature],
            filter_by_column_sample(matrix.layout, requests, feature, runs),
        )
    for tree, request, losses in zip(trees, requests, histograms.losses.tolist()):
        tree.first_open, tree.depth = len(tree.nodes), tree.depth + 1
        if request.wants_loss:
            error_fn = matrix.layout.objective.error
            tree.fit.errors.append(
                tuple(
                    error_fn(loss / num_rows) if num_rows else None
                    for loss, num_rows in losses
                )
            )
    for index, (tree, node_id) in enumerate(open_nodes):
        tree.settle(node_id, histograms.totals[:, index], search.best.get(index))


def boost(
    *runs: Fit | CrossValidation, after_round: Callable[[], None] = lambda: None
) -> None:
    """Jointly train fits and cross-validations that share a training matrix until all are finished."""
    fits = [(run, fit) for run in runs for fit in run.fits]
    matrix = fits[0][1].matrix
    outputs = matrix.layout.objective.outputs

    def get_active_fits() -> dict[int, Fit]:
        active_run_ids = {id(run) for run in runs if not run.is_finished}
        return {
            fit_id: fit
            for fit_id, (run, fit) in enumerate(fits)
            if id(run) in active_run_ids
        }

    pending_trees = [
        FinishedTree(fit_id, index % outputs, Router.of(tree, matrix.features.names))
        for fit_id, fit in get_active_fits().items()
        for index, tree in enumerate(fit.trees)
    ]
    prepared_rounds = 0
    with matrix.blocks.fork() as blocks:
        while active := get_active_fits():
            if not prepared_rounds:
                samples = {
                    sample
                    for fit in active.values()
                    for sample in fit.next_samples(ROUNDS_PER_MARGIN_UPDATE)
                }
                blocks.update(
                    partial(
                        prepare_rounds,
                        matrix.layout,
                        list(active),
                        pending_trees,
                        samples,
                    )
                )
                pending_trees, prepared_rounds = [], ROUNDS_PER_MARGIN_UPDATE
            prepared_rounds -= 1
            trees = [
                _GrowingTree(fit_id, fit, output)
                for fit_id, fit in active.items()
                for output in range(outputs)
            ]
            _deepen(matrix, blocks, trees, pending_trees)

            # The first pass of a round computes the previous round's errors, which may trigger early stopping.
            active = get_active_fits()
            trees = [tree for tree in trees if tree.number in active]
            while growing_trees := [tree for tree in trees if tree.open_nodes]:
                _deepen(matrix, blocks, growing_trees, pending_trees)
            for tree in trees:
                tree.fit.trees.append(tree.nodes)
                pending_trees.append(
                    FinishedTree(
                        tree.number,
                        tree.output,
                        Router.of(tree.nodes, matrix.features.names),
                    )
                )
            after_round()


def fit_boosted(matrix: TrainingMatrix, params: BoostingParams) -> BoostedModel:
    fit = Fit(matrix, params)
    boost(fit)
    return fit.model


def fit_resumably(
    matrix: TrainingMatrix,
    params: BoostingParams,
    checkpoint_dir: str,
    save_every: int,
    stop_after: int | None = None,
) -> BoostedModel:
    """Fit a model, saving completed rounds to ``checkpoint_dir`` and resuming from its latest checkpoint.

    Sampling depends only on the seed and round, so the result matches an uninterrupted run.
    """
    checkpoints = CommitStore(matrix.spark, checkpoint_dir)
    fit = Fit(
        matrix, replace(params, rounds=min(params.rounds, stop_after or params.rounds))
    )
    if latest := checkpoints.latest():
        saved_model = BoostedModel.load(matrix.spark, latest)
        if saved_model.origin != fit.model.origin:
            raise ValueError(
                f"The rounds in {checkpoint_dir} were fitted on other data or with other parameters."
            )
        fit.trees = saved_model.first_rounds(fit.params.rounds).trees

    def checkpoint_if_due() -> None:
        if fit.is_finished or fit.rounds_done % save_every == 0:
            checkpoints.write_once(
                fit.rounds_done, partial(fit.model.save, matrix.spark)
            )

    boost(fit, after_round=checkpoint_if_due)
    return fit.model
