import numpy as np
import pandas as pd
import pytest

from fitloom.plans.darts import knn, linear, stacking, throws
from fitloom.plans.embeddings.knn import approximate_neighbours
from tests.support import fetch, read

JOBS = (
    *stacking.JOBS,
    *linear.JOBS,
    *throws.JOBS,
    knn.knn_meta_features,
    knn.classify_approximately,
    approximate_neighbours,
)


@pytest.fixture(scope="module")
def located(data) -> pd.DataFrame:
    throws_df = (
        read(data, "dart_throws")
        .dropna(subset=["x_coord", "y_coord"])
        .set_index("throw_id")
        .sort_index()
    )
    return throws_df.assign(
        distance=np.hypot(throws_df.x_coord, throws_df.y_coord), bias=1.0
    )


@pytest.fixture(scope="module")
def training(located) -> pd.DataFrame:
    return located[located.split == "train"].dropna()


def _margins(
    training: pd.DataFrame, weights: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    coefs = weights[["w_x", "w_y", "w_dist", "w_bias"]].to_numpy()
    scores = training[["x_coord", "y_coord", "distance", "bias"]].to_numpy() @ coefs.T
    return coefs, np.where(
        training.competitor.to_numpy()[:, None] == weights.competitor.to_numpy(),
        scores,
        -scores,
    )


def _assert_earliest_best_is_marked(grid: pd.DataFrame, expected_size: int) -> None:
    grid = grid.sort_values(grid.columns[0], ignore_index=True)
    assert grid.iloc[:, 0].tolist() == list(range(1, expected_size + 1))
    assert grid.index[grid.is_best].tolist() == [grid.score.idxmax()]


def test_stacked_models_beat_majority_class_baseline(runs, located, training):
    result = runs[stacking.stacked_ensemble]
    assert sorted(result.throw_id) == located.index[located.split == "test"].tolist()
    labelled = result.dropna()
    metrics = runs.stored(stacking.stacked_ensemble, "accuracies").set_index("model")
    for model in stacking.MODELS:
        accuracy = (labelled[f"pred_{model}"] == labelled.competitor).mean()
        assert (
            accuracy
            >= (labelled.competitor == training.competitor.mode()[0]).mean() + 0.15
        )
        assert metrics.accuracy[model] == pytest.approx(accuracy)


def test_stacked_ensemble_writes_grid_search_results(runs):
    for table, expected_size in (
        ("knn_grid", 30),
        ("svm_grid", 35),
        ("ensemble_grid", 18),
    ):
        _assert_earliest_best_is_marked(
            runs.stored(stacking.stacked_ensemble, table), expected_size
        )
    oof_predictions = runs.stored(stacking.stacked_ensemble, "out_of_fold_predictions")
    for table, column in (
        ("knn_grid", "meta_knn"),
        ("svm_grid", "meta_svm"),
        ("ensemble_grid", "pred_ensemble"),
    ):
        best_score = runs.stored(stacking.stacked_ensemble, table).score.max()
        assert _mean_fold_accuracy(oof_predictions, column) == pytest.approx(best_score)


def _mean_fold_accuracy(predictions: pd.DataFrame, column: str) -> float:
    return (
        (predictions[column] == predictions.competitor)
        .groupby(predictions.fold)
        .mean()
        .mean()
    )


def test_out_of_fold_accuracy_matches_best_meta_learner_score(runs, training):
    grid = runs[stacking.meta_learner_grid]
    result = runs[stacking.cv_predictions].sort_values("throw_id")
    _assert_earliest_best_is_marked(grid, 18)
    assert _mean_fold_accuracy(result, "pred_ensemble") == pytest.approx(
        grid.score.max()
    )
    assert _mean_fold_accuracy(result, "meta_knn") == pytest.approx(
        grid.score.max(), abs=0.015
    )
    assert _mean_fold_accuracy(result, "meta_svm") >= 0.72
    knn_features = runs[knn.knn_meta_features].sort_values("throw_id")[
        ["throw_id", "fold", "meta_knn"]
    ]
    assert result[knn_features.columns].values.tolist() == knn_features.values.tolist()
    assert len(runs.stored(stacking.cv_predictions, "out_of_fold_predictions")) == len(
        training
    )


def test_saved_stack_reproduces_tuned_ensemble_predictions(runs, spark, data):
    job = stacking.saved_stack_scoring
    columns = ["throw_id", *stacking.PREDICTIONS]
    expected = sorted(runs[stacking.stacked_ensemble][columns].values.tolist())
    assert sorted(runs[job][columns].values.tolist()) == expected
    assert runs[job].pred_fitted.equals(runs[job].pred_ensemble)
    assert set(runs[job].best_k) == set(
        runs.stored(stacking.stacked_ensemble, "knn_grid").query("is_best").k
    )
    unlabelled_df = throws.load_test_throws(spark, data).drop("competitor", "fold")
    predictions_df = stacking.StackModel.load(
        spark, runs.path(job, "model")
    ).with_predictions(unlabelled_df)
    assert sorted(fetch(predictions_df)[columns].values.tolist()) == expected


def test_best_svm_score_matches_out_of_fold_accuracy(runs, training):
    grid = runs[linear.svm_grid]
    predictions = runs.stored(linear.svm_grid, "out_of_fold_predictions")
    _assert_earliest_best_is_marked(grid, 35)
    assert sorted(predictions.throw_id) == training.index.tolist()
    fold_accuracies = (
        (predictions.prediction == predictions.competitor)
        .groupby(predictions.fold)
        .mean()
    )
    assert grid.score.max() == pytest.approx(fold_accuracies.mean())


def test_svm_objectives_match_returned_weights(runs, training):
    models = dict(list(runs[linear.svm_weights].groupby("model")))
    assert set(models) == {
        "l2_hinge",
        "l2_squared_hinge",
        "l1_squared_hinge",
        "crammer_singer",
    }
    for name, power in (
        ("l2_hinge", 1),
        ("l2_squared_hinge", 2),
        ("l1_squared_hinge", 2),
    ):
        weights, margins = _margins(training, models[name])
        penalty = (
            np.abs(weights).sum() if name.startswith("l1") else (weights**2).sum() / 2
        )
        assert models[name].objective.to_numpy() == pytest.approx(
            penalty + (np.maximum(1 - margins, 0) ** power).sum()
        )


def test_logistic_objectives_match_returned_weights(runs, training):
    result = runs[linear.logistic_weights]
    weights, margins = _margins(training, result)
    penalty = np.where(
        result.penalty == "l1",
        np.abs(weights).sum(axis=1),
        (weights**2).sum(axis=1) / 2,
    )
    assert len(result) == 12 * training.competitor.nunique()
    assert ((result.setting > 6) == (result.penalty == "l1")).all()
    assert result.objective.to_numpy() == pytest.approx(
        penalty + result.cost * np.logaddexp(0, -margins).sum(axis=0)
    )


def test_stratified_folds_preserve_class_proportions(runs, training):
    folds = runs[throws.stratified_folds]
    class_counts = pd.crosstab(folds.competitor, folds.fold)
    assert sorted(folds.throw_id) == training.index.tolist()
    assert class_counts.columns.tolist() == [1, 2, 3, 4, 5]
    assert (class_counts.max(axis=1) - class_counts.min(axis=1)).max() <= 1


def test_approximate_knn_predictions_closely_match_exact_knn(runs, located, training):
    def predict_exact_knn(throw: pd.Series) -> str:
        sq_distances = (training.x_coord - throw.x_coord) ** 2 + (
            training.y_coord - throw.y_coord
        ) ** 2
        return (
            training.competitor[sq_distances.sort_values(kind="stable").index[:30]]
            .value_counts(sort=False)
            .idxmax()
        )

    expected = located[located.split == "test"].apply(predict_exact_knn, axis=1)
    assert (
        runs[knn.classify_approximately].set_index("throw_id").prediction.sort_index()
        == expected
    ).mean() >= 0.98


def test_approximate_embedding_neighbours_have_exact_distances_and_high_recall(
    runs, data
):
    vectors = read(data, "embeddings").set_index("vec_id")
    pairs = runs[approximate_neighbours]
    points = np.stack(vectors.embedding.to_list()).astype(float)
    folds = vectors.index.to_numpy() % 5
    distances = np.where(
        folds[:, None] == folds,
        np.inf,
        np.linalg.norm(points[:, None] - points, axis=2),
    )
    query_idx, neighbour_idx = (
        vectors.index.get_indexer(pairs[name]) for name in ("vec_id", "neighbour_id")
    )
    assert pairs.distance.to_numpy() == pytest.approx(
        distances[query_idx, neighbour_idx]
    )
    assert (pairs.neighbour_rank == pairs.groupby("vec_id").distance.rank()).all()
    assert (
        distances[query_idx, neighbour_idx] <= np.sort(distances)[query_idx, 29]
    ).sum() >= 0.85 * 30 * len(vectors)
