"""Test distributed boosting against a reference implementation that evaluates every split on the raw rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.models import blocks
from fitloom.models.boosting import (
    BoostedModel,
    BoostingParams,
    CrossValidation,
    Features,
    Fit,
    Logistic,
    Softmax,
    SquaredError,
    TrainingMatrix,
    boost,
    fit_boosted,
    fit_resumably,
    training,
)
from fitloom.models.boosting import matrix as matrix_module
from fitloom.models.boosting.candidates import Candidates, Runs
from fitloom.models.boosting.splits import SplitSearch
from tests.support import fetch

FEATURES = Features(
    numeric=("a", "b"), indicators={"narrow": 4, "wide": 900, "wider": 5000}
)
PARAMS = BoostingParams(rounds=3, max_depth=3, learning_rate=0.5)
SUBSAMPLED_PARAMS = replace(
    PARAMS, rounds=10, max_depth=2, row_share=0.7, column_share=0.8, seed=5
)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Build data with informative missing values, a skewed high-cardinality feature and high-impact rare levels."""
    rng, size = np.random.default_rng(0), 1500
    pdf = pd.DataFrame(
        {
            "id": np.arange(size),
            "fold": np.arange(size) % 3 + 1,
            "a": np.where(rng.random(size) < 0.2, np.nan, rng.integers(0, 30, size)),
            "b": rng.normal(size=size).round(1),
            "narrow": pd.array(
                np.where(rng.random(size) < 0.1, None, rng.integers(1, 5, size)),
                "Int64",
            ),
            "wide": np.where(
                rng.random(size) < 0.4, 450, rng.integers(1, 90, size) * 10
            ),
            "wider": rng.integers(1, 50, size) * 100,
        }
    )
    signal = (
        pdf.a.fillna(40) / 20 + (pdf.narrow == 2).fillna(False) + 2 * (pdf.wide == 450)
    )
    signal += (
        9 * pdf.wide.isin([70, 880]) - 7 * (pdf.wider == 1300) + rng.normal(size=size)
    )
    signal = signal.astype(float)
    return pdf.assign(
        number=1000 + signal, flag=signal > 2, kind=np.digitize(signal, [1.5, 3]) + 1
    )


@pytest.fixture(scope="module")
def matrix(spark, rows):
    with TrainingMatrix(
        spark.createDataFrame(rows), "id", "number", FEATURES, SquaredError(), "fold"
    ) as prepared:
        yield prepared


def _all_splits(rows: pd.DataFrame) -> np.ndarray:
    splits = []
    for name in FEATURES.numeric:
        for value in rows[name].dropna().unique():
            splits += [rows[name] <= value, ~(rows[name] > value)]
    for name in FEATURES.indicators:
        splits += [
            (rows[name] == level).fillna(False)
            for level in rows[name].dropna().unique()
        ]
    return np.array(splits, bool)


def _reference_tree(
    splits, gradient, weight, in_node, params: BoostingParams, depth: int = 0
) -> np.ndarray:
    def soft_threshold(total):
        return np.sign(total) * np.maximum(np.abs(total) - params.l1_penalty, 0)

    def score(mask):
        return soft_threshold(mask @ gradient) ** 2 / np.maximum(
            mask @ weight + params.l2_penalty, 1e-300
        )

    leaf = (
        in_node
        * -params.learning_rate
        * soft_threshold(in_node @ gradient)
        / (in_node @ weight + params.l2_penalty)
    )
    if depth == params.max_depth:
        return leaf
    yes, no = splits & in_node, ~splits & in_node
    is_valid = np.minimum(yes @ weight, no @ weight) >= params.min_child_weight
    gains = (score(yes) + score(no) - score(in_node)) * is_valid
    if gains.max() <= params.min_gain + 1e-9:
        return leaf
    return sum(
        _reference_tree(
            splits, gradient, weight, side[gains.argmax()], params, depth + 1
        )
        for side in (yes, no)
    )


def _reference_boosting(
    rows: pd.DataFrame, label: str, params: BoostingParams
) -> np.ndarray:
    targets, inverse_link, hessian = {
        "number": (
            rows[["number"]].to_numpy(),
            lambda m: m + rows.number.mean(),
            np.ones_like,
        ),
        "flag": (
            rows[["flag"]].to_numpy(),
            lambda m: 1 / (1 + np.exp(-m)),
            lambda p: p * (1 - p),
        ),
        "kind": (
            np.eye(3)[rows.kind - 1],
            lambda m: np.exp(m) / np.exp(m).sum(1)[:, None],
            lambda p: 2 * p * (1 - p),
        ),
    }[label]
    splits = _all_splits(rows)
    margins = np.zeros(targets.shape)
    root_mask = np.ones(len(rows), bool)
    for _ in range(params.rounds):
        gradient_pairs = zip(
            (inverse_link(margins) - targets).T, hessian(inverse_link(margins)).T
        )
        margins += np.column_stack(
            [
                _reference_tree(splits, *pair, root_mask, params)
                for pair in gradient_pairs
            ]
        )
    return inverse_link(margins).squeeze()


def _collect_predictions(spark, rows: pd.DataFrame, prediction) -> np.ndarray:
    scored = fetch(
        spark.createDataFrame(rows).select("id", prediction.alias("prediction"))
    )
    return np.stack(scored.sort_values("id").prediction.to_list())


@pytest.mark.parametrize(
    ("label", "objective", "params"),
    [
        ("number", SquaredError(), replace(PARAMS, rounds=10)),
        (
            "number",
            SquaredError(),
            replace(PARAMS, l1_penalty=4.0, min_child_weight=15.0, min_gain=60.0),
        ),
        ("flag", Logistic(), replace(PARAMS, l2_penalty=0.0, max_depth=4)),
        ("kind", Softmax(3), replace(PARAMS, max_depth=2)),
        (
            "number",
            SquaredError(),
            replace(PARAMS, rounds=2, max_depth=7, min_child_weight=8.0),
        ),
    ],
)
def test_predictions_match_exhaustive_search(
    spark, rows, monkeypatch, label, objective, params
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 400)
    monkeypatch.setattr(matrix_module, "DENSE_VALUES", 40)
    with TrainingMatrix(
        spark.createDataFrame(rows), "id", label, FEATURES, objective
    ) as matrix:
        model = fit_boosted(matrix, params)
    assert _collect_predictions(spark, rows, model.predict()) == pytest.approx(
        _reference_boosting(rows, label, params), abs=1e-5
    )


def test_split_search_is_exact_for_high_cardinality_numeric_feature(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 1500)
    rng = np.random.default_rng(1)
    pdf = pd.concat([rows] * 4, ignore_index=True)
    pdf = pdf.assign(
        id=pdf.index,
        b=np.where(rng.random(len(pdf)) < 0.1, np.nan, rng.normal(size=len(pdf))),
    )
    pdf["number"] += 8 * np.sin(3 * pdf.b.fillna(0.5))
    params = replace(PARAMS, rounds=1, max_depth=2, min_child_weight=30.0)
    with TrainingMatrix(
        spark.createDataFrame(pdf), "id", "number", FEATURES, SquaredError()
    ) as matrix:
        model = fit_boosted(matrix, params)
    assert pdf.b.nunique() > 5000 and model.trees[0][0].split.feature == "b"
    expected = _reference_boosting(pdf, "number", params)
    assert _collect_predictions(spark, pdf, model.predict()) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    ("x", "point"), [("id", 19_989.5), ("1 + id * 1e-12", 1 + 19_989.5e-12)]
)
def test_finds_split_in_upper_tail_regardless_of_value_spacing(spark, x, point):
    df = spark.range(20_000).selectExpr(
        "id", f"{x} as x", "if(id >= 19990, 1000, 0) as y"
    )
    with TrainingMatrix(
        df, "id", "y", Features(numeric=("x",)), SquaredError()
    ) as matrix:
        model = fit_boosted(
            matrix,
            BoostingParams(rounds=1, max_depth=1, learning_rate=1.0, l2_penalty=0.0),
        )
    assert model.trees[0][0].split.split_point == pytest.approx(point, rel=1e-15, abs=0)
    assert df.agg(F.max(F.abs(model.predict() - col("y")))).first()[0] < 1e-4


def test_levels_below_min_child_weight_do_not_mask_best_valid_split(spark):
    label_counts = dict.fromkeys(range(1, 301), (3, 3)) | {
        100: (3, 0),
        150: (3, 1),
        200: (52, 48),
    }
    records = [
        (level, i < n_pos)
        for level, (n_pos, n_neg) in label_counts.items()
        for i in range(n_pos + n_neg)
    ]
    df = spark.createDataFrame(
        pd.DataFrame(records, columns=["level", "y"]).reset_index()
    )
    with TrainingMatrix(
        df, "index", "y", Features(indicators={"level": 5000}), Logistic()
    ) as matrix:
        (tree,) = fit_boosted(
            matrix, replace(PARAMS, rounds=1, max_depth=1, l2_penalty=0.0)
        ).trees
    assert matrix.layout.wide and tree[0].split.level_index == 150


def test_histogram_and_sorted_layouts_give_same_trees_on_long_tailed_data(
    spark, monkeypatch
):
    rng, size = np.random.default_rng(2), 4000
    level = np.minimum(rng.zipf(1.3, size), 900)
    count = np.minimum(rng.zipf(1.2, size), 900)
    probability = 0.7 * rng.random(901)[level] + 0.3 * (count > 4)
    pdf = pd.DataFrame({"level": level, "count": np.where(count == 2, np.nan, count)})
    pdf["y"] = rng.random(size) < probability
    params = replace(SUBSAMPLED_PARAMS, rounds=3, max_depth=8, l2_penalty=0.0)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 1500)

    def fit_trees(dense_values: int):
        monkeypatch.setattr(matrix_module, "DENSE_VALUES", dense_values)
        df = spark.createDataFrame(pdf.reset_index())
        features = Features(("count",), {"level": 900})
        with TrainingMatrix(df, "index", "y", features, Logistic()) as matrix:
            assert len(matrix.layout.wide) == (0 if dense_values else 2)
            return fit_boosted(matrix, params).trees

    assert fit_trees(0) == fit_trees(1000)


def test_model_is_independent_of_row_order_and_block_size(
    spark_at_scale, rows, matrix, monkeypatch
):
    expected = fit_boosted(matrix, replace(SUBSAMPLED_PARAMS, rounds=3))
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 300)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
    shuffled_df = spark_at_scale.createDataFrame(
        rows.sample(frac=1, random_state=1)
    ).repartition(3)
    with TrainingMatrix(
        shuffled_df, "id", "number", FEATURES, SquaredError()
    ) as shuffled_matrix:
        assert (
            fit_boosted(shuffled_matrix, replace(SUBSAMPLED_PARAMS, rounds=3)).trees
            == expected.trees
        )


def test_subsampling_respects_row_share_each_round_on_skewed_data(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 101) as x", "id % 7 as y"
    )
    with TrainingMatrix(
        df, "id", "y", Features(numeric=("x",)), SquaredError()
    ) as matrix:
        covers = [
            tree[0].cover
            for tree in fit_boosted(
                matrix, replace(PARAMS, max_depth=1, row_share=0.9)
            ).trees
        ]
    assert covers == pytest.approx([18_000] * 3, rel=0.01)
    assert len(set(covers)) > 1


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(400).selectExpr("id", "0 as x", "1 as y")
    with TrainingMatrix(
        df, "id", "y", Features(numeric=("x",)), SquaredError()
    ) as matrix:
        trees = fit_boosted(
            matrix, replace(PARAMS, rounds=60, max_depth=1, row_share=0.5)
        ).trees
    covers = np.array([tree[0].cover for tree in trees])
    assert covers.mean() == pytest.approx(400 * 0.5, abs=4)
    assert covers.std() == pytest.approx((400 * 0.5 * 0.5) ** 0.5, rel=0.3)


def test_cross_validation_metrics_match_held_out_predictions(spark, rows, matrix):
    params = replace(PARAMS, rounds=60, learning_rate=1.0)
    cv = CrossValidation(matrix, params, patience=2, folds=(1, 2, 3))
    final_fit = Fit(matrix, PARAMS)
    boost(cv, final_fit)
    curve = fetch(cv.curve("rmse"))
    squared_errors = (
        _collect_predictions(spark, rows, cv.held_out_prediction(col("fold")))
        - rows.number
    ) ** 2
    fold_rmse = np.sqrt(squared_errors.groupby(rows.fold).mean())

    (best,) = curve[curve.is_best].itertuples()
    assert (best.test_rmse_mean, best.test_rmse_std) == pytest.approx(
        (fold_rmse.mean(), fold_rmse.std(ddof=0))
    )
    assert best.test_rmse_mean == curve.test_rmse_mean.min()
    assert curve.round_no.tolist() == list(range(1, best.round_no + 3))
    assert [fit.trees[0][0].cover for fit in cv.fits] == [1000] * 3
    assert final_fit.trees == fit_boosted(matrix, PARAMS).trees


def test_fit_resumes_from_checkpoint_without_refitting_saved_rounds(
    spark, rows, matrix, tmp_path, monkeypatch
):
    expected = fit_boosted(matrix, SUBSAMPLED_PARAMS)
    checkpoint_dir = str(tmp_path)
    original_deepen = training._deepen
    fitted_rounds = set()
    crash_rounds = [6]

    def deepen_or_crash(matrix, blocks, trees, newest):
        if trees[0].fit.rounds_done in crash_rounds:
            raise ConnectionError(crash_rounds.pop())
        fitted_rounds.add(trees[0].fit.rounds_done)
        original_deepen(matrix, blocks, trees, newest)

    monkeypatch.setattr(training, "_deepen", deepen_or_crash)
    with pytest.raises(ConnectionError):
        fit_resumably(matrix, SUBSAMPLED_PARAMS, checkpoint_dir, save_every=4)
    fitted_rounds.clear()
    resumed = fit_resumably(matrix, SUBSAMPLED_PARAMS, checkpoint_dir, save_every=4)

    assert fitted_rounds == set(range(4, 10))
    assert resumed.node_table(spark).collect() == expected.node_table(spark).collect()
    with pytest.raises(ValueError, match="other parameters"):
        fit_resumably(
            matrix, replace(SUBSAMPLED_PARAMS, seed=6), checkpoint_dir, save_every=4
        )


def test_cache_eviction_during_fit_does_not_change_model(
    spark, rows, matrix, monkeypatch
):
    def drop_cached_blocks() -> None:
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    expected = fit_boosted(matrix, SUBSAMPLED_PARAMS)
    monkeypatch.setattr(training, "ROUNDS_PER_MARGIN_UPDATE", 1)
    fit = Fit(matrix, SUBSAMPLED_PARAMS)
    boost(fit, after_round=drop_cached_blocks)
    assert fit.trees == expected.trees


def test_save_load_round_trip_preserves_predictions(spark, rows, matrix, tmp_path):
    model = fit_boosted(matrix, PARAMS)
    model.save(spark, str(tmp_path / "model"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model"))
    assert (
        _collect_predictions(spark, rows, loaded.predict())
        == _collect_predictions(spark, rows, model.predict())
    ).all()


def test_constant_labels_and_all_null_features_produce_no_splits(spark):
    df = spark.range(5).selectExpr(
        "id", "double(null) as x", "bigint(null) as level", "3.0 as y"
    )
    with TrainingMatrix(
        df, "id", "y", Features(("x",), {"level": 1000}), SquaredError()
    ) as matrix:
        model = fit_boosted(matrix, PARAMS)
    assert df.select(model.predict()).distinct().collect() == [(3.0,)]
    assert model.importance(spark).count() == 0


def test_training_without_labels_fails(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingMatrix(
            spark.range(3).selectExpr("id", "double(null) as y"),
            "id",
            "y",
            Features(("id",)),
            Logistic(),
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.booleans(), st.integers(-9, 9), st.integers(1, 12)),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 4),
    st.booleans(),
    st.tuples(st.integers(-30, 30), st.integers(0, 3)),
    st.sampled_from([0.0, 0.5, 1.0, 2.5]),
    st.sampled_from([0.0, 1.0]),
)
def test_pruning_preserves_best_valid_split(
    cells, block_count, is_numeric, missing, min_weight, l2_penalty
):
    is_new_value, gradient, scaled_weight = np.array(cells, float).T
    runs = Runs(
        np.zeros(len(cells), int),
        *[np.cumsum(is_new_value) + 1] * 2,
        gradient,
        scaled_weight / 4,
    )
    totals = np.array(
        [[gradient.sum() + missing[0] * missing[1]], [runs.weight.sum() + missing[1]]]
    )

    def find_best_splits(candidate_runs: Runs) -> list:
        search = SplitSearch(
            totals,
            [replace(PARAMS, min_child_weight=min_weight, l2_penalty=l2_penalty)],
        )
        (search.offer_thresholds if is_numeric else search.offer_indicators)(
            "x", candidate_runs
        )
        return [choice.split for choice in search.best.values()]

    block_runs = [
        Runs.joined([runs.take(part)])
        for part in np.array_split(np.arange(len(cells)), block_count)
    ]
    pruned = Candidates.merge(
        [
            Candidates(part, is_numeric, np.array([min_weight])).pruned()
            for part in block_runs
        ]
    )
    assert find_best_splits(pruned.runs) == find_best_splits(Runs.joined([runs]))


@pytest.mark.parametrize("is_numeric", [False, True])
def test_pruning_retains_few_candidates_per_block(is_numeric):
    rng, size = np.random.default_rng(3), 200_000
    values = np.arange(1.0, size + 1)
    runs = Runs(
        np.zeros(size, int),
        values,
        values,
        rng.normal(size=size),
        rng.integers(1, 40, size) / 4,
    )
    assert len(Candidates(runs, is_numeric, np.ones(1)).pruned().runs.node) < 100
