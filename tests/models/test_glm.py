"""Test logistic regression against iteratively reweighted least squares (IRLS) on the full design matrix."""

import numpy as np
import pandas as pd
import pytest

from fitloom.models.glm import LogisticModel, NoUniqueOptimumError, fit_logistic
from tests.support import fetch

NUMERIC_FEATURES = ["x", "z"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"level": rng.choice(list("abcd"), 600, p=[0.6, 0.2, 0.1, 0.1])})
    pdf = pdf.assign(
        x=rng.integers(1, 5, 600), z=rng.normal(size=600), fold=np.arange(600) % 2 + 1
    )
    pdf["y"] = rng.logistic(size=600) < 0.5 * pdf.x - pdf.z + (pdf.level == "c") - 2
    pdf.loc[:5, ["level", "y"]] = ("always", True)
    pdf.loc[6:9, ["level", "y"]] = ("never", False)
    pdf.loc[10:20, "z"] = np.nan
    return pdf


@pytest.fixture(scope="module")
def fits(spark, rows):
    return fit_logistic(
        spark.createDataFrame(rows),
        "y",
        NUMERIC_FEATURES,
        "level",
        "b",
        held_out=[0, 1],
    )


@pytest.mark.parametrize("held_out", [0, 1])
def test_coefficients_standard_errors_and_deviances_match_irls(
    spark, rows, fits, held_out
):
    train = rows[rows.level.isin(list("abcd")) & (rows.fold != held_out)].dropna()
    design = np.column_stack(
        [
            np.ones(len(train)),
            train[NUMERIC_FEATURES],
            *(train.level == level for level in "acd"),
        ]
    )
    y, weights = train.y.to_numpy(float), np.zeros(6)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design @ weights))
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        weights += covariance @ design.T @ (y - p)

    coefficients = fetch(fits[held_out].coefficients(spark, "L"))
    assert coefficients.term.tolist() == ["(Intercept)", "x", "z", "La", "Lc", "Ld"]
    assert coefficients.estimate.to_numpy() == pytest.approx(weights)
    assert coefficients.std_error.to_numpy() == pytest.approx(
        np.sqrt(covariance.diagonal())
    )
    assert ((coefficients.p_value < 0.05) == (coefficients.importance > 1.96)).all()

    null_deviance, residual_deviance = (
        -2 * np.log(np.where(y, prob, 1 - prob)).sum() for prob in (y.mean(), p)
    )
    expected = (
        len(train),
        6,
        len(train) - 6,
        null_deviance,
        residual_deviance,
        residual_deviance + 12,
    )
    assert tuple(fits[held_out].summary(spark).first()) == pytest.approx(expected)


def test_loaded_model_handles_single_class_levels_unseen_levels_and_nulls(
    spark, fits, tmp_path
):
    fits[0].model.save(spark, str(tmp_path / "model"))
    model = LogisticModel.load(spark, str(tmp_path / "model"))
    cases = [
        ("always", 1, 0.0),
        ("never", 4, 0.0),
        ("always", None, 0.0),
        ("b", 2, 0.5),
        ("new", 2, 0.5),
    ]
    scored = model.with_probability(
        spark.createDataFrame(cases, "level string, x int, z double"), "p"
    )
    probabilities = {tuple(row[:3]): row.p for row in scored.collect()}
    always, never, incomplete, reference, unseen = map(probabilities.get, cases)
    assert model == fits[0].model
    assert (always, never, incomplete) == (1, 0, None)
    assert 0 < reference == unseen < 1


@pytest.mark.parametrize(
    ("x", "y"),
    [
        pytest.param("id % 2", "id % 3 = 0", id="number is fixed by the level"),
        pytest.param("id", "id > 30", id="complete separation"),
        pytest.param(
            "id % 3",
            "id % 3 = 2 or (id % 3 = 1 and id < 30)",
            id="separation but for one value",
        ),
        pytest.param("id", "id % 2 = 0", id="every level has one outcome"),
        pytest.param("int(null)", "id > 30", id="no complete rows"),
    ],
)
def test_fit_raises_without_unique_finite_optimum(spark, x, y):
    df = spark.range(60).selectExpr("string(id % 2) as level", f"{x} as x", f"{y} as y")
    with pytest.raises(NoUniqueOptimumError):
        fit_logistic(df, "y", ["x"], "level", "0")
