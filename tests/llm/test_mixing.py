"""Test mixture targets against a reference budget allocation, and sampling rates against the optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from fitloom.llm.columns import word_count
from fitloom.llm.mixing import STRATUM_SLACK, Mixture, round_robin_weights
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_edge_case_documents,
)
from tests.support import fetch

SOURCES = ["B", "a", "b", "c", "é", None]


def _fit(docs, size=None, budget: float = 1.5) -> Mixture:
    return Mixture.fit(
        docs,
        col("size") if size is None else size,
        round_robin_weights((5, 2, 1)),
        budget,
        2,
        "lang",
    )


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate rows with a skewed source distribution and languages correlated with the source."""
    rng, n_rows = np.random.default_rng(0), 6000
    source = rng.choice(6, n_rows, p=[0.05, 0.15, 0.35, 0.25, 0.1, 0.1])
    lang = np.where(
        rng.random(n_rows) < 0.2 + 0.3 * (source == 2),
        "fr",
        rng.choice(["en", "en", None], n_rows),
    )
    sizes = rng.lognormal(4, 1, n_rows).astype(int)
    return pd.DataFrame(
        {
            "doc_id": range(n_rows),
            "source": np.array(SOURCES)[source],
            "lang": lang,
            "size": sizes,
        }
    )


@pytest.fixture(scope="module")
def mixture(spark, rows) -> Mixture:
    return _fit(spark.createDataFrame(rows), budget=0.9)


@pytest.fixture(scope="module")
def plan(spark, rows, mixture) -> pd.DataFrame:
    plan_pdf = fetch(mixture.with_copies(spark.createDataFrame(rows))).sort_values(
        "doc_id", ignore_index=True
    )
    return plan_pdf.assign(
        expected=plan_pdf.rate * plan_pdf["size"],
        taken=plan_pdf.copies * plan_pdf["size"],
    ).fillna("ÿ")


def test_targets_allocate_budget_by_weight_up_to_cap(plan):
    sources = plan.groupby("source").agg(
        size=("size", "sum"), target=("target", "first")
    )
    weights = np.array([5, 2, 1, 5, 2, 1])
    is_capped = np.zeros(6, bool)
    for _ in sources.index:
        remaining_budget = (
            0.9 * sources["size"].sum() - 2 * sources["size"][is_capped].sum()
        )
        targets = np.where(
            is_capped,
            2 * sources["size"],
            remaining_budget * weights / weights[~is_capped].sum(),
        )
        is_capped |= targets > 2 * sources["size"].to_numpy()
    assert is_capped.any() and sources.target.to_numpy() == pytest.approx(targets)


def test_rates_meet_source_targets_and_approximately_preserve_language_shares(
    plan, mixture
):
    by_source = plan.groupby("source")
    by_lang = plan.groupby("lang")
    assert by_source.expected.sum().to_numpy() == pytest.approx(
        by_source.target.first().to_numpy(), rel=1e-5
    )
    tilts = np.array([mixture.stratum_tilts[lang] for lang in ("en", "fr", None)])
    lang_targets = 0.9 * by_lang["size"].sum()
    balanced_ratios = by_lang.expected.sum() / lang_targets
    assert balanced_ratios.to_numpy() == pytest.approx(
        1 - STRATUM_SLACK * tilts, rel=1e-5
    )
    unbalanced_ratios = (plan["size"] * plan.target / plan.source_size).groupby(
        plan.lang
    ).sum() / lang_targets
    assert (
        abs(balanced_ratios["fr"] - 1) < 0.02 and abs(unbalanced_ratios["fr"] - 1) > 0.2
    )


def test_rounding_error_is_at_most_half_the_largest_document(plan):
    by_source = plan.groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (plan.copies - plan.rate).abs().max() < 1 and plan.copies.between(0, 2).all()
    assert plan.groupby("lang").taken.sum().to_numpy() == pytest.approx(
        plan.groupby("lang").expected.sum(), rel=0.08
    )


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    sizes = [*[600] * 20, *range(10, 400, 10)]
    rows = [
        (100 * n + i, f"s{n}", "en", size)
        for n in range(12)
        for i, size in enumerate(sizes)
    ]
    docs = spark.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "source", "lang", "size"])
    )
    plan_df = _fit(docs, budget=0.7).with_copies(docs)
    errors = (
        plan_df.groupBy("source")
        .agg(expr("abs(sum(size * copies) - max(target))"))
        .collect()
    )
    assert max(error for _, error in errors) <= 20


def test_plan_is_deterministic_across_partitionings(spark_at_scale, rows, plan):
    docs = spark_at_scale.createDataFrame(rows[::-1]).repartition(5)
    assert (
        fetch(_fit(docs, budget=0.9).with_copies(docs))
        .sort_values("doc_id")
        .copies.tolist()
        == plan.copies.tolist()
    )


def test_source_targets_take_precedence_over_language_shares(spark, rows, caplog):
    docs = spark.createDataFrame(
        rows.assign(lang=rows.source.where(rows.doc_id % 50 > 0, "a"))
    )
    plan_pdf = fetch(_fit(docs, budget=0.9).with_copies(docs)).fillna("ÿ")
    expected = (plan_pdf.rate * plan_pdf["size"]).groupby(plan_pdf.source).sum()
    assert expected.to_numpy() == pytest.approx(
        plan_pdf.groupby("source").target.first().to_numpy(), rel=1e-5
    )
    assert "not converged" not in caplog.text


def test_upsampling_edge_case_rows_preserves_all_columns(spark, capsys):
    docs = make_edge_case_documents(spark).withColumn("copies", lit("own"))
    mixture = _fit(docs, word_count("text"))
    mixed_df = mixture.mix(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert mixed_df.count() == fetch(mixture.with_copies(docs)).copies.sum() > 0
    assert_extra_columns_preserved(mixed_df)
    assert_no_python_udfs(mixed_df, capsys)


@pytest.mark.parametrize("condition", ["false", "nvl(text, '') = ''"])
def test_mix_is_empty_when_input_has_no_tokens(spark, condition):
    docs = make_edge_case_documents(spark).where(condition)
    assert _fit(docs, col("n_chars")).mix(docs).count() == 0
