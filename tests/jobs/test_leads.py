import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fitloom.plans.leads import (
    baselines,
    boosted,
    comparison,
    csv_exchange,
    encoding,
    forest,
    logistic,
    upsert,
)
from fitloom.plans.leads.profile import overall_hit_ratio
from fitloom.plans.leads.rows import CONTACTS, load_distinct_updates
from fitloom.sources.outputs import CommitStore
from fitloom.streaming.leads import score_updates
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    assert_shares_sum_to_one,
    fetch,
    pairwise_auc,
    read,
    run,
)

RANKINGS = {
    "logistic": logistic.rank_leads,
    "forest": forest.rank_leads,
    "boosted": boosted.rank_leads,
}
JOBS = (
    *comparison.JOBS,
    *forest.JOBS,
    *boosted.JOBS,
    *logistic.JOBS,
    baselines.auc_by_area_code,
    baselines.approximate_rank,
    encoding.area_code_dummies,
    encoding.sparse_matrix,
    encoding.rare_type_basket,
    encoding.category_dictionaries,
    csv_exchange.load_lines,
    csv_exchange.rejected_lines,
    score_updates,
)


@pytest.fixture(scope="module")
def leads(data) -> pd.DataFrame:
    df = read(data, "leads").drop_duplicates("lead_id").set_index("lead_id")
    return df.assign(
        contact_code=_encode_contact(df), area_code=df.phone_number.str[:3]
    )


def _encode_contact(df: pd.DataFrame) -> pd.Series:
    return df.contact.map({name: code for code, name in enumerate(CONTACTS, 1)}).fillna(
        -1
    )


def _dense_logistic_scores(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.Series:
    """Score rows with a reference logistic regression fitted by Newton's method on a dense design matrix.

    Area codes with a single training label get that label as their score. Unseen codes score as the reference level.
    """
    rates = train_df.groupby("area_code").sale.mean().astype(float)
    fit_df = train_df[~train_df.area_code.map(rates).isin([0, 1])]
    codes = sorted(set(fit_df.area_code) - {"310"})

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(df)),
                df.contact_code,
                *(df.area_code == code for code in codes),
            ]
        )

    x = build_design_matrix(fit_df)
    weights = np.zeros(len(codes) + 2)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (fit_df.sale.to_numpy(float) - p)
        )
    probs = pd.Series(
        1 / (1 + np.exp(-build_design_matrix(test_df) @ weights)), test_df.index
    )
    return (
        test_df.area_code.map(rates[rates.isin([0, 1])])
        .fillna(probs)
        .where(test_df.contact_code > 0)
        .round(12)
    )


@pytest.mark.parametrize(
    ("model", "margin"), [("logistic", 0.0), ("forest", 0.04), ("boosted", 0.04)]
)
def test_ranking_jobs_rank_all_test_leads_beat_baseline_and_write_metrics(
    runs, leads, model, margin
):
    job = RANKINGS[model]
    test = leads[leads.split == "test"]
    ranking = runs[job].sort_values(["prob_sale", "lead_id"], ascending=[False, True])
    auc = pairwise_auc(ranking.prob_sale, ranking.sale)
    assert ranking.sale_rank.tolist() == list(range(1, len(test) + 1))
    assert runs.stored(job, "ranking").lead_id.tolist() == ranking.lead_id.tolist()
    assert ranking.prob_sale.isna().sum() == (
        (test.contact_code < 0).sum() if model == "logistic" else 0
    )
    assert auc > pairwise_auc(test.contact_code, test.sale) + margin
    assert runs.stored(job, "auc").auc.item() == pytest.approx(auc)
    assert (
        len(runs.stored(job, "roc_points"))
        == ranking.prob_sale[ranking.sale.notna()].nunique()
    )
    assert runs.stored(job, "hit_ratio").hit_ratio.item() == pytest.approx(
        leads.sale[leads.split == "train"].mean()
    )
    comparison_auc = runs[comparison.compare_models].set_index("model").auc[model]
    assert comparison_auc == pytest.approx(
        pairwise_auc(ranking.prob_sale.fillna(-1), ranking.sale)
    )


def test_scores_have_no_test_label_leakage(runs, spark, data, tmp_path):
    table = pq.read_table(f"{data}/leads.parquet")
    flipped_labels = pc.xor(table["sale"], pc.equal(table["split"], "test"))
    pq.write_table(
        table.drop_columns("sale").append_column("sale", flipped_labels)[::-1],
        tmp_path / "leads.parquet",
    )
    expected = runs[boosted.rank_leads].sort_values("sale_rank")
    actual = run(boosted.rank_leads, spark, tmp_path).sort_values("sale_rank")
    assert (
        expected[["lead_id", "prob_sale"]].values.tolist()
        == actual[["lead_id", "prob_sale"]].values.tolist()
    )


def test_logistic_model_excludes_reference_level_and_single_class_area_codes(
    runs, leads
):
    train_df = leads[
        (leads.split == "train") & leads.sale.notna() & (leads.contact_code > 0)
    ]
    fit_df = train_df[train_df.groupby("area_code").sale.transform("nunique") == 2]
    terms = {"(Intercept)", "Contact", *("AC" + fit_df.area_code)} - {"AC310"}
    assert set(runs[logistic.coefficients].term) == terms
    assert runs[logistic.fit_summary][["samples", "coefficients"]].values.tolist() == [
        [len(fit_df), len(terms)]
    ]
    folds = runs[logistic.cross_validation].set_index("fold")
    assert folds.samples.to_dict() == (train_df.index % 5 + 1).value_counts().to_dict()
    for fold, held_out in train_df.groupby(train_df.index % 5 + 1):
        scores = _dense_logistic_scores(train_df.drop(held_out.index), held_out)
        assert folds.auc[fold] == pytest.approx(
            pairwise_auc(scores, held_out.sale), abs=1e-5
        )


def test_streaming_scores_match_dense_solver(runs, leads, data):
    updates = (
        read(data, "lead_updates").drop_duplicates("update_id").sort_values("update_id")
    )
    updates = updates.assign(
        contact_code=_encode_contact(updates), area_code=updates.phone_number.str[:3]
    )
    train_df = leads[
        (leads.split == "train") & leads.sale.notna() & (leads.contact_code > 0)
    ]
    streaming_scores = runs[score_updates].sort_values("update_id").prob_sale.to_numpy()
    assert streaming_scores == pytest.approx(
        _dense_logistic_scores(train_df, updates).to_numpy(), nan_ok=True
    )


@pytest.mark.parametrize(
    ("job", "table", "same_as"),
    [
        (logistic.rank_leads, "coefficients", logistic.coefficients),
        (forest.rank_leads, "importance", forest.feature_importance),
        (boosted.rank_leads, "importance", boosted.feature_importance),
        (csv_exchange.load_lines, "quarantine", csv_exchange.rejected_lines),
        (
            encoding.category_dictionaries,
            "dictionaries",
            encoding.category_dictionaries,
        ),
    ],
)
def test_side_outputs_match_standalone_jobs(runs, job, table, same_as):
    stored = runs.stored(job, table)
    expected = runs[same_as]
    columns = list(runs[same_as].columns)
    sorted_dfs = (
        df[columns].sort_values(columns[:2], ignore_index=True)
        for df in (stored, expected)
    )
    assert len(expected) > 0
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False)


def test_stored_category_mapping_covers_all_training_business_types(runs, leads):
    counts = leads.type_of_business[leads.split == "train"].value_counts()
    expected = {
        name: name if count >= 2 else "Other_Val" for name, count in counts.items()
    } | {None: "NA_Val"}
    stored = runs.stored(encoding.rare_type_basket, "type_categories")
    assert dict(zip(stored.type_of_business, stored.category)) == expected


def test_importances_report_features_and_training_levels(runs, leads):
    importance = runs[boosted.feature_importance]
    assert_shares_sum_to_one(importance)
    assert (
        importance.gain[
            importance.feature.isin(["contact", "facebook_likes", "twitter_followers"])
        ].sum()
        > 0.33
    )
    assert set(importance.level[importance.feature == "area_code"]) <= set(
        leads.area_code[leads.split == "train"]
    )
    forest_df = runs[forest.feature_importance]
    assert (
        set(forest_df.feature) == set(forest.SPEC.features)
        and forest_df.gini_decrease.is_monotonic_decreasing
    )


def test_training_auc_is_monotonic_across_boosting_rounds(runs):
    auc_by_round = (
        runs[boosted.auc_by_round].set_index(["split", "round_no"]).auc.sort_index()
    )
    assert auc_by_round["train"].is_monotonic_increasing
    assert auc_by_round["train"].tolist() == sorted(
        runs.stored(boosted.rank_leads, "training_auc").auc
    )
    assert auc_by_round["test", 5] == pytest.approx(
        runs.stored(boosted.rank_leads, "auc").auc.item()
    )


def test_saved_boosted_model_scores_match_fitted_model(runs, data):
    updates = read(data, "lead_updates").drop_duplicates("update_id")
    scored = runs[boosted.saved_model_scoring].merge(
        updates, on=["update_id", "lead_id"], validate="1:1"
    )
    assert len(scored) == len(updates) and scored.prob_sale.equals(scored.prob_fitted)
    assert pairwise_auc(scored.prob_sale, scored.sale) > pairwise_auc(
        _encode_contact(scored), scored.sale
    )


def test_reloaded_forest_scores_match_fitted_model(runs, spark, data):
    job = forest.saved_forest_scoring
    updates = read(data, "lead_updates").drop_duplicates("update_id")
    model = forest.ForestLeadModel.load(spark, runs.path(job, "model"))
    rerun = fetch(
        model.with_probability(
            load_distinct_updates(spark, data, *forest.FEATURES), "again"
        )
    )
    scored = (
        runs[job]
        .merge(updates, on=["update_id", "lead_id"], validate="1:1")
        .merge(rerun[["update_id", "again"]])
    )
    assert len(scored) == len(updates) and scored.prob_sale.notna().all()
    assert scored.prob_sale.equals(scored.prob_fitted) and scored.prob_sale.equals(
        scored.again
    )
    assert (
        pairwise_auc(scored.prob_sale, scored.sale)
        > pairwise_auc(_encode_contact(scored), scored.sale) + 0.08
    )


def test_approximate_auc_and_ranks_are_close_to_exact_values(runs, leads):
    for row in runs[baselines.auc_by_area_code].itertuples():
        area_leads = leads[leads.area_code == row.area_code]
        assert row.positives + row.negatives == area_leads.sale.count()
        if row.positives and row.negatives:
            assert row.auc == pytest.approx(
                pairwise_auc(area_leads[row.feature].fillna(-1), area_leads.sale),
                abs=0.003,
            )
    ranks = runs[baselines.approximate_rank]
    assert ranks.share_above.to_numpy() == pytest.approx(
        1 - ranks.score.rank(method="max", pct=True), abs=0.0015
    )


def test_matrices_are_stored_with_column_names(runs, leads):
    train, test = (
        runs.stored(encoding.area_code_dummies, split) for split in ("train", "test")
    )
    codes = sorted(set(leads.area_code[leads.split == "train"]) - {"310"})
    assert (
        list(train.columns)
        == list(test.columns)
        == ["lead_id", *(f"AC{code}" for code in codes)]
    )
    names = runs.stored(encoding.sparse_matrix, "column_names")
    assert sorted(names.column_index) == list(
        range(1, runs[encoding.sparse_matrix].width[0] + 1)
    )


def test_upsert_is_idempotent_and_independent_of_batching(spark, odd_data, tmp_path):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "output")
    updates = tables["lead_updates"].sort_by([("changed_at", "descending")])
    pq.write_table(tables["leads"], tmp_path / "leads.parquet")
    for batch in (updates[:50], updates[50:], updates[20:70]):
        pq.write_table(batch, tmp_path / "lead_updates.parquet")
        merged = upsert.upsert_updates(spark, str(tmp_path), output_dir)
    assert_same_rows(merged.toArrow(), upsert.upsert_updates(spark, odd_data).toArrow())
    assert (
        overall_hit_ratio(spark, CommitStore(spark, f"{output_dir}/versions").latest())
        .first()
        .samples
        > 0
    )
