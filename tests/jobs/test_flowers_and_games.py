import pandas as pd
import pytest

from fitloom.plans.flowers import boosted
from fitloom.plans.flowers.profile import MEASUREMENTS, SPECIES
from fitloom.plans.games import forest
from fitloom.plans.games.encoding import FEATURES
from tests.support import assert_shares_sum_to_one, read

JOBS = (*forest.JOBS, *boosted.JOBS)


@pytest.fixture(scope="module")
def games(data) -> pd.DataFrame:
    return read(data, "games").set_index("game_id")


@pytest.fixture(scope="module")
def training_games(games) -> pd.DataFrame:
    return games[games.split == "train"].dropna()


def test_species_predictions_are_complete_and_accurate(runs, data):
    result = runs[boosted.predict_species]
    flowers = read(data, "flowers")
    probabilities = result[[f"prob_{species}" for species in SPECIES]]
    assert sorted(result.flower_id) == sorted(
        flowers.flower_id[flowers.split == "test"]
    )
    assert probabilities.sum(axis=1).to_numpy() == pytest.approx(1)
    assert ("prob_" + result.prediction == probabilities.idxmax(axis=1)).all()

    labelled = result[result.species.isin(SPECIES)]
    assert (labelled.prediction == labelled.species).mean() >= 0.9
    confusion = (
        runs[boosted.species_confusion].set_index(["species", "prediction"]).flowers
    )
    assert (
        confusion.to_dict()
        == labelled.value_counts(["species", "prediction"]).to_dict()
    )


def test_predict_species_writes_output_tables(runs):
    assert set(MEASUREMENTS) < set(
        runs.stored(boosted.predict_species, "predictions").columns
    )
    assert runs.stored(
        boosted.predict_species, "class_distribution"
    ).share.sum() == pytest.approx(1)
    assert_shares_sum_to_one(runs.stored(boosted.predict_species, "importance"))


def test_petal_features_dominate_gain_importance(runs):
    importance = runs[boosted.measurement_importance].set_index("feature")
    assert_shares_sum_to_one(importance)
    assert importance.splits.sum() <= 90
    assert importance.gain[["petal_length", "petal_width"]].sum() >= 0.85


def test_games_are_scored_unless_a_feature_is_missing_or_unseen(
    runs, games, training_games
):
    result = (
        runs[forest.predict_winners].set_index("game_id").join(games[list(FEATURES)])
    )
    is_scorable = result[list(FEATURES)].notna().all(axis=1) & result.opponent.isin(
        training_games.opponent
    )
    assert set(result.index) == {
        *training_games.index,
        *games.index[games.split == "test"],
    }
    assert (result.scorable == is_scorable).all() and (
        result.prob_win.notna() == is_scorable
    ).all()
    assert result.groupby(list(FEATURES)).prob_win.nunique().max() == 1

    train, test = (result[result.split == split] for split in ("train", "test"))
    assert (train.predicted_win == train.won).mean() >= 0.68
    assert (
        test.prob_win[test.opp_rank > 16].mean()
        - test.prob_win[test.opp_rank <= 16].mean()
        >= 0.15
    )


def test_out_of_bag_accuracy_is_within_expected_range(runs, training_games):
    confusion = runs[forest.oob_confusion]
    base_rate = training_games.won.value_counts(normalize=True).max()
    assert confusion.games.sum() == len(training_games)
    num_correct = confusion.games[confusion.won == confusion.predicted_win].sum()
    assert base_rate + 0.1 <= num_correct / len(training_games) < 0.8
    assert confusion.equals(runs.stored(forest.predict_winners, "out_of_bag_confusion"))


def test_expert2_has_negligible_feature_importance(runs):
    for table in (
        runs[forest.feature_importance],
        runs.stored(forest.predict_winners, "importance"),
    ):
        importance = table.set_index("feature")
        signal = importance.loc[["opp_rank", "expert1_pred_win"]]
        noise = importance.loc["expert2_pred_win"]
        assert (signal.accuracy_decrease > 0.025).all() and abs(
            noise.accuracy_decrease
        ) < 0.02
        assert (signal.gini_decrease > noise.gini_decrease).all()


def test_second_tree_node_counts_match_split_rules(runs, training_games):
    nodes = runs[forest.second_tree].set_index("node_id").sort_index()
    games_by_node = {1: training_games}
    for node in nodes.itertuples():
        games = games_by_node.pop(node.Index)
        assert 0 < node.games == len(games) and node.wins == games.won.sum()
        assert (node.feature is None) == (node.predicted_win is not None)
        if node.feature:
            values = games[node.feature]
            left_mask = (
                values.isin(node.left_levels)
                if node.feature == "opponent"
                else values <= node.split_point
            )
            games_by_node |= {
                node.left_child: games[left_mask],
                node.right_child: games[~left_mask],
            }
    assert not games_by_node
    full_forest_nodes = runs.stored(forest.predict_winners, "tree_nodes").sort_values(
        "node_id"
    )
    assert full_forest_nodes.games.tolist() == nodes.games.tolist()
