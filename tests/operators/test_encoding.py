import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.functions.vectors import bin_index
from fitloom.operators import levels
from fitloom.operators.levels import LevelDictionary, RareLevelBasket
from fitloom.operators.metrics import best_score_index, mean_fold_accuracy
from fitloom.operators.target_encoding import TargetEncoder


def test_reloaded_dictionary_preserves_encoding_and_maps_unseen_levels_to_null(
    spark, tmp_path
):
    train_df = spark.createDataFrame(
        [("b", "x"), (None, "x"), ("a", "y")], "kind string, area string"
    )
    test_df = spark.createDataFrame(
        [(1, None, "y"), (2, "b", None), (3, "new", "x")],
        "id int, kind string, area string",
    )
    LevelDictionary.fit(train_df, ["kind", "area"]).save(str(tmp_path / "levels"))
    loaded = LevelDictionary.load(spark, str(tmp_path / "levels"), ["kind", "area"])
    assert loaded.sizes == {"kind": 3, "area": 2}
    assert sorted(loaded.encode(test_df).collect()) == [
        (1, 1, 2),
        (2, 3, None),
        (3, None, 1),
    ]
    assert sorted(loaded.encode(test_df, "column_index").collect()) == [
        (1, 1, 5),
        (2, 3, None),
        (3, None, 4),
    ]


def test_null_maps_to_other_category_when_unseen_in_training(spark):
    encoder = RareLevelBasket.fit(
        spark.createDataFrame([("a",), ("a",), ("b",)], "kind string"),
        "kind",
        min_samples=2,
    )
    test_df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "kind string")
    categories = dict(
        encoder.apply(test_df, "category").select("kind", "category").collect()
    )
    assert categories == {
        "a": "a",
        "b": "Other_Val",
        "c": "Other_Val",
        None: "Other_Val",
    }


def test_out_of_fold_encoding_has_no_target_leakage_from_rounding(spark):
    df = spark.createDataFrame(
        [(1, 1, 1e30), (1, 2, 0.1), (1, 3, 0.3), (2, 4, 5.0)],
        "city int, fold int, y double",
    )
    encoded_df = TargetEncoder.fit(df, ["city"], "y", folds=5).encode(
        df, out_of_fold=True
    )
    stats_by_fold = {
        row.fold: (row.city_count, row.city_avg) for row in encoded_df.collect()
    }
    assert stats_by_fold[1] == (2, 0.2)
    assert stats_by_fold[4] == (None, None)


def test_sorted_levels_raises_when_cardinality_exceeds_limit(spark):
    spark = spark.newSession()
    spark.conf.set(levels.MAX_COLLECTED_LEVELS_SETTING, "5")
    assert len(levels.sorted_levels(spark.range(5), "id")) == 5
    with pytest.raises(ValueError, match="more than 5 values of id"):
        levels.sorted_levels(spark.range(6), "id")


@pytest.mark.parametrize("cut_count", [0, 1, 7, 8])
def test_bin_index_counts_edges_at_or_below_value(spark, cut_count):
    bin_edges = [float(n) for n in range(cut_count)]
    values = [-math.inf, -0.5, 0.0, 3.0, 6.5, 7.0, math.inf]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None, math.nan]], "value double"
    )
    bins = [row[0] for row in df.select(bin_index(col("value"), bin_edges)).collect()]
    assert bins == [*np.searchsorted(bin_edges, values, side="right"), None, None]


def test_equal_mean_accuracies_tie_exactly_and_first_is_selected():
    scores = [
        mean_fold_accuracy(zip(num_correct, [10, 10, 10, 0]))
        for num_correct in ([3, 2, 1, 0], [1, 2, 3, 0])
    ]
    assert scores[0] == scores[1]
    assert best_score_index(scores) == 0
