"""A random forest trained on grouped business types, area codes, extensions and counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fitloom.functions.codes import fill_missing_number
from fitloom.models.forest import Forest, ForestSpec, gini_importance
from fitloom.operators.levels import LevelDictionary, RareLevelBasket
from fitloom.plans.leads.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    fit_rare_type_grouper,
)
from fitloom.plans.leads.ranking import rank_and_evaluate
from fitloom.plans.leads.rows import SEED, load_distinct_leads, load_distinct_updates
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source
from fitloom.workspace import materialize

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
UNORDERED_FEATURES = ("type_category", "area_code", "extension")
SPEC = ForestSpec(
    "lead_id",
    "sale",
    (*UNORDERED_FEATURES, *NUMERIC_FEATURES),
    UNORDERED_FEATURES,
    trees=200,
    features_per_split=2,
    node_size=2,
    seed=SEED,
)

# No tree split includes this code, so levels unseen in training always take the right-hand branch.
UNSEEN_CODE = 0


@dataclass(frozen=True)
class ForestLeadModel:
    """A random forest and the category mappings used to encode its features."""

    basket: RareLevelBasket
    dictionary: LevelDictionary
    forest: Forest

    @classmethod
    def fit(cls, spark: SparkSession, source: Source) -> "ForestLeadModel":
        train_df = materialize(
            load_distinct_leads(spark, source, *FEATURES, "sale").filter(IS_TRAIN)
        )
        grouper = fit_rare_type_grouper(train_df)
        categorized_df = grouper.apply(train_df, "type_category")
        dictionary = LevelDictionary.fit(categorized_df, UNORDERED_FEATURES)
        return cls(
            grouper,
            dictionary,
            Forest.fit(_encode_features(categorized_df, dictionary), SPEC),
        )

    def save(self, path: str) -> None:
        self.basket.save(f"{path}/type_categories")
        self.dictionary.save(f"{path}/dictionaries")
        self.forest.save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestLeadModel":
        return cls(
            RareLevelBasket.load(spark, f"{path}/type_categories"),
            LevelDictionary.load(spark, f"{path}/dictionaries", UNORDERED_FEATURES),
            Forest.load(spark, f"{path}/forest"),
        )

    def with_probability(self, leads_df: DataFrame, output_col: str) -> DataFrame:
        """Add ``type_category`` and the fraction of trees voting for a sale. Requires the ``FEATURES`` columns."""
        categorized_df = self.basket.apply(
            leads_df.drop("type_category"), "type_category"
        ).drop("train_samples")
        encoded_df = materialize(
            _encode_features(
                categorized_df.withColumn("_given", struct(*categorized_df.columns)),
                self.dictionary,
            )
        )
        return self.forest.with_vote_share(encoded_df, output_col).select(
            "_given.*", output_col
        )


def _encode_features(
    categorized_df: DataFrame, dictionary: LevelDictionary
) -> DataFrame:
    imputed_df = categorized_df.withColumns(
        {name: fill_missing_number(col(name)) for name in NUMERIC_FEATURES}
    )
    return dictionary.encode(imputed_df).fillna(UNSEEN_CODE, UNORDERED_FEATURES)


def score_test_leads(
    spark: SparkSession, source: Source, model: ForestLeadModel
) -> DataFrame:
    test_df = load_distinct_leads(
        spark, source, *FEATURES, "company_name", "sale"
    ).filter(IS_TEST)
    return model.with_probability(test_df, "prob_sale")


def rank_leads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank the test leads by the fraction of trees that vote for a sale, and evaluate the ranking.

    Writes ``ranking``, ``roc_points``, ``auc``, ``hit_ratio`` and ``importance``.
    """
    model = ForestLeadModel.fit(spark, source)
    scored_df = score_test_leads(spark, source, model)
    return rank_and_evaluate(
        scored_df,
        source,
        Outputs(spark, output),
        importance=gini_importance(model.forest),
    )


def feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the forest's six features by mean decrease in Gini impurity."""
    return gini_importance(ForestLeadModel.fit(spark, source).forest).orderBy(
        "gini_decrease", ascending=False
    )


def saved_forest_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save and reload the fitted ``model``, then score the lead updates with both copies. Writes ``scores``."""
    outputs = Outputs(spark, output)
    fitted_model = ForestLeadModel.fit(spark, source)
    fitted_model.save(outputs.path("model"))
    loaded_model = ForestLeadModel.load(spark, outputs.path("model"))
    updates_df = load_distinct_updates(spark, source, *FEATURES)
    scored_df = loaded_model.with_probability(
        fitted_model.with_probability(updates_df, "prob_fitted"), "prob_sale"
    )
    return outputs.write(
        "scores",
        scored_df.select(
            "update_id", "lead_id", "type_category", "prob_fitted", "prob_sale"
        ),
    )


JOBS = (rank_leads, feature_importance, saved_forest_scoring)
