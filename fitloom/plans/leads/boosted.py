"""Gradient-boosted trees trained on the sparse lead feature matrix."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, struct

from fitloom.models.boosting import (
    BoostedModel,
    BoostingParams,
    Features,
    Logistic,
    TrainingMatrix,
    fit_boosted,
)
from fitloom.operators.levels import LevelDictionary
from fitloom.operators.ranking import exact_auc
from fitloom.plans.leads.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    fit_dictionary,
)
from fitloom.plans.leads.ranking import rank_and_evaluate
from fitloom.plans.leads.rows import SEED, load_distinct_leads, load_distinct_updates
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source
from fitloom.workspace import run_concurrently, materialize

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
PARAMS = BoostingParams(
    rounds=5,
    max_depth=10,
    learning_rate=0.3,
    l2_penalty=0.0,
    row_share=0.75,
    column_share=0.75,
    seed=SEED,
)


@dataclass(frozen=True)
class BoostedLeadModel:
    """A boosted tree ensemble and the category dictionaries used to encode its features."""

    dictionary: LevelDictionary
    trees: BoostedModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "BoostedLeadModel":
        dictionary = fit_dictionary(train_df)
        features = Features(NUMERIC_FEATURES, dictionary.sizes)
        with TrainingMatrix(
            dictionary.encode(train_df), "lead_id", "sale", features, Logistic()
        ) as matrix:
            return cls(dictionary, fit_boosted(matrix, PARAMS))

    def save(self, spark: SparkSession, path: str) -> None:
        self.dictionary.save(f"{path}/dictionaries")
        self.trees.save(spark, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedLeadModel":
        dictionary = LevelDictionary.load(
            spark, f"{path}/dictionaries", CATEGORICAL_FEATURES
        )
        return cls(dictionary, BoostedModel.load(spark, f"{path}/trees"))

    def with_probability(self, leads_df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted sale probability. Requires the ``FEATURES`` columns; unseen levels encode as all zeros."""
        encoded_df = self.dictionary.encode(
            leads_df.withColumn("_given", struct(*leads_df.columns))
        )
        return encoded_df.select("_given.*", self.trees.predict().alias(output_col))

    def importance(self, spark: SparkSession) -> DataFrame:
        decoded_df = self.dictionary.decode(self.trees.importance(spark)).replace(
            "contact_code", "contact", "feature"
        )
        return decoded_df.select("feature", "level", "gain", "cover", "frequency")

    def auc_by_round(self, leads_df: DataFrame) -> DataFrame:
        staged_predictions = [
            self.trees.first_rounds(rounds).predict()
            for rounds in range(1, len(self.trees.trees) + 1)
        ]
        staged_df = self.dictionary.encode(leads_df).select(
            "split", "sale", array(*staged_predictions).alias("stages")
        )
        scores_df = staged_df.select(
            "split", "sale", posexplode("stages").alias("index", "score")
        )
        return exact_auc(
            scores_df.withColumn("round_no", col("index") + 1),
            "score",
            "sale",
            ["split", "round_no"],
        )


def load_training_leads(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(
        load_distinct_leads(spark, source, *FEATURES, "sale").filter(IS_TRAIN)
    )


def score_test_leads(
    spark: SparkSession, source: Source, model: BoostedLeadModel
) -> DataFrame:
    test_df = load_distinct_leads(
        spark, source, *FEATURES, "company_name", "sale"
    ).filter(IS_TEST)
    return model.with_probability(test_df, "prob_sale")


def rank_leads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank the test leads with gradient-boosted trees and evaluate the ranking.

    Writes ``ranking``, ``roc_points``, ``auc``, ``hit_ratio``, ``importance`` and per-round ``training_auc``.
    """
    outputs = Outputs(spark, output)
    train_df = load_training_leads(spark, source)
    model = BoostedLeadModel.fit(train_df)
    scored_df = score_test_leads(spark, source, model)
    return run_concurrently(
        spark,
        lambda: rank_and_evaluate(
            scored_df, source, outputs, importance=model.importance(spark)
        ),
        lambda: outputs.report(training_auc=model.auc_by_round(train_df)),
    )[0]


def feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the importance (gain, cover and frequency) of numeric features and category levels."""
    return BoostedLeadModel.fit(load_training_leads(spark, source)).importance(spark)


def auc_by_round(spark: SparkSession, source: Source) -> DataFrame:
    """Compute train and test AUC after each boosting round to show where the deep trees start to overfit."""
    model = BoostedLeadModel.fit(load_training_leads(spark, source))
    return model.auc_by_round(load_distinct_leads(spark, source, *FEATURES, "sale"))


def saved_model_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save and reload the fitted ``model``, then score the lead updates with both copies. Writes ``scores``."""
    outputs = Outputs(spark, output)
    fitted_model = BoostedLeadModel.fit(load_training_leads(spark, source))
    fitted_model.save(spark, outputs.path("model"))
    loaded_model = BoostedLeadModel.load(spark, outputs.path("model"))
    updates_df = load_distinct_updates(spark, source, *FEATURES)
    scored_df = loaded_model.with_probability(
        fitted_model.with_probability(updates_df, "prob_fitted"), "prob_sale"
    )
    return outputs.write("scores", scored_df.drop(*FEATURES))


JOBS = (rank_leads, feature_importance, auc_by_round, saved_model_scoring)
