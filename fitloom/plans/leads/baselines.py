"""Baseline jobs that rank and evaluate leads using heuristic scores instead of a trained model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from fitloom.functions.codes import fill_missing_number
from fitloom.operators.levels import melt
from fitloom.operators.lookup import Lookup
from fitloom.operators.ranking import (
    approximate_auc,
    exact_auc,
    gains_table,
    roc_curve,
    get_top_ranked,
    with_approximate_share_above,
    with_rank,
)
from fitloom.plans.leads.rows import load_distinct_leads
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source

SEGMENT_KEYS = ("area_code", "contact")
COUNT_COLUMNS = ("facebook_likes", "twitter_followers")
CALL_LIST_LENGTH = 100


def _score_by_segment(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Score test leads by their segment's training hit ratio, falling back to the overall ratio for unseen segments."""
    labelled_df = load_distinct_leads(spark, source, *SEGMENT_KEYS, "sale").filter(
        f"{IS_TRAIN} and sale is not null"
    )
    counts_df = labelled_df.groupBy(*SEGMENT_KEYS).agg(
        count_if("sale").alias("sales"), count("*").alias("calls")
    )
    segment_lookup, (overall_ratio,) = Lookup.measured(
        counts_df, F.sum("sales") / F.sum("calls")
    )
    test_df = segment_lookup.attach(
        load_distinct_leads(spark, source, *SEGMENT_KEYS, *columns).filter(IS_TEST),
        SEGMENT_KEYS,
    )
    return test_df.withColumn(
        "score", coalesce(col("sales") / col("calls"), lit(overall_ratio))
    )


def _score_by_likes(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    test_df = load_distinct_leads(spark, source, "facebook_likes", *columns).filter(
        IS_TEST
    )
    return test_df.select(
        "lead_id", fill_missing_number(col("facebook_likes")).alias("score"), *columns
    )


def _unpivot_feature_scores(
    leads_df: DataFrame, features: Sequence[str], group_col: str
) -> DataFrame:
    return melt(leads_df, features, [group_col, "sale"], "score").withColumn(
        "score", fill_missing_number(col("score"))
    )


def score_ranking(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the exact rank of each test lead by segment score. Writes ``ranking`` in rank order."""
    output_cols = ["company_name", "score", "sale"]
    scored_df = _score_by_segment(spark, source, "company_name", "sale").select(
        "lead_id", *output_cols
    )
    ranked_df = with_rank(scored_df, "score", "lead_id", "sale_rank")
    return Outputs(spark, output).write(
        "ranking", ranked_df.select("lead_id", "sale_rank", *output_cols)
    )


def top_prospects(spark: SparkSession, source: Source) -> DataFrame:
    """Return a call list of the top 100 test leads by segment score."""
    output_cols = ["lead_id", "company_name", "phone_number", "contact", "score"]
    scored_df = _score_by_segment(spark, source, "company_name", "phone_number").select(
        output_cols
    )
    top_df = get_top_ranked(
        scored_df, "score", "lead_id", "sale_rank", CALL_LIST_LENGTH
    )
    return top_df.select(col("sale_rank").cast("int"), *output_cols)


def decile_hit_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the segment score by the observed hit ratio in each decile of the ranking."""
    return gains_table(
        _score_by_segment(spark, source, "sale"), "score", "lead_id", "sale", parts=10
    ).selectExpr(
        "part as decile",
        "samples",
        "hits as sales",
        "hits / samples as hit_ratio",
        "captured",
    )


def likes_roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the full, exact ROC curve for the test leads, using Facebook likes as the score."""
    return roc_curve(_score_by_likes(spark, source, "sale"), "score", "sale")


def feature_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature, per split."""
    leads_df = load_distinct_leads(
        spark, source, *COUNT_COLUMNS, "contact_code", "sale"
    ).withColumnRenamed("contact_code", "contact")
    return exact_auc(
        _unpivot_feature_scores(leads_df, [*COUNT_COLUMNS, "contact"], "split"),
        "score",
        "sale",
        ["split", "feature"],
    )


def auc_by_area_code(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the AUC of likes and of followers for each area code, accurate to within 0.003."""
    scores_df = _unpivot_feature_scores(
        load_distinct_leads(spark, source, *COUNT_COLUMNS, "area_code", "sale"),
        COUNT_COLUMNS,
        "area_code",
    )
    return approximate_auc(scores_df, "score", "sale", ["area_code", "feature"])


def approximate_rank(spark: SparkSession, source: Source) -> DataFrame:
    """For each test lead, estimate the fraction of test leads with more likes."""
    return with_approximate_share_above(
        _score_by_likes(spark, source), "score", "share_above"
    )


JOBS = (
    score_ranking,
    top_prospects,
    decile_hit_ratio,
    likes_roc_curve,
    feature_auc,
    auc_by_area_code,
    approximate_rank,
)
