"""Data profiling for leads: missing values, category levels and hit ratios by feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from fitloom.functions.codes import fill_missing_level
from fitloom.operators.levels import melt
from fitloom.operators.metrics import hit_ratio
from fitloom.plans.leads.rows import load_distinct_leads
from fitloom.sources.tables import IS_TEST, IS_TRAIN, LEADS, Source

OPTIONAL_FEATURES = (
    "type_of_business",
    "facebook_likes",
    "twitter_followers",
    "website",
)


def overall_hit_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Report the fraction of training leads that converted to a sale."""
    sale = col("sale")
    return (
        load_distinct_leads(spark, source, "sale")
        .filter(IS_TRAIN)
        .agg(
            count(sale).alias("samples"),
            count_if(sale).alias("sales"),
            count_if(sale.isNull()).alias("unlabelled"),
            hit_ratio(sale).alias("hit_ratio"),
        )
    )


def hit_ratio_by_level(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the training hit ratio for each level of the four categorical features."""
    features = ("type_of_business", "contact", "area_code", "extension")
    sale = col("sale")
    labelled_df = load_distinct_leads(spark, source, *features, "sale").filter(
        f"{IS_TRAIN} and sale is not null"
    )
    return (
        melt(labelled_df, features, ["sale"])
        .groupBy("feature", fill_missing_level(col("level")).alias("level"))
        .agg(
            count(sale).alias("samples"),
            count_if(sale).alias("sales"),
            hit_ratio(sale).alias("hit_ratio"),
        )
    )


def missing_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each optional feature's null count per split, and the hit ratio when it is missing or present."""
    leads_df = LEADS.read(
        spark, source, ["lead_id", "split", "sale", *OPTIONAL_FEATURES]
    )
    null_flags_df = leads_df.withColumns(
        {name: col(name).isNull() for name in OPTIONAL_FEATURES}
    ).distinct()
    is_missing = col("is_missing")
    sale = col("sale")
    return (
        melt(null_flags_df, OPTIONAL_FEATURES, ["split", "sale"], "is_missing")
        .groupBy("split", "feature")
        .agg(
            count("*").alias("samples"),
            count_if(is_missing).alias("missing"),
            hit_ratio(when(is_missing, sale)).alias("hit_ratio_missing"),
            hit_ratio(when(~is_missing, sale)).alias("hit_ratio_present"),
        )
    )


def level_union(spark: SparkSession, source: Source) -> DataFrame:
    """List the business types and area codes across both splits, flagging those that appear in only one."""
    features = ("type_of_business", "area_code")
    presence_expr = "case when test_samples = 0 then 'train_only' when train_samples = 0 then 'test_only' else 'both' end"
    return (
        melt(load_distinct_leads(spark, source, *features), features, ["split"])
        .groupBy("feature", fill_missing_level(col("level")).alias("level"))
        .agg(
            count_if(expr(IS_TRAIN)).alias("train_samples"),
            count_if(expr(IS_TEST)).alias("test_samples"),
        )
        .withColumn("presence", expr(presence_expr))
    )


def website_extensions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each website by both the loose match that the models use and its actual hostname suffix."""
    leads_df = load_distinct_leads(spark, source, "extension", "strict_extension")
    return leads_df.select(
        "lead_id", col("extension").alias("loose_extension"), "strict_extension"
    )


JOBS = (
    missing_profile,
    overall_hit_ratio,
    hit_ratio_by_level,
    level_union,
    website_extensions,
)
