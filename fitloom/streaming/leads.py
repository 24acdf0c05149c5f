"""Streaming jobs for new and updated leads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fitloom.models.glm import LogisticModel
from fitloom.operators.levels import RareLevelBasket
from fitloom.operators.lookup import Lookup
from fitloom.operators.metrics import hit_ratio
from fitloom.plans.leads import logistic
from fitloom.plans.leads.encoding import fit_rare_type_grouper
from fitloom.plans.leads.rows import load_distinct_leads, lead_column
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TRAIN, LEAD_UPDATES
from fitloom.streaming.feeds import (
    append_to_table,
    upsert_to_table,
    read_feed,
    get_or_fit_model_path,
)


def _read_deduplicated_updates(
    spark: SparkSession, source: str, *columns: Column | str
) -> DataFrame:
    """Stream updates deduplicated by ID. No watermark: duplicates can arrive at any time and late rows must count."""
    return (
        read_feed(spark, LEAD_UPDATES, source)
        .select("update_id", *columns)
        .dropDuplicates(["update_id"])
    )


def score_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score incoming leads with a saved logistic regression ``model``. Appends to ``scores``."""
    outputs = Outputs(spark, output)
    model_path = get_or_fit_model_path(
        outputs,
        "model",
        lambda path: logistic.fit(spark, source).model.save(spark, path),
    )
    model = LogisticModel.load(spark, model_path)
    updates_df = _read_deduplicated_updates(
        spark, source, "lead_id", *map(lead_column, logistic.FEATURES)
    )
    return append_to_table(
        updates_df,
        outputs,
        "scores",
        lambda df: model.with_probability(df, "prob_sale").drop(*logistic.FEATURES),
    )


def encode_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Encode incoming leads with ``maps`` fitted on training data, flagging unseen values. Appends to ``features``."""

    def fit_and_save_maps(path: str) -> None:
        fit_rare_type_grouper(
            load_distinct_leads(spark, source, "type_of_business")
        ).save(f"{path}/types")
        area_codes_df = (
            load_distinct_leads(spark, source, "area_code")
            .filter(IS_TRAIN)
            .select("area_code")
            .distinct()
        )
        area_codes_df.write.parquet(f"{path}/area_codes")

    outputs = Outputs(spark, output)
    features = ("contact_code", "area_code", "extension")
    maps_path = get_or_fit_model_path(outputs, "maps", fit_and_save_maps)
    type_grouper = RareLevelBasket.load(spark, f"{maps_path}/types")
    area_lookup = Lookup.of(
        spark.read.parquet(f"{maps_path}/area_codes").withColumn("is_known", lit(True))
    )

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        return area_lookup.attach(
            type_grouper.apply(batch_df, "type_category"), ["area_code"]
        ).select(
            "update_id",
            "lead_id",
            *features,
            "type_category",
            (col("train_samples") == 0).alias("type_unseen"),
            col("is_known").isNull().alias("area_unseen"),
        )

    updates_df = _read_deduplicated_updates(
        spark, source, "lead_id", "type_of_business", *map(lead_column, features)
    )
    return append_to_table(updates_df, outputs, "features", encode_batch)


def daily_hit_ratio(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the hit ratio per change date into ``daily_hit_ratio``, handling late and duplicate records."""
    sale = col("sale")
    daily_totals_df = (
        _read_deduplicated_updates(
            spark, source, col("changed_at").cast("date").alias("change_date"), "sale"
        )
        .groupBy("change_date")
        .agg(
            count("*").alias("updates"),
            count(sale).alias("samples"),
            count_if(sale).alias("sales"),
            hit_ratio(sale).alias("hit_ratio"),
        )
    )
    return upsert_to_table(
        daily_totals_df, Outputs(spark, output), "daily_hit_ratio", ["change_date"]
    )


JOBS = (score_updates, encode_updates, daily_hit_ratio)
