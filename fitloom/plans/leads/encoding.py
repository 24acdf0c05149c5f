"""Feature encoding for the three lead models: dense for random forests, sparse for boosting, wide for regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from fitloom.functions.codes import (
    dummy_columns,
    fill_missing_level,
    fill_missing_number,
    one_hot,
)
from fitloom.operators.levels import LevelDictionary, RareLevelBasket, sorted_levels
from fitloom.plans.leads.rows import (
    AREA_CODE_PREFIX,
    BASE_AREA_CODE,
    load_distinct_leads,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source
from fitloom.workspace import materialize, create_small_dataframe

NUMERIC_FEATURES = ("contact_code", "facebook_likes", "twitter_followers")
CATEGORICAL_FEATURES = ("type_of_business", "area_code", "extension")
MIN_TYPE_SAMPLES = 2


def fit_rare_type_grouper(leads_df: DataFrame) -> RareLevelBasket:
    return RareLevelBasket.fit(
        leads_df.filter(IS_TRAIN), "type_of_business", MIN_TYPE_SAMPLES
    )


def fit_dictionary(leads_df: DataFrame) -> LevelDictionary:
    return LevelDictionary.fit(leads_df.filter(IS_TRAIN), CATEGORICAL_FEATURES)


def build_dense_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build null-free features. Missing counts are imputed as -1 to distinguish having no page from having no fans."""
    leads_df = materialize(
        load_distinct_leads(
            spark, source, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "sale"
        )
    )
    imputed_cols = {
        name: fill_missing_number(col(name)).alias(name) for name in NUMERIC_FEATURES
    }
    return (
        fit_rare_type_grouper(leads_df)
        .apply(leads_df, "type_category")
        .select(
            "lead_id",
            "split",
            "type_category",
            imputed_cols["contact_code"],
            "area_code",
            "extension",
            imputed_cols["facebook_likes"],
            imputed_cols["twitter_followers"],
            col("facebook_likes").isNull().alias("likes_missing"),
            col("twitter_followers").isNull().alias("followers_missing"),
            "sale",
        )
    )


def rare_type_basket(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Group rare and unseen business types using a single mapping fitted on the training split.

    Writes ``leads`` and the mapping, ``type_categories``.
    """
    leads_df = load_distinct_leads(spark, source, "type_of_business")
    grouper = fit_rare_type_grouper(leads_df)
    categorized_df = grouper.apply(leads_df, "type_category")
    return Outputs(spark, output).write_all(
        leads=categorized_df, type_categories=grouper.categories.table
    )[0]


def forest_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the dense, null-free feature table for random forests. Writes ``train`` and ``test``."""
    features_df = build_dense_features(spark, source)
    train_df, test_df = Outputs(spark, output).write_all(
        train=features_df.filter(IS_TRAIN), test=features_df.filter(IS_TEST)
    )
    return train_df.unionByName(test_df)


def category_dictionaries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit level-to-index dictionaries for business type, area code and extension. Writes ``dictionaries``."""
    dictionary = fit_dictionary(
        load_distinct_leads(spark, source, *CATEGORICAL_FEATURES)
    )
    dictionary.save(Outputs(spark, output).path("dictionaries"))
    return dictionary.table.select(
        "feature", col("level_index").cast("int"), "level", "samples"
    )


def sparse_matrix(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assemble the numeric features and three one-hot blocks into a sparse matrix, one row per non-zero entry.

    Missing numeric values are stored as explicit null entries. Writes ``matrix`` and ``column_names``.
    """
    dictionary = fit_dictionary(
        load_distinct_leads(spark, source, *CATEGORICAL_FEATURES)
    )
    cell_exprs = [
        f"{index}, double({name})" for index, name in enumerate(NUMERIC_FEATURES, 1)
    ]
    cell_exprs += [
        f"int({len(NUMERIC_FEATURES)} + {name}), 1D" for name in CATEGORICAL_FEATURES
    ]
    matrix_df = (
        dictionary.encode(
            load_distinct_leads(
                spark, source, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
            ),
            "column_index",
        )
        .selectExpr(
            "lead_id",
            "split",
            f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) as (column_index, cell_value)",
        )
        .filter("column_index is not null and cell_value is distinct from 0")
        .select(
            "lead_id",
            "column_index",
            "split",
            "cell_value",
            lit(len(NUMERIC_FEATURES) + dictionary.width).alias("width"),
        )
    )
    column_names_df = create_small_dataframe(
        spark, enumerate(NUMERIC_FEATURES, 1), "column_index int, column_name string"
    ).union(
        dictionary.table.select(
            (col("column_index") + len(NUMERIC_FEATURES)).cast("int"),
            concat_ws("=", "feature", fill_missing_level(col("level"))),
        )
    )
    return Outputs(spark, output).write_all(
        matrix=matrix_df, column_names=column_names_df
    )[0]


def area_code_dummies(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Dummy-encode the area codes seen in training, dropping the reference level.

    Writes wide ``train`` and ``test`` tables with the same columns, such as AC504.
    """
    leads_df = materialize(load_distinct_leads(spark, source, "area_code"))
    train_codes = sorted_levels(leads_df.filter(IS_TRAIN), "area_code")
    dummy_codes = (
        [code for code in train_codes if code != BASE_AREA_CODE]
        if BASE_AREA_CODE in train_codes
        else train_codes[1:]
    )
    output_cols = [
        "lead_id",
        *dummy_columns(col("area_code"), dummy_codes, AREA_CODE_PREFIX),
    ]
    Outputs(spark, output).write_all(
        train=leads_df.filter(IS_TRAIN).select(output_cols),
        test=leads_df.filter(IS_TEST).select(output_cols),
    )
    return leads_df.withColumn("dummies", one_hot(col("area_code"), dummy_codes))


JOBS = (
    rare_type_basket,
    forest_features,
    category_dictionaries,
    sparse_matrix,
    area_code_dummies,
)
