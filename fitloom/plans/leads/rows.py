"""Loaders for deduplicated leads and the features derived from their raw columns."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.codes import ordinal_code
from fitloom.functions.text import area_code, loose_extension, strict_extension
from fitloom.sources.tables import LEAD_UPDATES, LEADS, Source

# Contact types (who answered the call), ordered from least to most likely to convert.
CONTACTS = ("general line", "other", "manager", "owner")

# Reference level for the area code coefficients in the regression.
BASE_AREA_CODE = "310"
AREA_CODE_PREFIX = "AC"

SEED = 2016

# Maps each derived feature to its source column and transform function.
_DERIVED_FEATURES = {
    "contact_code": ("contact", partial(ordinal_code, levels=CONTACTS)),
    "area_code": ("phone_number", area_code),
    "extension": ("website", loose_extension),
    "strict_extension": ("website", strict_extension),
}


def lead_column(name: str) -> Column:
    """Return the expression for a raw column or derived feature of a lead or lead update."""
    if name not in _DERIVED_FEATURES:
        return col(name)
    source_col, transform = _DERIVED_FEATURES[name]
    return transform(col(source_col)).alias(name)


def load_distinct_leads(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Load one row per lead with ``lead_id``, ``split`` and the requested raw columns or derived features.

    Duplicate rows of a lead are identical in every column, so only the requested columns are read and shuffled.
    """
    output_cols = ["lead_id", "split", *columns]
    source_cols = dict.fromkeys(
        _DERIVED_FEATURES[name][0] if name in _DERIVED_FEATURES else name
        for name in output_cols
    )
    return (
        LEADS.read(spark, source, list(source_cols))
        .select(*map(lead_column, output_cols))
        .distinct()
    )


def load_distinct_updates(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Load one row per update with ``update_id``, ``lead_id`` and the requested raw columns or derived features."""
    return (
        LEAD_UPDATES.read(spark, source)
        .select("update_id", "lead_id", *map(lead_column, columns))
        .distinct()
    )
