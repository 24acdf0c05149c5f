"""Numeric encodings for low-cardinality categorical columns with known levels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, nullif, transform, when

from fitloom.functions.vectors import array_literal

# Sentinel values for models and reports that cannot handle nulls.
MISSING_NUMBER = -1
MISSING_LEVEL = "NA_Val"


def level_or_null(value: Column, levels: Sequence[str]) -> Column:
    """Return the value if it exactly matches one of ``levels``, otherwise null."""
    return when(value.isin(*levels), value)


def ordinal_code(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the value in ``levels``, or null if it is not found."""
    return nullif(
        array_position(array_literal(levels, "array<string>"), value), lit(0)
    ).cast("int")


def one_hot(value: Column, levels: Sequence[str]) -> Column:
    """One-hot encode the value as an array with one element per level. Unknown values give all zeros."""
    return transform(
        array_literal(levels, "array<string>"),
        lambda level: level.eqNullSafe(value).cast("int"),
    )


def dummy_columns(value: Column, levels: Sequence[str], prefix: str) -> list[Column]:
    """Return one 0/1 indicator column per level, named ``<prefix><level>``."""
    return [
        value.eqNullSafe(level).cast("int").alias(f"{prefix}{level}")
        for level in levels
    ]


def fill_missing_number(value: Column) -> Column:
    return coalesce(value, lit(MISSING_NUMBER))


def fill_missing_level(value: Column) -> Column:
    return coalesce(value, lit(MISSING_LEVEL))
