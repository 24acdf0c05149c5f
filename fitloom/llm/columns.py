"""Column expressions and joins shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from fitloom.operators.lookup import Lookup

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split a text into words. Null gives an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``value`` evaluated once per row, even if a lambda reads it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def enrich_with_lookup(
    df: DataFrame,
    lookup: Lookup,
    keys: Mapping[str, Column],
    outputs: Mapping[str, Column],
) -> DataFrame:
    """Join ``df`` to ``lookup`` on the ``keys`` expressions and add the ``outputs`` columns.

    Output expressions refer to lookup columns by name and input columns as ``row.<name>``, avoiding name collisions.
    """
    packed = df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    input_columns = {name.lower(): col("row")[name].alias(name) for name in df.columns}
    output_columns = {name: expr.alias(name) for name, expr in outputs.items()}
    return lookup.attach(packed, list(keys)).select(
        *(input_columns | output_columns).values()
    )
