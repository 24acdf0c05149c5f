"""Parse and validate CSV files from a table of raw lines, without failing the job on malformed records.

Lines have ``file_name``, ``line_no`` and ``line_text`` columns; line 1 of each file is its header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    size,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructField

from fitloom.functions.csv_fields import (
    TYPE_PROMOTION_ORDER,
    common_type,
    field_value,
    fits,
    has_valid_quoting,
    narrowest_type_index,
    split_fields,
    unquote,
)
from fitloom.operators.lookup import join_lookup
from fitloom.workspace import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.csv`` files as lines with a unique ``line_id``. Supports LF and CRLF line endings.

    Large files are read in parallel splits, then numbered using the cumulative line count of those splits.
    """
    lines_df = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
        monotonically_increasing_id().alias("line_id"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    lines_df = materialize(lines_df)
    join_keys = ["file_name", "split"]
    splits_df = lines_df.groupBy(*join_keys).agg(
        count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("last_id")
    joined_df = join_lookup(
        lines_df, splits_df.select(*join_keys, offset.alias("shift")), join_keys
    )
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + shift as line_no", "line_text"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no = 1").select(
        "file_name", split_fields(col("line_text")).alias("names")
    )


def _split_records(lines_df: DataFrame) -> DataFrame:
    """Split data lines into ``values``, with a rejection ``reason`` for blanks, bad quoting or a wrong field count."""
    field_counts_df = _parse_headers(lines_df).select(
        "file_name", size("names").alias("width")
    )
    text = col("line_text")
    reason = (
        when(text == "", "blank")
        .when(~has_valid_quoting(text), "quoting")
        .when(~size("values").eqNullSafe(col("width")), "field_count")
    )
    records_df = join_lookup(
        lines_df.filter("line_no > 1"), field_counts_df, ["file_name"]
    )
    # Use explode so each line is split only once; Spark would inline a projection into every downstream predicate.
    values = explode(array(transform(split_fields(text), field_value)))
    return records_df.withColumn("values", values).withColumn("reason", reason)


def validate_lines(
    lines_df: DataFrame,
    fields: Sequence[StructField],
    required: Sequence[str],
    reason_by_field: Mapping[str, str],
) -> DataFrame:
    """Add the typed ``fields``, matched by position, and the first rejection ``reason`` (null for valid lines).

    For a type mismatch or a null in a ``required`` field, the reason is the field name
    unless overridden in ``reason_by_field``. Fields beyond the end of a file's header are null.
    """
    values = {field.name: get("values", index) for index, field in enumerate(fields)}
    field_errors = []
    for field in fields:
        value = values[field.name]
        is_invalid = ~fits(value, field.dataType.simpleString()) | (
            value.isNull() & (field.name in required)
        )
        field_errors.append(
            when(is_invalid, reason_by_field.get(field.name, field.name))
        )
    return _split_records(lines_df).select(
        *lines_df.columns,
        *(
            values[field.name].try_cast(field.dataType).alias(field.name)
            for field in fields
        ),
        coalesce("reason", *field_errors).alias("reason"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, ignoring malformed lines."""
    field_stats_df = (
        _split_records(lines_df)
        .select(
            "file_name",
            posexplode(when(col("reason").isNull(), col("values"))).alias(
                "index", "value"
            ),
        )
        .withColumn("type", narrowest_type_index(col("value")))
        .groupBy("file_name", "index")
        .agg(
            common_type(F.min("type"), F.max("type")).alias("inferred_type"),
            count("type").alias("filled"),
            count_if(isnull("type")).alias("missing"),
        )
    )
    return (
        _parse_headers(lines_df)
        .select("file_name", posexplode("names").alias("index", "name"))
        .join(field_stats_df, ["file_name", "index"], "left")
        .fillna({"inferred_type": TYPE_PROMOTION_ORDER[0], "filled": 0, "missing": 0})
        .select(
            "file_name",
            (col("index") + 1).alias("field_no"),
            unquote(col("name")).alias("column_name"),
            "inferred_type",
            "filled",
            "missing",
        )
    )
