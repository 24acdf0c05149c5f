"""Read and write CSV files with a header row: UTF-8, comma-delimited, quotes escaped by doubling, NA or empty as null."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

NULL_VALUE = "NA"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_VALUE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, StructField],
    optional_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read the CSV columns in ``fields``, a mapping from header name to output name and type.

    Other columns are not parsed. Fields in ``optional_columns`` are null if missing from the header;
    any other missing column or type mismatch is an error. ``multi_line`` allows line breaks
    in quoted values, but forces Spark to read each file in a single task.
    """
    options = {**CSV_OPTIONS, "multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    missing = [
        name
        for name, field in fields.items()
        if name not in header and field.name not in optional_columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
    read_schema = StructType(
        [
            StructField(name, fields[name].dataType if name in fields else StringType())
            for name in header
        ]
    )
    raw_df = (
        spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
        .schema(read_schema)
        .csv(path)
    )

    def build_column(name: str, field: StructField) -> Column:
        if name not in header:
            return lit(None).cast(field.dataType)
        column = col(f"`{name}`")
        return nullif(column, lit("")) if field.dataType == StringType() else column

    return raw_df.select(
        *(build_column(name, field).alias(field.name) for name, field in fields.items())
    )


def write_csv(df: DataFrame, path: str, fields: Mapping[str, StructField]) -> None:
    """Write the mapped fields under their header names, with booleans as TRUE and FALSE."""

    def serialize(field: StructField) -> Column:
        column = col(field.name)
        return (
            when(column, "TRUE").when(~column, "FALSE")
            if field.dataType == BooleanType()
            else column
        )

    df.select(
        *(serialize(field).alias(name) for name, field in fields.items())
    ).write.options(**CSV_OPTIONS).csv(path)
