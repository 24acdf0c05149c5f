"""CSV ingestion and export for leads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from fitloom.sources.csv_files import write_csv
from fitloom.sources.csv_lines import infer_column_types, read_lines, validate_lines
from fitloom.sources.outputs import CommitStore, Outputs
from fitloom.sources.tables import LEAD_CSV_LINES, LEADS, TEST, TRAIN, CsvFiles, Source
from fitloom.workspace import run_concurrently, materialize

REJECT_REASONS = {"facebook_likes": "count", "twitter_followers": "count"}


def _validate_lead_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed values and a rejection ``reason``. Only rejected lines keep their raw text."""
    validated_df = validate_lines(
        lines_df, list(LEADS.csv_fields().values()), ["lead_id"], REJECT_REASONS
    )
    return validated_df.withColumn(
        "line_text", when(isnotnull("reason"), col("line_text"))
    )


def _get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason is not null").select(
        "line_id", "file_name", "line_no", "reason", "line_text"
    )


def load_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load raw CSV lines into a typed table. Writes valid lines to ``leads`` and rejected lines to ``quarantine``."""
    validated_df = materialize(_validate_lead_lines(LEAD_CSV_LINES.read(spark, source)))
    leads_df = validated_df.filter("reason is null").select(
        "line_id", "file_name", *LEADS.csv_names.values()
    )
    return Outputs(spark, output).write_all(
        leads=leads_df, quarantine=_get_rejected_lines(validated_df)
    )[0]


def rejected_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every CSV line that fails validation, with its rejection reason. Writes ``quarantine``."""
    return Outputs(spark, output).write(
        "quarantine",
        _get_rejected_lines(_validate_lead_lines(LEAD_CSV_LINES.read(spark, source))),
    )


def column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each CSV file's column types from all its values to reveal schema mismatches."""
    return infer_column_types(LEAD_CSV_LINES.read(spark, source))


def ingest_folder(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest a directory of raw lead CSV files and report loaded line count, rejected lines and column types per file.

    Writes ``lines``, ``column_types``, ``quarantine``, the per-file summary as ``files``, and the leads as
    ``train`` and ``test``. Files whose names end in test.csv belong to the test split. Empty files are skipped.
    """
    outputs = Outputs(spark, output)
    lines_df = outputs.write("lines", read_lines(spark, source))
    validated_df = materialize(_validate_lead_lines(lines_df))
    is_test = col("file_name").endswith(f"{TEST}.csv")
    leads_df = validated_df.filter("reason is null").select(
        "file_name", "line_no", *LEADS.csv_names.values()
    )
    types_df, *_ = outputs.write_all(
        column_types=infer_column_types(lines_df),
        quarantine=_get_rejected_lines(validated_df),
        train=leads_df.filter(~is_test),
        test=leads_df.filter(is_test),
    )
    load_stats_df = validated_df.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("loaded"),
        sort_array(collect_list(when(isnotnull("reason"), col("line_no")))).alias(
            "rejected"
        ),
    )
    ordered_types = sort_array(
        collect_list(struct("field_no", "inferred_type"))
    ).inferred_type
    summary_df = (
        types_df.groupBy("file_name")
        .agg(ordered_types.alias("column_types"))
        .join(load_stats_df, "file_name", "left")
    )
    output_exprs = [
        "file_name",
        "nvl(loaded, 0) as loaded",
        "nvl(rejected, array()) as rejected_lines",
        "column_types",
    ]
    return outputs.write("files", summary_df.selectExpr(*output_exprs))


def round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the leads to one CSV directory per split and read them back with the declared schema.

    Each run commits a new version to ``export``, so readers see both directories replaced atomically.
    """
    leads_df = LEADS.read(spark, source)
    fields = LEADS.csv_fields()

    def write_split(path: str, split: str) -> None:
        write_csv(leads_df.filter(col("split") == split), f"{path}/{split}", fields)

    export_store = CommitStore(spark, Outputs(spark, output).path("export"))
    export_store.write_next(
        lambda path: run_concurrently(
            spark, *(partial(write_split, path, s) for s in (TRAIN, TEST))
        )
    )
    latest_path = export_store.latest()
    return LEADS.read(
        spark,
        CsvFiles(f"{latest_path}/{TRAIN}", f"{latest_path}/{TEST}", multi_line=True),
    )


JOBS = (load_lines, rejected_lines, column_types, ingest_folder, round_trip)
