"""Upserts from the update feed into a stored lead table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from fitloom.sources.outputs import CommitStore, Outputs
from fitloom.sources.tables import LEAD_UPDATES, LEADS, TEST

# Columns that an update overwrites.
DETAIL_COLUMNS = tuple(
    column for column in LEADS.csv_names.values() if column != "lead_id"
)


def merge_updates(leads_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge updates into the leads, keeping the latest record per lead. New leads are assigned to the test split.

    The result retains each latest record's ``changed_at`` and ``last_update_id``, so subsequent merges
    are idempotent and independent of batching and order. The latest record is selected with an aggregate,
    so frequently updated leads are partially aggregated before the shuffle.
    """
    changes_df = updates_df.select(
        "lead_id",
        "changed_at",
        col("update_id").alias("last_update_id"),
        *DETAIL_COLUMNS,
    )
    return (
        leads_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy("lead_id")
        .agg(
            coalesce(F.max("split"), lit(TEST)).alias("split"),
            F.max(struct("changed_at", "last_update_id", *DETAIL_COLUMNS)).alias(
                "winner"
            ),
        )
        .select(
            "lead_id",
            "split",
            *(
                f"winner.{name}"
                for name in (*DETAIL_COLUMNS, "last_update_id", "changed_at")
            ),
        )
    )


def _has_newer_updates(merged_df: DataFrame, updates_df: DataFrame) -> bool:
    """Return whether any update would change a ``merge_updates`` result. Reads only IDs and timestamps."""
    latest_updates_df = updates_df.groupBy("lead_id").agg(
        expr("max((changed_at, update_id as last_update_id)) as latest")
    )
    is_newer = "last_update_id is null or latest > (changed_at, last_update_id)"
    return (
        not latest_updates_df.join(merged_df, "lead_id", "left")
        .filter(is_newer)
        .isEmpty()
    )


def upsert_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert new and changed leads into the stored lead table, initializing it from the source on the first run.

    A run that changes any lead commits a full snapshot to ``versions``; the ranking jobs can use its path as a source.
    """
    version_store = CommitStore(spark, Outputs(spark, output).path("versions"))
    latest_path = version_store.latest()
    updates_df = LEAD_UPDATES.read(spark, source)
    current_df = (
        spark.read.parquet(LEADS.path(latest_path))
        if latest_path
        else LEADS.read(spark, source)
    )
    merged_df = merge_updates(current_df, updates_df)
    if latest_path is None or _has_newer_updates(current_df, updates_df):
        latest_path = version_store.write_next(
            lambda path: merged_df.write.parquet(LEADS.path(path))
        )
    return (
        spark.read.schema(merged_df.schema)
        .parquet(LEADS.path(latest_path))
        .drop("changed_at")
    )


JOBS = (upsert_updates,)
