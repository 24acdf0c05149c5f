"""Read tables as streams and write the results with exactly-once semantics.

A job processes all available files and then stops. When rerun with the same output folder,
it resumes from its checkpoint, whether the previous run succeeded or failed.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from fitloom.sources.outputs import CommitStore, Outputs
from fitloom.sources.tables import CsvFiles, Source, Table
from fitloom.workspace import create_small_dataframe

FILES_PER_BATCH_SETTING = "spark.fitloom.filesPerBatch"
DEFAULT_FILES_PER_BATCH = "10000"

# In aggregate tables, batches whose number is a multiple of this value are full snapshots. Readers rely on this value.
BATCHES_PER_SNAPSHOT = 32

# Tiered compaction fan-in for append tables: batches per run, runs per larger run, etc. Readers rely on this value.
BATCHES_PER_MERGE = 32


def read_feed(spark: SparkSession, table: Table, source: Source) -> DataFrame:
    """Read the table as a stream using its declared schema."""
    if isinstance(source, CsvFiles):
        raise ValueError("Feeds can only be read from a folder of Parquet tables.")
    # Spark only streams from directories and globs; using a glob lets the path also be a single file.
    pattern = f"{source}/{{{table.name}}}.parquet"
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, DEFAULT_FILES_PER_BATCH)
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def get_or_fit_model_path(
    outputs: Outputs, name: str, fit_and_save: Callable[[str], None]
) -> str:
    """Return the saved model's path, fitting it only on the first run so restarts score with the same model."""
    return CommitStore(outputs.spark, outputs.path(name)).write_once(0, fit_and_save)


def append_to_table(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a table and return the full table.

    Full runs of batches are compacted into a sibling folder. Both the number of folders read
    and the write amplification grow logarithmically with the number of batches.
    """
    _run_stream(
        stream_df, outputs.path(name), "append", lambda batch_df, _: transform(batch_df)
    )
    _compact_full_runs(outputs.spark, outputs.path(name))
    return read_appended(outputs.spark, outputs.path(name))


def upsert_to_table(
    agg_df: DataFrame, outputs: Outputs, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return the latest record for each key.

    Most batches write only the updated keys, so write cost does not grow with table size.
    Periodic full snapshots keep read cost from growing with the number of batches.
    """
    folder = outputs.path(name)

    def build_delta_or_snapshot(df: DataFrame, batch_number: int) -> DataFrame:
        delta_df = df.selectExpr("*", f"{batch_number}L as batch")
        paths = (
            []
            if batch_number % BATCHES_PER_SNAPSHOT
            else _get_paths_since_snapshot(df.sparkSession, folder)
        )
        return (
            _get_latest_records(
                delta_df.unionByName(df.sparkSession.read.parquet(*paths)), keys
            )
            if paths
            else delta_df
        )

    _run_stream(agg_df, folder, "update", build_delta_or_snapshot)
    return read_current(outputs.spark, folder, keys)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed batches of an append table."""
    last = CommitStore.number(CommitStore(spark, folder).latest())
    return spark.read.parquet(*_get_batch_folders(spark, folder, 0, last))


def read_current(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Read the latest record for each key from a table maintained by ``upsert_to_table``."""
    return _get_latest_records(
        spark.read.parquet(*_get_paths_since_snapshot(spark, folder)), keys
    ).drop("batch")


def _compacted_runs(spark: SparkSession, folder: str) -> CommitStore:
    """Return the store of compacted runs, each keyed by its last batch number."""
    return CommitStore(spark, f"{folder.rstrip('/')}_merged")


def _run_length(last: int) -> int:
    """Return the number of batches in the longest full run ending at batch ``last``."""
    return (
        1
        if last % BATCHES_PER_MERGE
        else BATCHES_PER_MERGE * _run_length(last // BATCHES_PER_MERGE)
    )


def _get_batch_folders(
    spark: SparkSession, folder: str, first: int, last: int
) -> list[str]:
    """Return folders covering batches ``first`` through ``last`` exactly once, preferring committed compacted runs."""
    batches = CommitStore(spark, folder).by_number()
    runs = _compacted_runs(spark, folder).by_number()
    paths = []
    while last >= max(first, min(batches)):
        paths.append(runs.get(last) or batches[last])
        last -= _run_length(last) if last in runs else 1
    return paths


def _compact_full_runs(spark: SparkSession, folder: str) -> None:
    def compact_run(last: int, path: str) -> None:
        spark.read.parquet(
            *_get_batch_folders(spark, folder, last - _run_length(last) + 1, last)
        ).write.parquet(path)

    last = (
        CommitStore.number(CommitStore(spark, folder).latest())
        // BATCHES_PER_MERGE
        * BATCHES_PER_MERGE
    )
    while last:
        _compacted_runs(spark, folder).write_once(last, partial(compact_run, last))
        last -= _run_length(last)


def _get_paths_since_snapshot(spark: SparkSession, folder: str) -> list[str]:
    paths = CommitStore(spark, folder).by_number()
    last_snapshot = max(
        (
            batch_number
            for batch_number in paths
            if batch_number % BATCHES_PER_SNAPSHOT == 0
        ),
        default=0,
    )
    return [
        path for batch_number, path in paths.items() if batch_number >= last_snapshot
    ]


def _get_latest_records(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [column for column in changes_df.columns if column not in keys]
    return changes_df.groupBy(*keys).agg(
        *(max_by(column, "batch").alias(column) for column in value_columns)
    )


def _run_stream(
    stream_df: DataFrame,
    folder: str,
    mode: str,
    transform: Callable[[DataFrame, int], DataFrame],
) -> None:
    """Commit micro-batches numbered from 1. With no input files, write an empty batch 0 to record the schema."""
    batch_store = CommitStore(stream_df.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_store.write_once(
            batch_number,
            lambda path: transform(batch_df, batch_number).write.parquet(path),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state when the batch is evaluated. Force exactly one evaluation, even if
        # the transform reads the batch several times or an earlier attempt already wrote it.
        try:
            batch_df.persist().write.format("noop").mode("append").save()
            commit_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{folder}_checkpoint"
    ).start().awaitTermination()
    if batch_store.latest() is None:
        commit_batch(
            create_small_dataframe(stream_df.sparkSession, [], stream_df.schema), 0
        )
