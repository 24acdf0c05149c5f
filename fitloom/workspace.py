"""Cluster utilities for shared storage, reliable checkpoints and distributing this package to executors."""

import io
import posixpath
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir or _is_direct_child(current_dir, configured_dir)
        ):
            return current_dir
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fitloom-"))
        return sc.getCheckpointDir()


def _is_direct_child(path: str, folder: str) -> bool:
    """Check whether a full URI is a direct child of ``folder``, which may be relative or omit the scheme."""
    return posixpath.dirname(path).endswith(
        posixpath.normpath(urlparse(folder).path).strip("./")
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize ``df`` and observe aggregate metrics in the same pass, avoiding a second scan."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    result_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return result_df, list(map(observation.get.get, names))


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, for use in iterative joins.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, so after several iterations
    they reach millions of digits and query planning stalls. Reading from Parquet resets them to the actual size.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op when run from an archive, which is already distributed."""
    package = resources.files(__package__)
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package or not isinstance(
            package, Path
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = scratch_folder(spark, package.name) + ".zip"
        files.create(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Uses Arrow so the plan needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows
