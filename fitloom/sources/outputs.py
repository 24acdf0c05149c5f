"""Storage for job outputs. Existing files are never overwritten or deleted."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources import files
from fitloom.workspace import run_concurrently, scratch_folder

log = logging.getLogger(__name__)

LOGGED_ROWS = 20
COMMIT_MARKER = "_COMMITTED"


class Outputs:
    """The output folder of a job run, with one Parquet table per result."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to Parquet and read it back, so downstream steps do not recompute it."""
        df.write.parquet(self.path(name))
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def report(self, **tables: DataFrame) -> None:
        """Write summary tables and log their first rows."""
        for name, df in zip(tables, self.write_all(**tables)):
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%s:%s",
                    name,
                    "".join(f"\n  {row.asDict()}" for row in df.take(LOGGED_ROWS)),
                )


class CommitStore:
    """Numbered subfolders that become visible to readers only once committed.

    Each holds a table version, a model version or a micro-batch. An interrupted write leaves
    a folder without a commit marker; readers skip it and the retry writes to a new folder.
    Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _complete(self, version_pattern: str) -> list[str]:
        markers = files.glob_paths(
            self.spark, f"{self.folder}/{version_pattern}-*/{COMMIT_MARKER}"
        )
        return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]

    def paths(self) -> list[str]:
        """Return all committed subfolders, oldest first."""
        return self._complete("*")

    @staticmethod
    def number(path: str) -> int:
        return int(path.rpartition("/")[2].partition("-")[0])

    def by_number(self) -> dict[int, str]:
        return {self.number(path): path for path in self.paths()}

    def latest(self) -> str | None:
        return max(self.paths(), default=None)

    def write_once(self, version: int, write_fn: Callable[[str], object]) -> str:
        """Commit a version idempotently and return its path. Skips ``write_fn`` if it is already committed."""
        prefix = f"{version:012d}"
        if committed_paths := self._complete(prefix):
            return committed_paths[0]
        path = f"{self.folder}/{prefix}-{uuid.uuid4().hex[:8]}"
        write_fn(path)
        files.create(self.spark, f"{path}/{COMMIT_MARKER}")
        return path

    def write_next(self, write_fn: Callable[[str], object]) -> str:
        """Commit the next version and return its path."""
        latest_path = self.latest()
        return self.write_once(
            self.number(latest_path) + 1 if latest_path else 0, write_fn
        )
