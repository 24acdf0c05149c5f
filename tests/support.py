"""Helpers for reading tables and comparing results."""

import inspect
import math
from collections.abc import Callable, Iterable
from concurrent.futures import Executor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def read(data_dir: str | Path, table_name: str) -> pd.DataFrame:
    """Read a Parquet table from an input or job output directory into pandas."""
    path = Path(data_dir) / table_name
    return pq.read_table(
        path if path.exists() else path.with_suffix(".parquet")
    ).to_pandas()


def fetch(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run(job: Callable[..., DataFrame], *arguments) -> pd.DataFrame:
    return fetch(
        job(
            *(
                str(argument) if isinstance(argument, Path) else argument
                for argument in arguments
            )
        )
    )


class Runs:
    """Background job runner. ``runs[job]`` waits for a job's result; ``runs.stored`` waits for an output table."""

    def __init__(
        self,
        jobs: Iterable[Callable],
        pool: Executor,
        spark: SparkSession,
        source: str,
        output_dir: Path,
    ):
        self._outputs = {
            job: output_dir / f"{job.__module__}.{job.__name__}" for job in jobs
        }
        self._results = {}
        for job, output in self._outputs.items():
            arguments = (
                (spark, source, output)
                if "output" in inspect.signature(job).parameters
                else (spark, source)
            )
            self._results[job] = pool.submit(run, job, *arguments)

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        return self._results[job].result()

    def path(self, job: Callable, name: str = "") -> str:
        self._results[job].result()
        return str(self._outputs[job] / name)

    def stored(self, job: Callable, table_name: str) -> pd.DataFrame:
        self._results[job].result()
        return read(self._outputs[job], table_name)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_describe_type(field.type) for field in actual.schema] == [
        _describe_type(field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_same, left, right)), f"{left} != {right}"


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute the reference AUC by comparing every positive row with every negative row."""
    not_null = scores.notna() & labels.notna()
    scores = scores[not_null].to_numpy(float)
    labels = labels[not_null].to_numpy(bool)
    positives = scores[labels, None]
    negatives = scores[~labels]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def assert_shares_sum_to_one(importance: pd.DataFrame) -> None:
    for metric in ("gain", "cover", "frequency"):
        assert (importance[metric] > 0).all()
        assert math.isclose(importance[metric].sum(), 1)


def _describe_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        float_values = [value for value in row if isinstance(value, float)]
        return (
            repr([... if isinstance(value, float) else value for value in row]),
            float_values,
        )

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    return left == right
