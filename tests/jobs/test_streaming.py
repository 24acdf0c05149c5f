"""Final streaming output must match the SQL definitions regardless of failures and micro-batch boundaries."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.definitions import load_sql_definition
from fitloom.sources import files
from fitloom.sources.outputs import CommitStore, Outputs
from fitloom.sources.tables import INCOMES
from fitloom.streaming import feeds, incomes, leads, titles
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def one_file_per_batch(spark):
    session = spark.newSession()
    session.conf.set(feeds.FILES_PER_BATCH_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def _inject_second_batch_failure(monkeypatch, after_commit: bool) -> None:
    """Fail the second micro-batch once after writing its rows, just before or after creating the commit marker."""
    original_create = files.create

    def create_or_fail(spark, path: str, content: bytes = b"") -> None:
        if "/000000000002-" not in path:
            return original_create(spark, path, content)
        monkeypatch.setattr(files, "create", original_create)
        if after_commit:
            original_create(spark, path, content)
        raise ConnectionError("lost the file system")

    monkeypatch.setattr(files, "create", create_or_fail)


@pytest.mark.parametrize(
    ("job", "feed", "after_commit"),
    [
        (leads.encode_updates, "lead_updates", True),
        (leads.score_updates, "lead_updates", False),
        (leads.daily_hit_ratio, "lead_updates", True),
        (incomes.level_means, "incomes", False),
        (titles.classify_arrivals, "job_titles", True),
    ],
)
def test_restart_preserves_exactly_once_output(
    one_file_per_batch, odd_data, tmp_path, monkeypatch, job, feed, after_commit
):
    spark = one_file_per_batch
    tables = make_edge_case_tables()
    source_dir = tmp_path / f"{feed}.parquet"
    job_args = (spark, str(tmp_path), str(tmp_path / "output"))
    definition = load_sql_definition(job)
    expected = (
        run_sql(definition, odd_data) if definition else job(spark, odd_data).toArrow()
    )

    # Sort unlabelled titles last so the model is fully trained before the last file arrives.
    rows = (
        tables[feed].sort_by("job_category")
        if feed == "job_titles"
        else tables[feed][::-1]
    )
    source_dir.mkdir()
    pq.write_table(tables["leads"], tmp_path / "leads.parquet")
    pq.write_table(rows[:60], source_dir / "first.parquet")
    pq.write_table(rows[60:-8], source_dir / "second.parquet")
    _inject_second_batch_failure(monkeypatch, after_commit)
    with pytest.raises(StreamingQueryException, match="lost the file system"):
        job(*job_args)

    # Empty the leads table: the restart must load the saved model instead of retraining.
    pq.write_table(tables["leads"][:0], tmp_path / "leads.parquet")
    pq.write_table(rows[-8:], source_dir / "third.parquet")
    assert_same_rows(job(*job_args).toArrow(), expected)


def test_reads_start_from_latest_snapshot(
    one_file_per_batch, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCHES_PER_SNAPSHOT", 2)
    rows = make_edge_case_tables()["incomes"]
    source_dir = tmp_path / "incomes.parquet"
    source_dir.mkdir()
    for start in range(0, 200, 40):
        pq.write_table(rows[start : start + 40], source_dir / f"{start}.parquet")
    result = incomes.level_means(one_file_per_batch, str(tmp_path))
    assert {
        CommitStore.number(path.rpartition("/")[0]) for path in result.inputFiles()
    } == {4, 5}
    assert_same_rows(
        result.toArrow(), run_sql(load_sql_definition(incomes.level_means), odd_data)
    )


def test_compaction_of_appended_batches_recovers_from_failure(
    one_file_per_batch, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCHES_PER_MERGE", 2)
    spark = one_file_per_batch
    rows = make_edge_case_tables()["incomes"]
    source_dir = tmp_path / "incomes.parquet"
    outputs = Outputs(spark, str(tmp_path / "output"))
    original_create = files.create
    source_dir.mkdir()

    def ingest_files(file_indices: range):
        for index in file_indices:
            pq.write_table(
                rows[20 * index : 20 * index + 20], source_dir / f"{index}.parquet"
            )
        return feeds.append_to_table(
            feeds.read_feed(spark, INCOMES, str(tmp_path)),
            outputs,
            "rows",
            lambda df: df,
        )

    def fail_on_compaction(spark, path: str, content: bytes = b"") -> None:
        if "/rows_merged/" in path:
            raise ConnectionError("lost the file system")
        original_create(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "create", fail_on_compaction)
        ingest_files(range(2))
    assert_same_rows(
        feeds.read_appended(spark, outputs.path("rows")).toArrow(), rows[:40]
    )

    for new_file_indices, expected_commits in (
        (range(2, 3), {2, 3}),
        (range(3, 7), {4, 6, 7}),
    ):
        result = ingest_files(new_file_indices)
        assert {
            CommitStore.number(path.rpartition("/")[0]) for path in result.inputFiles()
        } == expected_commits
        assert_same_rows(result.toArrow(), rows[: 20 * new_file_indices.stop])


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "incomes.parquet").mkdir()
    result = incomes.level_means(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["level", "level_id", "samples", "avg_income"],
        0,
    )
