"""Tests for jobs that can be rerun on the same output directory after success or a failed final write."""

from dataclasses import replace

import pytest
from fitloom.plans.leads.csv_exchange import round_trip
from fitloom.plans.leads.upsert import upsert_updates
from fitloom.sources import files
from fitloom.sources.outputs import CommitStore
from tests.support import assert_same_rows


def test_noop_upsert_does_not_commit_new_version(spark, odd_data, tmp_path):
    first, second = (
        upsert_updates(spark, odd_data, str(tmp_path)).toArrow() for _ in range(2)
    )
    assert len(CommitStore(spark, str(tmp_path / "versions")).paths()) == 1
    assert_same_rows(second, first)
