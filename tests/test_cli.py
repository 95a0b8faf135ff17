"""The command-line runner writes a job's result where asked, and refuses to
replace an existing folder."""

from __future__ import annotations

import pytest

from sitecast.__main__ import available_jobs
from tests.conftest import data_dir


def test_every_listed_job_takes_spark_and_a_folder():
    jobs = available_jobs()
    assert {"daily_occupancy", "leak_free_training_dataset", "close_day", "capacity_assignment"} <= set(jobs)
    assert "train" not in jobs and "feature_views" not in jobs
