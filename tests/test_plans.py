"""Physical-plan properties of the read-only jobs: everything runs as built-in
JVM expressions, distance joins are equi-joins on grid cells, and nested-loop
joins appear only against the three-row table of split periods."""

from __future__ import annotations

import pytest

from sitecast.jobs import  features
from tests.conftest import data_dir
SMALL_SIDE_NESTED_LOOP = {"temporal_split"}


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString()


def test_radius_join_scans_only_needed_columns(spark, data_root):
    plan = _plan(features.daily_radius_demand(spark, data_dir(data_root, "sf0.001")))
    parcel_scans = [line for line in plan.split("\n") if "parcels.parquet" in line and "ReadSchema" in line]
    assert parcel_scans and all("destination_address" not in line and "tracking_number" not in line for line in parcel_scans)
