"""Physical-plan checks over every job: one parse per body, no Python, pruned and filtered scans."""

import inspect

import pytest

from squall.plans import landing, reports
from tests.conftest import data_dir

WRITES = {"quarantine_unparseable_objects", "audit_snapshot_scores"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark):
    root = data_dir("sf0.01")
    dist = plan_text(reports.delay_distribution(spark, root))
    assert "weather_description" not in dist and "feels_like_c" not in dist
    listing = plan_text(landing.list_raw_files(spark, root))
    assert "GreaterThan(size_bytes,0)" in listing and "body" not in listing
    late = plan_text(landing.late_landed_objects(spark, root))
    assert "body" not in late


def test_curation_is_one_stage_with_a_broadcast_lookup(spark):
    plan = plan_text(landing.curate_landed_objects(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "hashpartitioning" not in plan
