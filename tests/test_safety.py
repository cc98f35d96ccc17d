"""Refreshes that must not happen, clock changes, odd readings, and plans that leave bodies where they are."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from squall.__main__ import main
from squall.functions.naming import run_stamp
from squall.functions.utc import utc_date, utc_hour, utc_month, utc_period
from squall.operators.expand import replicate
from squall.operators.reports import delay_streaks, select_run
from squall.sources import snapshots, tables
from tests.conftest import data_dir


@pytest.mark.parametrize("start", [dt.datetime(2024, 3, 31), dt.datetime(2024, 10, 27)])
def test_clock_changes_merge_no_hours(spark, start):
    start = start.replace(tzinfo=dt.timezone.utc)
    seconds = [int(start.timestamp()) + 1800 * i for i in range(8)]
    expected = [dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in seconds]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        t = F.timestamp_seconds("s")
        rows = (spark.createDataFrame([(s,) for s in seconds], "s long")
                .select(run_stamp(t), utc_hour(t), utc_date(t), utc_month(t), utc_period(t, "hour")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [
        (f"{e:%Y%m%d_%H%M%S}", e.hour, e.date(), f"{e:%Y-%m}", f"{e:%Y-%m-%d-%H}") for e in expected]


def test_streaks_need_whole_steps(spark):
    at = [dt.datetime(2024, 1, 1, h, m) for h, m in ((0, 0), (0, 30), (2, 0), (5, 0), (6, 0))]
    rows = spark.createDataFrame([("r", "AAA", t, True) for t in at],
                                 "run_ts string, airport_code string, obs_time_utc timestamp, is_delayed boolean")
    found = delay_streaks(rows).first()
    assert (found.longest_streak, found.streak_start, found.delayed_hours) == (2, at[3], 5)


def exchanged_columns(frame):
    """How many shuffles carry a column called body."""
    lines = frame.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")
    return len(re.findall(r"Exchange\nInput \[\d+\]: \[[^\]]*\bbody#", lines))


def test_many_copies_are_spread_over_tasks(spark):
    copies = replicate(spark.range(40).coalesce(1), F.lit(1000), 1000, 40_000)
    sizes = [r["count"] for r in copies.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and copies.distinct().count() == 40_000
    assert len(sizes) >= 2 and max(sizes) <= 40_000 / len(sizes) * 2


def test_publish_from_a_folder_of_raw_files(spark, tmp_path):
    root = data_dir("sf0.001")
    raw = tmp_path / "raw"
    raw.mkdir()
    for row in tables.landed_objects(spark, root).where("object_path like '%.json' and size_bytes > 0").limit(12).collect():
        (raw / row.object_path.split("/")[-1]).write_text(row.body)
    assert main(["publish", "--root", root, "--landing-folder", str(raw), "--snapshots", f"{tmp_path}/runs", "--run-ts",
                 "20240101_000000", "--target", "900"]) == 0
    assert snapshots.read_snapshot(spark, f"{tmp_path}/runs").count() == 900
