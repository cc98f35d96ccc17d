"""Hot groups: one body copied so often that its copies hold over a third of all rows.

The copies are built by the test from one real object of sf0.01, under
made-up paths; results are checked against the plain-Python versions.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from squall.plans import landing
from squall.sources import tables
from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.test_curation_bruteforce import LATEST_COLS, latest_rows, naive

COPIES = 200


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    src = data_dir("sf0.01")
    root = tmp_path_factory.mktemp("hot")
    landed = tables.landed_objects(spark, src)
    one = (landed.where(F.col("object_path").rlike(r"^raw/onecall/[A-Z]+_[0-9_]+\.json$"))
           .orderBy("object_path").limit(1))
    copies = (one.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
              .withColumn("object_path", F.concat(F.lit("raw/onecall/copies/"), F.col("i").cast("string"), F.lit("/"),
                                                  F.substring_index("object_path", "/", -1)))
              .withColumn("last_modified", F.col("last_modified") + F.make_interval(days=F.col("i")))
              .drop("i"))
    landed.unionByName(copies).repartition(4).write.parquet(str(root / "landed_objects.parquet"))
    tables.stations(spark, src).write.parquet(str(root / "stations.parquet"))
    return str(root)


def test_the_copies_dominate(spark, hot_root):
    flat = bf.flat_rows(hot_root)
    paths = Counter(r["object_path"].startswith("raw/onecall/copies/") for r in flat)
    assert paths[True] * 3 > len(flat)


def test_duplicate_copies_under_a_hot_body(spark, hot_root):
    copies = landing.duplicate_payload_copies(spark, hot_root)
    hot = copies.groupBy("first_path").agg(F.max("copies").alias("c"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).first()
    assert hot.c == hot.n >= COPIES + 1
    assert not hot.first_path.startswith("raw/onecall/copies/")


def test_latest_readings_under_hot_hours(spark, hot_root):
    flat = bf.flat_rows(hot_root)
    expected = [tuple(naive(r[c]) if c == "obs_time_utc" else r[c] for c in LATEST_COLS) for r in latest_rows(flat)]
    assert_same_rows(rows_of_spark(landing.latest_reading_per_station_hour(spark, hot_root)), expected, LATEST_COLS)


def test_revisions_and_duplicates_under_hot_hours(spark, hot_root):
    rev = {(r.airport_code, r.lead_hours): r.readings for r in landing.forecast_revisions(spark, hot_root).collect()}
    assert sum(rev.values()) == sum(1 for r in bf.flat_rows(hot_root) if r["obs_time_utc"] is not None)
    dup = landing.station_hour_duplicates(spark, hot_root)
    assert dup.agg(F.max("rows")).first()[0] >= COPIES + 1
