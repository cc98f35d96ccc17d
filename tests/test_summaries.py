import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from squall import schemas
from squall.operators import summaries
from squall.operators.extract import airport_shares, balanced_extract
from squall.plans import flights, reports
from squall.sources import tables, versions
from tests.conftest import data_dir


def check_ranks(found, delays):
    """Each percentile occurs and its rank is within 1% (or 1) of the exact one."""
    delays = sorted(delays)
    for q, value in zip((0.5, 0.9, 0.99), found):
        ranks = [i for i, d in enumerate(delays, 1) if d == value]
        exact = math.ceil(q * len(delays))
        assert min(abs(rank - exact) for rank in ranks) <= max(1, 0.01 * len(delays))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_percentiles_of_any_period(spark, name):
    rows = {r.flight_id: r for r in tables.flight_movements(spark, data_dir(name)).collect() if r.actual_departure}.values()
    found = {(r.airport_code, r.first_day, r.last_day): r for r in flights.delay_percentiles_by_period(spark, data_dir(name)).collect()}
    expected = defaultdict(list)
    for r in rows:
        for first, last in flights.year_and_months(2024):
            if first <= r.scheduled_departure.date() <= last:
                expected[r.origin, first, last].append((r.actual_departure - r.scheduled_departure) // dt.timedelta(minutes=1))
    assert found.keys() == expected.keys()
    for key, delays in expected.items():
        assert found[key].flights == len(delays)
        check_ranks((found[key].p50, found[key].p90, found[key].p99), delays)


def test_large_summaries_merge_within_the_bound_and_days_are_added(spark, tmp_path):
    start = F.to_timestamp(F.lit("2024-03-01 00:00:00"))
    made = spark.range(150_000).select(
        F.col("id").alias("flight_id"), F.lit("AAA").alias("origin"), (start + F.make_dt_interval((F.col("id") % 30).cast("int"))).alias("scheduled_departure"),
        ((F.col("id") * 7919) % 100_003).alias("late")).withColumn(
        "actual_departure", F.timestamp_micros(F.unix_micros("scheduled_departure") + F.col("late") * 60_000_000))
    first = F.col("scheduled_departure") < "2024-03-16"
    summaries.store_delay_summaries(made.where(first), str(tmp_path))
    before = versions.partitions(spark, str(tmp_path))
    summaries.store_delay_summaries(made.where(~first), str(tmp_path))
    after = versions.partitions(spark, str(tmp_path))
    assert len(before) == 15 and len(after) == 30 and before.items() <= after.items()
    month = [(dt.date(2024, 3, 1), dt.date(2024, 3, 31))]
    row = summaries.delay_percentiles(spark, str(tmp_path), month).first()
    delays = [i * 7919 % 100_003 for i in range(150_000)]
    assert row.flights == len(delays)
    check_ranks((row.p50, row.p90, row.p99), delays)
    assert summaries.delay_percentiles(spark, str(tmp_path), [(dt.date(2023, 1, 1), dt.date(2023, 2, 1))]).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_runs_share_as_many_hours_as_estimated(spark, name):
    hours = defaultdict(set)
    for r in tables.curated_runs(spark, data_dir(name)).select("run_ts", "airport_code", "obs_time_utc").distinct().collect():
        hours[r.run_ts] |= {(r.airport_code, r.obs_time_utc)} if r.airport_code != "UNK" and r.obs_time_utc else set()
    found = {(r.run_ts, r.other_run_ts): tuple(r)[2:] for r in reports.snapshot_run_overlap(spark, data_dir(name)).collect()}
    assert found.keys() == set(itertools.combinations(sorted(hours), 2))
    for (a, b), estimate in found.items():
        exact = len(hours[a] & hours[b]), len(hours[a] - hours[b]), len(hours[b] - hours[a])
        assert all(abs(x - y) <= 0.05 * len(hours[a] | hours[b]) for x, y in zip(exact, estimate))


def test_runs_without_hours_are_compared_too(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("1", "UNK", at), ("2", "A", None), ("3", "A", at), ("3", "A", at)]
    frame = spark.createDataFrame(rows, "run_ts string, airport_code string, obs_time_utc timestamp")
    assert sorted(tuple(r) for r in summaries.snapshot_run_overlap(frame).collect()) == [("1", "2", 0, 0, 0), ("1", "3", 0, 0, 1), ("2", "3", 0, 0, 1)]


def test_shares_of_airports():
    assert airport_shares({"A": 3, "B": 2}, 5) == {"A": 3, "B": 2}
    assert airport_shares({"A": 100, "B": 2, "C": 50, "D": 50}, 21) == {"A": 7, "B": 2, "C": 6, "D": 6}
    assert airport_shares({"b": 5, "a": 5, "B": 5}, 2) == {"b": 0, "a": 1, "B": 1}
    for size in range(30):
        rows = {"a": 1, "b": 4, "c": 4, "d": 13, "e": 7}
        level = max(n for n in range(14) if sum(min(n, m) for m in rows.values()) <= size)
        kept = airport_shares(rows, size)
        assert sum(kept.values()) == min(size, 29) and all(min(level, m) <= kept[a] <= min(level + 1, m) for a, m in rows.items())


def test_extract_has_its_size_and_does_not_depend_on_storage(spark):
    runs = tables.curated_runs(spark, data_dir("odd"))
    latest = reports.read_latest_snapshot(spark, data_dir("odd"))
    one = reports.dashboard_extract(spark, data_dir("odd"), 150).collect()
    there, kept = (Counter(r.airport_code for r in rows) for rows in (latest.collect(), one))
    assert kept == Counter({a: n for a, n in airport_shares(there, 150).items() if n}) and kept.total() == min(150, there.total())
    assert not Counter(tuple(r)[:-1] for r in one) - Counter(tuple(r) for r in latest.collect())
    assert all(r.row_weight == there[r.airport_code] / kept[r.airport_code] for r in one)
    again, other = (balanced_extract(latest.repartition(7), 150, seed).collect() for seed in (0, 1))
    assert Counter(again) == Counter(one) != Counter(other) and runs.columns == list(one[0].asDict())[:-1]
    assert balanced_extract(latest, 10**6).count() == latest.count() and balanced_extract(latest.limit(0), 5).count() == 0


def test_repeated_and_single_rows_are_equally_likely_to_stay(spark):
    rows = spark.createDataFrame([("A", 1, None)] * 6 + [("A", None, 1)] * 1 + [("A", 2, 2)] * 3, "airport_code string, x int, y int")
    stayed = Counter()
    for seed in range(60):
        stayed.update((r.x, r.y) for r in balanced_extract(rows, 5, seed).collect())
    assert stayed.total() == 300
    assert abs(stayed[1, None] - 180) < 35 and abs(stayed[None, 1] - 30) < 18 and abs(stayed[2, 2] - 90) < 32
