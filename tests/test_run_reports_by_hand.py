"""Reports on snapshot runs against values worked out by hand.

Two small runs, made up for the test, hold nulls, ties, a repeated row, conditions that differ in case only, an
airport that is new in the second run, and a run without any delay.
"""

import datetime as dt

import pytest

from squall import schemas
from squall.plans import reports
from tests.conftest import assert_same_rows, rows_of_spark

A, B = "20240101_000000", "20240201_000000"
H0, H1, H2, H3 = (dt.datetime(2024, 3, 1, hour) for hour in range(4))

# run, airport, source, condition, wind, hour, severity, delay
ROWS = [
    (A, "AAA", "real_api", "Rain", 6.0, H0, 30, 10),
    (A, "AAA", "real_api", "Rain", 7.0, H0, 40, 20),
    (A, "AAA", "real_api", "Rain", 8.0, H1, 40, 30),
    (A, "AAA", "synthetic", "rain", 14.0, H1, 40, 30),
    (A, "AAA", "synthetic", None, None, None, 10, 0),
    (A, "BBB", "real_api", "Clear", 10.0, H0, 10, 0),
    (A, "BBB", "real_api", "Clear", 10.0, H0, 10, 0),
    (B, "AAA", "real_api", "Clear", 3.0, H2, 5, 0),
    (B, "AAA", "real_api", "Clear", 5.0, H3, 5, 0),
    (B, "CCC", "synthetic", "Clear", 4.0, H2, 5, 0),
]

EXPECTED = {
    reports.delay_by_condition: [
        (A, "Rain", 3, 60, 20.0, 2, 2 / 3), (A, "rain", 1, 30, 30.0, 1, 1 / 3), (A, None, 1, 0, 0.0, 0, 0.0),
        (A, "Clear", 2, 0, 0.0, 0, 0.0), (B, "Clear", 3, 0, 0.0, 0, None)],
    reports.cumulative_delay_by_condition: [
        (A, "Rain", H0, 2, 30, 30), (A, "Rain", H1, 1, 30, 60), (A, "rain", H1, 1, 30, 30), (A, "Clear", H0, 2, 0, 0),
        (B, "Clear", H2, 2, 0, 0), (B, "Clear", H3, 1, 0, 0)],
    reports.wind_vs_delay: [
        (A, "calm", 1, 10.0, 30.0, 0.0, 6.0), (A, "7-10", 2, 25.0, 40.0, 1.0, 7.5), (A, "10-14", 2, 0.0, 10.0, 0.0, 10.0),
        (A, "14+", 1, 30.0, 40.0, 1.0, 14.0), (A, "unknown", 1, 0.0, 10.0, 0.0, None), (B, "calm", 3, 0.0, 5.0, 0.0, 4.0)],
    # Real rows of the first run: mean wind 8.2 and delay 12; sums of squares 12.8 and 680, of products -52.
    reports.wind_delay_regression: [
        (A, "real_api", 5, -52 / 12.8, 12 + 8.2 * 52 / 12.8, 52**2 / (12.8 * 680)), (A, "synthetic", 1, None, None, None),
        (B, "real_api", 2, 0.0, 0.0, None), (B, "synthetic", 1, None, None, None)],
    reports.airport_condition_delays: [
        (A, "AAA", "Rain", 3, 20.0, 2, 110 / 3), (A, "AAA", "rain", 1, 30.0, 1, 40.0), (A, "AAA", None, 1, 0.0, 0, 10.0),
        (A, "BBB", "Clear", 2, 0.0, 0, 10.0), (B, "AAA", "Clear", 2, 0.0, 0, 5.0), (B, "CCC", "Clear", 1, 0.0, 0, 5.0)],
    reports.worst_hours_per_airport: [
        (A, "AAA", 1, H1, 30, 2), (A, "AAA", 2, H0, 20, 2), (A, "BBB", 1, H0, 0, 2),
        (B, "AAA", 1, H2, 0, 1), (B, "AAA", 2, H3, 0, 1), (B, "CCC", 1, H2, 0, 1)],
    reports.severity_histogram: [
        (A, 30, 1, 1, 0, 10.0), (A, 40, 3, 2, 1, 80 / 3), (A, 10, 3, 2, 1, 0.0), (B, 5, 3, 2, 1, 0.0)],
    reports.snapshot_run_inventory: [(A, 7, 5, 2, 2, H0, H1), (B, 3, 2, 1, 2, H2, H3)],
    reports.snapshot_run_drift: [
        (A, "AAA", 5, 18.0, None, None, None), (A, "BBB", 2, 0.0, None, None, None),
        (B, "AAA", 2, 0.0, 5, 18.0, -18.0), (B, "CCC", 1, 0.0, None, None, None)],
    reports.real_vs_synthetic_gap: [
        (A, "AAA", 3, 2, 20.0, 15.0, 2 / 3, 0.5), (A, "BBB", 2, 0, 0.0, None, 0.0, None),
        (B, "AAA", 2, 0, 0.0, None, 0.0, None), (B, "CCC", 0, 1, None, 0.0, None, 0.0)],
    # Humidity and clouds are null in all rows, wind in one.
    reports.audit_synthetic_bounds: [(A, 2, 2, 2, 1, 0), (B, 1, 1, 1, 0, 0)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("runs")
    names = ("run_ts", "airport_code", "data_source", "weather_main", "wind_speed", "obs_time_utc", "severity_score", "delay_minutes")
    rows = []
    for values in ROWS:
        row = dict.fromkeys(schemas.SNAPSHOT_COLUMNS) | dict(zip(names, values))
        row |= {"is_delayed": row["delay_minutes"] >= 15, "delay_source": "simulated"}
        if row["obs_time_utc"]:
            row["obs_time_utc"] = row["obs_time_utc"].replace(tzinfo=dt.timezone.utc)
        rows.append(tuple(row[name] for name in schemas.SNAPSHOT_COLUMNS))
    spark.createDataFrame(rows, schemas.SNAPSHOT).write.parquet(f"{folder}/curated_runs.parquet")
    return str(folder)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_equals_values_worked_out_by_hand(spark, root, report):
    found = report(spark, root)
    assert_same_rows(rows_of_spark(found), EXPECTED[report], found.columns)


def test_latest_run_is_read_whole(spark, root):
    found = reports.read_latest_snapshot(spark, root)
    assert sorted((r.run_ts, r.airport_code, r.wind_speed) for r in found.collect()) == [(B, "AAA", 3.0), (B, "AAA", 5.0), (B, "CCC", 4.0)]
