"""Snapshot-run jobs without a SQL statement, against plain-Python versions."""

import datetime as dt
import json
import math
from collections import defaultdict

import pandas as pd
import pytest

from squall.plans import landing, reports
from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def runs_frame(root):
    df = pd.read_parquet(f"{root}/curated_runs.parquet")
    df["obs_time_utc"] = df["obs_time_utc"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def none_if_nan(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def records(df):
    out = []
    for r in df.to_dict("records"):
        out.append({k: (None if (v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v)
                    for k, v in r.items()})
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_streaks(spark, folder):
    root = data_dir(folder)
    hours = defaultdict(dict)
    for r in records(runs_frame(root)):
        if r["obs_time_utc"] is None:
            continue
        key = (r["run_ts"], r["airport_code"])
        t = r["obs_time_utc"].to_pydatetime()
        hours[key][t] = hours[key].get(t, False) or bool(r["is_delayed"])
    expected = []
    for key, hs in hours.items():
        delayed = sorted(t for t, d in hs.items() if d)
        best, best_start, run, start, prev = 0, None, 0, None, None
        for t in delayed:
            if prev is not None and t - prev == dt.timedelta(hours=1):
                run += 1
            else:
                run, start = 1, t
            if run > best:
                best, best_start = run, start
            prev = t
        expected.append((key[0], key[1], best, best_start, len(delayed)))
    assert_same_rows(rows_of_spark(reports.delay_streaks(spark, root)), expected, ["streaks"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_snapshot_scores_and_rescoring(spark, folder):
    root = data_dir(folder)
    per_run = defaultdict(lambda: [0, 0, 0])
    moves = defaultdict(int)
    wrong_buckets = 0
    doubled = dict(base=10, cond={"Thunderstorm": 90, "Snow": 70, "Rain": 50, "Drizzle": 30, "Fog": 36},
                   wind=((14, 60), (10, 36), (7, 16)), cloud=((90, 20), (70, 10)))
    for r in records(runs_frame(root)):
        obs = r["obs_time_utc"]
        obs = obs.to_pydatetime().replace(tzinfo=dt.timezone.utc) if obs is not None else None
        wind, clouds = none_if_nan(r["wind_speed"]), none_if_nan(r["clouds"])
        _n, s, d, flag, b = bf.score(r["airport_code"], obs, r["weather_main"], r["wind_speed"], clouds)
        agg = per_run[r["run_ts"]]
        agg[0] += 1
        agg[1] += (s, d, flag, b) != (r["severity_score"], r["delay_minutes"], bool(r["is_delayed"]), r["delay_bucket"])
        wrong_buckets += b != r["delay_bucket"]
        agg[2] += not (r["data_source"] in ("real_api", "synthetic") and r["delay_source"] == "simulated")
        noise = bf.noise(r["airport_code"], obs, r["weather_main"])
        c = doubled["cond"].get(r["weather_main"], 0) if r["weather_main"] is not None else 0
        w = next((p for t, p in doubled["wind"] if wind is not None and wind >= t), 0) if wind is not None else 0
        if wind is not None and isinstance(wind, float) and math.isnan(wind):
            w = 60
        k = next((p for t, p in doubled["cloud"] if clouds is not None and clouds >= t), 0)
        sev = min(100, max(0, doubled["base"] + c + w + k))
        moves[(r["run_ts"], r["delay_bucket"], bf.bucket(max(0, noise // 8 + sev // 2)))] += 1
    expected = [(k, *v) for k, v in per_run.items()]
    assert_same_rows(rows_of_spark(reports.audit_snapshot_scores(spark, root)), expected, ["audit"])
    expected_moves = [(*k, v) for k, v in moves.items()]
    assert_same_rows(rows_of_spark(reports.rescore_snapshot_rules(spark, root)), expected_moves, ["rescore"])
    # Under the stored rule values only rows stored with a wrong bucket move.
    from squall.operators.reports import rescore_bucket_changes
    from squall.rules import DEFAULT_RULES
    from squall.sources import tables
    same = rescore_bucket_changes(tables.curated_runs(spark, root), DEFAULT_RULES)
    moved = same.where("stored_bucket <> new_bucket").groupBy().sum("rows").first()[0] or 0
    assert moved == wrong_buckets


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_delay_percentiles_within_band(spark, folder):
    root = data_dir(folder)
    groups = defaultdict(list)
    for r in records(runs_frame(root)):
        groups[(r["run_ts"], r["airport_code"])].append(r["delay_minutes"])
    got = {(r.run_ts, r.airport_code): r for r in reports.approx_delay_percentiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} does not occur in {key}"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def literal_document(body):
    """The first JSON object with numbers kept as their literal text."""
    def tag_int(s):
        return ("int", s)

    def tag_float(s):
        return ("float", s)
    try:
        doc, _ = json.JSONDecoder(parse_int=tag_int, parse_float=tag_float).raw_decode(body.lstrip(" \t\r\n"))
    except (json.JSONDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_field_violations(spark, folder):
    root = data_dir(folder)
    expected = []
    for path, _lm, _size, body, _doc in bf.payloads(root):
        doc = literal_document(body)
        if doc is None or not isinstance(doc.get("hourly"), list):
            continue
        for pos, h in enumerate(doc["hourly"]):
            h = h if isinstance(h, dict) else {}
            for name in ("humidity", "clouds"):
                v = h.get(name)
                if isinstance(v, tuple):
                    kind, text = v
                    if kind == "float" or not 0 <= int(text) <= 100:
                        expected.append((path, pos, name, text))
            w = h.get("wind_speed")
            if isinstance(w, tuple) and float(w[1]) < 0:
                expected.append((path, pos, "wind_speed", w[1]))
            if h.get("dt") is None:
                expected.append((path, pos, "dt", None))
    got = rows_of_spark(landing.hourly_field_violations(spark, root))
    assert_same_rows(got, expected, ["violations"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_mismatch_rows_match_the_audit_counts(spark, folder):
    root = data_dir(folder)
    rows = reports.audit_snapshot_score_rows(spark, root)
    per_run = {r.run_ts: r["count"] for r in rows.groupBy("run_ts").count().collect()}
    audit = {r.run_ts: r.score_mismatches for r in reports.audit_snapshot_scores(spark, root).collect()}
    assert {k: v for k, v in audit.items() if v} == per_run
    assert rows.where("new_delay_bucket = delay_bucket AND new_delay_minutes = delay_minutes AND "
                      "new_severity_score = severity_score AND new_is_delayed = is_delayed").count() == 0
