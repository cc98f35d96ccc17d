"""Landing-side jobs against the plain-Python versions in tests/bruteforce.py."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from squall.plans import landing
from tests import bruteforce as bf
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def naive(ts):
    if ts is None:
        return None
    if hasattr(ts, "to_pydatetime"):
        ts = ts.to_pydatetime()
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_dir(request.param)
    return root, bf.flat_rows(root), bf.payloads(root)


def test_flatten_hourly(spark, folder):
    root, flat, _ = folder
    cols = ["object_path", "position", "lat", "lon", "timezone", "obs_time_utc", "temp_c", "feels_like_c",
            "humidity", "wind_speed", "clouds", "weather_main", "weather_description"]
    expected = [tuple(naive(r[c]) if c == "obs_time_utc" else r[c] for c in cols) for r in flat]
    df = landing.flatten_hourly_rows(spark, root)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected, cols)


def test_score_hourly(spark, folder):
    root, flat, _ = folder
    cols = ["object_path", "position", "airport_code", "noise", "severity_score", "delay_minutes",
            "is_delayed", "delay_bucket"]
    expected = [tuple(r[c] for c in cols) for r in flat]
    assert_same_rows(rows_of_spark(landing.score_hourly(spark, root)), expected, cols)


def test_curate_landed_objects(spark, folder):
    root, flat, _ = folder
    df = landing.curate_landed_objects(spark, root)
    cols = df.columns
    assert len(cols) == 18
    expected = []
    for r in flat:
        full = dict(r, data_source="real_api", delay_source="simulated", obs_time_utc=naive(r["obs_time_utc"]))
        expected.append(tuple(full[c] for c in cols))
    assert_same_rows(rows_of_spark(df), expected, cols)


def test_read_payloads_and_quarantine(spark, folder):
    root, _, objs = folder
    expected = []
    for path, _lm, _size, _body, doc in objs:
        if doc is None:
            expected.append((path, False, None, None, None, None))
        else:
            hourly = doc.get("hourly")
            expected.append((path, True, bf.as_double(doc.get("lat")), bf.as_double(doc.get("lon")),
                             bf.as_text(doc.get("timezone")), len(hourly) if isinstance(hourly, list) else None))
    df = landing.read_payloads(spark, root)
    assert_same_rows(rows_of_spark(df), expected, df.columns)
    q = landing.quarantine_unparseable_objects(spark, root)
    expected_q = [(p, s, naive(lm), b[:200]) for p, lm, s, b, d in objs if d is None]
    assert_same_rows(rows_of_spark(q), expected_q, q.columns)


def test_assign_airport_and_unmatched(spark, folder):
    root, _, objs = folder
    lookup = bf.stations(root)
    readable = [(p, d) for p, _lm, _s, _b, d in objs if d is not None]
    expected = [(p, bf.as_double(d.get("lat")), bf.as_double(d.get("lon")), bf.airport_for(d, lookup))
                for p, d in readable]
    assert_same_rows(rows_of_spark(landing.assign_airport(spark, root)), expected, ["assign"])
    groups = defaultdict(lambda: [0, 0])
    for p, d in readable:
        if bf.airport_for(d, lookup) != "UNK" or (bf.as_double(d.get("lat")), bf.as_double(d.get("lon"))) in lookup:
            continue
        key = (bf.as_double(d.get("lat")), bf.as_double(d.get("lon")))
        hourly = d.get("hourly")
        groups[key][0] += 1
        groups[key][1] += len(hourly) if isinstance(hourly, list) else 0
    expected_u = [(k[0], k[1], v[0], v[1]) for k, v in groups.items()]
    assert_same_rows(rows_of_spark(landing.unmatched_coordinates(spark, root)), expected_u, ["unmatched"])


def test_condition_vocabulary(spark, folder):
    root, flat, _ = folder
    rows, objects = Counter(), defaultdict(set)
    for r in flat:
        key = (r["weather_main"], r["weather_description"])
        rows[key] += 1
        objects[key].add(r["object_path"])
    expected = [(k[0], k[1], rows[k], len(objects[k]), bf.CONDITION.get(k[0], 0) if k[0] else 0) for k in rows]
    assert_same_rows(rows_of_spark(landing.condition_vocabulary(spark, root)), expected, ["vocabulary"])


def test_hourly_null_profile(spark, folder):
    root, flat, _ = folder
    cols = ["temp_c", "feels_like_c", "humidity", "wind_speed", "clouds", "weather_main", "obs_time_utc"]
    acc = defaultdict(lambda: [0] * (1 + len(cols)))
    for r in flat:
        a = acc[r["airport_code"]]
        a[0] += 1
        for i, c in enumerate(cols):
            a[i + 1] += r[c] is None
    expected = [(k, *v) for k, v in acc.items()]
    assert_same_rows(rows_of_spark(landing.hourly_null_profile(spark, root)), expected, ["nulls"])


def fetched_at(path):
    name = path.rsplit("/", 1)[-1]
    m = re.search(r"([0-9]{8}_[0-9]{6})\.[^/.]+$", name)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")
    except ValueError:
        return None


def latest_rows(flat):
    best = {}
    for r in flat:
        if r["obs_time_utc"] is None:
            continue
        f = fetched_at(r["object_path"])
        order = (f is not None, f or dt.datetime.min, naive(r["last_modified"]), r["object_path"], r["position"])
        key = (r["airport_code"], naive(r["obs_time_utc"]))
        if key not in best or order > best[key][0]:
            best[key] = (order, dict(r, fetched_at=f))
    return [v[1] for v in best.values()]


LATEST_COLS = ["airport_code", "obs_time_utc", "fetched_at", "temp_c", "feels_like_c", "humidity", "wind_speed",
               "clouds", "weather_main", "weather_description", "severity_score", "delay_minutes", "is_delayed",
               "delay_bucket"]


def test_latest_reading_per_station_hour(spark, folder):
    root, flat, _ = folder
    expected = [tuple(naive(r[c]) if c == "obs_time_utc" else r[c] for c in LATEST_COLS) for r in latest_rows(flat)]
    df = landing.latest_reading_per_station_hour(spark, root)
    assert df.columns == LATEST_COLS
    assert_same_rows(rows_of_spark(df), expected, LATEST_COLS)


def test_daily_station_weather(spark, folder):
    root, flat, _ = folder
    days = defaultdict(list)
    for r in latest_rows(flat):
        if r["airport_code"] != "UNK":
            days[(r["airport_code"], naive(r["obs_time_utc"]).date())].append(r)
    expected = []
    for (code, day), rs in days.items():
        temps = [r["temp_c"] for r in rs if r["temp_c"] is not None]
        winds = [r["wind_speed"] for r in rs if r["wind_speed"] is not None]
        counts = Counter(r["weather_main"] for r in rs if r["weather_main"] is not None)
        main = min(counts, key=lambda m: (-counts[m], m)) if counts else None
        expected.append((code, day, len(rs), min(temps) if temps else None, max(temps) if temps else None,
                         max(winds) if winds else None,
                         sum(r["weather_main"] in ("Rain", "Drizzle", "Snow", "Thunderstorm") for r in rs),
                         main, sum(bool(r["is_delayed"]) for r in rs)))
    assert_same_rows(rows_of_spark(landing.daily_station_weather(spark, root)), expected, ["daily"])


def test_station_hour_duplicates(spark, folder):
    root, flat, _ = folder
    groups = defaultdict(list)
    for r in flat:
        groups[(r["airport_code"], naive(r["obs_time_utc"]))].append(r)
    fields = ["temp_c", "feels_like_c", "humidity", "wind_speed", "clouds", "weather_main", "weather_description"]
    expected = []
    for (code, obs), rs in groups.items():
        if len(rs) > 1:
            readings = {tuple(r[f] for f in fields) for r in rs}
            delays = [r["delay_minutes"] for r in rs]
            expected.append((code, obs, len(rs), len(readings), max(delays) - min(delays)))
    assert_same_rows(rows_of_spark(landing.station_hour_duplicates(spark, root)), expected, ["dups"])


def test_station_coverage_gaps(spark, folder):
    root, flat, _ = folder
    start = dt.datetime(2024, 1, 1)
    total = 8784
    covered = defaultdict(set)
    for r in flat:
        if r["airport_code"] == "UNK" or r["obs_time_utc"] is None:
            continue
        h = int((naive(r["obs_time_utc"]) - start).total_seconds() // 3600)
        if 0 <= h < total:
            covered[r["airport_code"]].add(h)
    expected = []
    for code in bf.table(root, "stations").airport_code:
        hours = covered[code]
        best, best_start, run, run_start = 0, None, 0, None
        for h in range(total):
            if h in hours:
                run = 0
                continue
            if run == 0:
                run_start = h
            run += 1
            if run > best:
                best, best_start = run, run_start
        gap_start = start + dt.timedelta(hours=best_start) if best else None
        expected.append((code, len(hours), total - len(hours), best, gap_start))
    assert_same_rows(rows_of_spark(landing.station_coverage_gaps(spark, root)), expected, ["gaps"])


def test_approx_distinct_station_hours(spark, folder):
    root, flat, _ = folder
    rows, hours = Counter(), defaultdict(set)
    for r in flat:
        rows[r["airport_code"]] += 1
        if r["obs_time_utc"] is not None:
            hours[r["airport_code"]].add(r["obs_time_utc"])
    got = {r.airport_code: r for r in landing.approx_distinct_station_hours(spark, root).collect()}
    assert set(got) == set(rows)
    for code, n in rows.items():
        assert got[code].rows == n
        exact = len(hours[code])
        assert abs(got[code].approx_hours - exact) <= 0.05 * exact


def test_airport_delay_dashboard(spark, folder):
    root, flat, _ = folder
    import statistics
    groups = defaultdict(list)
    for r in flat:
        groups[r["airport_code"]].append(r)
    expected = []
    for code, rs in groups.items():
        d = [r["delay_minutes"] for r in rs]
        b = Counter(r["delay_bucket"] for r in rs)
        expected.append((code, len(rs), sum(r["is_delayed"] for r in rs), b["On-time"], b["15–29"], b["30–59"],
                         b["60+"], sum(d) / len(d), float(statistics.median(d)), max(d)))
    assert_same_rows(rows_of_spark(landing.airport_delay_dashboard(spark, root)), expected, ["dashboard"])


def test_duplicate_payload_objects(spark, folder):
    root, _, objs = folder
    groups = defaultdict(list)
    for path, lm, size, body, _doc in objs:
        groups[body].append((naive(lm), path, size))
    expected = []
    for body, items in groups.items():
        if len(items) > 1:
            first = min(items)
            others = sorted(p for _lm, p, _s in items if p != first[1])
            expected.append((first[1], len(items), tuple(others), first[2]))
    assert_same_rows(rows_of_spark(landing.duplicate_payload_objects(spark, root)), expected, ["duplicates"])


def test_forecast_revisions(spark, folder):
    root, flat, _ = folder
    final = {(r["airport_code"], naive(r["obs_time_utc"])): r for r in latest_rows(flat)}
    measures = ["temp_c", "feels_like_c", "humidity", "wind_speed", "clouds", "weather_main", "weather_description"]
    groups = defaultdict(list)
    for r in flat:
        f = fetched_at(r["object_path"])
        if r["obs_time_utc"] is None or f is None:
            continue
        obs = naive(r["obs_time_utc"])
        w = final[(r["airport_code"], obs)]
        lead = int((obs - f).total_seconds() // 3600)
        groups[(r["airport_code"], lead)].append((r, w))
    expected = []
    for (code, lead), pairs in groups.items():
        temps = [abs(r["temp_c"] - w["temp_c"]) for r, w in pairs if r["temp_c"] is not None and w["temp_c"] is not None]
        winds = [abs(r["wind_speed"] - w["wind_speed"]) for r, w in pairs
                 if r["wind_speed"] is not None and w["wind_speed"] is not None]
        expected.append((code, lead, len(pairs), sum(any(r[m] != w[m] for m in measures) for r, w in pairs),
                         sum(temps) / len(temps) if temps else None, max(temps) if temps else None,
                         sum(winds) / len(winds) if winds else None,
                         sum(r["weather_main"] != w["weather_main"] for r, w in pairs)))
    assert_same_rows(rows_of_spark(landing.forecast_revisions(spark, root)), expected, ["revisions"])


def test_duplicate_payload_copies(spark, folder):
    root, _, objs = folder
    groups = defaultdict(list)
    for path, lm, size, body, _doc in objs:
        groups[body].append((naive(lm), path, size))
    expected = []
    for items in groups.values():
        if len(items) > 1:
            first = min(items)
            expected.extend((first[1], len(items), p, s) for _lm, p, s in items)
    assert_same_rows(rows_of_spark(landing.duplicate_payload_copies(spark, root)), expected, ["copies"])
