"""Plain-Python versions of the landing-side jobs, for comparison with the Spark jobs.

They read the same Parquet tables with pandas and walk every object with the
standard json module, one at a time; slow, but simple enough to trust.
"""

from __future__ import annotations

import datetime as dt
import json
import struct

import pandas as pd
import xxhash

UTC = dt.timezone.utc
CONDITION = {"Thunderstorm": 45, "Snow": 35, "Rain": 25, "Drizzle": 15, "Fog": 18}
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def accepted(path, size):
    return path.lower().endswith(".json") and size > 0


def first_document(body):
    """The first JSON object in the body, or None when none can be read."""
    try:
        doc, _ = json.JSONDecoder().raw_decode(body.lstrip(" \t\r\n"))
    except (json.JSONDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def as_long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v


def as_text(v):
    return v if isinstance(v, str) else None


def noise(code, obs, main):
    h = 42
    for part in (code, obs, main):
        if part is None:
            continue
        if isinstance(part, dt.datetime):
            micros = int(round((part - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000))
            data = struct.pack("<q", micros)
        else:
            data = part.encode("utf-8")
        h = xxhash.xxh64_intdigest(data, seed=h)
    signed = h - (1 << 64) if h >= (1 << 63) else h
    return signed % 100


def severity(main, wind, clouds):
    c = CONDITION.get(main, 0) if main is not None else 0
    w = 0
    if wind is not None:
        w = 30 if wind >= 14 else 18 if wind >= 10 else 8 if wind >= 7 else 0
    k = 0
    if clouds is not None:
        k = 10 if clouds >= 90 else 5 if clouds >= 70 else 0
    return min(100, max(0, 5 + c + w + k))


def bucket(m):
    return "On-time" if m < 15 else "15–29" if m < 30 else "30–59" if m < 60 else "60+"


def score(code, obs, main, wind, clouds):
    n = noise(code, obs, main)
    s = severity(main, wind, clouds)
    d = max(0, n // 8 + s // 2)
    return n, s, d, d >= 15, bucket(d)


def payloads(root):
    """(object_path, last_modified, size_bytes, body, doc-or-None) for accepted objects."""
    lo = table(root, "landed_objects")
    out = []
    for r in lo.itertuples(index=False):
        if accepted(r.object_path, r.size_bytes):
            out.append((r.object_path, r.last_modified, r.size_bytes, r.body, first_document(r.body)))
    return out


def stations(root):
    st = table(root, "stations")
    return {(float(r.lat), float(r.lon)): r.airport_code for r in st.itertuples(index=False)}


def airport_for(doc, lookup):
    lat, lon = as_double(doc.get("lat")), as_double(doc.get("lon"))
    if lat is None or lon is None:
        return "UNK"
    return lookup.get((lat, lon), "UNK")


def flat_rows(root):
    """One dict per hourly element of every readable payload, curated and scored."""
    lookup = stations(root)
    rows = []
    for path, lm, _size, _body, doc in payloads(root):
        if doc is None:
            continue
        hourly = doc.get("hourly")
        if not isinstance(hourly, list):
            continue
        code = airport_for(doc, lookup)
        for pos, h in enumerate(hourly):
            h = h if isinstance(h, dict) else {}
            weather = h.get("weather")
            first = weather[0] if isinstance(weather, list) and weather and isinstance(weather[0], dict) else {}
            dt_s = as_long(h.get("dt"))
            obs = dt.datetime.fromtimestamp(dt_s, UTC) if dt_s is not None else None
            main = as_text(first.get("main"))
            wind, clouds = as_double(h.get("wind_speed")), as_int(h.get("clouds"))
            n, s, d, flag, b = score(code, obs, main, wind, clouds)
            rows.append(dict(
                object_path=path, last_modified=lm, position=pos,
                lat=as_double(doc.get("lat")), lon=as_double(doc.get("lon")), timezone=as_text(doc.get("timezone")),
                obs_time_utc=obs, temp_c=as_double(h.get("temp")), feels_like_c=as_double(h.get("feels_like")),
                humidity=as_int(h.get("humidity")), wind_speed=wind, clouds=clouds,
                weather_main=main, weather_description=as_text(first.get("description")),
                airport_code=code, noise=n, severity_score=s, delay_minutes=d, is_delayed=flag, delay_bucket=b,
            ))
    return rows
