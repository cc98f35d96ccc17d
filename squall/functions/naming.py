"""Object names, run stamps and the landing acceptance rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.utc import utc_wall_clock

RAW_PREFIX = "raw/onecall/"
# A fetch stamp ends a file name just before its suffix: CODE_yyyyMMdd_HHmmss.json
_FETCH_STAMP = r"([0-9]{8}_[0-9]{6})\.[^/.]+$"
_CODE_AND_STAMP = r"^([A-Za-z]+)_([0-9]{8}_[0-9]{6})\.[jJ][sS][oO][nN]$"


def accepted_object(path="object_path", size="size_bytes") -> Column:
    """An object is a payload file when its name ends in '.json' (any case) and it is not empty."""
    p = F.col(path) if isinstance(path, str) else path
    s = F.col(size) if isinstance(size, str) else size
    return F.lower(p).endswith(".json") & (s > F.lit(0))


def run_stamp(ts) -> Column:
    """Format an instant as the UTC stamp yyyyMMdd_HHmmss, whatever the session time zone."""
    return F.translate(utc_wall_clock(ts).cast("string"), " -:", "_")


def parse_stamp(stamp: Column) -> Column:
    """The instant of a UTC stamp yyyyMMdd_HHmmss; NULL when it is not a valid date and time."""
    valid = stamp.rlike(r"^[0-9]{8}_[0-9]{4}[0-5][0-9]$")  # making a timestamp would take second 60 for the next minute

    def part(start, length):
        return F.substring(stamp, start, length).cast("int")
    made = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                                part(14, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(valid, made)


def landing_object_name(code, received_at, prefix: str = RAW_PREFIX) -> Column:
    """Name under which a response lands: prefix + CODE + '_' + received second + '.json'."""
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(F.lit(prefix), c, F.lit("_"), run_stamp(received_at), F.lit(".json"))


def object_file_name(path="object_path") -> Column:
    """The part of an object path after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def fetch_stamp(path="object_path") -> Column:
    """The UTC fetch second in a file name ending '_yyyyMMdd_HHmmss.<suffix>', else NULL."""
    stamp = F.regexp_extract(object_file_name(path), _FETCH_STAMP, 1)
    return parse_stamp(F.nullif(stamp, F.lit("")))


def code_and_stamp(path="object_path") -> tuple[Column, Column]:
    """(CODE, fetched_at) for a file name exactly CODE_yyyyMMdd_HHmmss.json, else NULLs."""
    name = object_file_name(path)
    code = F.nullif(F.regexp_extract(name, _CODE_AND_STAMP, 1), F.lit(""))
    stamp = F.nullif(F.regexp_extract(name, _CODE_AND_STAMP, 2), F.lit(""))
    return code, parse_stamp(stamp)
