"""Column builders: pure expressions that stay inside Spark's generated code."""

from squall.functions.jitter import jitter_int, jitter_real, keyed_uniform
from squall.functions.naming import (
    accepted_object, fetch_stamp, landing_object_name, object_file_name, run_stamp,
)
from squall.functions.payload import epoch_to_timestamp, primary_condition
from squall.functions.scoring import (
    category_points, clamp, delay_bucket, delay_minutes, is_delayed, severity_score,
    stable_noise, threshold_points,
)

__all__ = [
    "accepted_object", "category_points", "clamp", "delay_bucket", "delay_minutes",
    "epoch_to_timestamp", "fetch_stamp", "is_delayed", "jitter_int", "jitter_real", "keyed_uniform",
    "landing_object_name", "object_file_name", "primary_condition", "run_stamp", "severity_score",
    "stable_noise", "threshold_points",
]
