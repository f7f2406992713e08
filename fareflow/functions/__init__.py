"""Column expressions shared across operators."""

from fareflow.functions.columns import (
    as_int_flag, bucket_of, clip_upper, epoch_seconds, hour_utc, month_start,
    negative_to_null, positive_flag, ratio, weekday_utc, zone_id,
)

__all__ = [
    "as_int_flag", "bucket_of", "clip_upper", "epoch_seconds", "hour_utc",
    "month_start", "negative_to_null", "positive_flag", "ratio", "weekday_utc",
    "zone_id",
]
