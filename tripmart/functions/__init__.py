"""Column expressions shared by the operators: calendar, keys and money."""

from tripmart.functions.calendar import (
    day_of_week_sun0, in_month, is_weekend, minutes_crossed, month_index, month_of_text,
    month_text, pickup_hour,
)
from tripmart.functions.keys import NULL_KEY_TOKEN, surrogate_key, timestamp_text
from tripmart.functions.money import exact_sum, share

__all__ = [
    "day_of_week_sun0", "in_month", "is_weekend", "minutes_crossed", "month_index",
    "month_of_text", "month_text", "pickup_hour", "NULL_KEY_TOKEN", "surrogate_key",
    "timestamp_text", "exact_sum", "share",
]
