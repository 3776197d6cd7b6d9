"""Column expressions used across the plans. All are built from Spark's own
functions, so they run inside whole-stage code generation."""

from loginlens.functions.columns import (
    bounded_string,
    contains_any,
    date_from_int,
    event_time,
    fill_sentinel,
    like_any,
    mask_matching,
    none_set,
    order_key,
    previous_day,
    real_context,
)
from loginlens.functions.payload import json_find, pair_value

__all__ = [
    "bounded_string", "contains_any", "date_from_int", "event_time", "fill_sentinel",
    "json_find", "like_any", "mask_matching", "none_set", "order_key", "pair_value",
    "previous_day", "real_context",
]
