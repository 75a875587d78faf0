"""Reusable column expressions."""

from wayfarer.functions.columns import (
    json_array_text,
    json_object,
    mean_ratio,
    share_pct,
    truncated_seconds_between,
)

__all__ = [
    "json_array_text",
    "json_object",
    "mean_ratio",
    "share_pct",
    "truncated_seconds_between",
]
