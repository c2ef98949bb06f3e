"""Typed column expressions shared by every job."""

from paddock.functions.parse import (
    PLACEHOLDER,
    age_in_years,
    hash_below,
    hash_unit_interval,
    parse_date,
    parse_duration_ms,
    parse_int32,
    second_place,
)

__all__ = [
    "PLACEHOLDER",
    "age_in_years",
    "hash_below",
    "hash_unit_interval",
    "parse_date",
    "parse_duration_ms",
    "parse_int32",
    "second_place",
]
