"""Readers and writers: the raw archive, typed views and feature folders."""

from paddock.sources.raw import RAW_TABLES, RaceArchive, read_raw
from paddock.sources.typed import (
    type_results,
    typed_drivers,
    typed_lap_times,
    typed_pit_stops,
    typed_races,
    typed_results,
)

__all__ = [
    "RAW_TABLES",
    "RaceArchive",
    "read_raw",
    "type_results",
    "typed_drivers",
    "typed_lap_times",
    "typed_pit_stops",
    "typed_races",
    "typed_results",
]
