"""Column expressions that turn the archive's text fields into typed values.

Every parser is a built-in Spark expression, so it stays inside whole-stage
code generation and never fails a job: text that does not follow the
documented format becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive writes dates as ISO calendar dates only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional sign and decimal digits, after surrounding spaces are trimmed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Stop durations: 'ss.sss' below a minute, 'm:ss.sss' above it.
SECONDS_PATTERN = r"^[0-9]+\.[0-9]{3}\z"
MINUTES_SECONDS_PATTERN = r"^([0-9]+):([0-9]{2}\.[0-9]{3})\z"
# The archive's placeholder for a missing value.
PLACEHOLDER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Read a 'yyyy-mm-dd' calendar date; anything else (placeholder,
    'dd/mm/yyyy', impossible days, padding) becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_int32(c: Column | str) -> Column:
    """Read a 32-bit integer from text padded with spaces.

    Decimals, clock texts, the placeholder and values beyond 32 bits are
    NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_duration_ms(c: Column | str) -> Column:
    """Read a stop duration ('22.345' or '16:44.718') as whole milliseconds."""
    c = _col(c)
    secs = c.try_cast("decimal(18,3)")
    mins = F.regexp_extract(c, MINUTES_SECONDS_PATTERN, 1).try_cast("decimal(18,0)")
    rest = F.regexp_extract(c, MINUTES_SECONDS_PATTERN, 2).try_cast("decimal(18,3)")
    return (
        F.when(c.rlike(SECONDS_PATTERN), (secs * 1000).try_cast("int"))
        .when(c.rlike(MINUTES_SECONDS_PATTERN), (mins * 60000 + rest * 1000).try_cast("int"))
    )


def age_in_years(day: Column | str, dob: Column | str) -> Column:
    """Whole years between two dates as days / 365 truncated toward zero.

    Leap days are deliberately ignored, so a birthday is reached a few days
    early; NULL when either date is NULL."""
    days = F.datediff(_col(day), _col(dob))
    return (days / F.lit(365)).cast("long").cast("int")


def second_place(position_order: Column | str) -> Column:
    """1 for a second place, otherwise 0 (a NULL order gives 0)."""
    return F.when(_col(position_order) == 2, F.lit(1)).otherwise(F.lit(0))


def hash_unit_interval(key: Column | str, seed: int) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned number.

    The value depends only on the key and the seed, never on row order or
    partitioning, so splits built on it repeat exactly."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_below(key: Column | str, seed: int, fraction: float) -> Column:
    """True when the key's hash falls in the first `fraction` of the 32-bit range."""
    return hash_unit_interval(key, seed) < F.lit(float(fraction) * 2.0**32)


# The same parsing rules as SQL text for DuckDB, used to state what the
# jobs return in plain SQL (see the *_SQL constants beside the jobs).
def sql_date(column: str) -> str:
    return (f"(CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({column}, '%Y-%m-%d') AS DATE) END)")


def sql_int32(column: str) -> str:
    t = f"trim({column}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def sql_age(day: str, dob: str) -> str:
    return f"CAST(trunc(date_diff('day', {dob}, {day}) / 365.0) AS INTEGER)"


def sql_hash_below(key: str, seed: int, fraction: float) -> str:
    return (f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) "
            f"< {float(fraction) * 2.0 ** 32!r})")
