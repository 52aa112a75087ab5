"""Time expressions that do not depend on the session time zone.

Instants are Spark ``TIMESTAMP`` values; wall clocks are ``TIMESTAMP_NTZ``.
Conversions between them take an explicit zone (an IANA name such as
``America/Chicago`` or a fixed offset such as ``-05:00``), given as a string or
a column, and never pass through the session zone: instants become wall
clocks by adding epoch microseconds to the epoch's wall clock, and wall
clocks become instants through text carrying an explicit offset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _zone(zone: str | Column) -> Column:
    return F.lit(zone) if isinstance(zone, str) else zone


def epoch_micros(moment: datetime) -> int:
    """Epoch microseconds of an aware ``datetime``."""
    if moment.tzinfo is None:
        raise ValueError("pass an aware datetime, e.g. datetime(..., tzinfo=timezone.utc)")
    return int(round(moment.timestamp() * 1_000_000))


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


def instant_lit(moment: datetime) -> Column:
    """A ``TIMESTAMP`` literal for an aware ``datetime``."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def wall_clock(ts: Column, zone: str | Column) -> Column:
    """The wall clock of instant ``ts`` in ``zone`` (``TIMESTAMP_NTZ``)."""
    return F.convert_timezone(F.lit("UTC"), _zone(zone), utc_wall_clock(ts))


def instant(wall: Column, zone: str | Column) -> Column:
    """The instant that wall clock ``wall`` (``TIMESTAMP_NTZ``) denotes in ``zone``.

    The UTC wall clock is read back with an explicit ``+00:00`` offset, which
    no session zone can shift (differences of wall clocks would be taken in the
    session zone, and fail in its daylight-saving gaps).
    """
    utc_wall = F.convert_timezone(_zone(zone), F.lit("UTC"), wall)
    return F.concat(utc_wall.cast("string"), F.lit("+00:00")).cast("timestamp")


def instant_from_parts(year: Column, month: Column, day: Column, hour: Column, zone: str | Column) -> Column:
    """The instant of integer wall-clock parts (hour 0-23) read in ``zone``."""
    wall = F.make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))
    return instant(wall, zone)


def parse_instant(text: Column, fmt: str, zone: str | Column) -> Column:
    """Parse wall-clock text in format ``fmt`` written in ``zone`` as an instant."""
    return instant(F.to_timestamp_ntz(text, F.lit(fmt)), zone)


def shift_hours(ts: Column, hours: int) -> Column:
    """Move instants by a whole number of hours (exact, no calendar arithmetic)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours * HOUR_US))


def step_index(ts: Column, start: datetime, step_us: int = HOUR_US) -> Column:
    """Zero-based step of ``ts`` on a grid from ``start``; null when between steps."""
    offset = F.unix_micros(ts) - F.lit(epoch_micros(start))
    return F.when(F.pmod(offset, F.lit(step_us)) == 0, F.floor(offset / F.lit(step_us)).cast("long"))


def on_grid(ts: Column, start: datetime, steps: int, step_us: int = HOUR_US) -> Column:
    """True when ``ts`` is one of the ``steps`` grid instants from ``start``."""
    idx = step_index(ts, start, step_us)
    return F.coalesce((idx >= 0) & (idx < steps), F.lit(False))


def grid_instant(index: Column, start: datetime, step_us: int = HOUR_US) -> Column:
    """The instant of step ``index`` of a grid from ``start``."""
    return F.timestamp_micros(F.lit(epoch_micros(start)) + index.cast("long") * F.lit(step_us))
