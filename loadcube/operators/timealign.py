"""Time alignment: grids, interval labels, zones, wrapping and expansion.

Instants are the key throughout. Local wall clocks are derived from instants
(never the reverse), so daylight-saving changes can neither merge nor drop
hours.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.functions.time import HOUR_US, epoch_micros, grid_instant, shift_hours, wall_clock
from loadcube.runtime import checked_broadcast


@dataclass(frozen=True)
class HourlyClock:
    """An hourly clock of ``steps`` instants from ``start`` (an aware datetime)."""

    start: datetime
    steps: int

    @property
    def end(self) -> datetime:
        return self.start + timedelta(hours=self.steps - 1)

    @property
    def span_us(self) -> int:
        return self.steps * HOUR_US


def time_grid(spark: SparkSession, clock: HourlyClock, column: str = "timestamp") -> DataFrame:
    """Every instant of the clock, one row each (a generated range, no input)."""
    return spark.range(clock.steps).select(grid_instant(F.col("id"), clock.start).alias(column))


def explode_grid(df: DataFrame, clock: HourlyClock, column: str = "timestamp") -> DataFrame:
    """Give every row one copy per clock instant (a bounded per-row fan-out)."""
    idx = F.explode(F.sequence(F.lit(0), F.lit(clock.steps - 1)))
    return df.select("*", idx.alias("__step")).withColumn(column, grid_instant(F.col("__step"), clock.start)).drop("__step")


def shift_interval(df: DataFrame, column: str = "timestamp", source: str = "period_ending", target: str = "period_beginning", step_hours: int = 1) -> DataFrame:
    """Relabel hourly stamps between period-ending and period-beginning."""
    if source == target:
        return df
    hours = -step_hours if source == "period_ending" else step_hours
    return df.withColumn(column, shift_hours(F.col(column), hours))


def wrap_time(df: DataFrame, clock: HourlyClock, column: str = "timestamp") -> DataFrame:
    """Move instants outside the clock's range to its other end (modulo the span).

    ``t`` becomes ``start + ((t - start) mod span)`` with a non-negative modulo;
    instants already inside are unchanged.
    """
    start = F.lit(epoch_micros(clock.start))
    offset = F.pmod(F.unix_micros(F.col(column)) - start, F.lit(clock.span_us))
    return df.withColumn(column, F.timestamp_micros(start + offset))


def localize(df: DataFrame, zone: str | Column, column: str = "timestamp", out: str = "local_time") -> DataFrame:
    """Add the wall clock of each instant in ``zone`` (a name or a per-row column)."""
    return df.withColumn(out, wall_clock(F.col(column), zone))


def localize_by_geography(df: DataFrame, counties: DataFrame, geography: str = "geography", column: str = "timestamp", out: str = "local_time", how: str = "left") -> DataFrame:
    """Add each row's wall clock in its own county's zone.

    The zone comes from the county record whose id equals the row's geography;
    ``how="left"`` gives a null wall clock where none matches, ``"inner"`` drops
    such rows.
    """
    zones = counties.select(F.col("id").alias("__gid"), F.col("time_zone").alias("__tz"))
    joined = df.join(checked_broadcast(zones), F.col(geography) == F.col("__gid"), how)
    return joined.withColumn(out, wall_clock(F.col(column), F.col("__tz"))).drop("__gid", "__tz")


def local_week_grid(zones: DataFrame, clock: HourlyClock, zone: str = "time_zone") -> DataFrame:
    """Every clock instant of each zone with its local month, weekday (Monday 0) and hour.

    The size is zones x clock steps, independent of the data.
    """
    grid = explode_grid(zones.select(zone).distinct(), clock)
    local = wall_clock(F.col("timestamp"), F.col(zone))
    return grid.select(
        zone,
        "timestamp",
        F.month(local).alias("month"),
        F.weekday(local).alias("day_of_week"),
        F.hour(local).alias("hour"),
    )


def expand_local_steps(steps: DataFrame, zones: DataFrame, clock: HourlyClock, zone: str = "time_zone") -> DataFrame:
    """Give each row with a ``month``, ``day_of_week`` and ``hour`` of its zone every clock instant of that local step.

    ``zones`` holds the zones that occur, in its column ``zone``.
    """
    local = [zone, "month", "day_of_week", "hour"]
    grid = local_week_grid(zones, clock, zone)
    return steps.join(checked_broadcast(grid), local, "inner").drop(*local)


def clock_months(clock: HourlyClock) -> list[int]:
    """The months that any zone's wall clock shows during the clock."""
    days = range(-1, clock.steps // 24 + 2)
    return sorted({(clock.start + timedelta(days=d)).month for d in days})


def expand_representative_week(
    series: DataFrame,
    week: DataFrame,
    clock: HourlyClock,
    values: list[str],
    zone: str = "time_zone",
) -> DataFrame:
    """Give every clock instant of each series the value of its local month, weekday and hour.

    ``series`` holds ``(id, <zone column>, ...)``, its other columns carried to
    the output; ``week`` holds ``(id, month, day_of_week, hour, values...)``
    with Monday as day 0. Local steps come from instants, so a repeated or
    skipped local hour still leaves one row per instant; instants whose local
    step has no week row give no row.

    The week rows take their series' zone, then join a small grid of
    (zone, local step) to instants; both small sides are broadcast after a size
    check, so the week table is never shuffled.
    """
    carried = [c for c in series.columns if c not in ("id", zone)]
    steps = week.select("id", "month", "day_of_week", "hour", *values)
    zoned = steps.join(checked_broadcast(series), "id", "inner")
    return expand_local_steps(zoned, series, clock, zone).select("id", "timestamp", *carried, *values)


def hours_in_year(year: int, include_leap_day: bool = True) -> int:
    return 8784 if calendar.isleap(year) and include_leap_day else 8760


def annual_to_hourly(
    df: DataFrame,
    year_column: str,
    year: int,
    start: datetime,
    value: str = "value",
    include_leap_day: bool = True,
    zone: str = "UTC",
    shape: DataFrame | None = None,
    shape_keys: tuple[str, ...] = (),
    weight: str = "weight",
    stock: bool = False,
) -> DataFrame:
    """Spread each annual total of ``year`` over that year's hours, preserving it.

    ``start`` is the first hourly instant of the year in its own clock. Null
    values give no rows. Without ``include_leap_day`` the hours of 29 February
    (in ``zone``) are skipped and the year has 8,760 hours.

    * Even spread (default): ``value / hours`` per hour.
    * ``shape``: hourly weights ``(shape_keys..., timestamp, weight)``; each
      hour gets ``value x weight / (sum of the year's weights)`` for its keys,
      so the hours still sum to the annual total.
    * ``stock``: a stock such as installed capacity is repeated every hour.
    """
    leap = calendar.isleap(year)
    steps = 8784 if leap else 8760
    n = hours_in_year(year, include_leap_day)
    rows = df.where((F.col(year_column) == year) & F.col(value).isNotNull()).drop(year_column)
    clock = HourlyClock(start, steps)

    def keep_hours(frame: DataFrame) -> DataFrame:
        if leap and not include_leap_day:
            local = wall_clock(F.col("timestamp"), zone)
            return frame.where(~((F.month(local) == 2) & (F.dayofmonth(local) == 29)))
        return frame

    if shape is None:
        out = keep_hours(explode_grid(rows, clock))
        return out if stock else out.withColumn(value, F.col(value) / F.lit(float(n)))
    from loadcube.functions.time import instant_lit

    hours = keep_hours(
        shape.where(F.col("timestamp").between(instant_lit(clock.start), instant_lit(clock.end)))
        .select(*shape_keys, "timestamp", F.col(weight).alias("__w"))
    )
    totals = hours.groupBy(*shape_keys).agg(F.sum("__w").alias("__total"))
    shares = hours.join(checked_broadcast(totals), list(shape_keys), "inner").select(
        *shape_keys, "timestamp", F.try_divide(F.col("__w"), F.col("__total")).alias("__share")
    )
    joined = shares.join(checked_broadcast(rows), list(shape_keys), "inner")
    scaled = F.col(value) if stock else F.col(value) * F.col("__share")
    return joined.withColumn(value, scaled).drop("__share")
