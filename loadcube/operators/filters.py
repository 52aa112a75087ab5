"""Row filters on facts, records and mappings.

Filters compare the stored column with literals, so Catalyst pushes them into
the Parquet scan. Id lists are treated as sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcube.functions.time import instant_lit
from loadcube.runtime import checked_broadcast


def filter_dimensions(df: DataFrame, filters: Mapping[str, Sequence[str]]) -> DataFrame:
    """AND across dimensions, OR within one; unlisted dimensions pass. Exact comparison."""
    cond = F.lit(True)
    for column, ids in filters.items():
        cond = cond & F.col(column).isin(list(dict.fromkeys(ids)))
    return df.where(cond)


def filter_time_range(df: DataFrame, column: str, start: datetime | None, end: datetime | None) -> DataFrame:
    """Keep rows whose instant lies in ``[start, end]`` (inclusive; either bound optional).

    Bounds are aware datetimes, so a wall-clock bound in a dataset's own zone is
    passed with that zone's offset and never read in the session zone.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= instant_lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= instant_lit(end))
    return df.where(cond)


def filter_records(df: DataFrame, column: str, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Keep record or mapping rows whose ``column`` is one of ``ids``.

    A short list becomes an ``IN`` predicate; a table of ids a semi join, so no
    row is ever repeated.
    """
    if isinstance(ids, DataFrame):
        allowed = ids.select(F.col(ids.columns[0]).alias("__id")).distinct()
        return df.join(checked_broadcast(allowed), F.col(column) == F.col("__id"), "left_semi")
    return df.where(F.col(column).isin(list(dict.fromkeys(ids))))
