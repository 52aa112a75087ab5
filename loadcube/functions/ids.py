"""Composite record ids built from, or split into, several parts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_part(composite: Column, index: int, sep: str = "+") -> Column:
    """Part ``index`` (1-based) of a ``sep``-joined id, as stored; null when absent."""
    return F.get(F.split(composite, F.lit(re.escape(sep)), -1), F.lit(index - 1))


def join_ids(*parts: Column, sep: str = "+") -> Column:
    """Composite id from parts; null when any part is null."""
    return F.concat(*[p if i == 0 else F.concat(F.lit(sep), p) for i, p in enumerate(parts)])
