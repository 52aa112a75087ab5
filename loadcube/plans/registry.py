"""A self-contained registry for one county and one model year, and a query answered from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.operators.filters import filter_records
from loadcube.operators.joins import restrict_data
from loadcube.plans.datasets import COMMERCIAL, ROOFTOP_PV, VEHICLES
from loadcube.runtime import run_dir
from loadcube.sources.files import write_parquet
from loadcube.sources.tables import Tables


def edges_leading_to(mappings: DataFrame, dimension: str, targets: Iterable[str]) -> DataFrame:
    """The edges of a dimension's mappings that lead to ``targets``, over any number of hops.

    Sources found in one hop are the targets of the next, until no new ones appear. Only the
    ids of one dimension's records are held, never data.
    """
    of = mappings.where(F.col("dimension_type") == dimension)
    wanted: set[str] = set()
    new = set(targets)
    while new:
        wanted |= new
        hop = of.where(F.col("to_id").isin(sorted(new))).select("from_id").distinct()
        new = {r.from_id for r in hop.collect()} - wanted
    return of.where(F.col("to_id").isin(sorted(wanted)))
