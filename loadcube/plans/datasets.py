"""The project's datasets, loaded into the canonical stacked layout and aligned.

The project clock is hourly, period-beginning, 672 steps from
2012-02-20 00:00 at UTC-5. Each dataset has its own layout and clock:

* ``com_hourly``: two tables (``load_data`` pivoted on metric, plus the series
  lookup), period-ending stamps, metric units in the ``metrics`` records.
* ``res_load``: one stacked table, period-beginning UTC stamps.
* ``ev_week``: one representative week per month by local hour, plus lookup.
* ``pv_hourly``: per-kW profiles plus lookup with installed capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcube.functions.time import utc
from loadcube.operators.joins import attach_lookup
from loadcube.operators.mapping import edges, map_dimension, with_unit_conversion
from loadcube.operators.reshape import stack_metrics, value_columns
from loadcube.operators.timealign import HourlyClock, shift_interval
from loadcube.sources.tables import Tables

COMMERCIAL = "com_hourly"
RESIDENTIAL = "res_load"
VEHICLES = "ev_week"
ROOFTOP_PV = "pv_hourly"

# The project clock: 672 hourly period-beginning instants from 2012-02-20 00:00 at UTC-5.
PROJECT_CLOCK = HourlyClock(utc(2012, 2, 20, 5), 672)
# The commercial dataset's own clock: the same hours, labelled period-ending.
COMMERCIAL_CLOCK = HourlyClock(utc(2012, 2, 20, 6), 672)
# The single model year of every stored dataset.
BASE_MODEL_YEAR = "2018"

LOOKUP_KEYS = ["geography", "sector", "subsector"]
STACKED_KEYS = ["geography", "sector", "subsector", "metric", "timestamp"]


def commercial_rows(t: Tables, keep_id: bool = False, metrics: list[str] | None = None) -> DataFrame:
    """Commercial facts joined (inner) to their lookup rows and stacked.

    One joined row per data row and matching lookup row; each metric column
    becomes a row (nulls kept). The join runs on pivoted rows, before the
    five-fold unpivot.
    """
    data = t.table("load_data")
    columns = metrics or value_columns(data, ["id", "timestamp"])
    data = data.select("id", "timestamp", *columns)
    lookup = t.lookup(COMMERCIAL).select("id", *LOOKUP_KEYS)
    joined = attach_lookup(data, lookup, keep_id=keep_id)
    keys = (["id"] if keep_id else []) + ["timestamp", *LOOKUP_KEYS]
    return stack_metrics(joined, keys, columns)


def commercial_metric_mapping(t: Tables) -> DataFrame:
    """Commercial metric to project metric, with unit conversion folded into the weights."""
    return with_unit_conversion(
        t.mapping("com_enduse_to_project"),
        t.metric_records("com_enduses"),
        t.metric_records("project_enduses"),
    )


def commercial_project_rows(t: Tables, keep_id: bool = False) -> DataFrame:
    """Commercial rows on project metrics and units, relabelled period-beginning."""
    rows = map_dimension(commercial_rows(t, keep_id), "metric", commercial_metric_mapping(t))
    return shift_interval(rows, "timestamp", "period_ending", "period_beginning")


def residential_project_rows(t: Tables) -> DataFrame:
    """Residential rows with metrics renamed to project metrics (same units, same clock)."""
    return map_dimension(t.table("res_load"), "metric", t.mapping("res_enduse_to_project"))


def model_year_mapping(t: Tables, five_year: bool) -> DataFrame:
    """Trivial model year to decades, optionally composed with decades to five-year steps."""
    fanout = t.mapping("model_year_fanout")
    if not five_year:
        return edges(fanout)
    from loadcube.operators.mapping import compose_mappings

    return compose_mappings(fanout, t.mapping("decades_to_five_year"))


def with_model_year(df: DataFrame) -> DataFrame:
    return df.withColumn("model_year", F.lit(BASE_MODEL_YEAR))
