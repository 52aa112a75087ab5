"""Analyses of the residential, vehicle and rooftop-PV datasets.

Each job reads whole tables; per-county results come from hash aggregates with
partial sums, and sketches where the answer may be approximate, so the hot
county is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.functions.time import wall_clock
from loadcube.operators.aggregate import (
    approx_distinct,
    approx_quantiles,
    collapse_dimension,
    distinct_keys,
    load_factor,
    peak,
)
from loadcube.operators.joins import attach_attributes, replace_ids_with_names, scale_profiles
from loadcube.operators.mapping import aggregate, map_dimension, map_to_subsets, subset_edges, sum_then_fan_out
from loadcube.operators.timealign import clock_months, expand_local_steps, expand_representative_week, localize_by_geography, wrap_time
from loadcube.plans.project import edges_sql
from loadcube.plans.datasets import (
    PROJECT_CLOCK,
    ROOFTOP_PV,
    VEHICLES,
    commercial_project_rows,
    model_year_mapping,
    residential_project_rows,
    with_model_year,
)
from loadcube.runtime import checked_broadcast
from loadcube.sources.tables import Tables

FUEL_SELECTORS = ["electricity", "natural_gas"]
SECTOR_SELECTORS = ["residential", "commercial", "transportation"]
EV_VALUES = ["bev_l1", "bev_l2", "bev_dcfc"]


def _hourly_county_load(t: Tables) -> DataFrame:
    """Per county and hour, the sum of residential values; hours with only nulls left out."""
    res = t.table("res_load")
    hourly = aggregate(res.select("geography", "timestamp", "value"), ["geography", "timestamp"])
    return hourly.where(F.col("value").isNotNull())


def map_counties_to_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """County residential rows summed into states through a many-to-one mapping."""
    t = Tables(spark, data_dir)
    keys = ["geography", "sector", "subsector", "metric", "timestamp"]
    rows = map_dimension(t.table("res_load").drop("id"), "geography", t.mapping("county_to_state"))
    return aggregate(rows, keys).select(*keys, "value")


def map_counties_to_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """County residential load spread over balancing areas by weighted many-to-many edges."""
    t = Tables(spark, data_dir)
    keys = ["geography", "metric", "timestamp"]
    rows = map_dimension(t.table("res_load").select(*keys, "value"), "geography", t.mapping("county_to_area"))
    return aggregate(rows, keys).select(*keys, "value")


def aggregate_division_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential load by census division, metric and hour; sector and subsector summed away."""
    t = Tables(spark, data_dir)
    keys = ["geography", "metric", "timestamp"]
    rows = map_dimension(t.table("res_load").select(*keys, "value"), "geography", t.mapping("county_to_division"))
    return aggregate(rows, keys).select(*keys, "value")


def fan_out_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential rows copied to each decade model year, scaled by its factor."""
    t = Tables(spark, data_dir)
    keys = ["geography", "metric", "model_year", "timestamp"]
    rows = t.table("res_load").select("geography", "metric", "timestamp", "value").withColumn("model_year", F.lit("2018"))
    return sum_then_fan_out(rows, keys, "model_year", t.mapping("model_year_fanout")).select(*keys, "value")


def assign_five_year_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade model-year totals moved onto five-year intervals by assignment weights.

    Totals per county and metric are taken first, so the fan-out runs on a
    handful of rows per county instead of every hour.
    """
    t = Tables(spark, data_dir)
    totals = aggregate(t.table("res_load").select("geography", "metric", "value"), ["geography", "metric"])
    rows = totals.withColumn("model_year", F.lit("2018"))
    rows = map_dimension(rows, "model_year", t.mapping("model_year_fanout"))
    rows = map_dimension(rows, "model_year", t.mapping("decades_to_five_year"))
    keys = ["geography", "metric", "model_year"]
    return aggregate(rows, keys).select(*keys, "value")


def map_res_metrics_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential metrics renamed to project metric ids; values unchanged, no aggregation."""
    t = Tables(spark, data_dir)
    return map_dimension(t.table("res_load"), "metric", t.mapping("res_enduse_to_project"), value=None)


def totals_by_fuel_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential load per fuel selector, county and hour; a row counts in every selector it is in."""
    t = Tables(spark, data_dir)
    rows = residential_project_rows(t).select("geography", "timestamp", "metric", "value")
    keys = ["geography", "timestamp", "metric"]
    return map_to_subsets(rows, "metric", t.table("enduse_subsets"), FUEL_SELECTORS, keys).select(*keys, "value")


def subset_matrix_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subset membership matrix as record-to-selector edges of both subsets."""
    t = Tables(spark, data_dir)
    matrix = t.table("enduse_subsets")
    by_sector = subset_edges(matrix, SECTOR_SELECTORS, subset="by_sector")
    by_fuel = subset_edges(matrix, FUEL_SELECTORS, subset="by_fuel")
    return by_sector.unionByName(by_fuel)


def filter_by_fuel_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped residential rows whose project metric is in the electricity or residential selector, once each."""
    from loadcube.operators.mapping import filter_by_subset

    t = Tables(spark, data_dir)
    rows = residential_project_rows(t)
    return filter_by_subset(rows, "metric", t.table("enduse_subsets"), ["electricity", "residential"])


def attach_county_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential rows with their county's state, zone and division."""
    t = Tables(spark, data_dir)
    return attach_attributes(t.table("res_load"), "geography", t.table("counties"), ["state", "time_zone", "census_division"])


def local_time_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential rows with the wall-clock hour of their own county's zone."""
    t = Tables(spark, data_dir)
    rows = localize_by_geography(t.table("res_load"), t.table("counties"), how="left")
    return rows.select("id", "geography", "timestamp", "local_time", "metric", "value")


def convert_result_zone(spark: SparkSession, data_dir: str, zone: str = "America/Denver") -> DataFrame:
    """Residential rows with each instant's wall clock in one chosen result zone."""
    t = Tables(spark, data_dir)
    res = t.table("res_load")
    return res.select("id", "timestamp", wall_clock(F.col("timestamp"), zone).alias("local_time"), "metric", "value")


def replace_ids_with_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential totals per county and metric, shown with county and metric names."""
    t = Tables(spark, data_dir)
    totals = aggregate(t.table("res_load").select("geography", "metric", "value"), ["geography", "metric"])
    named = replace_ids_with_names(totals, "geography", t.table("counties"))
    named = replace_ids_with_names(named, "metric", t.metric_records("res_enduses"))
    return named.select("geography", "metric", "value")


def collapse_subsectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential load with the subsector dimension totalled into 'all_subsectors'."""
    t = Tables(spark, data_dir)
    keys = ["geography", "sector", "subsector", "metric", "timestamp"]
    return collapse_dimension(t.table("res_load"), "subsector", "all_subsectors", keys)


def distinct_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension key tuples that occur in the residential data."""
    t = Tables(spark, data_dir)
    return distinct_keys(t.table("res_load"), ["geography", "sector", "subsector", "metric"])


def approx_series_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct residential series per county (HyperLogLog++, about 1% error)."""
    t = Tables(spark, data_dir)
    return approx_distinct(t.table("res_load"), ["geography"], "id", "series_estimate", rsd=0.01)


def approx_county_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile of each county's hourly residential load."""
    t = Tables(spark, data_dir)
    return approx_quantiles(_hourly_county_load(t), ["geography"], "value", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def peak_hour_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's peak hour of summed residential load per metric (not the largest row)."""
    t = Tables(spark, data_dir)
    keys = ["geography", "metric", "timestamp"]
    rows = map_dimension(t.table("res_load").select(*keys, "value"), "geography", t.mapping("county_to_state"))
    hourly = aggregate(rows, keys)
    return peak(hourly, ["geography", "metric"])


def load_factor_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's residential load factor: mean hourly load over peak hourly load."""
    t = Tables(spark, data_dir)
    return load_factor(_hourly_county_load(t), ["geography"]).select("geography", "hours", "energy", "peak", "load_factor")


def county_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's share of its state's residential energy per metric over the whole span."""
    t = Tables(spark, data_dir)
    energy = aggregate(t.table("res_load").select("geography", "metric", "value"), ["geography", "metric"]).withColumnRenamed("value", "energy")
    states = t.table("counties").select(F.col("id").alias("__cid"), "state")
    energy = energy.join(checked_broadcast(states), F.col("geography") == F.col("__cid"), "inner").drop("__cid")
    totals = energy.groupBy("state", "metric").agg(F.sum("energy").alias("__total"))
    out = energy.join(checked_broadcast(totals), ["state", "metric"], "inner")
    share = F.when(F.col("__total") != 0, F.col("energy") / F.col("__total"))
    return out.select("geography", "metric", "state", "energy", share.alias("share"))


def daily_energy_by_county_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily residential energy per county and metric, days taken in each county's own zone.

    ``hours`` counts the distinct hours that contribute a value to the day.
    """
    t = Tables(spark, data_dir)
    rows = localize_by_geography(t.table("res_load"), t.table("counties"), how="inner")
    rows = rows.withColumn("local_date", F.to_date("local_time"))
    hourly = rows.groupBy("geography", "metric", "local_date", "timestamp").agg(F.sum("value").alias("value"))
    # An hour contributes when it has at least one value; an hour of only nulls adds nothing.
    return hourly.groupBy("geography", "metric", "local_date").agg(
        F.sum("value").alias("value"), F.count("value").alias("hours")
    )


def pv_rows(t: Tables) -> DataFrame:
    """Rooftop-PV generation per series row: profile (per kW) x installed capacity (kW)."""
    lookup = t.lookup(ROOFTOP_PV).select("id", "geography", "model_year", "scaling_factor")
    return scale_profiles(t.table("pv_profiles"), lookup, ["id"], "dpv_profiles", "scaling_factor")


def scale_pv_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooftop-PV energy by county, model year and hour: per-row products summed."""
    t = Tables(spark, data_dir)
    rows = pv_rows(t).where(F.col("value").isNotNull())
    keys = ["geography", "model_year", "timestamp"]
    out = aggregate(rows, keys)
    return out.select(*keys, F.lit("pv_generation").alias("metric"), "value")


def net_load_after_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net residential load per county and hour after rooftop-PV generation.

    Both sides are stacked into one frame and summed in one aggregate, so no
    join between the two hourly tables is needed.
    """
    t = Tables(spark, data_dir)
    load = t.table("res_load").select("geography", "timestamp", F.col("value").alias("__load"), F.lit(None).cast("double").alias("__pv"))
    pv = pv_rows(t).select("geography", "timestamp", F.lit(None).cast("double").alias("__load"), F.col("value").alias("__pv"))
    sums = load.unionByName(pv).groupBy("geography", "timestamp").agg(
        F.coalesce(F.sum("__load"), F.lit(0.0)).alias("load"), F.coalesce(F.sum("__pv"), F.lit(0.0)).alias("pv")
    )
    return sums.withColumn("net", F.col("load") - F.col("pv"))


def pv_capacity_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed rooftop-PV capacity and series count per state and model year."""
    t = Tables(spark, data_dir)
    lookup = t.lookup(ROOFTOP_PV).select("id", "geography", "model_year", F.col("scaling_factor").alias("value"))
    rows = map_dimension(lookup, "geography", t.mapping("county_to_state"))
    return rows.groupBy("geography", "model_year").agg(
        F.sum("value").alias("capacity_kw"), F.count_distinct("id").alias("series")
    )


def ev_series(t: Tables) -> DataFrame:
    """Distinct vehicle series with their county and that county's time zone."""
    series = t.lookup(VEHICLES).select("id", "geography").distinct()
    zones = t.table("counties").select(F.col("id").alias("__cid"), "time_zone")
    return series.join(checked_broadcast(zones), F.col("geography") == F.col("__cid"), "inner").drop("__cid")


def expand_representative_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project hour of each vehicle series, valued from its local month, weekday and hour."""
    t = Tables(spark, data_dir)
    return expand_representative_week(ev_series(t).select("id", "time_zone"), t.table("ev_week"), PROJECT_CLOCK, EV_VALUES)


def state_charging_rows(t: Tables, series: DataFrame, keys: list[str]) -> DataFrame:
    """Hourly vehicle charging by ``keys`` and metric column, counties mapped to states.

    ``series`` holds ``(id, time_zone, keys...)``. The representative weeks are summed per
    key, zone and local step first, and only those sums are expanded to the project clock.
    """
    week = t.table("ev_week").where(F.col("month").isin(clock_months(PROJECT_CLOCK)))
    rows = week.select("id", "month", "day_of_week", "hour", *EV_VALUES).join(checked_broadcast(series), "id").drop("id")
    local = [*keys, "time_zone", "month", "day_of_week", "hour"]
    rows = map_dimension(rows.unpivot(local, EV_VALUES, "metric", "value"), "geography", t.mapping("county_to_state"))
    hourly = expand_local_steps(aggregate(rows, [*local, "metric"]), series, PROJECT_CLOCK)
    return hourly.select(*keys, "metric", "timestamp", "value")


def ev_charging_by_state_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vehicle-charging load by state on the project clock."""
    t = Tables(spark, data_dir)
    out = aggregate(state_charging_rows(t, ev_series(t), ["geography"]), ["geography", "timestamp"])
    return out.select("geography", F.lit("ev_charging").alias("metric"), "timestamp", "value")


def wrap_time_to_project_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooftop-PV profiles with hours outside the project clock wrapped to its other end."""
    t = Tables(spark, data_dir)
    return wrap_time(t.table("pv_profiles"), PROJECT_CLOCK).select("id", "timestamp", "dpv_profiles")


def project_all_sectors_state_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One project table of hourly energy by state, project metric and model year across all four datasets.

    Commercial (units converted, relabelled period-beginning), residential and
    rooftop-PV rows (wrapped onto the project clock) and vehicle charging
    (expanded from representative weeks onto the project clock) are mapped to
    project metrics and states. Rooftop PV appears as the ``pv_generation``
    metric and is stored by model year; the sums of the other datasets are
    projected from their single year onto the same five-year steps.
    """
    t = Tables(spark, data_dir)
    states = t.mapping("county_to_state")
    cols = ["dataset_id", "geography", "metric", "timestamp", "value"]
    com = commercial_project_rows(t).withColumn("dataset_id", F.lit("com_hourly")).select(*cols)
    res = wrap_time(residential_project_rows(t), PROJECT_CLOCK).withColumn("dataset_id", F.lit("res_load")).select(*cols)
    ev = map_dimension(state_charging_rows(t, ev_series(t), ["geography"]), "metric", t.mapping("ev_enduse_to_project"))
    ev = ev.withColumn("dataset_id", F.lit("ev_week")).select(*cols)
    keys = ["dataset_id", "geography", "metric", "model_year", "timestamp"]
    base = with_model_year(map_dimension(com.unionByName(res), "geography", states).unionByName(ev))
    base = sum_then_fan_out(base, keys, "model_year", model_year_mapping(t, five_year=True))
    pv = wrap_time(pv_rows(t), PROJECT_CLOCK).select(
        F.lit("pv_hourly").alias("dataset_id"), "geography", F.lit("pv_generation").alias("metric"), "model_year", "timestamp", "value"
    )
    pv = aggregate(map_dimension(pv, "geography", states), keys)
    return base.unionByName(pv).select(*keys, "value")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with it.


RES_BY_STATE_SQL = f"""
WITH {edges_sql("st", "county_to_state")}
SELECT st.to_id AS geography, r.sector, r.subsector, r.metric, r.timestamp, sum(r.value * st.w) AS value
FROM res_load r JOIN st ON st.from_id = r.geography
GROUP BY ALL
"""

RES_BY_AREA_SQL = f"""
WITH {edges_sql("ar", "county_to_area")}
SELECT ar.to_id AS geography, r.metric, r.timestamp, sum(r.value * ar.w) AS value
FROM res_load r JOIN ar ON ar.from_id = r.geography
GROUP BY ALL
"""

RES_BY_DIVISION_SQL = f"""
WITH {edges_sql("dv", "county_to_division")}
SELECT dv.to_id AS geography, r.metric, r.timestamp, sum(r.value * dv.w) AS value
FROM res_load r JOIN dv ON dv.from_id = r.geography
GROUP BY ALL
"""

RES_BY_MODEL_YEAR_SQL = f"""
WITH {edges_sql("fan", "model_year_fanout")}
SELECT r.geography, r.metric, fan.to_id AS model_year, r.timestamp, sum(r.value * fan.w) AS value
FROM res_load r JOIN fan ON fan.from_id = '2018'
GROUP BY ALL
"""

RES_FIVE_YEAR_TOTALS_SQL = f"""
WITH {edges_sql("fan", "model_year_fanout")},
{edges_sql("five", "decades_to_five_year")},
totals AS (SELECT geography, metric, sum(value) AS value FROM res_load GROUP BY ALL)
SELECT t.geography, t.metric, five.to_id AS model_year, sum(t.value * fan.w * five.w) AS value
FROM totals t JOIN fan ON fan.from_id = '2018' JOIN five ON five.from_id = fan.to_id
GROUP BY ALL
"""

RES_METRICS_RENAMED_SQL = f"""
WITH {edges_sql("rm", "res_enduse_to_project")}
SELECT r.id, r.timestamp, r.geography, r.sector, r.subsector, rm.to_id AS metric, r.value
FROM res_load r JOIN rm ON rm.from_id = r.metric
"""

SUBSET_EDGES_SQL = """
WITH cells AS (
  SELECT 'by_sector' AS subset, id, 'residential' AS selector, residential AS cell FROM enduse_subsets
  UNION ALL SELECT 'by_sector', id, 'commercial', commercial FROM enduse_subsets
  UNION ALL SELECT 'by_sector', id, 'transportation', transportation FROM enduse_subsets
  UNION ALL SELECT 'by_fuel', id, 'electricity', electricity FROM enduse_subsets
  UNION ALL SELECT 'by_fuel', id, 'natural_gas', natural_gas FROM enduse_subsets
)
SELECT subset, id, selector FROM cells WHERE lower(trim(cell)) = 'x'
"""

FUEL_TOTALS_SQL = f"""
WITH {edges_sql("rm", "res_enduse_to_project")},
fuel AS (
  SELECT id, 'electricity' AS selector FROM enduse_subsets WHERE lower(trim(electricity)) = 'x'
  UNION ALL SELECT id, 'natural_gas' FROM enduse_subsets WHERE lower(trim(natural_gas)) = 'x'
)
SELECT r.geography, r.timestamp, fuel.selector AS metric, sum(r.value * rm.w) AS value
FROM res_load r JOIN rm ON rm.from_id = r.metric JOIN fuel ON fuel.id = rm.to_id
GROUP BY ALL
"""

FUEL_SUBSET_ROWS_SQL = f"""
WITH {edges_sql("rm", "res_enduse_to_project")}
SELECT r.id, r.timestamp, r.geography, r.sector, r.subsector, rm.to_id AS metric, r.value * rm.w AS value
FROM res_load r JOIN rm ON rm.from_id = r.metric
WHERE rm.to_id IN (SELECT id FROM enduse_subsets WHERE lower(trim(electricity)) = 'x' OR lower(trim(residential)) = 'x')
"""

COUNTY_ATTRIBUTES_SQL = """
SELECT r.*, c.state, c.time_zone, c.census_division
FROM res_load r LEFT JOIN counties c ON c.id = r.geography
"""

LOCAL_TIME_SQL = """
SELECT r.id, r.geography, r.timestamp, timezone(c.time_zone, r.timestamp) AS local_time, r.metric, r.value
FROM res_load r LEFT JOIN counties c ON c.id = r.geography
"""

RESULT_ZONE_SQL = """
SELECT id, timestamp, timezone('America/Denver', timestamp) AS local_time, metric, value FROM res_load
"""

NAMED_TOTALS_SQL = """
WITH t AS (SELECT geography, metric, sum(value) AS value FROM res_load GROUP BY ALL)
SELECT coalesce(c.name, t.geography) AS geography, coalesce(m.name, t.metric) AS metric, t.value
FROM t
LEFT JOIN counties c ON c.id = t.geography
LEFT JOIN (SELECT DISTINCT id, name FROM metrics WHERE dimension = 'res_enduses') m ON m.id = t.metric
"""

COLLAPSED_SUBSECTORS_SQL = """
SELECT geography, sector, 'all_subsectors' AS subsector, metric, timestamp, sum(value) AS value
FROM res_load GROUP BY geography, sector, metric, timestamp
"""

DISTINCT_KEYS_SQL = "SELECT DISTINCT geography, sector, subsector, metric FROM res_load"

STATE_PEAKS_SQL = f"""
WITH {edges_sql("st", "county_to_state")},
h AS (
  SELECT st.to_id AS geography, r.metric, r.timestamp, sum(r.value * st.w) AS value
  FROM res_load r JOIN st ON st.from_id = r.geography
  GROUP BY ALL HAVING sum(r.value * st.w) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY geography, metric ORDER BY value DESC, timestamp) AS rn,
         count(*) OVER (PARTITION BY geography, metric) AS hours
  FROM h
)
SELECT geography, metric, timestamp AS peak_timestamp, value AS peak_value, hours FROM ranked WHERE rn = 1
"""

LOAD_FACTOR_SQL = """
WITH h AS (SELECT geography, timestamp, sum(value) AS value FROM res_load GROUP BY ALL HAVING sum(value) IS NOT NULL)
SELECT geography, count(*) AS hours, sum(value) AS energy, max(value) AS peak,
       CASE WHEN max(value) <> 0 THEN sum(value) / count(*) / max(value) END AS load_factor
FROM h GROUP BY geography
"""

COUNTY_SHARE_SQL = """
WITH e AS (
  SELECT r.geography, r.metric, c.state, sum(r.value) AS energy
  FROM res_load r JOIN counties c ON c.id = r.geography GROUP BY ALL
)
SELECT geography, metric, state, energy,
       CASE WHEN sum(energy) OVER (PARTITION BY state, metric) <> 0
            THEN energy / sum(energy) OVER (PARTITION BY state, metric) END AS share
FROM e
"""

DAILY_LOCAL_SQL = """
SELECT r.geography, r.metric, CAST(timezone(c.time_zone, r.timestamp) AS DATE) AS local_date,
       sum(r.value) AS value, count(DISTINCT r.timestamp) FILTER (WHERE r.value IS NOT NULL) AS hours
FROM res_load r JOIN counties c ON c.id = r.geography
GROUP BY ALL
"""

PV_GENERATION_SQL = """
SELECT k.geography, k.model_year, p.timestamp, 'pv_generation' AS metric, sum(p.dpv_profiles * k.scaling_factor) AS value
FROM pv_profiles p JOIN series_lookup k ON k.id = p.id AND k.dataset_id = 'pv_hourly'
WHERE p.dpv_profiles * k.scaling_factor IS NOT NULL
GROUP BY ALL
"""

NET_LOAD_SQL = """
WITH l AS (SELECT geography, timestamp, sum(value) AS load FROM res_load GROUP BY ALL),
p AS (
  SELECT k.geography, p.timestamp, sum(p.dpv_profiles * k.scaling_factor) AS pv
  FROM pv_profiles p JOIN series_lookup k ON k.id = p.id AND k.dataset_id = 'pv_hourly'
  GROUP BY ALL
)
SELECT coalesce(l.geography, p.geography) AS geography, coalesce(l.timestamp, p.timestamp) AS timestamp,
       coalesce(l.load, 0) AS load, coalesce(p.pv, 0) AS pv, coalesce(l.load, 0) - coalesce(p.pv, 0) AS net
FROM l FULL OUTER JOIN p ON l.geography = p.geography AND l.timestamp = p.timestamp
"""

PV_CAPACITY_SQL = f"""
WITH {edges_sql("st", "county_to_state")}
SELECT st.to_id AS geography, k.model_year, sum(k.scaling_factor * st.w) AS capacity_kw, count(DISTINCT k.id) AS series
FROM series_lookup k JOIN st ON st.from_id = k.geography
WHERE k.dataset_id = 'pv_hourly'
GROUP BY ALL
"""

_EV_GRID_SQL = """
grid AS (SELECT to_timestamp(1329714000 + 3600 * i) AS t FROM range(672) r(i)),
series AS (
  SELECT DISTINCT k.id, k.geography, c.time_zone
  FROM series_lookup k JOIN counties c ON c.id = k.geography WHERE k.dataset_id = 'ev_week'
),
x AS (
  SELECT s.id, s.geography, g.t AS timestamp, timezone(s.time_zone, g.t) AS lt
  FROM series s, grid g
),
hourly AS (
  SELECT x.id, x.geography, x.timestamp, w.bev_l1, w.bev_l2, w.bev_dcfc
  FROM x JOIN ev_week w ON w.id = x.id AND w.month = month(x.lt) AND w.day_of_week = isodow(x.lt) - 1 AND w.hour = hour(x.lt)
)"""

EV_WEEK_EXPANDED_SQL = f"""
WITH {_EV_GRID_SQL}
SELECT id, timestamp, bev_l1, bev_l2, bev_dcfc FROM hourly
"""

EV_STATE_SQL = f"""
WITH {_EV_GRID_SQL},
{edges_sql("st", "county_to_state")},
v AS (
  SELECT geography, timestamp, bev_l1 AS v FROM hourly
  UNION ALL SELECT geography, timestamp, bev_l2 FROM hourly
  UNION ALL SELECT geography, timestamp, bev_dcfc FROM hourly
)
SELECT st.to_id AS geography, 'ev_charging' AS metric, v.timestamp, sum(v.v * st.w) AS value
FROM v JOIN st ON st.from_id = v.geography
GROUP BY ALL
"""

PV_WRAPPED_SQL = """
SELECT id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00'
         + to_microseconds(1329714000000000 + (((epoch_us(timestamp) - 1329714000000000) % 2419200000000) + 2419200000000) % 2419200000000) AS timestamp,
       dpv_profiles
FROM pv_profiles
"""


def ev_charging_by_powertrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vehicle charging by state and powertrain on the project clock.

    The powertrain is the fifth part of the composite vehicle subsector id, so
    splitting the id turns it into a column the load can be grouped by.
    """
    from loadcube.functions.ids import id_part

    t = Tables(spark, data_dir)
    series = t.lookup(VEHICLES).select("id", "geography", id_part(F.col("subsector"), 5).alias("powertrain")).distinct()
    zones = t.table("counties").select(F.col("id").alias("__cid"), "time_zone")
    series = series.join(checked_broadcast(zones), F.col("geography") == F.col("__cid"), "inner").drop("__cid")
    keys = ["geography", "powertrain", "timestamp"]
    return aggregate(state_charging_rows(t, series, ["geography", "powertrain"]), keys).select(*keys, "value")


EV_POWERTRAIN_SQL = f"""
WITH grid AS (SELECT to_timestamp(1329714000 + 3600 * i) AS t FROM range(672) r(i)),
series AS (
  SELECT DISTINCT k.id, k.geography, string_split(k.subsector, '+')[5] AS powertrain, c.time_zone
  FROM series_lookup k JOIN counties c ON c.id = k.geography WHERE k.dataset_id = 'ev_week'
),
x AS (
  SELECT s.id, s.geography, s.powertrain, g.t AS timestamp, timezone(s.time_zone, g.t) AS lt
  FROM series s, grid g
),
hourly AS (
  SELECT x.geography, x.powertrain, x.timestamp, w.bev_l1, w.bev_l2, w.bev_dcfc
  FROM x JOIN ev_week w ON w.id = x.id AND w.month = month(x.lt) AND w.day_of_week = isodow(x.lt) - 1 AND w.hour = hour(x.lt)
),
v AS (
  SELECT geography, powertrain, timestamp, bev_l1 AS v FROM hourly
  UNION ALL SELECT geography, powertrain, timestamp, bev_l2 FROM hourly
  UNION ALL SELECT geography, powertrain, timestamp, bev_dcfc FROM hourly
),
{edges_sql("st", "county_to_state")}
SELECT st.to_id AS geography, v.powertrain, v.timestamp, sum(v.v * st.w) AS value
FROM v JOIN st ON st.from_id = v.geography
GROUP BY ALL
"""
