"""Jobs on the commercial dataset's tables: reshaping, filtering, slicing and mapping."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.functions.ids import id_part
from loadcube.functions.time import instant_from_parts, parse_instant
from loadcube.operators.filters import filter_dimensions, filter_records, filter_time_range
from loadcube.operators.joins import cross_dimensions, restrict_data, restrict_lookup
from loadcube.operators.mapping import aggregate, compose_mappings, map_dimension, with_unit_conversion
from loadcube.operators.reshape import add_trivial_dimensions, lookup_to_dataset, pivot_metrics, select_metrics, stack_metrics, value_columns
from loadcube.operators.timealign import shift_interval
from loadcube.plans.datasets import COMMERCIAL, ROOFTOP_PV, VEHICLES, commercial_rows
from loadcube.plans.project import COMMERCIAL_ROWS_SQL, edges_sql
from loadcube.sources.tables import Tables

FACT_KEYS = ["id", "timestamp"]
# The commercial dataset's own clock is a fixed UTC-5 offset.
COMMERCIAL_ZONE = "-05:00"
UTC_MINUS_5 = timezone(timedelta(hours=-5))


def unpivot_load_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivoted commercial facts as long rows (id, timestamp, metric, value), nulls kept."""
    t = Tables(spark, data_dir)
    return stack_metrics(t.table("load_data"), FACT_KEYS)


def select_metric_columns(spark: SparkSession, data_dir: str, dimension: str = "com_enduses", fuel: str = "electricity") -> DataFrame:
    """Key columns plus only the metric columns named by the chosen metric records.

    The record ids decide which columns the query reads, so they are fetched
    first (a short list of ids); the fact scan then reads only those columns.
    """
    t = Tables(spark, data_dir)
    records = t.metric_records(dimension).where(F.col("fuel_id") == fuel).select("id")
    ids = [r.id for r in records.collect()]
    return select_metrics(t.table("load_data"), FACT_KEYS, ids)


def relabel_period_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial facts with period-ending stamps relabelled as period-beginning."""
    t = Tables(spark, data_dir)
    return shift_interval(t.table("load_data"), "timestamp", "period_ending", "period_beginning")


def filter_time_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2012, 3, 1, 1, tzinfo=UTC_MINUS_5),
    end: datetime = datetime(2012, 3, 8, 0, tzinfo=UTC_MINUS_5),
) -> DataFrame:
    """Commercial facts between inclusive wall-clock bounds read in the dataset's own zone."""
    t = Tables(spark, data_dir)
    return filter_time_range(t.table("load_data"), "timestamp", start, end)


def instants_from_parts(parts: DataFrame, zone: str = COMMERCIAL_ZONE) -> DataFrame:
    """Facts whose time is stored as integer year, month, day and hour, given instants.

    The parts are read as a wall clock in ``zone``.
    """
    ts = instant_from_parts(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), zone)
    others = [c for c in parts.columns if c not in ("id", "year", "month", "day", "hour")]
    return parts.select("id", ts.alias("timestamp"), *others)


def instants_from_text(df: DataFrame, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss", column: str = "timestamp") -> DataFrame:
    """Facts whose time is wall-clock text written in ``zone``, given instants."""
    return df.withColumn(column, parse_instant(F.col(column), fmt, zone))


def central_counties(t: Tables) -> DataFrame:
    return t.table("counties").where(F.col("census_region") == "central").select("id")


def restrict_lookup_to_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial lookup rows in central-region counties with a declared subsector."""
    t = Tables(spark, data_dir)
    subsectors = t.associations(COMMERCIAL, "expected").select("subsector").where(F.col("subsector").isNotNull())
    return restrict_lookup(t.lookup(COMMERCIAL), {"geography": central_counties(t), "subsector": subsectors})


def restrict_data_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial facts whose series is in the central-region lookup, once per fact row."""
    t = Tables(spark, data_dir)
    lookup = restrict_lookup(t.lookup(COMMERCIAL), {"geography": central_counties(t)})
    return restrict_data(t.table("load_data"), lookup)


def filter_mapping_by_ids(spark: SparkSession, data_dir: str, mapping_id: str = "county_to_area", states: tuple[str, ...] = ("FN", "GZ")) -> DataFrame:
    """Edges of one mapping whose source is a county of the chosen states."""
    t = Tables(spark, data_dir)
    ids = t.table("counties").where(F.col("state").isin(list(states))).select("id")
    mapping = t.table("dim_mappings").where(F.col("mapping_id") == mapping_id)
    return filter_records(mapping, "from_id", ids)


def filter_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential rows of the listed counties and metrics (lists treated as sets)."""
    t = Tables(spark, data_dir)
    return filter_dimensions(
        t.table("res_load"),
        {"geography": ["31045", "17003", "31045"], "metric": ["res_heating", "res_cooling"]},
    )


def add_trivial_dimensions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential rows with the single-record model year, scenario and weather year restored."""
    t = Tables(spark, data_dir)
    return add_trivial_dimensions(t.table("res_load"), {"model_year": "2018", "scenario": "reference", "weather_year": "2012"})


# The parts of a composite vehicle subsector id, in order.
VEHICLE_PARTS = ["household", "income", "area", "vehicle", "powertrain"]


def split_vehicle_subsector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle lookup rows with the composite subsector split into its five parts."""
    t = Tables(spark, data_dir)
    lookup = t.lookup(VEHICLES)
    return lookup.select("id", "subsector", *[id_part(F.col("subsector"), i + 1).alias(p) for i, p in enumerate(VEHICLE_PARTS)])


def cross_dimension_records(spark: SparkSession, data_dir: str, state: str = "KX") -> DataFrame:
    """The product of one state's counties, the declared subsectors and the commercial metrics, with composite ids."""
    t = Tables(spark, data_dir)
    geos = t.table("counties").where(F.col("state") == state).select("id")
    subsectors = t.associations(COMMERCIAL, "expected").select("subsector").where(F.col("subsector").isNotNull())
    metrics = t.spark.createDataFrame([(m,) for m in value_columns(t.table("load_data"), FACT_KEYS)], "metric string")
    return cross_dimensions({"geography": geos, "subsector": subsectors, "metric": metrics}, sep="+")


def capacity_dataset(t: Tables) -> DataFrame:
    """Annual rooftop-PV capacity dataset from the lookup: capacity becomes the value of its model year."""
    return lookup_to_dataset(t.lookup(ROOFTOP_PV), "scaling_factor", metric="dpv_capacity")


def capacity_dataset_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual capacity dataset derived from the rooftop-PV lookup."""
    return capacity_dataset(Tables(spark, data_dir))


def map_subsector_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial rows on project subsectors, each scaled by its explicit multiplier."""
    t = Tables(spark, data_dir)
    rows = map_dimension(commercial_rows(t), "subsector", t.mapping("com_subsector_to_project"))
    keys = ["geography", "subsector", "metric", "timestamp"]
    return aggregate(rows, keys).select(*keys, "value")


def map_dropping_null_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial rows mapped to project subsectors, then to groups whose empty targets drop records."""
    t = Tables(spark, data_dir)
    rows = map_dimension(commercial_rows(t), "subsector", t.mapping("com_subsector_to_project"))
    rows = map_dimension(rows, "subsector", t.mapping("subsector_to_commercial_group"))
    keys = ["geography", "subsector", "metric", "timestamp"]
    return aggregate(rows, keys).select(*keys, "value")


def compose_mappings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial subsectors straight to commercial groups: the two hops collapsed into one mapping."""
    t = Tables(spark, data_dir)
    return compose_mappings(t.mapping("com_subsector_to_project"), t.mapping("subsector_to_commercial_group"))


def convert_units_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial values on project metrics, rescaled from source to target units, row by row."""
    t = Tables(spark, data_dir)
    rows = stack_metrics(t.table("load_data"), FACT_KEYS)
    mapping = with_unit_conversion(
        t.mapping("com_enduse_to_project"), t.metric_records("com_enduses"), t.metric_records("project_enduses")
    )
    return map_dimension(rows, "metric", mapping).select("id", "timestamp", "metric", "value")


def pivot_res_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked residential facts as one column per declared residential metric.

    The declared metric ids become columns, so they are fetched first (a short
    list of record ids) and passed to the pivot, which then needs no extra pass
    over the facts.
    """
    t = Tables(spark, data_dir)
    records = t.table("metrics").where(F.col("dimension") == "res_enduses").select("id")
    ids = list(dict.fromkeys(r.id for r in records.collect()))
    keys = ["id", "timestamp", "geography", "sector", "subsector"]
    return pivot_metrics(t.table("res_load"), keys, ids)


def sort_result(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("geography", "subsector", "metric", "timestamp", "id")) -> DataFrame:
    """Residential rows sorted ascending by the named columns (a range-partitioned global sort)."""
    t = Tables(spark, data_dir)
    return t.table("res_load").orderBy(*columns)



# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with it.

LOAD_COLUMNS = ["com_cooling", "com_heating", "com_fans", "com_lighting", "com_water_heating"]


def _stacked_load_sql(source: str = "load_data", keys: str = "id, timestamp") -> str:
    return "\nUNION ALL ".join(f"SELECT {keys}, '{m}' AS metric, {m} AS value FROM {source}" for m in LOAD_COLUMNS)


UNPIVOTED_LOAD_SQL = _stacked_load_sql()

ELECTRIC_COLUMNS_SQL = """
SELECT id, timestamp, com_cooling, com_fans, com_lighting FROM load_data
"""

PERIOD_BEGINNING_SQL = """
SELECT id, timestamp - INTERVAL 1 HOUR AS timestamp, com_cooling, com_heating, com_fans, com_lighting, com_water_heating
FROM load_data
"""

TIME_WINDOW_SQL = """
SELECT * FROM load_data
WHERE timestamp BETWEEN TIMESTAMPTZ '2012-03-01 06:00:00+00' AND TIMESTAMPTZ '2012-03-08 05:00:00+00'
"""

MAPPING_EDGES_BY_SOURCE_SQL = """
SELECT * FROM dim_mappings
WHERE mapping_id = 'county_to_area' AND from_id IN (SELECT id FROM counties WHERE state IN ('FN', 'GZ'))
"""

FILTERED_DIMENSIONS_SQL = """
SELECT * FROM res_load WHERE geography IN ('31045', '17003') AND metric IN ('res_heating', 'res_cooling')
"""

TRIVIAL_DIMENSIONS_SQL = """
SELECT *, '2018' AS model_year, 'reference' AS scenario, '2012' AS weather_year FROM res_load
"""

VEHICLE_PARTS_SQL = """
SELECT id, subsector,
  string_split(subsector, '+')[1] AS household, string_split(subsector, '+')[2] AS income,
  string_split(subsector, '+')[3] AS area, string_split(subsector, '+')[4] AS vehicle,
  string_split(subsector, '+')[5] AS powertrain
FROM series_lookup WHERE dataset_id = 'ev_week'
"""

RESTRICTED_LOOKUP_SQL = """
SELECT * FROM series_lookup
WHERE dataset_id = 'com_hourly'
  AND geography IN (SELECT id FROM counties WHERE census_region = 'central')
  AND subsector IN (SELECT subsector FROM associations WHERE dataset_id = 'com_hourly' AND kind = 'expected' AND subsector IS NOT NULL)
"""

RESTRICTED_DATA_SQL = """
SELECT * FROM load_data
WHERE id IN (
  SELECT id FROM series_lookup
  WHERE dataset_id = 'com_hourly' AND geography IN (SELECT id FROM counties WHERE census_region = 'central'))
"""

RECORD_PRODUCT_SQL = """
SELECT g.id AS geography, s.subsector, m.metric, g.id || '+' || s.subsector || '+' || m.metric AS composite_id
FROM (SELECT DISTINCT id FROM counties WHERE state = 'KX') g,
     (SELECT DISTINCT subsector FROM associations WHERE dataset_id = 'com_hourly' AND kind = 'expected' AND subsector IS NOT NULL) s,
     (SELECT column_name AS metric FROM (DESCRIBE load_data) WHERE column_name NOT IN ('id', 'timestamp')) m
"""

CAPACITY_DATASET_SQL = """
SELECT geography, sector, subsector, model_year, TRY_CAST(model_year AS INTEGER) AS time_year,
       'dpv_capacity' AS metric, scaling_factor AS value
FROM series_lookup WHERE dataset_id = 'pv_hourly'
"""

SUBSECTOR_MULTIPLIERS_SQL = f"""
WITH {COMMERCIAL_ROWS_SQL},
{edges_sql("sub", "com_subsector_to_project")}
SELECT c.geography, sub.to_id AS subsector, c.metric, c.timestamp, sum(c.value * sub.w) AS value
FROM com_stacked c JOIN sub ON sub.from_id = c.subsector
GROUP BY ALL
"""

SUBSECTOR_GROUPS_SQL = f"""
WITH {COMMERCIAL_ROWS_SQL},
{edges_sql("sub", "com_subsector_to_project")},
{edges_sql("grp", "subsector_to_commercial_group")}
SELECT c.geography, grp.to_id AS subsector, c.metric, c.timestamp, sum(c.value * sub.w * grp.w) AS value
FROM com_stacked c JOIN sub ON sub.from_id = c.subsector JOIN grp ON grp.from_id = sub.to_id
GROUP BY ALL
"""

COMPOSED_MAPPING_SQL = f"""
WITH {edges_sql("a", "com_subsector_to_project")},
{edges_sql("b", "subsector_to_commercial_group")}
SELECT a.from_id, b.to_id, sum(a.w * b.w) AS from_fraction
FROM a JOIN b ON b.from_id = a.to_id
GROUP BY ALL
"""

CONVERTED_UNITS_SQL = f"""
WITH {COMMERCIAL_ROWS_SQL},
stacked AS ({_stacked_load_sql()})
SELECT s.id, s.timestamp, mm.to_id AS metric, s.value * mm.w AS value
FROM stacked s JOIN com_metric_map mm ON mm.from_id = s.metric
"""

RES_PIVOT_SQL = """
SELECT id, timestamp, geography, sector, subsector,
  sum(value) FILTER (WHERE metric = 'res_heating') AS res_heating,
  sum(value) FILTER (WHERE metric = 'res_cooling') AS res_cooling,
  sum(value) FILTER (WHERE metric = 'res_plug_loads') AS res_plug_loads,
  sum(value) FILTER (WHERE metric = 'res_water_heating') AS res_water_heating
FROM res_load
WHERE metric IN (SELECT id FROM metrics WHERE dimension = 'res_enduses')
GROUP BY ALL
"""

SORTED_RES_SQL = "SELECT * FROM res_load ORDER BY geography, subsector, metric, timestamp, id"
