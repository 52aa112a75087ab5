"""The modelled commercial load beside annual benchmark energy: downscaling and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.functions.units import kwh_per_unit
from loadcube.operators.mapping import aggregate, edges, interpolation_weights, map_dimension
from loadcube.operators.reshape import stack_metrics
from loadcube.plans.datasets import commercial_rows
from loadcube.plans.growth import COMMERCIAL_RATE_FOR_METRIC, RATE_COLUMNS
from loadcube.plans.project import COMMERCIAL_ROWS_SQL, edges_sql
from loadcube.runtime import checked_broadcast, run_dir
from loadcube.sources.files import write_parquet
from loadcube.sources.tables import Tables

KEYS = ["geography", "subsector", "metric"]


def annual_rows(t: Tables, year: int) -> DataFrame:
    """Annual energy by division, building type and those end uses that the commercial load has too."""
    rows = t.table("annual_energy").where(F.col("time_year") == year)
    return stack_metrics(rows, ["geography", "subsector"], list(COMMERCIAL_RATE_FOR_METRIC.values())).where("value is not null")


def end_use(metric: str = "metric") -> F.Column:
    """The annual table's column for a commercial metric."""
    names = [F.lit(part) for pair in COMMERCIAL_RATE_FOR_METRIC.items() for part in pair]
    return F.create_map(*names)[F.col(metric)]


def on_benchmark_groups(t: Tables, totals: DataFrame) -> DataFrame:
    """County and subsector totals on census divisions and building types; other columns stay."""
    rows = map_dimension(totals, "geography", t.mapping("county_to_division"))
    return map_dimension(rows, "subsector", t.mapping("com_subsector_to_growth_type"))


def downscale_annual_energy(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Annual energy divided among counties, subsectors and hours by the shape of the commercial load.

    Every annual value is split in proportion to the load that maps to it, so its parts sum to
    it. As a load may map to several annual values, the shares of each county, subsector and
    metric add up to one factor for all of its hours. The hourly sums are written once; totals
    and result are both taken from them.
    """
    t = Tables(spark, data_dir)
    path = run_dir(spark, "hourly_commercial_load")
    write_parquet(aggregate(commercial_rows(t).where("value is not null"), [*KEYS, "timestamp"]), path)
    hourly = spark.read.parquet(path)
    totals = aggregate(hourly, KEYS).withColumnRenamed("value", "load")
    source = totals.select(*KEYS, F.col("geography").alias("county"), F.col("subsector").alias("building"), F.lit(1.0).alias("value"))
    shares = on_benchmark_groups(t, source.join(totals, KEYS)).withColumn("metric_column", end_use())
    groups = ["geography", "subsector", "metric_column"]
    parents = shares.groupBy(*groups).agg(F.sum(F.col("load") * F.col("value")).alias("shape")).where("shape != 0")
    annual = annual_rows(t, year).select("geography", "subsector", F.col("metric").alias("metric_column"), F.col("value").alias("annual"))
    factors = shares.join(parents.join(annual, groups), groups).groupBy("county", "building", "metric")
    factors = factors.agg(F.sum(F.col("value") * F.col("annual") / F.col("shape")).alias("factor"))
    factors = factors.select(F.col("county").alias("geography"), F.col("building").alias("subsector"), "metric", "factor")
    out = hourly.join(checked_broadcast(factors), KEYS)
    return out.select(*KEYS, "timestamp", (F.col("value") * F.col("factor")).alias("value"))


def compare_commercial_with_benchmark(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Each end use's share of a division's and building type's energy, modelled and in the benchmark.

    Groups that only one side holds are kept, with nulls for the other.
    """
    t = Tables(spark, data_dir)
    totals = aggregate(commercial_rows(t).where("value is not null"), KEYS)
    units = t.metric_records("com_enduses").select(F.col("id").alias("metric"), kwh_per_unit(F.col("unit")).alias("kwh"))
    totals = totals.join(checked_broadcast(units), "metric").select(*KEYS, (F.col("value") * F.col("kwh")).alias("value"))
    modelled = on_benchmark_groups(t, totals).withColumn("metric", end_use())

    def shares(rows: DataFrame, name: str) -> DataFrame:
        sums = aggregate(rows.select(*KEYS, "value"), KEYS)
        whole = sums.groupBy("geography", "subsector").agg(F.sum("value").alias("whole"))
        share = F.when(F.col("whole") != 0, F.col("value") / F.col("whole"))
        return sums.join(whole, ["geography", "subsector"]).select(*KEYS, share.alias(name))

    both = shares(modelled, "modelled_share").join(shares(annual_rows(t, year), "benchmark_share"), KEYS, "full")
    ratio = F.when(F.col("benchmark_share") != 0, F.col("modelled_share") / F.col("benchmark_share"))
    return both.select(*KEYS, "modelled_share", "benchmark_share", ratio.alias("ratio"))


def annual_energy_interpolated_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual energy at model years under the stored year weights and under linear interpolation.

    Both sets of weights stand side by side in one small table of calendar year and model year.
    It has a row for each pair, so one pass over the annual values gives both totals, and model
    years that nothing reaches appear with 0.
    """
    t = Tables(spark, data_dir)
    stored = edges(t.mapping("all_years_to_model_years"))
    weights = stored.withColumn("kind", F.lit("stored")).unionByName(interpolation_weights(stored).withColumn("kind", F.lit("derived")))
    by_kind = weights.groupBy("from_id", "to_id").pivot("kind", ["stored", "derived"]).agg(F.sum("from_fraction"))
    years = t.table("annual_energy").select(F.col("time_year").cast("string").alias("from_id")).distinct()
    # A product of two short lists of years, not of data.
    pairs = years.crossJoin(stored.select("to_id").distinct()).join(by_kind, ["from_id", "to_id"], "left").na.fill(0.0)
    rows = stack_metrics(t.table("annual_energy"), ["geography", "subsector", "time_year"], RATE_COLUMNS)
    met = rows.join(checked_broadcast(pairs), F.col("time_year").cast("string") == F.col("from_id"))
    sums = [F.coalesce(F.sum(F.col("value") * F.col(kind)), F.lit(0.0)).alias(kind) for kind in ("stored", "derived")]
    out = met.groupBy(*KEYS, F.col("to_id").alias("model_year")).agg(*sums)
    return out.withColumn("ratio", F.when(F.col("derived") != 0, F.col("stored") / F.col("derived")))


# Reference SQL (DuckDB, tables registered as views under their names) for the queries above.

_END_USE_SQL = "CASE metric " + " ".join(f"WHEN '{m}' THEN '{c}'" for m, c in COMMERCIAL_RATE_FOR_METRIC.items()) + " END"
_ANNUAL_SQL = " UNION ALL ".join(
    f"SELECT geography, subsector, '{c}' AS metric, {c} AS value FROM annual_energy WHERE time_year = 2018 AND {c} IS NOT NULL"
    for c in COMMERCIAL_RATE_FOR_METRIC.values()
)

DOWNSCALED_SQL = f"""
WITH {COMMERCIAL_ROWS_SQL},
{edges_sql("dv", "county_to_division")},
{edges_sql("ty", "com_subsector_to_growth_type")},
annual AS ({_ANNUAL_SQL}),
shape AS (
  SELECT c.geography, c.subsector, c.metric, c.timestamp, dv.to_id AS division, ty.to_id AS building,
         {_END_USE_SQL.replace("metric", "c.metric")} AS use, c.value * dv.w * ty.w AS value
  FROM com_stacked c JOIN dv ON dv.from_id = c.geography JOIN ty ON ty.from_id = c.subsector
  WHERE c.value IS NOT NULL
),
totals AS (SELECT division, building, use, sum(value) AS total FROM shape GROUP BY ALL HAVING sum(value) <> 0)
SELECT s.geography, s.subsector, s.metric, s.timestamp, sum(s.value / t.total * a.value) AS value
FROM shape s
JOIN totals t ON t.division = s.division AND t.building = s.building AND t.use = s.use
JOIN annual a ON a.geography = s.division AND a.subsector = s.building AND a.metric = s.use
GROUP BY ALL
"""

BENCHMARK_SHARES_SQL = f"""
WITH {COMMERCIAL_ROWS_SQL},
{edges_sql("dv", "county_to_division")},
{edges_sql("ty", "com_subsector_to_growth_type")},
m AS (
  SELECT dv.to_id AS geography, ty.to_id AS subsector, {_END_USE_SQL.replace("metric", "c.metric")} AS metric,
         sum(c.value * dv.w * ty.w * u.f) AS value
  FROM com_stacked c JOIN dv ON dv.from_id = c.geography JOIN ty ON ty.from_id = c.subsector
  JOIN unit_factor u ON u.dimension = 'com_enduses' AND u.id = c.metric
  WHERE c.value IS NOT NULL GROUP BY ALL
),
b AS (SELECT geography, subsector, metric, sum(value) AS value FROM ({_ANNUAL_SQL}) GROUP BY ALL),
ms AS (SELECT geography, subsector, metric, value / nullif(sum(value) OVER (PARTITION BY geography, subsector), 0) AS s FROM m),
bs AS (SELECT geography, subsector, metric, value / nullif(sum(value) OVER (PARTITION BY geography, subsector), 0) AS s FROM b)
SELECT geography, subsector, metric, ms.s AS modelled_share, bs.s AS benchmark_share, ms.s / nullif(bs.s, 0) AS ratio
FROM ms FULL JOIN bs USING (geography, subsector, metric)
"""

_ALL_ANNUAL_SQL = " UNION ALL ".join(f"SELECT geography, subsector, '{c}' AS metric, time_year, {c} AS value FROM annual_energy" for c in RATE_COLUMNS)

INTERPOLATED_CHECK_SQL = f"""
WITH {edges_sql("stored", "all_years_to_model_years")},
my AS (SELECT DISTINCT to_id, to_id::INT AS y FROM stored),
a AS ({_ALL_ANNUAL_SQL}),
near AS (
  SELECT a.time_year, max(my.y) FILTER (my.y <= a.time_year) AS low, min(my.y) FILTER (my.y >= a.time_year) AS high
  FROM (SELECT DISTINCT time_year FROM a) a, my GROUP BY ALL
),
derived AS (
  SELECT time_year, my.to_id,
         CASE WHEN low = high THEN 1.0 WHEN my.y = low THEN (high - time_year)::DOUBLE / (high - low)
              ELSE (time_year - low)::DOUBLE / (high - low) END AS w
  FROM near JOIN my ON my.y IN (low, high) WHERE low IS NOT NULL AND high IS NOT NULL
),
grid AS (SELECT DISTINCT geography, subsector, metric, to_id FROM a, my),
s AS (SELECT geography, subsector, metric, to_id, sum(value * w) AS v FROM a JOIN stored ON from_id = time_year::VARCHAR GROUP BY ALL),
d AS (SELECT geography, subsector, metric, to_id, sum(value * w) AS v FROM a JOIN derived USING (time_year) GROUP BY ALL)
SELECT geography, subsector, metric, to_id AS model_year, coalesce(s.v, 0) AS stored, coalesce(d.v, 0) AS derived,
       coalesce(s.v, 0) / nullif(coalesce(d.v, 0), 0) AS ratio
FROM grid LEFT JOIN s USING (geography, subsector, metric, to_id) LEFT JOIN d USING (geography, subsector, metric, to_id)
"""
