"""Checks and repairs of delivered datasets: record files, subset requirements, damaged ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.operators.mapping import edges, subset_edges
from loadcube.operators.reshape import value_columns
from loadcube.operators.validate import unmet_requirements
from loadcube.plans.datasets import COMMERCIAL, RESIDENTIAL, VEHICLES
from loadcube.runtime import checked_broadcast, run_dir
from loadcube.sources.files import read_associations, read_records, write_parquet
from loadcube.sources.tables import Tables

ASSOCIATION_DIMS = ("geography", "sector", "subsector", "metric")


def delivery_problems(spark: SparkSession, facts: DataFrame, records: dict[str, str], associations: str) -> DataFrame:
    """Where stacked ``facts`` and the files they are delivered with disagree; no rows means accepted.

    ``records`` gives for some dimensions the CSV file or folder of its record ids, and
    ``associations`` the folder of files whose headers name the dimensions that their tuples
    cover. ``unknown_record``: an id that is no record. ``undeclared``: an id of another
    dimension, or a metric, that no association names though one covers its dimension.
    ``missing``: an association whose values never occur together. Facts are read once.
    """
    dims = list(ASSOCIATION_DIMS)
    declared = read_associations(spark, associations)
    covered = [d for d in dims if d in declared.columns]
    for d in set(dims) - set(covered):
        declared = declared.withColumn(d, F.lit(None).cast("string"))
    path = run_dir(spark, "delivered_keys")
    write_parquet(facts.groupBy(*dims).agg(F.count(F.lit(1)).alias("rows")), path)
    held = spark.read.parquet(path)

    def unknown(problem: str, dim: str, known: DataFrame) -> DataFrame:
        values = held.where(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("tuple")).agg(F.sum("rows").alias("rows"))
        known = known.select(F.col(known.columns[0]).alias("tuple")).distinct()
        return values.join(known, "tuple", "left_anti").select(F.lit(problem).alias("problem"), F.lit(dim).alias("dimensions"), "tuple", "rows")

    found = [unknown("unknown_record", dim, read_records(spark, file).select("id")) for dim, file in records.items()]
    found += [unknown("undeclared", d, declared.select(d).where(F.col(d).isNotNull())) for d in covered if d != "geography"]
    missing = unmet_requirements(held.select(*dims), declared, dims)
    found.append(missing.select(F.lit("missing").alias("problem"), "dimensions", "tuple", F.lit(0).cast("long").alias("rows")))
    return reduce(DataFrame.unionByName, found)


def register_residential(spark: SparkSession, data_dir: str, delivery: str) -> DataFrame:
    """Check the residential dataset against the files in the folder ``delivery``.

    It holds ``counties``, ``metrics`` and the folder ``associations``.
    """
    records = {"geography": f"{delivery}/counties", "metric": f"{delivery}/metrics"}
    return delivery_problems(spark, Tables(spark, data_dir).table("res_load"), records, f"{delivery}/associations")


# What the project demands of each dataset: one sector with every metric of a selector.
REQUIRED_SUBSETS = (
    (COMMERCIAL, "com", "commercial"),
    (RESIDENTIAL, "res", "residential"),
    (VEHICLES, "trans", "transportation"),
)


def check_required_subsets(
    spark: SparkSession, data_dir: str, required: Sequence[tuple[str, str, str]] = REQUIRED_SUBSETS
) -> DataFrame:
    """The project metrics that a dataset must hold through a subset selector but lacks.

    ``required`` lists dataset id, sector and selector. Of the facts only the ids and keys are read.
    """
    t = Tables(spark, data_dir)

    def pivoted(dataset: str, table: str, keys: list[str], mapping: str) -> DataFrame:
        facts = t.table(table)
        sectors = t.lookup(dataset).join(facts.select("id").distinct(), "id", "left_semi").select("sector").distinct()
        held = edges(t.mapping(mapping)).where(F.col("from_id").isin(value_columns(facts, keys)))
        return sectors.crossJoin(checked_broadcast(held.select(F.col("to_id").alias("metric")).distinct()))

    residential = t.table("res_load").select("sector", F.col("metric").alias("from_id")).distinct()
    residential = residential.join(edges(t.mapping("res_enduse_to_project")), "from_id").select("sector", F.col("to_id").alias("metric"))
    held = {
        COMMERCIAL: pivoted(COMMERCIAL, "load_data", ["id", "timestamp"], "com_enduse_to_project"),
        RESIDENTIAL: residential.distinct(),
        VEHICLES: pivoted(VEHICLES, "ev_week", ["id", "month", "day_of_week", "hour"], "ev_enduse_to_project"),
    }
    present = reduce(DataFrame.unionByName, [rows.select(F.lit(d).alias("dataset_id"), "sector", "metric") for d, rows in held.items()])
    demands = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("dataset_id", "sector", "selector"), r, strict=True)]) for r in required])
    members = subset_edges(t.table("enduse_subsets"), sorted({r[2] for r in required})).distinct()
    wanted = members.withColumn("need", F.explode(F.filter(demands, lambda d: d["selector"] == F.col("selector"))))
    wanted = wanted.select("need.dataset_id", "need.sector", "need.selector", F.col("id").alias("metric"))
    return wanted.join(present, ["dataset_id", "sector", "metric"], "left_anti").select("dataset_id", "sector", "selector", "metric")


def repaired_lookup(t: Tables) -> DataFrame:
    """The distinct series lookup rows after repair, each with a ``status``.

    A county id that lost its leading zero gets it back if that makes it a county. A commercial
    subsector that equals a mapped one but for case and white space around it takes that one's
    spelling, the smallest if several do. ``ok`` rows stood in the lookup as they are,
    ``repaired`` ones did not, and ``rejected`` ones still name an unknown county or subsector.
    """
    lookup = t.table("series_lookup")

    def plain(column: str) -> F.Column:
        return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))

    counties = t.table("counties").select("id").distinct()
    known = t.mapping("com_subsector_to_project").where("from_id is not null").select("from_id").distinct()
    spelled = known.groupBy(plain("from_id").alias("plain")).agg(F.min("from_id").alias("likely"))
    rows = (
        lookup.join(checked_broadcast(counties.select(F.col("id").alias("county"))), F.col("geography") == F.col("county"), "left")
        .join(checked_broadcast(counties.select(F.col("id").alias("padded"))), F.concat(F.lit("0"), "geography") == F.col("padded"), "left")
        .join(checked_broadcast(known.select(F.col("from_id").alias("same"))), F.col("subsector") == F.col("same"), "left")
        .join(checked_broadcast(spelled), plain("subsector") == F.col("plain"), "left")
    )
    commercial = F.col("dataset_id") == COMMERCIAL
    geography = F.coalesce("county", "padded", "geography")
    subsector = F.when(commercial, F.coalesce("same", "likely", "subsector")).otherwise(F.col("subsector"))
    good = F.coalesce("county", "padded").isNotNull() & (~commercial | F.coalesce("same", "likely").isNotNull())
    as_stored = geography.eqNullSafe(F.col("geography")) & subsector.eqNullSafe(F.col("subsector"))
    changed = {"geography": geography, "subsector": subsector}
    rows = rows.select(*[changed.get(c, F.col(c)).alias(c) for c in lookup.columns], good.alias("good"), as_stored.alias("as_stored"))
    out = rows.groupBy(*lookup.columns).agg(F.max("good").alias("good"), F.max("as_stored").alias("as_stored"))
    status = F.when(~F.col("good"), "rejected").when(F.col("as_stored"), "ok").otherwise("repaired")
    return out.select(*lookup.columns, status.alias("status"))


def repair_series_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the series lookup: the usable rows are written as the new one, the rejected rows apart."""
    base = run_dir(spark, "repaired_lookup")
    write_parquet(repaired_lookup(Tables(spark, data_dir)), f"{base}/report")
    report = spark.read.parquet(f"{base}/report")
    rejected = F.col("status") == "rejected"
    write_parquet(report.where(~rejected).drop("status"), f"{base}/series_lookup.parquet")
    write_parquet(report.where(rejected).drop("status"), f"{base}/rejected.parquet")
    return report


# Reference SQL (DuckDB, tables registered as views under their names) for the queries above.

REQUIRED_SUBSETS_SQL = """
WITH req(dataset_id, sector, selector) AS (
  VALUES ('com_hourly', 'com', 'commercial'), ('res_load', 'res', 'residential'), ('ev_week', 'trans', 'transportation')
),
member AS (
  SELECT 'commercial' AS selector, id FROM enduse_subsets WHERE lower(trim(commercial)) = 'x'
  UNION SELECT 'residential', id FROM enduse_subsets WHERE lower(trim(residential)) = 'x'
  UNION SELECT 'transportation', id FROM enduse_subsets WHERE lower(trim(transportation)) = 'x'
),
held AS (
  SELECT 'com_hourly' AS dataset_id, k.sector, m.to_id AS metric FROM series_lookup k, dim_mappings m
  WHERE k.dataset_id = 'com_hourly' AND k.id IN (SELECT id FROM load_data) AND m.mapping_id = 'com_enduse_to_project'
    AND m.from_id IN ('com_cooling', 'com_heating', 'com_fans', 'com_lighting', 'com_water_heating')
  UNION SELECT 'ev_week', k.sector, m.to_id FROM series_lookup k, dim_mappings m
  WHERE k.dataset_id = 'ev_week' AND k.id IN (SELECT id FROM ev_week) AND m.mapping_id = 'ev_enduse_to_project'
    AND m.from_id IN ('bev_l1', 'bev_l2', 'bev_dcfc')
  UNION SELECT 'res_load', r.sector, m.to_id FROM res_load r JOIN dim_mappings m ON m.from_id = r.metric
  WHERE m.mapping_id = 'res_enduse_to_project'
)
SELECT req.dataset_id, req.sector, req.selector, member.id AS metric
FROM req JOIN member ON member.selector = req.selector
WHERE NOT EXISTS (
  SELECT 1 FROM held WHERE held.dataset_id = req.dataset_id AND held.sector = req.sector AND held.metric = member.id
)
"""

REPAIRED_LOOKUP_SQL = r"""
WITH sub AS (SELECT DISTINCT from_id FROM dim_mappings WHERE mapping_id = 'com_subsector_to_project' AND from_id IS NOT NULL),
fixed AS (
  SELECT id, dataset_id,
    CASE WHEN geography NOT IN (SELECT id FROM counties) AND '0' || geography IN (SELECT id FROM counties)
         THEN '0' || geography ELSE geography END AS geography,
    sector,
    CASE WHEN dataset_id = 'com_hourly' AND subsector NOT IN (SELECT from_id FROM sub)
         THEN coalesce((SELECT min(from_id) FROM sub
                        WHERE lower(regexp_replace(from_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(l.subsector, '^\s+|\s+$', '', 'g'))), subsector)
         ELSE subsector END AS subsector,
    model_year, scaling_factor, geography AS g, subsector AS s
  FROM series_lookup l
)
SELECT id, dataset_id, geography, sector, subsector, model_year, scaling_factor,
  CASE WHEN geography NOT IN (SELECT id FROM counties)
            OR dataset_id = 'com_hourly' AND subsector NOT IN (SELECT from_id FROM sub) THEN 'rejected'
       WHEN bool_or(g = geography AND s = subsector) THEN 'ok' ELSE 'repaired' END AS status
FROM fixed GROUP BY id, dataset_id, geography, sector, subsector, model_year, scaling_factor
"""
