"""Registration checks of the commercial dataset against its records, mappings and declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.operators.joins import source_ids_for
from loadcube.operators.mapping import edges, map_dimension
from loadcube.operators.reshape import value_columns
from loadcube.operators.validate import (
    association_tuples,
    expected_keys,
    mapping_problems,
    present_vs_expected,
    quarantine_reasons,
    record_problems,
    step_counts,
    time_step_problems,
    unmet_requirements,
    week_step_problems,
)
from loadcube.plans.datasets import COMMERCIAL, COMMERCIAL_CLOCK
from loadcube.runtime import checked_broadcast, ensure_checkpoint_dir, run_dir
from loadcube.sources.files import write_parquet
from loadcube.sources.tables import Tables

ASSOCIATION_DIMS = ["geography", "sector", "subsector", "metric"]
KEY_DIMS = ["geography", "sector", "subsector"]


def dimension_record_problems(t: Tables) -> DataFrame:
    """Null or repeated ids in the county, metric (per dimension) and subset record tables."""
    counties = record_problems(t.table("counties"), "counties")
    metrics = record_problems(t.table("metrics"), F.col("dimension"))
    subsets = record_problems(t.table("enduse_subsets"), "enduse_subsets")
    return counties.unionByName(metrics).unionByName(subsets)


def check_dimension_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated record ids of the dimension record tables."""
    return dimension_record_problems(Tables(spark, data_dir))


def _data_ids(t: Tables) -> DataFrame:
    return t.table("load_data").select("id").distinct()


def dataset_key_problems(t: Tables, data_ids: DataFrame | None = None) -> DataFrame:
    """Undeclared keys and one-sided series ids of the two-table commercial dataset."""
    lookup = t.lookup(COMMERCIAL)
    counties = t.table("counties").select(F.col("id").alias("__v")).distinct()
    subsectors = t.associations(COMMERCIAL, "expected").select(F.col("subsector").alias("__v")).where(F.col("__v").isNotNull()).distinct()
    lookup_ids = lookup.select("id").distinct()
    data_ids = data_ids if data_ids is not None else _data_ids(t)

    def problem(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(F.lit(name).alias("problem"), F.col("__p").cast("string").alias("value")).distinct()

    geo = lookup.select(F.col("geography").alias("__p")).join(checked_broadcast(counties), F.col("__p") == F.col("__v"), "left_anti")
    sub = lookup.select(F.col("subsector").alias("__p")).join(checked_broadcast(subsectors), F.col("__p") == F.col("__v"), "left_anti")
    no_lookup = data_ids.join(checked_broadcast(lookup_ids), "id", "left_anti").select(F.col("id").alias("__p"))
    no_data = lookup_ids.join(data_ids, "id", "left_anti").select(F.col("id").alias("__p"))
    columns = t.spark.createDataFrame([(c,) for c in value_columns(t.table("load_data"), ["id", "timestamp"])], "__p string")
    declared = t.metric_records("com_enduses").select(F.col("id").alias("__v"))
    unknown_cols = columns.join(checked_broadcast(declared), F.col("__p") == F.col("__v"), "left_anti")
    return (
        problem(geo, "unknown_geography")
        .unionByName(problem(sub, "unknown_subsector"))
        .unionByName(problem(no_lookup, "data_without_lookup"))
        .unionByName(problem(no_data, "lookup_without_data"))
        .unionByName(problem(unknown_cols, "unknown_metric_column"))
    )


def check_dataset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys and one-sided series ids of the commercial dataset."""
    return dataset_key_problems(Tables(spark, data_dir))


def check_time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and off-grid hourly steps of every commercial series."""
    t = Tables(spark, data_dir)
    return time_step_problems(t.table("load_data").select("id", "timestamp"), COMMERCIAL_CLOCK)


def check_representative_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and invalid representative-week steps of every vehicle series."""
    t = Tables(spark, data_dir)
    return week_step_problems(t.table("ev_week").select("id", "month", "day_of_week", "hour"))


def check_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated edges, cardinality breaks and weight breaks of every stored mapping."""
    return mapping_problems(Tables(spark, data_dir).table("dim_mappings"))


def load_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared association tuples, labelled with the dimensions each one names."""
    t = Tables(spark, data_dir)
    return association_tuples(t.table("associations"), ASSOCIATION_DIMS).select("dataset_id", "kind", "dimensions", "tuple")


def commercial_expected_keys(t: Tables) -> DataFrame:
    """Every county with each expected (sector, subsector) pair, minus declared gaps."""
    counties = t.table("counties").select("id")
    expected = t.associations(COMMERCIAL, "expected")
    missing = t.associations(COMMERCIAL, "missing")
    # A pair may leave its sector or subsector null, meaning every value the dataset declares.
    declared = {d: expected.where(F.col(d).isNotNull()).select(d) for d in ("sector", "subsector")}
    return expected_keys({"geography": counties, **declared}, expected, missing, KEY_DIMS)


def expected_association_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key tuples the commercial dataset must hold."""
    return commercial_expected_keys(Tables(spark, data_dir))


def present_keys(t: Tables, data_ids: DataFrame | None = None) -> DataFrame:
    """Distinct (geography, sector, subsector) of commercial lookup rows whose id has data.

    The lookup is broadcast into the fact scan (or into the given distinct
    series ids) and the three key columns are reduced map-side, so the facts
    are never shuffled.
    """
    lookup = t.lookup(COMMERCIAL).select("id", *KEY_DIMS)
    ids = data_ids if data_ids is not None else t.table("load_data").select("id")
    return ids.join(checked_broadcast(lookup), "id").select(*KEY_DIMS).distinct()


def find_missing_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tuples without data, and data tuples outside the expected set."""
    t = Tables(spark, data_dir)
    return present_vs_expected(present_keys(t), commercial_expected_keys(t), KEY_DIMS)


def required_dimension_problems(t: Tables, data_ids: DataFrame | None = None) -> DataFrame:
    """Project-required tuples the commercial dataset lacks once mapped to project dimensions."""
    present = present_keys(t, data_ids)
    present = map_dimension(present, "subsector", t.mapping("com_subsector_to_project"), value=None)
    metrics = value_columns(t.table("load_data"), ["id", "timestamp"])
    present = present.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))
    present = map_dimension(present, "metric", t.mapping("com_enduse_to_project"), value=None).distinct()
    required = t.associations("project", "required")
    return unmet_requirements(present, required, ASSOCIATION_DIMS)


def check_required_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project requirements the mapped commercial dataset does not meet."""
    return required_dimension_problems(Tables(spark, data_dir))


# The mappings that the commercial dataset uses.
COMMERCIAL_MAPPINGS = ("com_subsector_to_project", "com_enduse_to_project", "model_year_fanout", "decades_to_five_year", "county_to_state")


def commercial_mapping_problems(t: Tables) -> DataFrame:
    """Problems of the mappings the commercial dataset uses."""
    return mapping_problems(t.table("dim_mappings").where(F.col("mapping_id").isin(*COMMERCIAL_MAPPINGS)))


def registration_report(t: Tables) -> DataFrame:
    """Violations per registration check and the overall decision.

    The facts are read once and reduced to rows per series and hour; the
    time-step, key and association checks all derive from that checkpointed
    reduction. Their counts are combined into one small union. Only mappings
    and rows of the commercial dataset count, so no other dataset's fault can
    reject it.
    """
    steps = step_counts(t.table("load_data").select("id", "timestamp"))
    data_ids = steps.select("id").distinct()
    checks = {
        "dimension_records": dimension_record_problems(t),
        "dataset_keys": dataset_key_problems(t, data_ids),
        "time_steps": time_step_problems(None, COMMERCIAL_CLOCK, counts=steps),
        "mappings": commercial_mapping_problems(t),
        "missing_associations": present_vs_expected(present_keys(t, data_ids), commercial_expected_keys(t), KEY_DIMS),
        "required_dimensions": required_dimension_problems(t, data_ids),
        "mapping_coverage": mapping_coverage_problems(t, COMMERCIAL_MAPPINGS),
    }
    counts = None
    for name, frame in checks.items():
        one = frame.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
        counts = one if counts is None else counts.unionByName(one)
    # The report holds one row per check, so the decision over all of them is
    # a window over a handful of rows.
    from pyspark.sql import Window

    return counts.select(
        F.lit(COMMERCIAL).alias("dataset_id"),
        "check",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        F.min(F.col("violations") == 0).over(Window.partitionBy()).alias("accepted"),
    )


def register_commercial_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every registration check on the commercial dataset and accept or reject it."""
    return registration_report(Tables(spark, data_dir))


LOAD_VALUES_KEYS = ["id", "timestamp"]


def quarantine_tags(t: Tables) -> DataFrame:
    """Every commercial fact row with the first quarantine reason that applies, or null."""
    data = t.table("load_data")
    values = value_columns(data, LOAD_VALUES_KEYS)
    known = t.lookup(COMMERCIAL).select("id")
    return quarantine_reasons(data, values, known, COMMERCIAL_CLOCK)


def quarantine_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split commercial fact rows into a clean table and a quarantine table with reasons.

    The tagged rows are checkpointed once to shared storage, so both writes
    read the tagging result instead of recomputing it.
    """
    t = Tables(spark, data_dir)
    base = run_dir(spark, "quarantine_load_rows")
    ensure_checkpoint_dir(spark)
    tagged = quarantine_tags(t).checkpoint(eager=True)
    write_parquet(tagged.where(F.col("reason").isNull()).drop("reason"), f"{base}/clean")
    write_parquet(tagged.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{base}/quarantine"))


def source_counties_for_states(spark: SparkSession, data_dir: str, targets: tuple[str, ...] = ("KX", "DL")) -> DataFrame:
    """Counties that feed the chosen states through the county-to-state mapping."""
    t = Tables(spark, data_dir)
    return source_ids_for(edges(t.mapping("county_to_state"), drop_null_targets=False), list(targets))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the checks above return; the tests compare each check with it.

DIMENSION_RECORD_PROBLEMS_SQL = """
SELECT 'counties' AS record_set, id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS problem, count(*) AS rows
FROM counties GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT dimension, id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END, count(*)
FROM metrics GROUP BY dimension, id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'enduse_subsets', id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END, count(*)
FROM enduse_subsets GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

DATASET_KEY_PROBLEMS_SQL = """
WITH lk AS (SELECT * FROM series_lookup WHERE dataset_id = 'com_hourly')
SELECT DISTINCT 'unknown_geography' AS problem, geography AS value FROM lk
WHERE geography NOT IN (SELECT id FROM counties WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'unknown_subsector', subsector FROM lk
WHERE subsector NOT IN (SELECT subsector FROM associations WHERE dataset_id = 'com_hourly' AND kind = 'expected' AND subsector IS NOT NULL)
UNION
SELECT DISTINCT 'data_without_lookup', CAST(id AS VARCHAR) FROM load_data WHERE id NOT IN (SELECT id FROM lk)
UNION
SELECT DISTINCT 'lookup_without_data', CAST(id AS VARCHAR) FROM lk WHERE id NOT IN (SELECT id FROM load_data)
UNION
SELECT 'unknown_metric_column', column_name FROM (DESCRIBE load_data)
WHERE column_name NOT IN ('id', 'timestamp')
  AND column_name NOT IN (SELECT id FROM metrics WHERE dimension = 'com_enduses')
"""

TIME_STEP_PROBLEMS_SQL = """
WITH c AS (SELECT id, timestamp, count(*) AS rows FROM load_data GROUP BY ALL),
ids AS (SELECT DISTINCT id FROM load_data),
grid AS (SELECT to_timestamp(1329717600 + 3600 * i) AS timestamp FROM range(672) r(i))
SELECT ids.id, grid.timestamp, 'missing' AS problem, 0 AS rows
FROM ids CROSS JOIN grid
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = ids.id AND c.timestamp = grid.timestamp)
UNION ALL SELECT id, timestamp, 'repeated', rows FROM c WHERE rows > 1
UNION ALL SELECT id, timestamp, 'off_grid', rows FROM c
WHERE NOT ((epoch_us(timestamp) - 1329717600000000) % 3600000000 = 0
       AND epoch_us(timestamp) >= 1329717600000000
       AND epoch_us(timestamp) < 1329717600000000 + 672 * 3600000000)
"""

WEEK_STEP_PROBLEMS_SQL = """
WITH c AS (SELECT id, month, day_of_week, hour, count(*) AS rows FROM ev_week GROUP BY ALL),
ids AS (SELECT DISTINCT id FROM ev_week),
grid AS (
  SELECT m.range::INT AS month, d.range::INT AS day_of_week, h.range::INT AS hour
  FROM range(1, 13) m, range(0, 7) d, range(0, 24) h
)
SELECT ids.id, grid.month, grid.day_of_week, grid.hour, 'missing' AS problem, 0 AS rows
FROM ids CROSS JOIN grid
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = ids.id AND c.month = grid.month AND c.day_of_week = grid.day_of_week AND c.hour = grid.hour)
UNION ALL SELECT id, month, day_of_week, hour, 'repeated', rows FROM c WHERE rows > 1
UNION ALL SELECT id, month, day_of_week, hour, 'off_grid', rows FROM c
WHERE NOT coalesce(month BETWEEN 1 AND 12 AND day_of_week BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23, false)
"""

MAPPING_PROBLEMS_SQL = """
SELECT mapping_id, 'repeated_edge' AS problem, from_id || '->' || coalesce(to_id, '') AS ref
FROM dim_mappings GROUP BY mapping_id, from_id, to_id HAVING count(*) > 1
UNION ALL
SELECT mapping_id, 'many_targets', from_id FROM dim_mappings
WHERE mapping_type IN ('one_to_one', 'one_to_one_explicit_multipliers', 'many_to_one_aggregation') AND to_id IS NOT NULL
GROUP BY mapping_id, from_id HAVING count(DISTINCT to_id) > 1
UNION ALL
SELECT mapping_id, 'many_sources', to_id FROM dim_mappings
WHERE mapping_type IN ('one_to_one', 'one_to_one_explicit_multipliers') AND to_id IS NOT NULL
GROUP BY mapping_id, to_id HAVING count(DISTINCT from_id) > 1
UNION ALL
SELECT DISTINCT mapping_id, 'weight_not_one', from_id || '->' || coalesce(to_id, '') FROM dim_mappings
WHERE mapping_type IN ('one_to_one', 'many_to_one_aggregation') AND from_fraction IS NOT NULL AND from_fraction <> 1
UNION ALL
SELECT mapping_id, 'target_sum', to_id FROM dim_mappings
WHERE mapping_type = 'many_to_one_assignment' AND to_id IS NOT NULL
GROUP BY mapping_id, to_id HAVING abs(sum(coalesce(from_fraction, 1.0)) - 1) > 1e-9
"""

ASSOCIATION_TUPLES_SQL = """
SELECT dataset_id, kind,
       concat_ws('__', CASE WHEN geography IS NOT NULL THEN 'geography' END, CASE WHEN sector IS NOT NULL THEN 'sector' END,
                 CASE WHEN subsector IS NOT NULL THEN 'subsector' END, CASE WHEN metric IS NOT NULL THEN 'metric' END) AS dimensions,
       concat_ws('__', geography, sector, subsector, metric) AS tuple
FROM associations
"""

_EXPECTED_KEYS_CTE = """
d AS (SELECT geography, sector, subsector FROM associations WHERE dataset_id = 'com_hourly' AND kind = 'expected'),
e AS (
  SELECT DISTINCT d.geography, coalesce(d.sector, s.sector) AS sector, coalesce(d.subsector, b.subsector) AS subsector FROM d
  LEFT JOIN (SELECT DISTINCT sector FROM d WHERE sector IS NOT NULL) s ON d.sector IS NULL
  LEFT JOIN (SELECT DISTINCT subsector FROM d WHERE subsector IS NOT NULL) b ON d.subsector IS NULL
),
m AS (SELECT geography, sector, subsector FROM associations WHERE dataset_id = 'com_hourly' AND kind = 'missing'),
p AS (
  SELECT c.id AS geography, e.sector, e.subsector FROM e CROSS JOIN (SELECT DISTINCT id FROM counties) c WHERE e.geography IS NULL
  UNION SELECT geography, sector, subsector FROM e WHERE geography IS NOT NULL
),
expected AS (
  SELECT DISTINCT geography, sector, subsector FROM p
  WHERE NOT EXISTS (
    SELECT 1 FROM m WHERE (m.geography IS NULL OR m.geography = p.geography)
      AND (m.sector IS NULL OR m.sector = p.sector) AND (m.subsector IS NULL OR m.subsector = p.subsector))
)"""

EXPECTED_KEYS_SQL = f"""
WITH {_EXPECTED_KEYS_CTE}
SELECT geography, sector, subsector FROM expected
"""

MISSING_ASSOCIATIONS_SQL = f"""
WITH {_EXPECTED_KEYS_CTE},
present AS (
  SELECT DISTINCT geography, sector, subsector FROM series_lookup
  WHERE dataset_id = 'com_hourly' AND id IN (SELECT id FROM load_data)
)
SELECT geography, sector, subsector, 'missing' AS problem FROM expected x
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.geography IS NOT DISTINCT FROM x.geography
                  AND p.sector IS NOT DISTINCT FROM x.sector AND p.subsector IS NOT DISTINCT FROM x.subsector)
UNION ALL
SELECT geography, sector, subsector, 'unexpected' FROM present p
WHERE NOT EXISTS (SELECT 1 FROM expected x WHERE p.geography IS NOT DISTINCT FROM x.geography
                  AND p.sector IS NOT DISTINCT FROM x.sector AND p.subsector IS NOT DISTINCT FROM x.subsector)
"""

REQUIRED_DIMENSIONS_SQL = """
WITH present AS (
  SELECT DISTINCT geography, sector, subsector FROM series_lookup
  WHERE dataset_id = 'com_hourly' AND id IN (SELECT id FROM load_data)
),
sub AS (SELECT from_id, to_id FROM dim_mappings WHERE mapping_id = 'com_subsector_to_project' AND to_id IS NOT NULL),
met AS (
  SELECT from_id, to_id FROM dim_mappings WHERE mapping_id = 'com_enduse_to_project' AND to_id IS NOT NULL
    AND from_id IN (SELECT column_name FROM (DESCRIBE load_data) WHERE column_name NOT IN ('id', 'timestamp'))
),
mapped AS (
  SELECT DISTINCT p.geography, p.sector, sub.to_id AS subsector, met.to_id AS metric
  FROM present p JOIN sub ON sub.from_id = p.subsector CROSS JOIN met
),
req AS (SELECT * FROM associations WHERE dataset_id = 'project' AND kind = 'required')
SELECT DISTINCT
  concat_ws('__', CASE WHEN geography IS NOT NULL THEN 'geography' END, CASE WHEN sector IS NOT NULL THEN 'sector' END,
            CASE WHEN subsector IS NOT NULL THEN 'subsector' END, CASE WHEN metric IS NOT NULL THEN 'metric' END) AS dimensions,
  concat_ws('__', geography, sector, subsector, metric) AS tuple
FROM req r
WHERE NOT EXISTS (
  SELECT 1 FROM mapped m WHERE (r.geography IS NULL OR r.geography = m.geography) AND (r.sector IS NULL OR r.sector = m.sector)
    AND (r.subsector IS NULL OR r.subsector = m.subsector) AND (r.metric IS NULL OR r.metric = m.metric))
"""

QUARANTINE_SQL = """
WITH lk AS (SELECT DISTINCT id FROM series_lookup WHERE dataset_id = 'com_hourly'),
d AS (
  SELECT *, concat_ws('|', coalesce(CAST(com_cooling AS VARCHAR), 'N'), coalesce(CAST(com_heating AS VARCHAR), 'N'),
                      coalesce(CAST(com_fans AS VARCHAR), 'N'), coalesce(CAST(com_lighting AS VARCHAR), 'N'),
                      coalesce(CAST(com_water_heating AS VARCHAR), 'N')) AS k
  FROM load_data
),
conflicts AS (SELECT id, timestamp FROM (SELECT DISTINCT id, timestamp, k FROM d) GROUP BY id, timestamp HAVING count(*) > 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, timestamp, k) AS rn FROM d)
SELECT r.id, r.timestamp, r.com_cooling, r.com_heating, r.com_fans, r.com_lighting, r.com_water_heating,
  CASE
    WHEN r.id NOT IN (SELECT id FROM lk) THEN 'no_lookup'
    WHEN NOT ((epoch_us(r.timestamp) - 1329717600000000) % 3600000000 = 0
              AND epoch_us(r.timestamp) >= 1329717600000000
              AND epoch_us(r.timestamp) < 1329717600000000 + 672 * 3600000000) THEN 'off_grid'
    WHEN EXISTS (SELECT 1 FROM conflicts c WHERE c.id = r.id AND c.timestamp = r.timestamp) THEN 'conflict'
    WHEN r.rn > 1 THEN 'repeat'
  END AS reason
FROM ranked r
"""

SOURCE_COUNTIES_SQL = """
SELECT DISTINCT from_id FROM dim_mappings WHERE mapping_id = 'county_to_state' AND to_id IN ('KX', 'DL')
"""


def mapping_coverage_problems(t: Tables, only: tuple[str, ...] | None = None) -> DataFrame:
    """Gaps between the project's mappings and the records and data they serve.

    With ``only``, the mappings of the commercial dataset, just those and its own
    series are looked at.

    ``unmapped_source``: a record the data uses has no edge, so its rows would
    vanish; ``unknown_source`` / ``unknown_target``: an edge starts or ends at an
    id that is not a record of its dimension.
    """
    from loadcube.operators.validate import unknown_edge_ids, unmapped_records

    counties = t.table("counties")
    project_metrics = t.metric_records("project_enduses").select("id")
    com_columns = t.spark.createDataFrame([(c,) for c in value_columns(t.table("load_data"), ["id", "timestamp"])], "id string")
    used = {
        "county_to_state": t.lookup(COMMERCIAL).select("geography"),
        "com_enduse_to_project": com_columns,
        "com_subsector_to_project": t.lookup(COMMERCIAL).select("subsector"),
    }
    if only is None:
        res = t.table("res_load")
        used["county_to_state"] = t.table("series_lookup").select("geography").unionByName(res.select("geography"))
        used["res_enduse_to_project"] = res.select("metric")
    sources = {
        "county_to_state": counties.select("id"),
        "county_to_division": counties.select("id"),
        "county_to_area": counties.select("id"),
        "com_enduse_to_project": t.metric_records("com_enduses").select("id"),
        "res_enduse_to_project": t.metric_records("res_enduses").select("id"),
        "ev_enduse_to_project": t.metric_records("ev_enduses").select("id"),
    }
    targets = {
        "county_to_state": counties.select("state"),
        "county_to_division": counties.select("census_division"),
        "com_enduse_to_project": project_metrics,
        "res_enduse_to_project": project_metrics,
        "ev_enduse_to_project": project_metrics,
    }
    if only is not None:
        sources, targets = ({m: ids for m, ids in group.items() if m in only} for group in (sources, targets))
    parts = []
    for mapping_id, frame in used.items():
        parts.append(unmapped_records(frame, t.mapping(mapping_id)).select(F.lit(mapping_id).alias("mapping_id"), F.lit("unmapped_source").alias("problem"), "id"))
    for mapping_id, records in sources.items():
        parts.append(unknown_edge_ids(t.mapping(mapping_id), records, "source").select(F.lit(mapping_id).alias("mapping_id"), F.lit("unknown_source").alias("problem"), "id"))
    for mapping_id, records in targets.items():
        parts.append(unknown_edge_ids(t.mapping(mapping_id), records, "target").select(F.lit(mapping_id).alias("mapping_id"), F.lit("unknown_target").alias("problem"), "id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records used by the data without a mapping edge, and edges to or from unknown records."""
    return mapping_coverage_problems(Tables(spark, data_dir))


def _coverage_sql() -> str:
    used = {
        "county_to_state": "SELECT geography AS id FROM series_lookup UNION ALL SELECT geography FROM res_load",
        "com_enduse_to_project": "SELECT column_name AS id FROM (DESCRIBE load_data) WHERE column_name NOT IN ('id', 'timestamp')",
        "res_enduse_to_project": "SELECT metric AS id FROM res_load",
        "com_subsector_to_project": "SELECT subsector AS id FROM series_lookup WHERE dataset_id = 'com_hourly'",
    }
    sources = {
        "county_to_state": "SELECT id FROM counties",
        "county_to_division": "SELECT id FROM counties",
        "county_to_area": "SELECT id FROM counties",
        "com_enduse_to_project": "SELECT id FROM metrics WHERE dimension = 'com_enduses'",
        "res_enduse_to_project": "SELECT id FROM metrics WHERE dimension = 'res_enduses'",
        "ev_enduse_to_project": "SELECT id FROM metrics WHERE dimension = 'ev_enduses'",
    }
    targets = {
        "county_to_state": "SELECT state FROM counties",
        "county_to_division": "SELECT census_division FROM counties",
        "com_enduse_to_project": "SELECT id FROM metrics WHERE dimension = 'project_enduses'",
        "res_enduse_to_project": "SELECT id FROM metrics WHERE dimension = 'project_enduses'",
        "ev_enduse_to_project": "SELECT id FROM metrics WHERE dimension = 'project_enduses'",
    }
    parts = []
    for m, q in used.items():
        parts.append(
            f"SELECT DISTINCT '{m}' AS mapping_id, 'unmapped_source' AS problem, u.id FROM ({q}) u "
            f"WHERE u.id IS NULL OR u.id NOT IN (SELECT from_id FROM dim_mappings WHERE mapping_id = '{m}' AND to_id IS NOT NULL)"
        )
    for m, q in sources.items():
        parts.append(
            f"SELECT DISTINCT '{m}', 'unknown_source', from_id FROM dim_mappings "
            f"WHERE mapping_id = '{m}' AND from_id NOT IN (SELECT * FROM ({q}) r WHERE r IS NOT NULL)"
        )
    for m, q in targets.items():
        parts.append(
            f"SELECT DISTINCT '{m}', 'unknown_target', to_id FROM dim_mappings "
            f"WHERE mapping_id = '{m}' AND to_id IS NOT NULL AND to_id NOT IN (SELECT * FROM ({q}) r WHERE r IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


MAPPING_COVERAGE_SQL = _coverage_sql()
