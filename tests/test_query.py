"""The general query: filtering through mappings equals filtering the mapped result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loadcube.plans.datasets import commercial_project_rows, with_model_year
from loadcube.plans.query import QuerySpec, run_query
from loadcube.sources.tables import Tables


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_result_options(spark, sf_small):
    t = Tables(spark, sf_small)
    res = t.table("res_load")
    counties = t.table("counties")
    spec = QuerySpec(
        keys=("geography", "metric", "timestamp"),
        dataset_filters={"metric": ["res_heating"]},
        aggregation="max",
        time_zone="America/Denver",
        names={"geography": counties},
        sort=("geography", "timestamp"),
    )
    out = run_query(res, spec)
    assert out.columns == ["geography", "metric", "timestamp", "value", "local_time"]
    first = out.first()
    assert first.metric == "res_heating" and first.local_time is not None
    named = {r.id for r in counties.select("id").collect()}
    shown = {r.geography for r in out.select("geography").distinct().collect()}
    assert shown and not (shown & named)
    peak = res.where("metric = 'res_heating'").groupBy("geography", "timestamp").agg(F.max("value").alias("m"))
    assert out.count() == peak.count()


def test_pushed_filter_reaches_the_facts(spark, sf_small):
    t = Tables(spark, sf_small)
    base = with_model_year(commercial_project_rows(t))
    spec = QuerySpec(keys=("geography", "metric"), mappings=(("geography", t.mapping("county_to_state")),), filters={"geography": ["KX"]})
    plan = run_query(base, spec)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    assert os.environ.get("TEST_DATA_DIR")


def test_filter_on_a_dimension_that_is_summed_away(spark):
    rows = spark.createDataFrame([("c1", "m", 10.0)], "geography string, metric string, value double")
    halves = spark.createDataFrame([("c1", "A", 0.5), ("c1", "B", 0.5)], "from_id string, to_id string, from_fraction double")
    spec = QuerySpec(keys=("metric",), mappings=(("geography", halves),), filters={"geography": ["A"]})
    assert [r.value for r in run_query(rows, spec).collect()] == [5.0]
