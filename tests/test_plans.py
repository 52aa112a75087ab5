"""Plan shape: built-in expressions only, broadcast record joins, pushed filters, pruned columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadcube.operators.mapping import edges
from loadcube.plans import analysis, checks, commercial
from loadcube.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_chosen_metric_columns_are_read(spark, sf_small):
    df = commercial.select_metric_columns(spark, sf_small)
    scan = [line for line in plan_text(df).splitlines() if "load_data" in line or "ReadSchema" in line]
    text = "\n".join(scan)
    assert "com_heating" not in text and "com_water_heating" not in text


def test_every_job_has_no_python_udf(spark, sf_small):
    jobs = [
        analysis.peak_hour_by_state,
        analysis.county_share_of_state,
        analysis.ev_charging_by_state_hourly,
        analysis.net_load_after_pv,
        checks.check_time_steps,
        checks.find_missing_associations,
    ]
    for job in jobs:
        text = plan_text(job(spark, sf_small))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text, job.__name__


def test_solar_energy_stays_in_its_model_year(spark, sf_mid):
    """Counties that feed one state whole keep their totals; the other datasets have a row for each five-year step."""
    table = analysis.project_all_sectors_state_hourly(spark, sf_mid)
    got = {r.model_year: r.v for r in table.where("dataset_id = 'pv_hourly'").groupBy("model_year").agg(F.sum("value").alias("v")).collect()}
    states = edges(Tables(spark, sf_mid).mapping("county_to_state")).groupBy(F.col("from_id").alias("geography")).agg(F.sum("from_fraction").alias("w"))
    stored = analysis.scale_pv_profiles(spark, sf_mid).join(states, "geography").groupBy("model_year").agg(F.sum(F.col("value") * F.col("w")).alias("v"))
    assert got and got == pytest.approx({r.model_year: r.v for r in stored.collect()})
    years = {r[0] for r in table.where("dataset_id = 'com_hourly'").select("model_year").distinct().collect()}
    assert years == {str(y) for y in range(2020, 2051, 5)}


def test_checks_read_the_facts_once(spark, sf_small):
    """The reduction is checkpointed, so the checks' own plans scan no facts."""
    for job in (checks.check_time_steps, checks.check_representative_week, checks.register_commercial_dataset):
        files = " ".join(job(spark, sf_small).inputFiles())
        assert not any(name in files for name in ("load_data", "ev_week", "res_load")), job.__name__
