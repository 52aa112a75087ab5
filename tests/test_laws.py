"""Laws the jobs must keep on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadcube.plans import analysis
from loadcube.sources.tables import Tables


def test_state_totals_keep_single_edge_county_totals(spark, sf_mid):
    t = Tables(spark, sf_mid)
    edges = t.mapping("county_to_state").where(F.col("to_id").isNotNull())
    single = edges.groupBy("from_id").agg(F.count(F.lit(1)).alias("n"), F.first("to_id").alias("state"), F.first("from_fraction").alias("f"))
    single = single.where((F.col("n") == 1) & (F.coalesce("f", F.lit(1.0)) == 1.0))
    states_only_single = edges.join(single.select(F.col("from_id").alias("c")), F.col("from_id") == F.col("c"), "left_anti").select("to_id").distinct()
    clean_states = single.select("state").distinct().join(states_only_single, F.col("state") == F.col("to_id"), "left_anti")
    county_total = (
        t.table("res_load").join(single, F.col("geography") == F.col("from_id"))
        .join(clean_states, "state").agg(F.sum("value")).first()[0]
    )
    state_total = (
        analysis.map_counties_to_states(spark, sf_mid).join(clean_states, F.col("geography") == F.col("state")).agg(F.sum("value")).first()[0]
    )
    assert state_total == pytest.approx(county_total, rel=1e-9)


def test_assigned_five_year_totals(spark, sf_mid):
    out = analysis.assign_five_year_intervals(spark, sf_mid)
    wide = out.groupBy("geography", "metric").pivot("model_year", ["2020", "2025", "2030"]).agg(F.first("value")).where(F.col("2025").isNotNull())
    bad = wide.where(F.abs(F.col("2025") - 0.5 * (F.col("2020") + F.col("2030"))) > 1e-9 * F.greatest(F.abs("2025"), F.lit(1.0))).count()
    assert wide.count() > 0 and bad == 0


def test_county_shares_sum_to_one(spark, sf_mid):
    out = analysis.county_share_of_state(spark, sf_mid)
    sums = out.where(F.col("share").isNotNull()).groupBy("state", "metric").agg(F.sum("share").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1.0, rel=1e-9) for r in sums)
