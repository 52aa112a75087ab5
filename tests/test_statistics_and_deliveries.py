"""Statistics, benchmark comparisons, registry slices and deliveries: against SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadcube.plans import benchmark, delivery, registry
from loadcube.sources.tables import Tables


def scans(df, table):
    return df._jdf.queryExecution().executedPlan().toString().count(f"/{table}.parquet")


def test_downscaled_parts_sum_to_the_annual_values(spark, sf_small):
    t = Tables(spark, sf_small)
    parts = benchmark.downscale_annual_energy(spark, sf_small).agg(F.sum("value")).first()[0]
    load = benchmark.on_benchmark_groups(t, benchmark.commercial_rows(t).where("value > 0")).withColumn("metric", benchmark.end_use())
    whole = benchmark.annual_rows(t, 2018).join(load.select("geography", "subsector", "metric").distinct(), benchmark.KEYS, "left_semi")
    assert parts == pytest.approx(whole.agg(F.sum("value")).first()[0])


def test_edges_are_followed_over_several_hops(spark):
    rows = [("model_year", "a", "b"), ("model_year", "b", "c"), ("model_year", "c", "a"), ("model_year", "x", "y"), ("metric", "m", "c")]
    edges = spark.createDataFrame(rows, "dimension_type string, from_id string, to_id string")
    found = registry.edges_leading_to(edges, "model_year", ["c"]).select("from_id", "to_id").collect()
    assert {tuple(r) for r in found} == {("a", "b"), ("b", "c"), ("c", "a")}


def test_delivery_problems_of_each_kind_are_found(spark, tmp_path):
    (tmp_path / "assoc").mkdir()
    (tmp_path / "counties.csv").write_text("id,name\n01001,One\n01003,Two\n")
    (tmp_path / "assoc" / "sector__metric.csv").write_text("sector,metric\nres,heat\nres,cool\n")
    (tmp_path / "assoc" / "geography.csv").write_text("geography\n01001\n01003\n")
    rows = [("01001", "res", "flat", "heat"), ("1003", "res", "flat", "pump"), ("1003", "res", "flat", "pump"), ("01003", "com", None, "heat")]
    facts = spark.createDataFrame(rows, "geography string, sector string, subsector string, metric string")
    found = delivery.delivery_problems(spark, facts, {"geography": str(tmp_path / "counties.csv")}, str(tmp_path / "assoc"))
    assert {tuple(r) for r in found.collect()} == {
        ("unknown_record", "geography", "1003", 2),
        ("undeclared", "metric", "pump", 2),
        ("undeclared", "sector", "com", 1),
        ("missing", "sector__metric", "res__cool", 0),
    }


def test_one_gap_in_each_dataset_is_reported(spark, sf_small, tmp_path):
    for name in ("load_data", "res_load", "ev_week", "series_lookup", "dim_mappings"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    stored = spark.read.parquet(f"{sf_small}/enduse_subsets.parquet")
    gap = spark.createDataFrame([("gap", " X ", "x", "x", None, "")], stored.select("id", "residential", "commercial", "transportation", "electricity", "natural_gas").schema)
    stored.unionByName(gap).write.parquet(f"{tmp_path}/enduse_subsets.parquet")
    before = {tuple(r) for r in delivery.check_required_subsets(spark, sf_small).collect()}
    after = {tuple(r) for r in delivery.check_required_subsets(spark, str(tmp_path)).collect()}
    assert after - before == {(d, sector, selector, "gap") for d, sector, selector in delivery.REQUIRED_SUBSETS}


def test_a_second_repair_changes_nothing(spark, sf_mid, tmp_path):
    report = delivery.repair_series_lookup(spark, sf_mid)
    assert {r.status for r in report.select("status").distinct().collect()} == {"ok", "repaired", "rejected"}
    for name in ("counties", "dim_mappings"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_mid}/{name}.parquet")
    report.drop("status").write.parquet(f"{tmp_path}/series_lookup.parquet")
    again = delivery.repair_series_lookup(spark, str(tmp_path))
    assert again.where("status = 'repaired'").count() == 0
    assert again.drop("status").exceptAll(report.drop("status")).count() == 0
