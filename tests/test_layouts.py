"""Loading, typed mapping, interpolation, spreading and slicing on built rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loadcube.functions.time import utc, wall_clock
from loadcube.operators.joins import subset_dataset
from loadcube.operators.mapping import interpolate_years, map_records
from loadcube.operators.reshape import DatasetLayout, combine_datasets, load_dataset, select_columns, sort_result, split_composite_id
from loadcube.operators.timealign import annual_to_hourly
from loadcube.operators.validate import record_problems
from loadcube.sources.files import read_associations

MAP_SCHEMA = "from_id string, to_id string, from_fraction double"


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_three_layouts_load_alike(spark, sf_small):
    data = spark.read.parquet(os.path.join(sf_small, "load_data.parquet"))
    lookup = spark.read.parquet(os.path.join(sf_small, "series_lookup.parquet")).where("dataset_id = 'com_hourly'")
    keys = ("geography", "sector", "subsector")
    pivoted = load_dataset(data, DatasetLayout(keys), lookup)
    # The same facts stored stacked on one table, and with time in wall-clock parts at UTC-5.
    stacked_input = pivoted.select(*keys, "timestamp", "metric", "value")
    stacked = load_dataset(stacked_input, DatasetLayout(keys, pivoted=False))
    wall = wall_clock(F.col("timestamp"), "-05:00")
    parts_input = data.select(
        "id", F.year(wall).alias("y"), F.month(wall).alias("m"), F.dayofmonth(wall).alias("d"), F.hour(wall).alias("h"),
        F.minute(wall).alias("mi"), *[c for c in data.columns if c.startswith("com_")]
    ).where("mi = 0").drop("mi")
    parts = load_dataset(parts_input, DatasetLayout(keys, time_parts=("y", "m", "d", "h"), zone="-05:00"), lookup)
    on_hour = pivoted.where(F.minute("timestamp") == 0)
    assert rows(pivoted) == rows(stacked)
    assert rows(on_hour) == rows(parts)
    assert pivoted.count() == 5 * data.join(lookup.select("id"), "id").count()


def test_trivial_dimensions_on_load(spark):
    df = spark.createDataFrame([("g", utc(2012, 1, 1), 1.0)], "geography string, timestamp timestamp, cooling double")
    out = load_dataset(df, DatasetLayout(("geography",), trivial={"model_year": "2018"})).collect()[0]
    assert (out.metric, out.value, out.model_year) == ("cooling", 1.0, "2018")


def test_typed_mapping(spark):
    facts = spark.createDataFrame([("a", 2.0)], "k string, value double")
    m = spark.createDataFrame([("a", "A", 3.0)], MAP_SCHEMA)
    assert rows(map_records(facts, "k", m, "one_to_one")) == [("A", 2.0)]
    assert rows(map_records(facts, "k", m, "one_to_many_explicit_multipliers")) == [("A", 6.0)]
    with pytest.raises(ValueError):
        map_records(facts, "k", m, "unknown")


def test_interpolate_years(spark):
    model_years = spark.createDataFrame([("2020",), ("2030",)], "to_id string")
    df = spark.createDataFrame([("g", "2020", 10.0), ("g", "2030", 20.0), ("h", "2030", 5.0)], "geo string, year string, value double")
    out = {(r.geo, r.year): r.value for r in interpolate_years(df, "year", model_years, ["geo", "year"]).collect()}
    assert out[("g", "2025")] == pytest.approx(15.0) and out[("g", "2020")] == 10.0 and out[("g", "2030")] == 20.0
    assert out[("h", "2021")] == pytest.approx(0.5) and ("h", "2020") not in out


def test_shape_and_stock_spreading(spark):
    start = utc(2021, 1, 1, 0)
    annual = spark.createDataFrame([("g", 2021, 100.0)], "geo string, y int, value double")
    shape = spark.range(8760).select(
        F.lit("g").alias("geo"), F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 3600).alias("timestamp"),
        F.when(F.col("id") < 10, F.lit(1.0)).otherwise(F.lit(0.0)).alias("weight"),
    )
    shaped = annual_to_hourly(annual, "y", 2021, start, shape=shape, shape_keys=("geo",))
    assert shaped.agg(F.sum("value")).first()[0] == pytest.approx(100.0)
    assert shaped.where("value > 0").count() == 10
    stock = annual_to_hourly(annual, "y", 2021, start, stock=True)
    assert stock.count() == 8760 and stock.agg(F.max("value"), F.min("value")).first() == (100.0, 100.0)


def test_combine_split_sort_and_slice(spark):
    a = spark.createDataFrame([("x", 1.0)], "g string, value double")
    b = spark.createDataFrame([("y", 2.0, "s")], "g string, value double, extra string")
    both = combine_datasets({"a": a, "b": b, "c": a}, exclude=["c"])
    assert rows(both, "dataset_id", "g", "extra") == [("a", "x", None), ("b", "y", "s")]
    ids = spark.createDataFrame([("h+1+u+car+ev",), ("h+1",)], "subsector string")
    split = split_composite_id(ids, "subsector", ["household", "income", "area", "vehicle", "powertrain"])
    assert rows(split, "powertrain") == [("ev",), (None,)]
    assert [r.g for r in sort_result(both, ["g"]).collect()] == ["x", "y"]
    lookup = spark.createDataFrame([(1, "01"), (2, "02"), (1, "01")], "id long, geography string")
    data = spark.createDataFrame([(1, utc(2012, 1, 1)), (1, utc(2012, 2, 1)), (2, utc(2012, 1, 1))], "id long, timestamp timestamp")
    keep = spark.createDataFrame([("01",)], "id string")
    lk, facts = subset_dataset(data, lookup, {"geography": keep}, end=utc(2012, 1, 15))
    assert lk.count() == 2 and rows(facts, "id") == [(1,)]


def test_trivial_record_sets_hold_one_record(spark):
    one = spark.createDataFrame([("2018",)], "id string")
    two = spark.createDataFrame([("2018",), ("2019",)], "id string")
    assert record_problems(one, "model_year", trivial=True).count() == 0
    assert rows(record_problems(two, "model_year", trivial=True)) == [("model_year", None, "not_one_record", 2)]


def test_association_files_by_header(spark):
    folder = tempfile.mkdtemp(prefix="assoc-")
    with open(os.path.join(folder, "sector__subsector.csv"), "w") as f:
        f.write("sector,subsector\ncom,office\ncom,shop\n")
    with open(os.path.join(folder, "geography__subsector.csv"), "w") as f:
        f.write("geography,subsector\n06073,shop\n")
    df = read_associations(spark, folder)
    expected = [(None, "com", "office"), (None, "com", "shop"), ("06073", None, "shop")]
    assert rows(df, "geography", "sector", "subsector") == sorted(expected, key=repr)


def test_select_columns_keeps_renames_and_drops(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id long, geography string, value double")
    out = select_columns(df, ["geography", "value"], {"value": "kwh"})
    assert out.columns == ["geography", "kwh"] and out.first().kwh == 2.0
