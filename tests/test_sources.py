"""Readers and writers on small built files, odd values included."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loadcube.functions.time import utc
from loadcube.operators.timealign import HourlyClock, time_grid
from loadcube.sources.files import (
    read_csv_inferred,
    read_csv_typed,
    read_json_lines,
    read_parquet,
    read_records,
    require_columns,
    write_csv,
    write_json_lines,
    write_parquet,
)
from loadcube.sources.tables import Tables


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="src-"), name)


def test_typed_csv_binds_by_name_and_keeps_zeros(spark):
    path = fresh("lookup.csv")
    with open(path, "w") as f:
        # Made-up lookup rows; columns in an unusual order, one quoted comma, one empty field.
        f.write('scaling_factor,geography,id,name\n1.5,06073,7,"Ala, County"\n,04011,8,Kern \n')
    df = read_csv_typed(spark, path, {"id": "bigint", "scaling_factor": "double"})
    assert df.dtypes == [("scaling_factor", "double"), ("geography", "string"), ("id", "bigint"), ("name", "string")]
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows == sorted([(1.5, "06073", 7, "Ala, County"), (None, "04011", 8, "Kern ")], key=repr)


def test_inferred_csv_keeps_declared_ids_as_strings(spark):
    path = fresh("rates.csv")
    with open(path, "w") as f:
        f.write("geography,subsector,heating\n01,office,3.2E-6\n02,shop,-0.034\n")
    df = read_csv_inferred(spark, path, id_columns=("geography", "subsector"))
    assert dict(df.dtypes) == {"geography": "string", "subsector": "string", "heating": "double"}
    assert sorted((r.geography, r.heating) for r in df.collect()) == [("01", 3.2e-6), ("02", -0.034)]


def test_csv_and_json_round_trips(spark):
    # Made-up names with non-ASCII letters, commas and blanks.
    src = spark.createDataFrame(
        [(1, "06073", " Señor, Ñandú ", None), (2, "00001", "Øst", 2.5)], "id bigint, geography string, name string, f double"
    )
    csv_path = fresh("csv")
    write_csv(src, csv_path, files=1)
    back = read_csv_typed(spark, csv_path, {"id": "bigint", "f": "double"})
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted((tuple(r) for r in src.collect()), key=repr)
    json_path = fresh("json")
    write_json_lines(src, json_path)
    back = read_json_lines(spark, json_path, "id bigint, geography string, name string, f double")
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted((tuple(r) for r in src.collect()), key=repr)


def test_writers_refuse_existing_paths(spark):
    path = fresh("table")
    df = spark.createDataFrame([(1,)], "x int")
    write_parquet(df, path)
    with pytest.raises(Exception):
        write_parquet(df, path)
    assert read_parquet(spark, path).count() == 1


def test_recursive_parquet_tree(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    df = spark.createDataFrame([(i,) for i in range(10)], "x int")
    write_parquet(df.where("x < 5"), os.path.join(root, "a", "deep"))
    write_parquet(df.where("x >= 5"), os.path.join(root, "b"))
    assert sorted(r.x for r in read_parquet(spark, root, recursive=True).collect()) == list(range(10))


def test_records_are_cached_and_columns_required(spark):
    path = fresh("records.csv")
    with open(path, "w") as f:
        f.write("id,name\n01,a\n02,b\n")
    recs = read_records(spark, path)
    assert recs.is_cached and recs.count() == 2
    require_columns(recs, ["id", "name"], "records")
    with pytest.raises(ValueError, match="lacks required columns: state"):
        require_columns(recs, ["id", "state"], "records")


def test_each_job_sees_new_files(spark, tmp_path):
    path = str(tmp_path / "res_load.parquet")
    spark.range(10).write.parquet(path)
    assert Tables(spark, str(tmp_path)).table("res_load").count() == 10
    spark.range(5).write.mode("append").parquet(path)
    assert Tables(spark, str(tmp_path)).table("res_load").count() == 15


def test_time_grid_and_catalog(spark, sf_small):
    clock = HourlyClock(utc(2020, 2, 28, 0), 48)
    grid = time_grid(spark, clock)
    days = {r.d for r in grid.select(F.to_date(F.col("timestamp")).alias("d")).collect()}
    assert grid.count() == 48 and len(days) == 2
    t = Tables(spark, sf_small)
    assert t.table("counties") is t.table("counties")
    assert t.mapping("county_to_state").columns == ["from_id", "to_id", "from_fraction"]
