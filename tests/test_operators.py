"""Operators on small invented rows with hand-computed answers, odd rows included."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from loadcube.functions.ids import id_part, join_ids
from loadcube.functions.time import instant, instant_from_parts, parse_instant, utc, wall_clock
from loadcube.operators.filters import filter_dimensions, filter_records
from loadcube.operators.joins import attach_lookup, cross_dimensions, replace_ids_with_names, restrict_data, source_ids_for
from loadcube.operators.mapping import (
    aggregate,
    compose_mappings,
    filter_by_subset,
    interpolation_weights,
    map_and_sum,
    map_dimension,
    subset_edges,
    with_unit_conversion,
)
from loadcube.operators.reshape import pivot_metrics, stack_metrics
from loadcube.operators.timealign import HourlyClock, annual_to_hourly, expand_representative_week, shift_interval, wrap_time

MAP_SCHEMA = "from_id string, to_id string, from_fraction double"


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_map_dimension_fractions_null_targets_and_repeated_edges(spark):
    facts = spark.createDataFrame(
        [("a", 10.0), ("b", 1.0), ("c", 5.0), ("z", 7.0), ("a", None)], "k string, value double"
    )
    mapping = spark.createDataFrame(
        [("a", "A", None), ("b", "A", 2.0), ("b", "B", 0.5), ("c", None, 1.0), ("a", "A", None)], MAP_SCHEMA
    )
    out = map_dimension(facts, "k", mapping)
    # a: two identical edges count twice; c: null target drops; z: no edge vanishes; null value kept.
    expected = [("A", 10.0), ("A", 10.0), ("A", None), ("A", None), ("A", 2.0), ("B", 0.5)]
    assert rows(out) == sorted(expected, key=repr)
    summed = rows(aggregate(out, ["k"]))
    assert summed == [("A", 22.0), ("B", 0.5)]


def test_all_null_group_stays_null(spark):
    facts = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0)], "k string, value double")
    assert rows(aggregate(facts, ["k"]), "k", "value") == [("a", None), ("b", 1.0)]


def test_compose_equals_two_hops(spark):
    facts = spark.createDataFrame([("x", 3.0), ("y", 4.0), ("x", 1.0)], "k string, value double")
    first = spark.createDataFrame([("x", "m", 0.5), ("x", "n", 0.5), ("y", "m", None)], MAP_SCHEMA)
    second = spark.createDataFrame([("m", "P", 2.0), ("n", "P", None), ("n", None, 1.0), ("m", "Q", 1.0)], MAP_SCHEMA)
    two_hops = map_and_sum(facts, [("k", first), ("k", second)], ["k"])
    one_hop = map_and_sum(facts, [("k", compose_mappings(first, second))], ["k"])
    assert dict(rows(two_hops)) == pytest.approx(dict(rows(one_hop)))
    assert dict(rows(one_hop)) == pytest.approx({"P": 4 * 0.5 * 2 + 4 * 0.5 + 4 * 2, "Q": 4 * 0.5 + 4})


def test_unit_conversion_example_chain(spark):
    # One MWh of cooling in a large office: multiplier 1.2, two model years halved, MWh to kWh.
    facts = spark.createDataFrame([("cool_src", "office", "2010", 1.0)], "metric string, subsector string, model_year string, value double")
    metric_map = spark.createDataFrame([("cool_src", "cooling", 1.0)], MAP_SCHEMA)
    units_src = spark.createDataFrame([("cool_src", "MWh")], "id string, unit string")
    units_tgt = spark.createDataFrame([("cooling", "kwh")], "id string, unit string")
    sub = spark.createDataFrame([("office", "large_office", 1.2)], MAP_SCHEMA)
    years = spark.createDataFrame([("2010", "2010", 1.0), ("2010", "2020", 0.9)], MAP_SCHEMA)
    five = spark.createDataFrame([("2010", "2015", 0.5), ("2020", "2015", 0.5)], MAP_SCHEMA)
    out = map_and_sum(
        facts,
        [
            ("metric", with_unit_conversion(metric_map, units_src, units_tgt)),
            ("subsector", sub),
            ("model_year", compose_mappings(years, five)),
        ],
        ["metric", "subsector", "model_year"],
    )
    assert rows(out)[0][:3] == ("cooling", "large_office", "2015")
    assert rows(out)[0][3] == pytest.approx(1.2 * (0.5 * 1.0 + 0.5 * 0.9) * 1000)


def test_unknown_unit_is_rejected(spark):
    metric_map = spark.createDataFrame([("cap", "cooling", 1.0)], MAP_SCHEMA)
    units_src = spark.createDataFrame([("cap", "kw")], "id string, unit string")
    units_tgt = spark.createDataFrame([("cooling", "kWh")], "id string, unit string")
    with pytest.raises(Exception, match="not an energy unit"):
        with_unit_conversion(metric_map, units_src, units_tgt).collect()


def test_subset_edges_trim_case_and_blanks(spark):
    matrix = spark.createDataFrame(
        [("cooling", " X ", "x"), ("fans", "", None), ("lights", "x", "yes")], "id string, elec string, gas string"
    )
    assert rows(subset_edges(matrix, ["elec", "gas"])) == [("cooling", "elec"), ("cooling", "gas"), ("lights", "elec")]
    facts = spark.createDataFrame([("cooling", 1.0), ("fans", 2.0), ("lights", 3.0)], "metric string, value double")
    # A row in both selectors is kept once.
    assert rows(filter_by_subset(facts, "metric", matrix, ["elec", "gas"])) == [("cooling", 1.0), ("lights", 3.0)]


def test_interpolation_weights_sum_to_one(spark):
    years = spark.createDataFrame([("2020",), ("2025",), ("2035",)], "to_id string")
    w = {(r.from_id, r.to_id): r.from_fraction for r in interpolation_weights(years).collect()}
    assert w[("2020", "2020")] == 1.0 and ("2020", "2025") not in w
    assert w[("2027", "2025")] == pytest.approx(0.8) and w[("2027", "2035")] == pytest.approx(0.2)
    totals = {}
    for (y, _), f in w.items():
        totals[y] = totals.get(y, 0) + f
    assert sorted(totals) == [str(y) for y in range(2020, 2036)]
    assert all(v == pytest.approx(1.0) for v in totals.values())


def test_wall_clock_across_spring_change(spark):
    # 2012-03-11 07:00 UTC is 01:00 CST; the next instant is 03:00 CDT (02:00 is skipped).
    df = spark.range(3).select(F.timestamp_seconds(F.lit(1331449200) + F.col("id") * 3600).alias("ts"))
    out = df.select(wall_clock(F.col("ts"), "America/Chicago").alias("w")).collect()
    assert [r.w.hour for r in out] == [1, 3, 4]
    back = df.select((instant(wall_clock(F.col("ts"), "America/Chicago"), "America/Chicago") == F.col("ts")).alias("ok"))
    assert all(r.ok for r in back.collect())


def test_wall_clock_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1331449200,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    before = df.select(wall_clock(F.col("ts"), "-05:00").alias("w")).collect()[0].w
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = df.select(wall_clock(F.col("ts"), "-05:00").alias("w")).collect()[0].w
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == datetime(2012, 3, 11, 2, 0)


def test_parts_and_text_give_instants(spark):
    df = spark.createDataFrame([(2012, 2, 20, 1, "2012-03-11 03:00:00")], "y int, m int, d int, h int, txt string")
    out = df.select(
        instant_from_parts(F.col("y"), F.col("m"), F.col("d"), F.col("h"), "-05:00").alias("a"),
        parse_instant(F.col("txt"), "yyyy-MM-dd HH:mm:ss", "America/Chicago").alias("b"),
    ).select(F.unix_seconds("a").alias("a"), F.unix_seconds("b").alias("b")).collect()[0]
    assert out.a == int(datetime(2012, 2, 20, 6, tzinfo=timezone.utc).timestamp())
    assert out.b == int(datetime(2012, 3, 11, 8, tzinfo=timezone.utc).timestamp())


def test_shift_and_wrap(spark):
    clock = HourlyClock(utc(2012, 2, 20, 5), 672)
    df = spark.createDataFrame([(1, utc(2012, 2, 20, 0)), (2, utc(2012, 2, 20, 5)), (3, utc(2012, 3, 19, 4))], "id int, timestamp timestamp")
    wrapped = {r.id: r.timestamp for r in wrap_time(df, clock).collect()}
    as_utc = {k: v.replace(tzinfo=timezone.utc) for k, v in wrapped.items()}
    assert as_utc[1] == utc(2012, 3, 19, 0)
    assert as_utc[2] == utc(2012, 2, 20, 5)
    assert as_utc[3] == utc(2012, 3, 19, 4)
    shifted = shift_interval(df, "timestamp").collect()
    assert sorted(r.timestamp.replace(tzinfo=timezone.utc) for r in shifted)[0] == utc(2012, 2, 19, 23)


def test_expand_week_one_row_per_instant_through_daylight_saving(spark):
    clock = HourlyClock(utc(2012, 3, 11, 6), 4)  # 00:00 to 04:00 CST/CDT around the change
    series = spark.createDataFrame([(7, "America/Chicago", "17031")], "id long, time_zone string, geography string")
    week = spark.createDataFrame(
        [(7, 3, 6, h, float(h)) for h in range(24)], "id long, month int, day_of_week int, hour int, v double"
    )
    out = expand_representative_week(series, week, clock, ["v"]).orderBy("timestamp").collect()
    assert [r.v for r in out] == [0.0, 1.0, 3.0, 4.0]
    assert len({r.timestamp for r in out}) == 4 and {r.geography for r in out} == {"17031"}


@pytest.mark.parametrize("leap_day,hours", [(True, 8784), (False, 8760)])
def test_annual_to_hourly_preserves_totals(spark, leap_day, hours):
    df = spark.createDataFrame([("g", 2020, 8784.0), ("h", 2020, None), ("g", 2019, 1.0)], "geo string, y int, value double")
    out = annual_to_hourly(df, "y", 2020, utc(2020, 1, 1, 5), include_leap_day=leap_day, zone="-05:00")
    agg = out.groupBy("geo").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")).collect()
    assert [(r.geo, r.n) for r in agg] == [("g", hours)]
    assert agg[0].s == pytest.approx(8784.0)


def test_stack_then_pivot_round_trip_keeps_nulls(spark):
    wide = spark.createDataFrame([(1, 1.0, None), (2, None, None), (3, 3.0, 4.0)], "id int, a double, b double")
    long = stack_metrics(wide, ["id"])
    assert long.count() == 6
    back = pivot_metrics(long, ["id"], ["a", "b"])
    assert rows(back, "id", "a", "b") == rows(wide, "id", "a", "b")


def test_pivoted_metrics_take_one_aggregate(spark):
    rows = [(1, "a", 2.0), (1, "a", 3.0), (1, "b", None), (2, "c", 1.0), (None, "b", 4.0)]
    out = pivot_metrics(spark.createDataFrame(rows, "id long, metric string, value double"), ["id"], ["a", "b"])
    assert {tuple(r) for r in out.collect()} == {(1, 5.0, None), (None, None, 4.0)}
    # Each further shuffle would hold another table of all keys in memory.
    assert out._jdf.queryExecution().sparkPlan().toString().count("Aggregate(") == 2


def test_filters_treat_lists_as_sets_and_never_repeat_rows(spark):
    df = spark.createDataFrame([("01", "m"), ("1", "m"), ("02", "n")], "g string, k string")
    assert rows(filter_dimensions(df, {"g": ["01", "01", "02"], "k": ["m"]})) == [("01", "m")]
    ids = spark.createDataFrame([("01",), ("01",)], "id string")
    assert rows(filter_records(df, "g", ids)) == [("01", "m")]


def test_lookup_joins(spark):
    data = spark.createDataFrame([(1, 5.0), (1, 6.0), (9, 1.0)], "id long, value double")
    lookup = spark.createDataFrame([(1, "g1"), (1, "g1"), (2, "g2")], "id long, geography string")
    inner = attach_lookup(data, lookup)
    assert inner.count() == 4  # each data row pairs with each of its lookup rows
    right = rows(attach_lookup(data, lookup, how="right"), "geography", "value")
    assert ("g2", None) in right and len(right) == 5
    assert rows(restrict_data(data, lookup), "id", "value") == [(1, 5.0), (1, 6.0)]


def test_source_ids_and_record_product(spark):
    mapping = spark.createDataFrame([("c1", "S1", None), ("c2", "S1", None), ("c3", "S2", None), ("c1", "S1", None)], MAP_SCHEMA)
    assert rows(source_ids_for(mapping, ["S1", "S1"])) == [("c1",), ("c2",)]
    a = spark.createDataFrame([("x",), ("y",), ("x",)], "v string")
    b = spark.createDataFrame([("1",), ("2",)], "v string")
    prod = cross_dimensions({"a": a, "b": b}, sep="+")
    assert rows(prod) == [("x", "1", "x+1"), ("x", "2", "x+2"), ("y", "1", "y+1"), ("y", "2", "y+2")]


def test_composite_ids(spark):
    df = spark.createDataFrame([("a+b+c+d+e+f",), ("a+b",)], "s string")
    out = df.select(*[id_part(F.col("s"), i).alias(f"p{i}") for i in range(1, 6)]).collect()
    assert tuple(out[0]) == ("a", "b", "c", "d", "e")
    assert tuple(out[1]) == ("a", "b", None, None, None)
    assert df.select(join_ids(F.lit("x"), F.lit("y")).alias("j")).first().j == "x+y"


def test_names_replace_ids_without_merging(spark):
    df = spark.createDataFrame([("01", 1.0), ("02", 2.0), ("99", 3.0)], "g string, value double")
    # Made-up county records; two share a display name.
    recs = spark.createDataFrame([("01", "Same, County"), ("02", "Same, County")], "id string, name string")
    assert rows(replace_ids_with_names(df, "g", recs)) == [("99", 3.0), ("Same, County", 1.0), ("Same, County", 2.0)]


def test_daily_dates_are_local(spark):
    df = spark.createDataFrame([(utc(2012, 3, 1, 4),)], "timestamp timestamp")
    d = df.select(F.to_date(wall_clock(F.col("timestamp"), "America/Los_Angeles")).alias("d")).first().d
    assert d == date(2012, 2, 29)


def test_instants_survive_a_daylight_saving_session_zone(spark):
    # UTC wall clocks of 02:00-02:59 on 2012-03-11 do not exist in New York; no conversion may pass through them.
    df = spark.createDataFrame([(1331431200 + 900 * i,) for i in range(8)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = df.select(
            (instant(wall_clock(F.col("ts"), "-05:00"), "-05:00") == F.col("ts")).alias("fixed"),
            (instant(wall_clock(F.col("ts"), "UTC"), "UTC") == F.col("ts")).alias("utc"),
            (instant(wall_clock(F.col("ts"), "America/Chicago"), "America/Chicago") == F.col("ts")).alias("chicago"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert all(r.fixed and r.utc and r.chicago for r in out)
