"""Every check finds a fault planted in small invented rows, and nothing in clean rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from loadcube.functions.time import HOUR_US, on_grid, utc
from loadcube.operators.timealign import HourlyClock
from loadcube.operators.validate import (
    association_tuples,
    expected_keys,
    mapping_problems,
    present_vs_expected,
    quarantine_reasons,
    record_problems,
    time_step_problems,
    unmet_requirements,
    week_step_problems,
)

CLOCK = HourlyClock(utc(2012, 1, 1, 0), 4)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_record_problems(spark):
    clean = spark.createDataFrame([("a",), ("b",)], "id string")
    assert record_problems(clean, "set").count() == 0
    dirty = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "id string")
    assert rows(record_problems(dirty, "set")) == [("set", "a", "repeated_id", 2), ("set", None, "null_id", 1)]


def test_time_steps(spark):
    t = [CLOCK.start + timedelta(hours=h) for h in range(4)]
    clean = spark.createDataFrame([(1, x) for x in t], "id long, timestamp timestamp")
    assert time_step_problems(clean, CLOCK).count() == 0
    off = t[1] + timedelta(minutes=30)
    late = t[3] + timedelta(hours=2)
    dirty = spark.createDataFrame([(1, t[0]), (1, t[0]), (1, off), (1, t[3]), (1, late)], "id long, timestamp timestamp")
    got = {(r.timestamp.replace(tzinfo=None), r.problem, r.rows) for r in time_step_problems(dirty, CLOCK).collect()}
    naive = [x.replace(tzinfo=None) for x in t]
    assert got == {
        (naive[0], "repeated", 2),
        (naive[1], "missing", 0),
        (naive[2], "missing", 0),
        (off.replace(tzinfo=None), "off_grid", 1),
        (late.replace(tzinfo=None), "off_grid", 1),
    }


def test_on_grid_bounds(spark):
    df = spark.createDataFrame([(CLOCK.start - timedelta(hours=1),), (CLOCK.end,), (CLOCK.end + timedelta(hours=1),)], "t timestamp")
    assert [r.ok for r in df.select(on_grid(F.col("t"), CLOCK.start, CLOCK.steps).alias("ok")).collect()] == [False, True, False]
    assert HOUR_US == 3_600_000_000


def test_week_steps(spark):
    full = [(5, m, d, h) for m in range(1, 13) for d in range(7) for h in range(24)]
    clean = spark.createDataFrame(full, "id long, month int, day_of_week int, hour int")
    assert week_step_problems(clean).count() == 0
    dirty = spark.createDataFrame(full[1:] + [full[5], (5, 13, 0, 0)], "id long, month int, day_of_week int, hour int")
    assert rows(week_step_problems(dirty), "month", "day_of_week", "hour", "problem", "rows") == [
        (1, 0, 0, "missing", 0),
        (1, 0, 5, "repeated", 2),
        (13, 0, 0, "off_grid", 1),
    ]


def test_mapping_problems(spark):
    schema = "mapping_id string, mapping_type string, from_id string, to_id string, from_fraction double"
    clean = spark.createDataFrame(
        [("m", "one_to_one", "a", "A", None), ("m", "one_to_one", "b", "B", 1.0), ("n", "many_to_one_assignment", "x", "T", 0.5), ("n", "many_to_one_assignment", "y", "T", 0.5)],
        schema,
    )
    assert mapping_problems(clean).count() == 0
    dirty = spark.createDataFrame(
        [
            ("m", "one_to_one", "a", "A", None),
            ("m", "one_to_one", "a", "A", None),
            ("m", "one_to_one", "a", "B", 2.0),
            ("m", "one_to_one", "c", "B", None),
            ("n", "many_to_one_assignment", "x", "T", 0.5),
            ("p", "many_to_many_explicit_multipliers", "x", "T", 7.0),
        ],
        schema,
    )
    assert rows(mapping_problems(dirty)) == [
        ("m", "many_sources", "B"),
        ("m", "many_targets", "a"),
        ("m", "repeated_edge", "a->A"),
        ("m", "weight_not_one", "a->B"),
        ("n", "target_sum", "T"),
    ]


def test_association_tuples(spark):
    df = spark.createDataFrame([("d", "expected", None, "com", "office", None)], "dataset_id string, kind string, geography string, sector string, subsector string, metric string")
    out = association_tuples(df, ["geography", "sector", "subsector", "metric"]).collect()[0]
    assert (out.dimensions, out.tuple) == ("sector__subsector", "com__office")


def test_expected_and_missing_keys(spark):
    dims = ["geography", "sector", "subsector"]
    counties = spark.createDataFrame([("01",), ("02",)], "id string")
    expected = spark.createDataFrame([(None, "com", "office"), (None, "com", "shop")], "geography string, sector string, subsector string")
    missing = spark.createDataFrame([("02", None, "shop")], "geography string, sector string, subsector string")
    exp = expected_keys({"geography": counties}, expected, missing, dims)
    assert rows(exp) == [("01", "com", "office"), ("01", "com", "shop"), ("02", "com", "office")]
    present = spark.createDataFrame([("01", "com", "office"), ("03", "com", "office")], "geography string, sector string, subsector string")
    assert rows(present_vs_expected(present, exp, dims)) == [
        ("01", "com", "shop", "missing"),
        ("02", "com", "office", "missing"),
        ("03", "com", "office", "unexpected"),
    ]


def test_unmet_requirements(spark):
    dims = ["geography", "sector", "subsector", "metric"]
    present = spark.createDataFrame([("01", "com", "office", "cooling")], "geography string, sector string, subsector string, metric string")
    required = spark.createDataFrame(
        [(None, "com", "office", None), (None, "com", None, "cooling"), (None, "com", "school", None), (None, "com", None, "fans")],
        "geography string, sector string, subsector string, metric string",
    )
    assert rows(unmet_requirements(present, required, dims)) == [("sector__metric", "com__fans"), ("sector__subsector", "com__school")]


def test_quarantine_reasons(spark):
    t0 = utc(2012, 1, 1, 0)
    data = [
        (1, t0, 1.0, None),  # clean
        (1, t0 + timedelta(hours=1), 2.0, None),  # exact repeat below
        (1, t0 + timedelta(hours=1), 2.0, None),
        (1, t0 + timedelta(hours=2), 3.0, 1.0),  # conflicting restatement below
        (1, t0 + timedelta(hours=2), 3.5, 1.0),
        (1, t0 + timedelta(minutes=30), 9.0, 9.0),  # between steps
        (2, t0, 1.0, 1.0),  # no lookup row
    ]
    df = spark.createDataFrame(data, "id long, timestamp timestamp, a double, b double")
    known = spark.createDataFrame([(1,)], "known long")
    out = quarantine_reasons(df, ["a", "b"], known, CLOCK)
    got = sorted(((r.a, r.reason) for r in out.collect()), key=repr)
    expected = [(1.0, None), (1.0, "no_lookup"), (2.0, None), (2.0, "repeat"), (3.0, "conflict"), (3.5, "conflict"), (9.0, "off_grid")]
    assert got == sorted(expected, key=repr)


def test_quarantine_recreates_every_copy(spark, monkeypatch):
    import loadcube.operators.validate as validate

    monkeypatch.setattr(validate, "COPY_CHUNK_ROWS", 3)
    t0 = utc(2012, 1, 1, 0)
    # Ten identical rows (one group of copies) and a null-valued pair; chunks of three rows.
    data = [(1, t0, 5.0, None)] * 10 + [(1, t0 + timedelta(hours=1), None, None)] * 2
    df = spark.createDataFrame(data, "id long, timestamp timestamp, a double, b double")
    known = spark.createDataFrame([(1,)], "known long")
    out = validate.quarantine_reasons(df, ["a", "b"], known, CLOCK)
    got = sorted(((r.a, r.reason) for r in out.collect()), key=repr)
    expected = [(5.0, None)] + [(5.0, "repeat")] * 9 + [(None, None), (None, "repeat")]
    assert got == sorted(expected, key=repr)


def test_mapping_coverage_operators(spark):
    from loadcube.operators.validate import unknown_edge_ids, unmapped_records

    mapping = spark.createDataFrame(
        [("c1", "S1", None), ("c2", None, None), ("c9", "S9", None)], "from_id string, to_id string, from_fraction double"
    )
    used = spark.createDataFrame([("c1",), ("c2",), ("c3",), ("c1",)], "g string")
    # c2 only has an empty target and c3 no edge at all: both would vanish when mapped.
    assert rows(unmapped_records(used, mapping)) == [("c2",), ("c3",)]
    counties = spark.createDataFrame([("c1",), ("c2",)], "id string")
    states = spark.createDataFrame([("S1",)], "state string")
    assert rows(unknown_edge_ids(mapping, counties, "source")) == [("c9",)]
    assert rows(unknown_edge_ids(mapping, states, "target")) == [("S9",)]
    clean = spark.createDataFrame([("c1", "S1", None)], "from_id string, to_id string, from_fraction double")
    assert unknown_edge_ids(clean, counties, "source").count() == 0 and unmapped_records(used.where("g = 'c1'"), clean).count() == 0


def test_null_columns_of_expected_tuples_mean_every_declared_value(spark):
    one = lambda column, *ids: spark.createDataFrame([(i,) for i in ids], f"{column} string")
    schema = "geography string, sector string, subsector string"
    expected = spark.createDataFrame([(None, "com", None), (None, "com", "office")], schema)
    missing = spark.createDataFrame([("c1", None, "retail")], schema)
    records = {"geography": one("id", "c1", "c2"), "sector": one("sector", "com"), "subsector": one("subsector", "office", "retail")}
    got = {tuple(r) for r in expected_keys(records, expected, missing, ("geography", "sector", "subsector")).collect()}
    assert got == {("c1", "com", "office"), ("c2", "com", "office"), ("c2", "com", "retail")}
