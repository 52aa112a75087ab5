"""Random small inputs against brute-force Python versions of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadcube.functions.time import utc
from loadcube.operators.mapping import aggregate, map_dimension
from loadcube.operators.timealign import HourlyClock, wrap_time
from loadcube.operators.validate import quarantine_reasons

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", "A", "a "])
values = st.one_of(st.none(), st.integers(-5, 5).map(float))
fractions = st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.0]))
targets = st.one_of(st.none(), st.sampled_from(["X", "Y"]))


@SETTINGS
@given(
    facts=st.lists(st.tuples(keys, values), max_size=12),
    edges=st.lists(st.tuples(keys, targets, fractions), max_size=6),
)
def test_mapping_kernel_matches_brute_force(spark, facts, edges):
    expected_rows = []
    for k, v in facts:
        for f, t, w in edges:
            if f == k and t is not None:
                expected_rows.append((t, None if v is None else v * (1.0 if w is None else w)))
    sums = defaultdict(list)
    for t, v in expected_rows:
        sums[t].append(v)
    expected = {t: (None if all(v is None for v in vs) else sum(v for v in vs if v is not None)) for t, vs in sums.items()}

    fdf = spark.createDataFrame(facts, "k string, value double")
    edf = spark.createDataFrame(edges, "from_id string, to_id string, from_fraction double")
    got = {r.k: r.value for r in aggregate(map_dimension(fdf, "k", edf), ["k"]).collect()}
    assert got == pytest.approx(expected) if expected else got == {}


@SETTINGS
@given(offsets=st.lists(st.integers(-2000, 2000), min_size=1, max_size=10))
def test_wrapping_lands_inside_and_keeps_hour_of_cycle(spark, offsets):
    clock = HourlyClock(utc(2012, 2, 20, 5), 672)
    stamps = [clock.start + timedelta(hours=h) for h in offsets]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "id int, timestamp timestamp")
    out = {r.id: r.timestamp for r in wrap_time(df, clock).collect()}
    for i, h in enumerate(offsets):
        assert out[i].replace(tzinfo=None) == (clock.start + timedelta(hours=h % 672)).replace(tzinfo=None)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 2]), st.sampled_from([0, 1, 30]), st.one_of(st.none(), st.sampled_from([1.0, 2.0]))),
        max_size=12,
    )
)
def test_quarantine_matches_brute_force(spark, rows):
    clock = HourlyClock(utc(2012, 1, 1, 0), 24)
    data = [(i, clock.start + timedelta(minutes=m), v) for i, m, v in rows]
    variants = defaultdict(set)
    for i, t, v in data:
        variants[(i, t)].add(v)
    seen = Counter()
    expected = []
    for i, t, v in data:
        if i != 1:
            reason = "no_lookup"
        elif (t - clock.start).total_seconds() % 3600 != 0:
            reason = "off_grid"
        elif len(variants[(i, t)]) > 1:
            reason = "conflict"
        elif seen[(i, t, v)] > 0:
            reason = "repeat"
        else:
            reason = None
        seen[(i, t, v)] += 1
        expected.append((i, t.replace(tzinfo=None), v, reason))

    df = spark.createDataFrame(data, "id long, timestamp timestamp, a double")
    known = spark.createDataFrame([(1,)], "id long")
    got = [(r.id, r.timestamp.replace(tzinfo=None), r.a, r.reason) for r in quarantine_reasons(df, ["a"], known, clock).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
