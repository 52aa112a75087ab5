"""Beyond the broadcast bound, jobs fall back to shuffle joins with the same results."""

from __future__ import annotations

import pytest

import loadcube.runtime as runtime
from loadcube.plans import analysis


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_week_expansion_beyond_the_bound(spark, sf_small, monkeypatch):
    expected = collect_sorted(analysis.expand_representative_week_query(spark, sf_small))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(runtime, "BROADCAST_MAX_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = collect_sorted(analysis.expand_representative_week_query(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert got == expected
