"""Repeated lines against a comparison of all pairs. The lines are made up for the test."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcube.llm import shingle_join
from loadcube.llm.blocks import FILTER_BITS, packed_values
from loadcube.llm.components import SKETCH, led_pairs, sharing, with_places
from loadcube.llm.line_dedup import band_keys, drop_repeated_lines, jaccard, sign, similar
from loadcube.llm.shingle_join import link_similar, unlike_members, wide_sketch


def expected(texts: list[str]) -> list[str]:
    """The texts without lines that are linked, over any steps, to an earlier one."""
    lines = sorted({line for text in texts for line in text.split("\n") if line.strip()})
    group = {line: line for line in lines}
    for i, one in enumerate(lines):
        for two in lines[i + 1 :]:
            if group[one] != group[two] and jaccard(one, two) >= 0.8:
                old, new = group[two], group[one]
                group = {line: new if g == old else g for line, g in group.items()}
    seen, out = set(), []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            if not line.strip() or group[line] not in seen:
                kept.append(line)
            seen.add(group.get(line))
        out.append("\n".join(kept))
    return out


def cleaned(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = drop_repeated_lines(docs, "doc_id", "text").select("doc.doc_id", "found.text").collect()
    return [row.text for row in sorted(found)]


def test_many_near_equal_lines_match_all_pairs(spark):
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(3, 9))) for _ in range(400)]
    texts = []
    for _ in range(12):
        base = dice.choices(words, k=dice.choice([8, 20, 120]))
        for _ in range(12):
            line = list(base)
            for _ in range(dice.randint(0, max(1, len(base) // 12))):
                line[dice.randrange(len(line))] = dice.choice(words)
            texts.append(" ".join(line) + "\n" + " ".join(dice.choices(words, k=6)))
    dice.shuffle(texts)
    assert cleaned(spark, texts) == expected(texts)


def test_lines_that_repeat_a_phrase_differently_often_are_near_copies(spark):
    short = "The quick brown fox jumps over a lazy dog near the old mill, while seven wizards mix blue potions. "
    long = " ".join(f"item{i * 7919 % 1000:03d}" for i in range(60)) + " "
    texts = [short * 2, short * 3, long * 2, long * 5, "Another line that stands alone."]
    assert cleaned(spark, texts) == expected(texts) == [short * 2, "", long * 2, "", texts[4]]


@pytest.mark.parametrize("operator", [drop_repeated_lines, link_similar])
def test_only_the_files_that_the_result_reads_stay(spark, operator):
    steps = Path(spark.conf.get("spark.checkpoint.dir")) / "loadcube" / "step"
    before = set(steps.glob("*"))
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text} more"), (4, "other")], "doc_id long, text string")
    out = operator(docs, "doc_id", "text")
    assert len(set(steps.glob("*")) - before) == 1
    assert out.count() == len(out.collect()) == 4


def test_bands_tell_near_copies_from_lines_that_share_some_words():
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]
    lines, near, unlike = [], [], []
    for _ in range(1000):
        line = dice.choices(words, k=40)
        lines.append(" ".join(line))
        near.append(" ".join(line[:-3] + dice.choices(words, k=3)))
        unlike.append(" ".join(line[:16] + dice.choices(words, k=24)))

    def bands(texts: list[str]) -> list[set[int]]:
        values, sizes = sign(texts)
        keys, counts = band_keys(pa.RecordBatch.from_arrays([pa.array(sizes), values], ["size", "values"]))
        keys = iter(keys.tolist())
        return [{next(keys) for _ in range(n)} for n in counts]

    kept = bands(lines)
    assert sum(bool(a & b) for a, b in zip(kept, bands(near), strict=True)) >= 990
    assert sum(bool(a & b) for a, b in zip(kept, bands(unlike), strict=True)) <= 10


def test_rows_whose_keys_only_look_shared_go(spark):
    rows = spark.createDataFrame([(1, [5, 6]), (2, [5, 7]), (3, [5 + FILTER_BITS])], "id long, keys array<long>")
    assert sorted((row.id, [k.key for k in row["keys"]]) for row in sharing(rows).collect()) == [(1, [5]), (2, [5])]


def test_prefixes_of_documents_are_deleted_before_pairs_are_compared(spark, monkeypatch):
    steps = Path(spark.conf.get("spark.checkpoint.dir")) / "loadcube" / "step"
    before, found = set(steps.glob("*")), []

    def connect(*args):
        found.extend(spark.read.parquet(str(path)).columns for path in set(steps.glob("*")) - before)
        return linked(*args)

    linked = shingle_join.connect
    monkeypatch.setattr(shingle_join, "connect", connect)
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "h i")], "doc_id long, text string")
    assert sorted(map(tuple, link_similar(docs, "doc_id", "text").collect())) == [(1, 3, 1), (2, 3, 1), (3, 1, 3)]
    assert found and not any("prefix" in columns for columns in found)


def test_pairs_are_told_similar_by_hashes_as_by_their_shingles():
    dice = random.Random(7)
    one = ["".join(dice.choices("ab é", k=dice.choice([0, 1, 4, 5, 6, 40, 900]))) for _ in range(2000)]
    two = ["".join(dice.choice("ab") if dice.random() < 0.03 else c for c in line) for line in one]
    found = similar(one, two, 0.8).tolist()
    assert found == [jaccard(a, b) >= 0.8 for a, b in zip(one, two, strict=True)]
    assert 0 < sum(found) < len(found)


def test_a_filter_takes_four_bytes_for_each_value_and_two_values_at_most():
    values = np.random.default_rng(2).integers(-(2**63), 2**63, 1000)
    for parts in (1, 3):
        packed = packed_values(np.concatenate([values, values[:10], values[:10]]), parts)
        assert sum(map(len, packed.column("held").to_pylist())) == 4 * 1010
        places = list(zip(packed.column("chunk").to_pylist(), packed.column("part").to_pylist(), strict=True))
        assert len(set(places)) == len(places)


def test_leaders_of_keys_are_shuffled_once(spark):
    rows = spark.range(9).selectExpr("id", "id size", *[f"id s{i}" for i in range(SKETCH)], "id component", "array(id % 3) keys")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        pairs = led_pairs(with_places(rows), lambda a, b: F.lit(True), 0)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange hashpartitioning\(key", plan)) == 2
        assert {a % 3 == b % 3 and a != b for a, b in pairs.collect()} == {True}
    finally:
        spark.conf.set(name, before)


def test_sketches_tell_long_sets_apart_and_never_part_similar_ones():
    dice = np.random.default_rng(5)
    for size in (1, 30, 500, 5000, 70000):
        one, two = dice.integers(0, 2**63, (2, size), np.uint64)
        like = np.append(one[size // 10 :], two[: size // 9])
        assert unlike_members(wide_sketch(one), wide_sketch(like)) <= size // 10 + size // 9
        if size > 1:
            assert unlike_members(wide_sketch(one), wide_sketch(two)) * 180 > 20 * 2 * size
    # Sketches of different widths.
    assert unlike_members(wide_sketch(one[:60]), wide_sketch(one[:70])) <= 10
