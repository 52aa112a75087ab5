"""Formatted conversations against a plain Python reading of the same rows. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools

from loadcube.llm import chat_format, queries

SCHEMA = "conv_id long, turn long, role string, text string, segments string, id string"
PARTS = ["</s>", "<s>", "[INST]", " [/INST]", "[ROLE]", "[/ROLE]", "\\", "<", "[", "<\\/s>", "[\\\\INST]", " ", "\n", "é😀"]
HOSTILE = ["".join(p) for p in itertools.product(PARTS, repeat=2)]


def conversations():
    rows = [(7, i, ("user", "assistant", "system", "[/ROLE]", "a\nb")[i % 5], text) for i, text in enumerate(HOSTILE)]
    rows += [(1, 2, "assistant", None), (1, 1, "user", ""), (1, None, None, "first"), (1, 2, "assistant", None), (1, 2, "assistant", "x" * 300_000)]
    rows += [(None, 1, "assistant", "alone"), (None, 1, "assistant", "alone"), (3, 0, "assistant", "[INST] a [/INST]b</s>")]
    return rows


def expected(rows):
    groups = {}
    for n, (conv, turn, role, text) in enumerate(rows):
        groups.setdefault((conv, n if conv is None else 0), []).append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for (conv, _), turns in groups.items():
        turns.sort()
        listed = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (listed, learned)]
        out.append((conv, len(turns), digests[0], len(learned), digests[1]))
    return sorted(out, key=repr)


def test_turns_and_loss_are_read_back(spark):
    rows = conversations()
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = queries.formatted_conversations(df).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == expected(rows)
    assert queries.formatted_conversations(df.limit(0)).count() == 0


def test_only_conflicting_texts_are_escaped(spark):
    texts = ["a < b [1]", "C:\\dir", "</s>", "[\\INST]"]
    df = spark.createDataFrame([(i, 0, "user", t, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = chat_format.format_conversations(df, "conv_id", "turn", "role", "text")
    got = {r[0]: r[1] for r in found.select("conv_id", chat_format.joined(found.segments)).collect()}
    inside = ["a < b [1]", "C:\\dir", "<\\/s>", "[\\\\INST]"]
    assert got == {i: f"<s>[INST] {t} [/INST]" for i, t in enumerate(inside)}


def test_text_outside_the_grammar_is_not_a_turn(spark):
    df = spark.createDataFrame([("<s>[INST] a [INST] b [/INST]",), ("<s>never closed",)], "text string")
    assert [r[0][0].role for r in df.select(chat_format.parse(df.text)).collect()] == [None, None]
