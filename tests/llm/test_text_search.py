"""Ranked search against scores worked out one by one. The texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from loadcube.llm import text_search

draw = random.Random(8)
WORDS = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 3))) for _ in range(120)]


def words(n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    out = []
    for item, text in items:
        ranked = []
        for i, counts in held:
            m = 75 + 25 * counts.total() * n_docs // n_words
            score = 0
            for t in terms(text):
                if counts[t]:
                    df = sum(1 for _, c in held if c[t])
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                ranked.append((-score, i is None, i or 0))
        ranked.sort()
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(ranked[:top], 1)]
    return sorted(out, key=repr)


def test_ranks_match_brute_force(spark):
    copy = words(30)
    texts = [words(draw.choice([1, 5, 40, 300])) for _ in range(300)] + [copy] * 150 + [None, "", " \n", "!!!", "ÉA Aé-ab", "x" * 50_000, words(30_000)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, copy), (3, texts[3]), (3, texts[3])]
    draw.shuffle(docs)
    items = [(i, words(12)) for i in range(15)] + [(0, copy), (0, copy), (None, f"{copy} {copy}".upper()), (20, None), (21, ""), (22, "unknownword"), (23, "x" * 50_000)]
    docs_df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in docs], "doc_id long, text string, id string, item string").repartition(3)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items, 7)
    for block_mb in (0.5, 0.03):
        got = text_search.rank_documents(docs_df, "doc_id", "text", items_df, "item_id", "text", top=7, block_mb=block_mb)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert text_search.rank_documents(docs, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0
    assert text_search.rank_documents(docs.limit(0), "doc_id", "text", items, "item_id", "text").count() == 0


def test_bounds_hold_and_leave_balls_out():
    """Documents about two subjects: a search for one never scores the leaves of the other."""
    import numpy as np
    import pyarrow as pa

    texts = [" ".join(draw.choice("abcd" if i % 2 else "vwxyz") for _ in range(40)) for i in range(1000)]
    queries = text_search.Queries(["a b c", "v"])
    sizes, text, found, times = queries.vectors(pa.array(texts))
    queries.weigh(1000, int(sizes.sum()), np.bincount(found, minlength=4))
    rows = text_search.Rows(1000, text, found, queries.impacts(sizes[text], times), 4)
    scored = []
    plain = text_search.Ball.scores
    text_search.Ball.scores = lambda ball, *of: scored.append(len(ball.rows)) or plain(ball, *of)
    try:
        text_search.Best(queries, 5).search(rows, pa.array(range(1000)))
    finally:
        text_search.Ball.scores = plain
    assert sum(scored) < 1400
