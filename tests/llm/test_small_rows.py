"""Every operator on small rows: brute-force results, odd rows, and columns with clashing names.

The texts are made up for the tests, including the personal data in them.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcube.llm import (
    blocks,
    byte_pairs,
    contamination,
    language,
    line_dedup,
    pseudonyms,
    quality_model,
    quality_rules,
    queries,
    sharding,
    shingle_join,
    toxicity,
)

SCHEMA = "doc_id long, text string, found string, id string"
draw = random.Random(4)
WORDS = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(300)]


def words(n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


LONG = words(30_000)
# Null, empty, blank, wordless, very long, unbroken and repeated texts.
ODD = [None, "", " \n\t", "!!!", LONG, "x" * 50_000, "one", "one", "A b\n\nA b\nc"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(ODD)] + [(None, "no id", None, None)], SCHEMA)


def test_tokens_match_the_tokenizer_library(spark, odd):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_pairs.read_ranks(path))}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(odd, "text", path).select("doc.doc_id", "doc.text", "found.tokens")
    for row in encoded.collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(row.text or "")
    back = {r.doc_id: r.decoded.decode() for r in byte_pairs.decode(encoded, "doc_id", "tokens", path).collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)} | {None: "no id"}


def test_benchmark_items_are_found(spark, odd):
    passage = words(20)
    docs = odd.unionByName(spark.createDataFrame([(50, f"{words(9)} {passage.upper()}, {words(5)}", "", "")], SCHEMA))
    items = spark.createDataFrame([(1, passage), (2, "ONE"), (3, None), (None, "no id"), (1, passage)], "item long, text string")
    found = {r.doc_id: r for r in contamination.find_items(docs, "text", items, "item", "text").select("doc.doc_id", "found.*").collect()}
    # Accented capitals are not lowered, so the upper-cased passage is found only where it is plain.
    plain = "é" not in passage
    assert found[6].items == ["2"] and (found[6].n_words, found[6].n_hit, found[6].spans) == (1, 1, [0, 1])
    assert (found[None].n_hit, found[None].items) == (2, [])
    assert found[0].n_words == 0 and found[0].items == [] and (found[50].n_hit >= 20) == plain
    one = contamination.find_items(docs, "text", items, "item", "text", block_mb=0.0001).select("doc.doc_id", "found.*")
    assert {r.doc_id: (r.n_hit, r.items) for r in one.collect()} == {i: (r.n_hit, r.items) for i, r in found.items()}
    none = contamination.find_items(docs, "text", items.limit(0), "item", "text")
    assert none.where("found.n_hit > 0").count() == 0 and none.count() == docs.count()


def test_similar_documents_match_brute_force(spark, odd):
    texts = dict(enumerate(ODD))
    for group in range(4):
        base = words(60).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(60)] = draw.choice(WORDS)
            texts[len(texts)] = " ".join(copy)
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    want = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], SCHEMA)
    got = shingle_join.link_similar(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in texts}


def test_one_document_of_similar_ones_stays(spark):
    base, other, third = words(60), words(60), words(60)
    rows = [(1, base), (1, base), (2, f"{base} end"), (2, other), (3, None), (None, f"{base} more"), (None, third), (None, f"{third} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 4 and {(1, base), (2, other), (3, None)} < set(kept)
    assert len({(None, third), (None, f"{third} end")} & set(kept)) == 1


def test_repeated_lines_go(spark, odd):
    line = words(40)
    near = line[:-1] + "z"
    docs = odd.unionByName(spark.createDataFrame([(60, f"{line}\nown words here", "", ""), (61, f"\n{near}\nothers", "", "")], SCHEMA))
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, "doc_id", "text").select("doc.doc_id", "found.*").collect()}
    assert rows[60].text == f"{line}\nown words here" and rows[61].text == "\nothers"
    assert rows[0].text is None and (rows[0].n_lines, rows[0].n_removed) == (0, 0)
    assert rows[6].text == "one" and rows[7].text == "" and rows[8].text == "A b\n\nc" and rows[8].n_removed == 1


def test_languages(spark, odd):
    kinds = {"aa": "abcde", "zz": "vwxyz"}
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, text(letters), lang) for lang, letters in kinds.items() for i in range(30)]
    docs = spark.createDataFrame([(n, t, lang) for n, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    languages, profiles = language.learn_profiles(docs.where("doc_id % 3 > 0"), "doc_id", "text", "lang", dimensions=256)
    found = language.identify(docs, "text", languages, profiles)
    assert languages == ["aa", "zz"] and found.where("found.lang_pred != doc.lang").count() == 0
    none = {r.doc_id: r.found for r in language.identify(odd, "text", languages, profiles).select("doc.doc_id", "found").collect()}
    assert [none[i].lang_pred for i in range(4)] == ["und"] * 4 and none[6].lang_pred in languages
    empty = language.learn_profiles(docs.limit(0), "doc_id", "text", "lang", dimensions=256)
    assert language.identify(odd, "text", *empty).where("found.lang_pred != 'und'").count() == 0


def test_shards_are_even_and_gapless(spark, odd):
    docs = odd.unionByName(spark.range(1000).select(F.lit(7).alias("doc_id"), *[F.lit("same").alias(c) for c in ("text", "found", "id")]))
    slots = {}
    for row in sharding.shuffle_into_shards(docs, 7).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, slots.values())) == [144] * 5 + [145] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(odd.limit(0), 7).count() == 0


def test_sharded_corpus_holds_whole_documents(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_ROWS", 3)
    docs = odd.unionByName(spark.range(400).select(F.col("id").alias("doc_id"), *[F.lit("same").alias(c) for c in ("text", "found", "id")]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = queries.shard_plan(spark, str(tmp_path))
    stored = spark.read.parquet(*plan.inputFiles())
    assert Counter(stored.select("doc.*").collect()) == Counter(docs.collect())
    slots = {}
    for row in plan.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in docs.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in plan.collect()) == want


def test_communication_matrix_keeps_all_sums():
    held, room = np.array([5, 0, 17, 3]), np.array([10, 8, 7])
    total = sum(sharding.communication_matrix(held, room, [seed]) for seed in range(400)) / 400
    assert np.allclose(total.sum(axis=1), held) and np.allclose(total.sum(axis=0), room)
    assert np.abs(total - np.outer(held, room) / 25).max() < 0.3


def test_large_tables_are_shuffled_uniformly():
    held = room = np.array([10**9, 10**9])
    sent = [sharding.communication_matrix(held, room, [seed])[0, 0] for seed in range(400)]
    # Half of the rows are drawn, which halves the variance of independent draws.
    assert abs(np.std(sent) / np.sqrt(10**9 / 8) - 1) < 0.15
    assert abs(np.mean(sent) - 5 * 10**8) < 4 * np.sqrt(10**9 / 8 / 400)


def test_hypergeometric_draws_match_their_probabilities():
    draws = np.random.default_rng(3)
    for good, bad, n in [(5, 7, 4), (3, 2, 4), (6, 0, 2), (0, 6, 2), (4, 4, 8), (4, 4, 0)]:
        found = Counter(sharding.hypergeometric(draws, good, bad, n) for _ in range(4000))
        for k in range(n + 1):
            assert abs(found[k] / 4000 - comb(good, k) * comb(bad, n - k) / comb(good + bad, n)) < 0.04


def test_quality_rules(spark, odd):
    clean = "\n".join(f"{words(20)}." for _ in range(6))
    menu = clean.split("\n")[0] + "\n" + "\n".join(f"{words(3)} | {words(2)} | {words(2)} |" for _ in range(30))
    docs = odd.unionByName(spark.createDataFrame([(70, clean, "", ""), (71, menu, "", "")], SCHEMA))
    rows = {r.doc_id: r for r in quality_rules.judge(docs, "text").select("doc.doc_id", "found.*").collect()}
    assert rows[70].kept and not rows[70].base_failed and rows[70].text == clean
    assert not rows[71].kept and rows[71].lost > 0.5
    assert (rows[0].n_words, rows[0].kept, rows[8].n_dup_lines, rows[8].n_words) == (0, False, 1, 5)
    found = LONG.split()
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    twice = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
    assert rows[4].n_repeat_words == len(covered)


def test_pseudonyms_keep_format_and_links(spark, odd):
    text = "call +1 (212) 555-7713, card 4111 1111 1111 1111, no card 4111111111111112, on 2020-02-29 or 29.02.2020 from 10.0.0.7. ann@mail.example.com"
    docs = odd.unionByName(spark.createDataFrame([(80, text, "", ""), (81, f"so {text}", "", "")], SCHEMA))
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "text", "key").select("doc.doc_id", "found.*").collect()}
    new = rows[80].text
    assert rows[81].text == f"so {new}" and rows[80].n_replaced == 6
    form = r"call \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} \d{4} \d{4} \d{4}), no card 4111111111111112, on (\d{4})-(\d\d)-(\d\d) or (\d\d)\.(\d\d)\.(\d{4}) from \d+\.\d+\.\d+\.\d+\. user\d+@host\d+\.example"
    got = re.fullmatch(form, new)
    assert got and got[2] + got[3] + got[4] == got[7] + got[6] + got[5]
    digits = [int(c) for c in got[1].replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert all(rows[i].text == t for i, t in enumerate(ODD))
    assert pseudonyms.pseudonymize(docs, "text", "other").where(f"doc.doc_id = 80 and found.text = '{new}'").count() == 0


def test_digit_permutation_is_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    fresh = [r[0] for r in digits.select(pseudonyms.permute_digits("k", "t", F.col("d"))).collect()]
    assert len(set(fresh)) == 1000 and all(len(f) == 3 for f in fresh)


def test_labelled_sample_is_chosen_within_partitions(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3).cast("int").alias("good"))
    sample = blocks.labelled_sample(docs, labels, "doc_id", "text", "good", 20)
    hashed = labels.select("doc_id", "good", F.xxhash64("doc_id").alias("hash")).collect()
    want = {r.doc_id for label in (0, 1) for r in sorted((r for r in hashed if r.good == label), key=lambda r: r.hash)[:20]}
    assert {r.id for r in sample.collect()} == want and sample.count() == 40
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan


def test_classifiers_on_held_out_texts(spark, odd):
    bad = lambda i: words(30) + f" zork{draw.choice(WORDS)} " + words(30)
    junk = lambda i: "!! ".join(words(40).upper().split())
    docs = [(i, (bad(i) if i % 4 == 0 else junk(i) if i % 4 == 1 else words(60)), "", "") for i in range(100, 900)]
    labels = spark.createDataFrame([(d[0], int(d[0] % 4 != 1), int(d[0] % 4 == 0)) for d in docs], "doc_id long, good int, toxic int")
    docs = spark.createDataFrame(docs, SCHEMA)
    seen = labels.where("doc_id < 700")
    model = quality_model.learn_quality(docs, seen, "doc_id", "text", "good")
    net = toxicity.learn_toxicity(docs, seen, "doc_id", "text", "toxic")
    for scored, label in ((quality_model.score_quality(docs, "text", model), "good"), (toxicity.score_toxicity(docs, "text", net), "toxic")):
        rows = scored.select("doc.doc_id", "found.score").join(labels, "doc_id").where("doc_id >= 700")
        right = rows.where(F.col(label) == (F.col("score") >= 0.5).cast("int")).count()
        assert right >= 0.95 * 200
    for scored in (quality_model.score_quality(odd, "text", model), toxicity.score_toxicity(odd, "text", net)):
        assert scored.where("found.score between 0 and 1").count() == odd.count()
    none = toxicity.learn_toxicity(docs, seen.limit(0), "doc_id", "text", "toxic")
    assert toxicity.score_toxicity(odd, "text", none).where("found.score != 0").count() == 0
    blank = quality_model.learn_quality(docs, seen.limit(0), "doc_id", "text", "good")
    assert quality_model.score_quality(odd, "text", blank).where("found.score between 0 and 1").count() == odd.count()
