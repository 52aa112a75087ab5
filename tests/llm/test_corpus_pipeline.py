"""All stages of the corpus pipeline, and operators on inputs that once broke them. The texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcube.llm import byte_pairs, line_dedup, pseudonyms, shingle_join, toxicity

draw = random.Random(12)
WORDS = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(400)]


def words(n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("lang", ["xx", None])
def test_all_stages_keep_clean_documents(spark, tmp_path, lang):
    passage, clean, shared = words(30), [words(60) for _ in range(6)], words(12)
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(10, None), (11, ""), (12, "\n \n"), (13, "123 !!"), (0, clean[0]), (0, clean[0])]
    rows += [(20, f"{shared}\n{words(40)}"), (21, shared), (22, f"{words(5)} {passage}"), (23, f"{clean[1]} more")]
    docs = spark.createDataFrame([(i, t, lang, "a", "kept") for i, t in rows], "doc_id long, text string, lang string, source string, row_key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        assert out.where("row_key != 'kept'").count() == 0, name
    kept = corpus_pipeline.run(spark, str(tmp_path))
    ids = sorted(r.doc_id for r in kept.collect())
    # Of the clean document and its near copy one stays; the line that repeats stays in the first document only.
    assert ids == [0, 1, 2, 3, 4, 5, 20]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_tokens_come_with_the_language_of_the_text(spark, tmp_path):
    letters = {"one": "abcdefg", "two": "qrstuvw"}
    texts = [(lang, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(60))) for lang in letters for _ in range(12)]
    # One document came without a language, and one with the wrong one.
    came = [None if i == 3 else "two" if i == 7 else lang for i, (lang, _) in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, came[i]) for i, (_, t) in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "zz yy xx")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.lang for r in kept} == {i: lang for i, (lang, _) in enumerate(texts)}


def test_valid_social_security_numbers_stay_valid(spark):
    valid = [f"{a:03}-{g:02}-{s:04}" for a in (1, 2, 665, 667, 899) for g in (1, 50, 99) for s in [1, 9999, *range(100, 9000, 89)]]
    docs = spark.createDataFrame([(v,) for v in valid], "text string")
    got = [r[0] for r in pseudonyms.pseudonymize(docs, "text", "key").select("found.text").collect()]
    assert len(set(got)) == len(valid)
    assert not [n for n in got if n[:3] in ("000", "666") or n[0] == "9" or n[4:6] == "00" or n[7:] == "0000" or len(n) != 11]


def test_texts_without_words_teach_no_toxicity(spark):
    docs = spark.createDataFrame([(i, "!! ..") for i in range(20)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    net = toxicity.learn_toxicity(docs, labels, "doc_id", "text", "toxic")
    assert toxicity.score_toxicity(docs, "text", net).where("found.score = 0").count() == 20


def test_similar_documents_may_have_text_ids(spark):
    base = words(60)
    rows = [("b", base), ("a", f"{base} end"), ("c", words(60)), (None, base), ("c2", None)]
    docs = spark.createDataFrame(rows, "name string, text string")
    got = {tuple(r) for r in shingle_join.link_similar(docs, "name", "text").select("name", "component_id").collect()}
    assert got == {("a", "a"), ("b", "a"), ("c", "c"), (None, None), ("c2", "c2")}


def test_long_pieces_have_the_same_tokens_by_heap(spark):
    encoder = byte_pairs.Encoder(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    for letters in ("ab", "theintonsr", "x"):
        piece = encoder.bytes[list("".join(draw.choice(letters) for _ in range(900)).encode())]
        ids, counts = encoder.merge(piece[None, :].copy())
        assert encoder.merge_long(piece) == ids[0, : counts[0]].tolist()


def test_near_equal_lines_match_brute_force(spark):
    lines = []
    for size in (12, 40, 90, 150):
        base = words(size)
        for _ in range(30):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 30))):
                copy[draw.randrange(len(copy))] = draw.choice("klmnop")
            lines.append("".join(copy))
    lines = list(dict.fromkeys(lines))
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if group[i] != group[j] and line_dedup.jaccard(lines[i], lines[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    rows = line_dedup.drop_repeated_lines(docs, "doc_id", "text").select("doc.doc_id", "found.n_removed").collect()
    assert {r.doc_id for r in rows if not r.n_removed} == set(group)
