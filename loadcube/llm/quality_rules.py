"""Rule-based cleaning: judge each line first, then the document by what is left.

All expressions are Spark SQL, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcube.llm.blocks import pack

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases of menus, footers and notices, as a pattern over lower-case lines.
BOILERPLATE = (
    "cookie|javascript|privacy policy|terms of (use|service)|all rights reserved|copyright|©"
    "|log ?in|sign (in|up)|subscribe|read more|click here|lorem ipsum"
)


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_is_text(line: Column) -> Column:
    """True unless the line breaks a rule for punctuation, navigation or boilerplate."""
    size = F.length(line) - count_of(line, BLANKS)
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    return (
        (count_of(line, SYMBOLS) * 20 <= size)
        & (count_of(line, "!?") * 20 <= size)
        & ((letters < 20) | (capitals * 2 <= letters))
        & ~((size < 200) & F.lower(line).rlike(rf"\b({BOILERPLATE})"))
    )


def judge(docs: DataFrame, text: str, max_lost: float = 0.5) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with measures and the verdict in ``found``.

    ``found.text`` holds the lines that pass. A document is kept if it passes the base rule
    (50 words at least, and at most half of them in repeated three-word windows) and its
    failed lines hold at most ``max_lost`` of its characters. A null text has no words and
    is not kept.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), "")
    lines = F.filter(F.split("text", "\n", -1), lambda line: count_of(line, BLANKS) < F.length(line))
    word = lambda i: F.get("words", i)
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i"))
    )
    # In sorted windows, equal ones are neighbours.
    near = lambda k, step: F.get("windows", k + step).getField("h") == F.get("windows", k).getField("h")
    twice = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("windows") - 1), lambda k: F.coalesce(near(k, -1), F.lit(False)) | F.coalesce(near(k, 1), F.lit(False))),
        lambda k: F.get("windows", k).getField("i"),
    )
    covered = F.aggregate(
        F.array_sort("twice"),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(3), i - s.last)).alias("n")),
        lambda s: s.n,
    )
    passed = F.filter("lines", line_is_text)
    length = lambda lines: F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(line))
    out = pack(docs).withColumn("text", F.coalesce(F.col(f"doc.{text}"), F.lit("")))
    out = out.withColumns({"words": words, "lines": lines}).withColumn("passed", passed)
    out = out.withColumn("windows", F.when(F.size("words") >= 4, F.array_sort(windows)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    out = out.withColumn("twice", F.when(F.size("windows") > 0, twice).otherwise(F.array().cast("array<int>")))
    out = out.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - count_of(F.col("text"), BLANKS)).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        (1 - length("passed") / F.greatest(length("lines"), F.lit(1))).alias("lost"),
        F.array_join("passed", "\n").alias("text"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
    return out.select("doc", F.struct(*[c for c in out.columns if c != "doc"]).alias("found"))
