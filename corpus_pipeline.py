"""Clean a document corpus and turn it into tokens, one stage after another.

Each stage reads what the one before kept, so it can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.llm import byte_pairs, contamination, language, line_dedup, shingle_join
from loadcube.llm.blocks import pack
from loadcube.llm.queries import contaminated, rank_file, table
from loadcube.runtime import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and give the others the language of their text as ``lang``.

    The languages are learned from those that the documents came with, which may be missing or
    wrong. Where no document has one, none can be learned, and all documents with a letter stay.
    """
    languages, profiles = language.learn_profiles(docs, "doc_id", "text", "lang")
    found = language.identify(docs, "text", languages, profiles).where(F.col("doc.text").rlike(r"\p{L}"))
    told = F.when(F.col("found.lang_pred") != language.UNKNOWN, F.col("found.lang_pred"))
    return found.select(F.col("doc").withField("lang", F.coalesce(told, "doc.lang")).alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line once in the corpus; documents without any line left go."""
    found = line_dedup.drop_repeated_lines(docs, "doc_id", "text").where(F.col("found.text").rlike(r"\S"))
    return found.select(F.col("doc").withField("text", F.col("found.text")).alias("doc")).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents are told apart by id and text, since an id may be null or stand at several
    texts. Rows that are equal in both are one document.
    """
    keyed = pack(docs).select("doc", "doc.doc_id", "doc.text", F.xxhash64("doc.doc_id", "doc.text").alias("row_key"))
    groups = shingle_join.link_similar(keyed, "row_key", "text").select("row_key", "component_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return keyed.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = contamination.find_items(docs, "text", table(spark, sf_dir, "benchmark"), "item_id", "text")
    return found.where(~contaminated()).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's language, to mix the corpus by, and its token ids, packed as little-endian 32-bit integers."""
    encoded = byte_pairs.encode(docs, "text", rank_file())
    return encoded.select("doc.doc_id", "doc.lang", F.expr("octet_length(found.tokens) div 4").alias("n_tokens"), "found.tokens")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
