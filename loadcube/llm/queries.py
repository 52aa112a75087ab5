"""Jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.llm import byte_pairs, chat_format, contamination, language, line_dedup, pseudonyms, quality_model, quality_rules, sharding, shingle_join, text_search, token_alignment, toxicity
from loadcube.llm.blocks import fold
from loadcube.runtime import run_dir
from loadcube.sources.files import write_parquet


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def contaminated(n_hit: str = "found.n_hit", n_words: str = "found.n_words"):
    """A document is contaminated if benchmark windows cover at least a twentieth of its words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text stands in the benchmark, and in which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, "text", table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.link_similar(table(spark, data_dir, "documents"), "doc_id", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    languages, profiles = language.learn_profiles(docs.where(~held_out), "doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), "text", languages, profiles)
    return found.select("doc.doc_id", fold("doc.doc_id", 3).eqNullSafe(1).alias("held_out"), "found.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode(docs, "text", rank_file()).select("doc.doc_id", "found.tokens")
    return byte_pairs.decode(encoded, "doc_id", "tokens", rank_file()).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that stand earlier in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, "doc_id", "text").select("doc.doc_id", "found.*")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards with equal row counts.

    The sharded corpus is written with a folder for each shard; the result tells where each
    document stands in it, with the size and checksum of the text found there.
    """
    placed = sharding.shuffle_into_shards(table(spark, data_dir, "documents"), 40)
    path = run_dir(spark, "shards")
    write_parquet(placed, path, partition_by=("shard",))
    text = F.coalesce("doc.text", F.lit(""))
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule measures and whether it is kept."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, "text").select("doc.doc_id", *[f"found.{name}" for name in names])


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by keyed pseudonyms.

    The key comes from the setting ``loadcube.pseudonym.key``. Without it, pseudonyms are
    made with a public default and can be undone by anyone.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get("loadcube.pseudonym.key", "loadcube")
    return pseudonyms.pseudonymize(docs, "text", key).select("doc.doc_id", "found.*")


def scored(found: DataFrame, threshold: float) -> DataFrame:
    return found.select(
        "doc.doc_id",
        (fold("doc.doc_id", 5) == 0).alias("held_out"),
        "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    model = quality_model.learn_quality(docs, labels.where(fold("doc_id", 5) != 0), "doc_id", "text", "quality")
    return scored(quality_model.score_quality(docs, "text", model), 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    net = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0), "doc_id", "text", "toxic")
    return scored(toxicity.score_toxicity(docs, "text", net), 0.5)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its text and loss mask."""
    found = chat_format.format_conversations(conversations, "conv_id", "turn", "role", "text")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"]))
    read = found.select("conv_id", chat_format.joined(F.col("segments")).alias("formatted"), F.array_join(learned, "").alias("learned"))
    line = F.lit("\n")
    read = read.withColumn("turns", chat_format.parse(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = table(spark, data_dir, "documents")
    return text_search.rank_documents(docs, "doc_id", "text", table(spark, data_dir, "benchmark"), "item_id", "text")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align(docs, "text", rank_file(), piece_file).select("doc.doc_id", "found.*")
