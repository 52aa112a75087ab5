"""Exact Jaccard self-join of documents on word shingles, with vertical partitioning.

All shingles have one global order, from rare to frequent. Documents that can reach the
similarity share one of their rarest shingles, which gives the candidate pairs. The order is
cut into fragments; each fragment counts the overlap of a pair's parts of the two sets, and
the counts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.llm.blocks import WHITE_SPACE, Filter, brief_shuffles, discard, hash_words, mix, pack, saved, split_words, text_blocks
from loadcube.llm.components import SKETCH, connect, sharing, unlike_bits
from loadcube.runtime import ensure_checkpoint_dir

# Shingles are counted in this many cells; a cell's count is an upper bound for its shingles.
CELLS = 1 << 23
CHUNK = 1 << 18
FRAGMENTS = 4
# Hashes take many times the memory of the texts in a block.
BLOCK = 1 << 20


def shingle_hashes(texts: pa.StringArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each shingle of ``words`` words, repeats included, and where each text's start.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    found, ends = split_words(texts, WHITE_SPACE)
    hashed = np.append(hash_words(found), np.zeros(words, np.uint64))
    sizes = np.diff(ends)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    total = np.zeros(len(found), np.uint64)
    left = np.repeat(ends[1:], sizes) - np.arange(len(found))
    for i in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, hashed[i : len(found) + i], np.uint64(0))
    first = np.arange(len(found)) - np.repeat(ends[:-1], sizes) < np.repeat(counts, sizes)
    return mix(total[first]), np.concatenate([[0], np.cumsum(counts)])


def wide_sketch(members: np.ndarray) -> bytes:
    """A bit for each remainder of the mixed ``members``, flipped by every one; at least two bits for each.

    Pairs are compared by these before their sets are. In a sketch of fixed width all long texts would look alike.
    """
    width = 1 << max(2 * len(members) - 1, 63).bit_length()
    return np.packbits(np.bincount((members % np.uint64(width)).astype(np.int64), minlength=width) % 2 == 1).tobytes()


def unlike_members(one: bytes, two: bytes) -> int:
    """In how many bits two wide sketches differ, the longer one folded to the width of the other.

    At least as many members are in only one of the sets.
    """
    short, long = sorted((one, two), key=len)
    bits, width = int.from_bytes(long), 8 * len(long)
    while width > 8 * len(short):
        width //= 2
        bits = bits >> width ^ bits & (1 << width) - 1
    return (bits ^ int.from_bytes(short)).bit_count()


def count_cells(packed: DataFrame, text: str, words: int) -> Order:
    """The order of shingles by the number of all documents' shingles in each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        for _, texts in text_blocks(batches, text, BLOCK):
            np.add.at(cells, (shingle_hashes(texts, words)[0] % np.uint64(CELLS)).astype(np.int64), np.uint32(1))
        # Most cells of a task are empty, so that they take little space once compressed.
        chunks = [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in cells.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks))), pa.array(chunks)], ["chunk", "n"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for part in parts:
            for n in part.column("n").to_pylist():
                total += np.frombuffer(pa.decompress(n, 4 * CHUNK, "zstd"), np.uint32)
        level = np.ceil(np.log2(np.maximum(total, 1))).astype(np.uint8)
        mass = np.bincount(level, total, minlength=64)
        columns = [pa.array([key[0].as_py()]), pa.array([pa.compress(level.tobytes(), "zstd", asbytes=True)]), pa.array([mass.tolist()])]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "level", "mass"])

    chunks = packed.mapInArrow(count, "chunk long, n binary").groupBy("chunk").applyInArrow(add, "chunk long, level binary, mass array<double>")
    level, mass = np.zeros((CELLS // CHUNK, CHUNK), np.uint8), np.zeros(64)
    with brief_shuffles(packed.sparkSession):
        found = chunks.select("*").collect()
    for row in found:
        level[row.chunk] = np.frombuffer(pa.decompress(row.level, CHUNK, "zstd"), np.uint8)
        mass += row.mass
    return Order(packed.sparkSession.sparkContext.broadcast(pa.compress(level.tobytes(), "zstd", asbytes=True)), np.cumsum(mass))


class Order:
    """The global order of shingles: by the logarithm of their cell's count, then by hash."""

    def __init__(self, packed: Broadcast, mass: np.ndarray):
        self.packed, self.mass = packed, mass

    @cached_property
    def level(self) -> np.ndarray:
        return np.frombuffer(pa.decompress(self.packed.value, CELLS, "zstd"), np.uint8)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        level = self.level[(hashes % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64)
        return ((level << np.uint64(57)) | (hashes >> np.uint64(7))).astype(np.int64)

    def fragments(self, places: np.ndarray) -> np.ndarray:
        """Cut the order into runs that hold about equally many shingles of the corpus."""
        level, within = places >> 57, (places & ((1 << 57) - 1)) / 2.0**57
        low = np.where(level > 0, self.mass[level - 1], 0)
        return ((low + within * (self.mass[level] - low)) / max(self.mass[-1], 1) * FRAGMENTS).astype(np.int64).clip(0, FRAGMENTS - 1)


def link_similar(docs: DataFrame, doc_id: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when the shingles they share are at least ``percent`` per cent
    of the shingles of both. ``component_id`` is the smallest id reachable by links. A text
    without words, or null, has no shingles and no links. Equal shingle sets are compared
    once. Rows with the same id are one document if their texts are equal; with different
    texts they count as linked. A null id cannot be linked and is its own component.
    """
    if not isinstance(docs.schema[doc_id].dataType, T.IntegralType):
        # Other ids are linked by a hash, and each component takes the smallest id of its members.
        keyed = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id).alias("key"), F.col(text).alias("text")).where("id is not null")
        found = saved(link_similar(keyed, "key", "text", words, percent))
        ids = keyed.select("id", "key").distinct().join(found.select("key", "component_id").distinct(), "key")
        first = ids.groupBy("component_id").agg(F.min("id").alias("first"))
        out = found.join(ids.select("key", "id"), "key").join(first, "component_id").select("id", "n_shingles", F.col("first").alias("component_id"))
        alone = docs.where(F.col(doc_id).isNull()).select(F.col(doc_id).alias("key"), F.lit(None).cast("long").alias("id"), F.col(text).alias("text"))
        rest = link_similar(alone.select("id", "text"), "id", "text", words, percent).select(F.lit(None).cast(docs.schema[doc_id].dataType).alias("id"), "n_shingles")
        return out.unionByName(rest.withColumn("component_id", F.col("id"))).withColumnRenamed("id", doc_id)
    ensure_checkpoint_dir(docs.sparkSession)
    packed = pack(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")))
    order = count_cells(packed, "text", words)

    def sets(texts: pa.StringArray) -> Iterator[np.ndarray]:
        hashes, ends = shingle_hashes(texts, words)
        places = order.places(hashes)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(places[a:b])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text", BLOCK):
            sizes, prints, prefixes, odd, wide = [], [], [], [], []
            for places in sets(texts):
                n = len(places)
                sizes.append(n)
                mixed = mix(places.astype(np.uint64))
                prints.append(int(mixed.sum(dtype=np.uint64).astype(np.int64)))
                odd.append(np.bincount((mixed % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) % 2 == 1)
                wide.append(wide_sketch(mixed))
                prefixes.append(places[: n - -(-percent * n // 100) + 1] if n else places)
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32), np.concatenate(prefixes)
            )
            columns = [pc.struct_field(rows, "id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), lists]
            columns += [pa.array(s) for s in np.packbits(odd, axis=1).view(np.int64).T]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(wide, pa.binary())], ["id", "size", "print", "prefix", *sketch, "wide"])

    sketch = [f"s{i}" for i in range(SKETCH)]
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = saved(packed.mapInArrow(summarize, f"id {id_type}, size long, print long, prefix array<long>, " + ", ".join(f"{s} long" for s in sketch) + ", wide binary"))

    # One document stands for all with the same set.
    known = "size > 0 and id is not null"
    same = saved(rows.where(known).groupBy("print", "size").agg(F.min("id").alias("id")))
    # Written first, since each task would else run two Python workers at once.
    keyed = saved(Filter(same, "id").keep(rows.where(known).select("id", "size", *sketch, F.col("prefix").alias("keys")), "id"))
    # The prefixes are most of the rows' bytes, and nothing reads them from here on.
    brief = saved(rows.select("id", "size", "print", "wide"))
    discard(rows)
    full = brief.where(known)

    def may_link(a: str, b: str) -> Column:
        """Sizes and sketches are close enough, and so are the sets from this shingle on, if it is the first they share."""
        one, two = F.col(f"{a}.size"), F.col(f"{b}.size")
        shared = F.least(one - F.col(f"{a}.place"), two - F.col(f"{b}.place"))
        near = unlike_bits(a, b) * (100 + percent) <= (100 - percent) * (one + two)
        return (shared * (100 + percent) >= percent * (one + two)) & near

    def near(a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        """Could sets of these wide sketches and ``n`` members in all reach the similarity?"""
        unlike = np.array([unlike_members(*s) for s in zip(a, b, strict=True)], np.int64)
        return pd.Series(unlike * (100 + percent) <= (100 - percent) * n.to_numpy())

    compared = []

    def check(pairs: DataFrame) -> DataFrame:
        one, two = (full.select(F.col("id").alias(c), F.col("size").alias(f"n_{c}"), F.col("wide").alias(f"wide_{c}")) for c in "ab")
        pairs = pairs.join(one, "a").join(two, "b").where(F.pandas_udf(near, "boolean")("wide_a", "wide_b", F.col("n_a") + F.col("n_b")))
        pairs = saved(pairs.select("a", "b").distinct())
        compared.append(pairs)
        needed = Filter(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")

        def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, texts in text_blocks(batches, "text", BLOCK):
                ids = pc.struct_field(block, "id")
                hit = pa.array(np.flatnonzero(needed.holds(pc.fill_null(ids, 0).to_numpy().astype(np.int64))))
                owner, part, held = ids.take(hit), np.tile(np.arange(FRAGMENTS), len(hit)), []
                for places in sets(texts.take(hit)):
                    cuts = np.searchsorted(order.fragments(places), np.arange(FRAGMENTS + 1))
                    held += [places[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                owner = owner.take(pa.array(np.repeat(np.arange(len(hit)), FRAGMENTS)))
                yield pa.RecordBatch.from_arrays([owner, pa.array(part), pa.array(held, pa.list_(pa.int64()))], ["id", "fragment", "held"])

        parts = packed.mapInArrow(fragments, f"id {id_type}, fragment long, held array<long>").dropDuplicates(["id", "fragment"])
        pairs = pairs.withColumn("fragment", F.explode(F.array(*[F.lit(i).cast("long") for i in range(FRAGMENTS)])))
        size = F.size("held")
        one = parts.select(F.col("id").alias("a"), "fragment", F.col("held").alias("one"), size.alias("n_one"))
        two = parts.select(F.col("id").alias("b"), "fragment", F.col("held").alias("two"), size.alias("n_two"))
        overlap = pairs.join(one, ["a", "fragment"]).join(two, ["b", "fragment"])
        overlap = overlap.withColumn("both", F.size(F.array_intersect("one", "two")))
        total = overlap.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("both", "n_one", "n_two")])
        return total.where(F.col("both") * 100 >= percent * (F.col("n_one") + F.col("n_two") - F.col("both")))

    alike = sharing(keyed)
    discard(keyed)
    linked = connect(alike, may_link, check)
    sets_of = same.join(linked, "id", "left").select("print", "size", F.coalesce("component", "id").alias("component"))
    out = saved(
        brief.join(sets_of, ["print", "size"], "left").select(
            F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
        )
    )
    discard(brief, same, alike, linked, *compared)
    return out
