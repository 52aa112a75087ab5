"""Align two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Both tokenizers cut a text's bytes. Where both cut at the same place a group of tokens ends,
and the tokens of a group are linked. The index is inverted: each pair of linked tokens holds
the documents it is linked in, as one compressed bitmap for each block of documents, with
further planes for repeated links. Counts come from the bitmaps alone, and the pairs' scores
go back to the documents along the same postings, so no text is encoded twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.llm.blocks import pack, saved, sums, text_blocks
from loadcube.llm.byte_pairs import SPLIT, read_ranks
from loadcube.llm.contamination import ragged
from loadcube.runtime import checked_broadcast

# A block holds at most this much text and this many documents, whose places take 16 bits.
BLOCK_BYTES, BLOCK_DOCS = 4 << 20, 1 << 16
# Both tokenizers cut here: one blank between characters that are no white space.
CUT = re.compile(r"(?<=\S) (?=\S)")
TOTALS = ("n_a", "n_b", "n_groups", "n_links")


class Aligner:
    """Aligns a byte-level BPE (A) with a sentence-piece model that knows all bytes (B)."""

    def __init__(self, ranks: list[bytes], model: bytes):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (ranks, self.bytes_b)]
        self.names = np.array([f"{i}{end}".encode() for i in range(max(map(len, self.sizes))) for end in ",|;"], object)
        # A piece with a blank behind another character would cross the cuts; then texts stay whole.
        self.cut = CUT if not any("▁" in p.lstrip("▁") for p in pieces) else re.compile(r"(?!)")

    def align(self, texts: pa.StringArray) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """For each text its ``TOTALS``, and a digest of its groups; and all its links.

        The links are sorted and without repeats: token of A, token of B, text, times.
        """
        found = [self.cut.split(t) if t else [] for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        coded = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        each = coded.indices.to_numpy()
        good, totals, groups, (a, b, link_ends) = self.align_parts(coded.dictionary.to_pylist())
        whole = sums((~good[each]).astype(np.int64), ends) == 0
        totals = np.where(whole[:, None], sums(totals[each], ends), 0)
        listed = [b"".join(groups[each[s:e]])[:-1] if ok else b"" for s, e, ok in zip(ends[:-1], ends[1:], whole, strict=True)]

        pairs, pair = np.unique(a << 32 | b, return_inverse=True)
        text = np.repeat(np.arange(len(found)), np.diff(ends))
        each, text = each[whole[text]], text[whole[text]]
        link, row = ragged(link_ends[each], np.diff(link_ends)[each])
        cells, times = np.unique(pair[link] * len(found) + text[row], return_counts=True)
        pair, text = np.divmod(cells, max(len(found), 1))
        return totals, [hashlib.sha256(g).hexdigest() if g else "" for g in listed], (pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF, text, times)

    def align_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Of each part: are all its bytes kept, its ``TOTALS``, its groups as text, and its links of A and B."""
        ids = [[self.a.encode_ordinary(f" {p}") for p in parts], self.b.encode(parts, num_threads=1) if parts else []]
        good = np.array([b"".join([self.bytes_b[i] for i in of]) == f" {p}".encode() for p, of in zip(parts, ids[1], strict=True)], bool)
        ids = [[of if ok else [] for of, ok in zip(side, good, strict=True)] for side in ids]
        ends = [np.cumsum([0, *map(len, side)]) for side in ids]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in ids)
        stop_a, stop_b = (np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, (a, b), strict=True))
        both = np.zeros((2, (stop_a[-1] if len(a) else 0) + 1), bool)
        both[0, stop_a], both[1, stop_b] = True, True
        # The groups that end before each byte; a token belongs to the group that ends with or after it.
        before = np.cumsum(both.all(axis=0)) - both.all(axis=0)
        group_a, group_b = before[stop_a], before[stop_b]
        n = group_a[-1] + 1 if len(a) else 0
        of_a, of_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        first_a, first_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
        to, row = ragged(first_b[group_a], of_b[group_a])

        # Each group lists its tokens of A and then those of B.
        names = np.empty(len(a) + len(b), object)
        last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
        last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
        names[np.arange(len(a)) + first_b[group_a]] = self.names[3 * a + last_a]
        names[np.arange(len(b)) + (first_a + of_a)[group_b]] = self.names[3 * b + 2 * last_b]
        listed = np.empty(len(parts), object)
        listed[:] = [b"".join(names[s:e]) for s, e in zip((ends[0] + ends[1])[:-1], (ends[0] + ends[1])[1:], strict=True)]

        links = np.cumsum(np.append(0, of_b[group_a]))[ends[0]]
        totals = np.stack([np.diff(ends[0]), np.diff(ends[1]), sums(last_a.astype(np.int64), ends[0]), np.diff(links)], axis=1)
        return good, totals, listed, (a[row], b[to], links)


def compress(places: np.ndarray, n: int) -> bytes:
    """A bitmap of ``n`` documents: their 16-bit places if that is shorter, else all bits behind a marking byte."""
    if 16 * len(places) <= n:
        return places.astype("<u2").tobytes()
    bits = np.zeros(n + (-n) % 16, bool)
    bits[places] = True
    return b"\0" + np.packbits(bits).tobytes()


def members(bitmap: bytes) -> np.ndarray:
    """The places in a compressed bitmap."""
    if len(bitmap) % 2 == 0:
        return np.frombuffer(bitmap, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1)))


def postings(a: np.ndarray, b: np.ndarray, text: np.ndarray, times: np.ndarray, n: int) -> pa.StructArray:
    """The linked pairs of a block: ``a``, ``b``, ``n_docs``, and a bitmap for each binary digit of their links' number."""
    starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)])
    stops = np.append(starts[1:], len(a))
    single = np.maximum.reduceat(times, starts) == 1 if len(starts) else np.zeros(0, bool)
    planes = []
    for start, stop, one in zip(starts.tolist(), stops.tolist(), single.tolist(), strict=True):
        docs = text[start:stop]
        if one:
            planes.append([compress(docs, n)])
        else:
            part = times[start:stop]
            planes.append([compress(docs[part >> digit & 1 == 1], n) for digit in range(int(part.max()).bit_length())])
    columns = [pa.array(a[starts], pa.int32()), pa.array(b[starts], pa.int32()), pa.array(stops - starts, pa.int32())]
    return pa.StructArray.from_arrays([*columns, pa.array(planes, pa.list_(pa.binary()))], ["a", "b", "n_docs", "planes"])


def align(docs: DataFrame, text: str, rank_file: str, piece_file: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with counts of its token groups and links in ``found``.

    A is the byte-level vocabulary of ``rank_file``, applied to a blank and the text; B is the
    sentence-piece model of ``piece_file``, which adds the blank itself. ``found.n_a``,
    ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked pairs of tokens,
    ``groups_sha256`` is the digest of all groups, written ``a1,a2|b1;a3|b2,b3``. A pair's count
    is the number of rows of the corpus in which it is linked: ``n_best`` counts the links whose
    count is the highest of their token of A, ``count_sum`` adds the counts of all links.

    A null or empty text, or one whose bytes B doesn't keep, has no tokens, zeros and an empty
    ``groups_sha256``. Both files are read where this function is called.
    """
    spark = docs.sparkSession
    with open(piece_file, "rb") as file:
        models = spark.sparkContext.broadcast((read_ranks(rank_file), file.read()))
    packed = pack(docs)
    pair = "struct<a: int, b: int, n_docs: int, planes: array<binary>>"
    counted = "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>"
    layout = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("doc", packed.schema["doc"].dataType)]
        + [T.StructField("counted", T._parse_datatype_string(counted)), T.StructField("pair", T._parse_datatype_string(pair))]
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*models.value), TaskContext.get().partitionId() << 32
        for rows, texts in text_blocks(batches, text, BLOCK_BYTES):
            for start in range(0, len(texts), BLOCK_DOCS):
                part = texts.slice(start, BLOCK_DOCS)
                totals, digests, links = aligner.align(part)
                found = pa.StructArray.from_arrays([*map(pa.array, totals.T), pa.array(digests, pa.string())], [*TOTALS, "groups_sha256"])
                of, place = pa.array(np.full(len(part), block)), pa.array(np.arange(len(part), dtype=np.int32))
                held = postings(*links, len(part))
                yield pa.RecordBatch.from_arrays([of, place, rows.slice(start, BLOCK_DOCS), found, pa.nulls(len(part), held.type)], layout.names)
                of, none = pa.array(np.full(len(held), block)), [pa.nulls(len(held), c.type) for c in (place, rows, found)]
                yield pa.RecordBatch.from_arrays([of, *none, held], layout.names)
                block += 1

    index_table = saved(packed.mapInArrow(index, layout))
    pairs = index_table.where("pair is not null").select("block", "pair.*")
    counts = saved(pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count")))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scores = counts.join(checked_broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the scores of the pairs that each document of a block holds."""
        total, block = np.zeros((2, BLOCK_DOCS), np.int64), None
        for batch in batches:
            block = batch.column("block")[0]
            columns = (batch.column(c).to_pylist() for c in ("planes", "count", "best"))
            for planes, count, best in zip(*columns, strict=True):
                for digit, plane in enumerate(planes):
                    docs = members(plane)
                    total[0, docs] += count << digit
                    total[1, docs] += best << digit
        place = np.flatnonzero(total[0])
        columns = [pa.array([block.as_py()] * len(place), pa.int64()), pa.array(place, pa.int32()), *map(pa.array, total[:, place])]
        yield pa.RecordBatch.from_arrays(columns, ["block", "place", "count_sum", "n_best"])

    met = pairs.join(checked_broadcast(scores), ["a", "b"]).select("block", "planes", "count", "best")
    given = met.groupBy("block").applyInArrow(give_back, "block long, place int, count_sum long, n_best long")
    found = [F.col(f"counted.{c}") for c in (*TOTALS, "groups_sha256")]
    found += [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return index_table.where("counted is not null").join(given, ["block", "place"], "left").select("doc", F.struct(*found).alias("found"))
