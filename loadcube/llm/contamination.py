"""Find benchmark items in documents with a prefix-filtered containment join.

An item is cut into windows of consecutive words. A document holds a window only if it
holds the window's rarest shingle, so only the places of that shingle are compared: the
shingle's place in the window gives the one possible start, windows that would cross the
document's ends are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.llm.blocks import PUNCTUATION, pack, split_words, sums, text_blocks

SHINGLE = 3
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.IntegerType())),
    ]
)


def ragged(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``start, start + 1, ...`` for each row, ``count`` numbers long; and each number's row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return starts[rows] + np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows], rows


class Windows:
    """The distinct windows of some items, their words as numbers from 1, and their shingles."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words, ends = split_words(pa.array([t or "" for t in texts], pa.string()), PUNCTUATION)
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        numbers = np.append(coded.indices.to_numpy().astype(np.int64) + 1, np.zeros(window, np.int64))
        sizes = np.diff(ends)
        starts, item = ragged(ends[:-1], np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0))
        words_of = numbers[starts[:, None] + np.arange(window)]
        words_of[np.arange(window) >= sizes[item][:, None]] = 0
        self.words, of = np.unique(words_of.reshape(-1, window), axis=0, return_inverse=True)
        self.words = self.words.astype(np.int32)
        self.length = (self.words > 0).sum(axis=1)
        # The items of each window, for equal windows of several items.
        owner = np.unique(np.column_stack([of.ravel(), item]), axis=0)
        self.items = np.array(ids, object)
        self.owner, self.owners = owner[:, 1], np.bincount(owner[:, 0], minlength=len(self.words))
        grams = np.stack([self.code(self.words[:, i : i + SHINGLE]) for i in range(max(1, window - SHINGLE + 1))], axis=1)
        # Windows shorter than a shingle are one shingle with blanks at its end.
        self.usable = np.arange(grams.shape[1]) <= np.maximum(self.length - SHINGLE, 0)[:, None]
        self.shingles = np.unique(grams[self.usable])
        self.grams = np.searchsorted(self.shingles, np.where(self.usable, grams, 0)).astype(np.int32)
        self.sizes = [n for n in range(1, SHINGLE + 1) if (np.minimum(self.length, SHINGLE) == n).any()]

    def code(self, words: np.ndarray) -> np.ndarray:
        code = np.zeros(len(words), np.int64)
        for i in range(SHINGLE):
            code = code * (len(self.vocabulary) + 1) + (words[:, i].astype(np.int64) if i < words.shape[1] else 0)
        return code

    def read(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words (0: in no item), and where each text's words start and the last end."""
        words, ends = split_words(texts, PUNCTUATION)
        return pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy().astype(np.int64) + 1, ends

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the items' shingles start, across texts too, and which shingles they are."""
        at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        padded = np.append(numbers, np.zeros(SHINGLE, np.int64))
        for n in self.sizes:
            full = np.flatnonzero(np.logical_and.reduce([padded[i : len(numbers) + i] > 0 for i in range(n)]))
            codes = self.code(np.stack([padded[full + i] if i < n else np.zeros(len(full), np.int64) for i in range(SHINGLE)], 1))
            spot = np.minimum(np.searchsorted(self.shingles, codes), len(self.shingles) - 1)
            known = self.shingles[spot] == codes
            at.append(full[known])
            which.append(spot[known])
        return np.concatenate(at), np.concatenate(which)

    def order(self, frequency: np.ndarray) -> None:
        """Choose each window's rarest shingle as the one to look for."""
        rare = np.where(self.usable, frequency[self.grams], np.iinfo(np.int64).max).argmin(axis=1)
        prefix = self.grams[np.arange(len(rare)), rare]
        self.listed = np.argsort(prefix, kind="stable")
        self.shift = rare[self.listed]
        self.listings = np.bincount(prefix, minlength=len(self.shingles))
        self.first = np.cumsum(self.listings) - self.listings
        # Tasks search with what was chosen, not with all shingles.
        del self.grams, self.usable

    def search(self, texts: pa.StringArray, before: pa.StructArray | None) -> pa.StructArray:
        numbers, ends = self.read(texts)
        at, which = self.places(numbers)
        listing, row = ragged(self.first[which], self.listings[which])
        start, window = at[row] - self.shift[listing], self.listed[listing]
        text = np.searchsorted(ends, at[row], side="right") - 1
        inside = (start >= ends[text]) & (start + self.length[window] <= ends[text + 1])
        start, window, text = start[inside], window[inside], text[inside]
        for i in range(self.words.shape[1]):
            want = self.words[window, i]
            same = (want == 0) | (numbers[np.minimum(start + i, len(numbers) - 1)] == want)
            start, window, text = start[same], window[same], text[same]

        edge = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + self.length[window], -1)
        if before is not None:
            for a, spans in zip(ends[:-1], pc.struct_field(before, "spans").to_pylist(), strict=True):
                np.add.at(edge, a + np.array(spans[::2], np.int64), 1)
                np.add.at(edge, a + np.array(spans[1::2], np.int64), -1)
        hit = np.cumsum(edge)[:-1] > 0
        spans = []
        for a, b, n in zip(ends[:-1], ends[1:], sums(hit.astype(np.int64), ends), strict=True):
            spans.append(np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)).tolist() if n else [])

        pairs = np.unique(np.column_stack([text, window]), axis=0)
        owner, row = ragged((np.cumsum(self.owners) - self.owners)[pairs[:, 1]], self.owners[pairs[:, 1]])
        items = [set(old) for old in pc.struct_field(before, "items").to_pylist()] if before is not None else [set() for _ in spans]
        for t, item in zip(pairs[row, 0], self.items[self.owner[owner]], strict=True):
            if item is not None:
                items[t].add(item)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(ends), pa.int64()),
                pa.array(sums(hit.astype(np.int64), ends), pa.int64()),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.int32())),
            ],
            FOUND.names,
        )


def find_items(
    docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window: int = 13, block_mb: float = 16
) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with the benchmark items found in it.

    ``found.n_words`` counts the document's words, ``found.n_hit`` those inside any
    occurrence of an item's window, ``found.items`` lists those items' ids as text, and
    ``found.spans`` the hit stretches as start, end, start, end... in words. An item of
    fewer words than a window is one window. Texts that are null or have no word hold and
    match nothing; an item without id counts as a hit but is not listed.

    Items are searched in blocks of about ``block_mb`` megabytes, each in one pass over the
    documents, so the tasks never hold a larger part of the benchmark.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // (block_mb * 1e6)) + 1
    packed = pack(docs)
    shape = packed.schema["doc"]
    out = packed.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        windows = Windows([r.id for r in rows], [r.text for r in rows], window)
        windows.order(count_shingles(packed, text, windows))
        out = search_block(out, text, windows, T.StructType([shape, T.StructField("found", FOUND)]), first=not block)
        if blocks > 1:
            out = out.checkpoint()
    return out


def count_shingles(packed: DataFrame, text: str, windows: Windows) -> np.ndarray:
    """How often each shingle of the windows occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(windows.shingles), np.int64)
        for _, texts in text_blocks(batches, text):
            total += np.bincount(windows.places(windows.read(texts)[0])[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    narrow = packed.select(F.struct(F.col("doc").getField(text).alias(text)).alias("doc"))
    frequency = np.zeros(len(windows.shingles), np.int64)
    for row in narrow.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).collect():
        frequency[row.shingle] = row.n
    return frequency


def search_block(docs: DataFrame, text: str, windows: Windows, schema: T.StructType, first: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows, texts in text_blocks(iter([batch]), text):
                before = None if first else batch.column(1).slice(done, len(rows))
                done += len(rows)
                yield pa.RecordBatch.from_arrays([rows, windows.search(texts, before)], ["doc", "found"])

    return docs.mapInArrow(run, schema)
