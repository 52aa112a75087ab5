"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared on their character shingles. MinHash signatures, cut into many short
bands, propose the pairs; the exact Jaccard similarity decides; of each component of
similar lines the first stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcube.llm.blocks import Filter, discard, mix, pack, saved, text_blocks
from loadcube.llm.components import SKETCH, connect, still_sharing, unlike_bits, with_places

SHINGLE = 5
# A line is signed by a byte for each of so many least hashes. Each band takes some of them, and bands may share a few.
VALUES = 96
# Lines with a similarity of 0.8 share at least one band in 99.7 % of cases, those with 0.1 in 3 of a million. Shorter
# bands would pair more unlike lines, whose number grows with the square of the corpus.
BANDS, ROWS = 32, 7
# Near copies share many bands, so that a few of them lead most lines to one.
KEYS = 6
# Hashes take many times the memory of the texts in a block, and small blocks of them stay in the processor's cache.
BLOCK = 1 << 18
# Lines of more shingles are signed by the least hashes of bins, which takes one pass over them.
BINNED = 100
# Sketches of lines with more shingles have a bit for each bin.
LONG = 400
FACTOR = np.uint32(0x9E3779B1)
EMPTY = np.uint32(2**32 - 1)
# Wider ones would make the join's condition too long for the JVM to compile.
WIDE = 16
# Wide sketches tell lines of up to this many shingles apart by all their shingles.
WIDE_LONG = 1600
DICE = np.random.default_rng(11)
MULTIPLIERS = DICE.integers(1, 2**31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
PICKS = np.concatenate([DICE.permutation(VALUES) for _ in range(-(-BANDS * ROWS // VALUES))])[: BANDS * ROWS].reshape(BANDS, ROWS)
# An empty bin takes the value of the first of these that is not.
OTHERS = DICE.integers(0, VALUES, (64, VALUES))


def line_hashes(text: str) -> list[int]:
    """A hash for each line that holds more than white space, else 0."""
    return [xxhash.xxh3_64_intdigest(line.encode()) | 1 if line.strip() else 0 for line in text.split("\n")]


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 32-bit hashes of each line's shingles, all lines in a row, and each line's number of them."""
    points = np.frombuffer(("\n".join(texts) + "\n" + "\0" * SHINGLE).encode("utf-32-le"), np.uint32)
    n = len(points) - SHINGLE
    ends = np.flatnonzero(points[:n] == 10)
    starts = np.append(0, ends[:-1] + 1)
    hashes = np.zeros(n, np.uint32)
    for i in range(SHINGLE):
        hashes *= FACTOR
        hashes += points[i : n + i]
    # A line shorter than a shingle is one shingle.
    keep = np.ones(n, bool)
    for i in range(SHINGLE):
        keep[np.maximum(ends - i, 0)] = False
    keep[starts] = True
    brief = np.flatnonzero(ends - starts < SHINGLE)
    hashes[starts[brief]] = 0
    for i in range(SHINGLE):
        inside = ends[brief] - starts[brief] > i
        hashes[starts[brief]] = hashes[starts[brief]] * FACTOR + np.where(inside, points[starts[brief] + i], 0).astype(np.uint32)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x846CA68B)
    hashes ^= hashes >> np.uint32(16)
    hashes = hashes[keep]
    bounds = np.append(0, np.cumsum(np.maximum(ends - starts - SHINGLE + 1, 1)))
    # Each line's hashes are sorted, so that repeats stand side by side.
    for a, b in pairwise(bounds.tolist()):
        hashes[a:b].sort()
    new = np.append(True, hashes[1:] != hashes[:-1])
    new[bounds[:-1]] = True
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.searchsorted(at, bounds))


def spans(lengths: np.ndarray) -> Iterator[slice]:
    """Neighbouring texts of about ``BLOCK`` characters together, or one that is longer."""
    starts = np.unique(np.cumsum(lengths) // BLOCK, return_index=True)[1]
    yield from map(slice, starts, [*starts[1:], len(lengths)])


def kinds(sizes: np.ndarray) -> np.ndarray:
    """Which of two kinds of signature a line of so many shingles has: short, long, or near the border both.

    Similar lines so share a kind.
    """
    return np.stack([sizes <= BINNED / 0.8 + 1, sizes > BINNED], axis=1)


def sign(texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """For each line of the texts its signature, ``VALUES`` bytes for each of its kinds, and the number of its shingles."""
    hashes, sizes = shingle_hashes(texts)
    has = kinds(sizes)
    short = np.flatnonzero(has[:, 0])
    least = np.zeros((*has.shape, VALUES), np.uint32)
    part = hashes[np.repeat(has[:, 0], sizes)]
    begin = np.cumsum(sizes[short]) - sizes[short]
    for i, multiplier in enumerate(MULTIPLIERS if len(short) else []):
        least[short, 0, i] = np.minimum.reduceat(part * multiplier, begin)
    least[has[:, 1], 1] = filled(bin_minima(hashes, sizes, VALUES, BINNED))
    values = (least[has] * FACTOR >> np.uint32(24)).astype(np.uint8)
    ends = np.append(0, np.cumsum(has.sum(axis=1)) * VALUES).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)]), sizes


def band_keys(signed: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bands of all lines' signatures in a row, and the number of each line's."""
    values = signed.column("values")
    ends = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, values.offset * 4)
    values = np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].reshape(-1, VALUES)
    has = kinds(signed.column("size").to_numpy())
    keys = np.empty((len(values), BANDS, 8), np.uint8)
    keys[:, :, :ROWS] = values[:, PICKS]
    keys[:, :, ROWS] = np.nonzero(has)[1][:, None] * BANDS + np.arange(BANDS)
    return mix(mix(keys.view(np.uint64).ravel())).view(np.int64), has.sum(axis=1) * BANDS


def bin_minima(hashes: np.ndarray, sizes: np.ndarray, bins: int, long: int) -> np.ndarray:
    """For each line of more than ``long`` shingles, whose hashes are sorted, the least in each of ``bins`` bins."""
    rows = np.flatnonzero(sizes > long)
    part = hashes[np.repeat(sizes > long, sizes)]
    least = np.full(len(rows) * bins, EMPTY, np.uint32)
    at = part * np.uint64(bins) >> np.uint64(32)
    at += np.repeat(np.arange(len(rows), dtype=np.uint64) * np.uint64(bins), sizes[rows])
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    least[at[first].astype(np.int64)] = part[first]
    return least.reshape(len(rows), bins)


def filled(least: np.ndarray) -> np.ndarray:
    """``least`` with another bin's value in each empty bin, the same other one for all lines that have it."""
    out = least.copy()
    row, at = np.nonzero(least == EMPTY)
    for others in OTHERS:
        found = least[row, others[at]]
        out[row, at] = found
        row, at = row[found == EMPTY], at[found == EMPTY]
        if not len(row):
            break
    return out


def sketches(hashes: np.ndarray, sizes: np.ndarray, least: np.ndarray, long: int = LONG) -> np.ndarray:
    """A sketch for each line, whose shingles' hashes stand in a row, with a bit for each bin of ``least``.

    Each shingle of a short line flips a bit. In a long line the ``least`` hash of each bin
    gives a bit, so that lines of similarity s differ in (1 - s) / 2 of them.
    """
    short, words = sizes <= long, least.shape[1] // 64
    marks = np.zeros((len(sizes), words), np.uint64)
    marks[short] = flipped_bits(hashes[np.repeat(short, sizes)], sizes[short], words)
    odd = (mix(least.astype(np.uint64)) >> np.uint64(40) & np.uint64(1)).astype(bool)
    marks[~short] = np.packbits(odd, axis=1).view(np.uint64)
    return marks.view(np.int64)


def flipped_bits(hashes: np.ndarray, sizes: np.ndarray, words: int) -> np.ndarray:
    """For each line ``words`` 64-bit words, in which each of its shingles flips a bit."""
    bits = 64 * words
    at = (hashes % np.uint32(bits)).astype(np.int64) + np.repeat(np.arange(len(sizes)) * bits, sizes)
    odd = (np.bincount(at, minlength=len(sizes) * bits) & 1).astype(bool)
    return np.packbits(odd, bitorder="little").view(np.uint64).reshape(-1, words)


def shingles(line: str) -> frozenset[str]:
    return frozenset(line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1)))


def jaccard(one: str, two: str) -> float:
    a, b = shingles(one), shingles(two)
    both = len(a & b)
    return both / (len(a) + len(b) - both)


def similar(one: list[str], two: list[str], similarity: float) -> np.ndarray:
    """Which pairs of lines have at least this Jaccard similarity.

    Hashes of the shingles decide, except where a few that are equal by chance could matter.
    """
    hashes, sizes = shingle_hashes(one + two)
    pair = np.arange(2 * len(one), dtype=np.uint64) % np.uint64(len(one))
    placed = np.repeat(pair << np.uint64(32), sizes) | hashes
    placed.sort()
    again = placed[1:][placed[1:] == placed[:-1]] >> np.uint64(32)
    both = np.bincount(again.astype(np.int64), minlength=len(one))
    either = sizes[: len(one)] + sizes[len(one) :] - both
    out = both >= similarity * either
    for i in np.flatnonzero(np.abs(both - similarity * either) <= 3):
        out[i] = jaccard(one[i], two[i]) >= similarity
    return out


def drop_repeated_lines(docs: DataFrame, doc_id: str, text: str, similarity: float = 0.8) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found.text``, ``found.n_lines`` and ``found.n_removed``.

    ``found.text`` is the text without the lines for which a line of the same component
    stands earlier, by document id and place. Lines of white space only always stay; a
    null text stays null and has no lines. Rows that are equal in id and text are cleaned
    alike.
    """
    row = F.xxhash64(F.col(doc_id), F.col(text))
    narrow = pack(docs.select(F.col(doc_id).alias("id"), row.alias("row"), F.col(text).alias("text")))
    signatures = saved(sign_lines(narrow, docs.schema[doc_id].dataType.simpleString()))
    # Lines that repeat exactly share all bands, so each line is taken once before bands are compared.
    signed = saved(signatures.where("size is not null").select(F.col("line").alias("id"), "size", "values").dropDuplicates(["id"]))
    lines = saved(signatures.select("id", "row", "place", "line"))
    discard(signatures)
    keyed = saved(with_shared_bands(signed))
    discard(signed)
    shared = still_sharing(keyed)
    texts = saved(line_texts(narrow, shared.select(F.col("id").alias("line"))), "zstd")
    alike = saved(shared.join(sketched(texts, "s", SKETCH, LONG), "id"))
    discard(shared)

    def check(pairs: DataFrame) -> DataFrame:
        one, two = (texts.select(F.col("line").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
        return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = batch.column("text_a"), batch.column("text_b")
            for span in spans(pc.add(pc.utf8_length(one), pc.utf8_length(two)).to_numpy()):
                part = batch.select(["a", "b"])[span]
                yield part.filter(pa.array(similar(one[span].to_pylist(), two[span].to_pylist(), similarity)))

    def may_link(a: str, b: str, name: str = "s", words: int = SKETCH, long: int = LONG) -> Column:
        """Sizes are close enough, and the sketches differ in no more bits than lines of the similarity do.

        For long lines that is the expected number and 4.5 standard deviations more.
        """
        one, two, unlike = F.col(f"{a}.size"), F.col(f"{b}.size"), unlike_bits(a, b, name, words)
        expected = (1 - similarity) / 2
        most_long = 64 * words * expected + 4.5 * math.sqrt(64 * words * expected * (1 - expected))
        most = F.when((one <= long) & (two <= long), (one + two) * ((1 - similarity) / (1 + similarity)) + 1e-6)
        most = most.when((one > long) & (two > long), F.lit(most_long)).otherwise(F.lit(64 * words))
        return (F.least(one, two) >= similarity * F.greatest(one, two) - 1e-6) & (unlike <= most)

    refined = []

    def refine(rows: DataFrame) -> tuple[DataFrame, Column]:
        """Replace the sketches by some of ``WIDE`` words, which leave few pairs below the similarity."""
        rows = rows.drop(*[f"s{i}" for i in range(SKETCH)]).join(sketched(texts, "w", WIDE, WIDE_LONG), "id")
        # Two lines that share several keys are compared under the first of them.
        first = F.get(F.array_intersect("one.all_keys", "two.all_keys"), 0) == F.col("key")
        refined.append(saved(rows.withColumn("all_keys", F.col("keys.key"))))
        return refined[0], may_link("one", "two", "w", WIDE, WIDE_LONG) & first

    groups = connect(alike, may_link, check, refine, KEYS, rare=False)
    discard(alike, texts, *refined)
    places = lines.join(groups.withColumnRenamed("id", "line"), "line", "left")
    places = places.select(F.coalesce("component", "line").alias("group"), F.struct("id", "row", "place").alias("at"))
    repeated = places.groupBy("group").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    gone = places.join(repeated.select("group", "first"), "group").where("at > first")
    gone = saved(gone.groupBy("at.row").agg(F.collect_set("at.place").alias("gone")))
    discard(lines, groups)

    all_lines = F.split(f"doc.{text}", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    clean = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    out = pack(docs).withColumn("row", F.xxhash64(f"doc.{doc_id}", f"doc.{text}")).join(gone, "row", "left")
    return out.withColumn("lines", all_lines).select(
        "doc",
        F.struct(
            F.when(F.col("gone").isNull(), F.col(f"doc.{text}")).otherwise(clean).alias("text"),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"),
        ).alias("found"),
    )


def sign_lines(narrow: DataFrame, id_type: str) -> DataFrame:
    """The place and hash of every line that holds more than white space, and its size and signature.

    A line that repeats among the rows of a block has the last two once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text", BLOCK):
            texts = texts.to_pylist()
            hashes = [line_hashes(t) for t in texts]
            counts = np.array([len(h) for h in hashes])
            line = np.array([h for hashed in hashes for h in hashed], np.uint64)
            full = np.flatnonzero(line)
            of = pa.array(np.repeat(np.arange(len(texts)), counts)[full])
            place = (np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts))[full].astype(np.int32)
            first = np.unique(line[full], return_index=True)[1]
            held = "\n".join(texts).split("\n")
            at = np.full(len(full), -1)
            at[first] = np.arange(len(first))
            at = pa.array(at, mask=at < 0)
            columns = [pc.struct_field(rows, name).take(of) for name in ("id", "row")] + [pa.array(place), pa.array(line[full].view(np.int64))]
            values, sizes = sign([held[i] for i in full[first]]) if len(first) else (pa.array([], pa.binary()), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes).take(at), values.take(at)], ["id", "row", "place", "line", "size", "values"])

    return narrow.mapInArrow(run, f"id {id_type}, row long, place int, line long, size long, values binary")


def with_shared_bands(signed: DataFrame) -> DataFrame:
    """``id``, ``size`` and placed ``keys``, the bands that another line has too, of the lines with any."""
    repeated = Filter.repeated(signed.select("size", "values"), lambda batch: band_keys(batch)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = band_keys(batch)
            hit = repeated.holds(keys)
            ends = np.append(0, np.cumsum(hit))[np.append(0, np.cumsum(counts))]
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), keys[hit])
            out = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), lists], ["id", "size", "keys"])
            yield out.filter(pa.array(np.diff(ends) > 0))

    return with_places(signed.mapInArrow(run, "id long, size long, keys array<long>"))


def sketched(texts: DataFrame, name: str, words: int, long: int) -> DataFrame:
    """The ``id`` of every line of ``texts`` and its sketch, in ``words`` columns of that ``name`` and a number."""
    names = [f"{name}{i}" for i in range(words)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in spans(pc.utf8_length(batch.column("text")).to_numpy()):
                hashes, sizes = shingle_hashes(batch.column("text")[span].to_pylist())
                bits = sketches(hashes, sizes, bin_minima(hashes, sizes, 64 * words, long), long)
                yield pa.RecordBatch.from_arrays([batch.column("line")[span], *map(pa.array, bits.T.copy())], ["id", *names])

    return texts.mapInArrow(run, "id long, " + ", ".join(f"{n} long" for n in names))


def line_texts(narrow: DataFrame, needed: DataFrame) -> DataFrame:
    """The texts of the lines in ``needed``, found in one pass over the documents."""
    wanted = Filter(needed, "line")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, "text", BLOCK):
            held = {h: line for t in texts.to_pylist() for h, line in zip(line_hashes(t), t.split("\n"), strict=True)}
            line = np.array(list(held), np.uint64).view(np.int64)
            hit = np.flatnonzero(wanted.holds(line))
            found = list(held.values())
            yield pa.RecordBatch.from_arrays([pa.array(line[hit]), pa.array([found[i] for i in hit], pa.string())], ["line", "text"])

    return narrow.mapInArrow(find, "line long, text string").join(needed, "line", "left_semi").dropDuplicates(["line"])
