"""Run numpy code over blocks of texts inside Spark tasks, and split texts into words.

Texts travel as Arrow batches. A block holds a few megabytes of text (or one text,
if that is longer), so a task's memory does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.runtime import run_dir

BLOCK_BYTES = 4 << 20


def word_table(separators: bytes) -> np.ndarray:
    """A byte table for ``split_words``: separators become blanks, A-Z become a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[np.frombuffer(separators, np.uint8)] = 32
    return table


# Words end at ASCII white space only.
WHITE_SPACE = word_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and all non-ASCII characters.
PUNCTUATION = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def pack(df: DataFrame) -> DataFrame:
    """All columns as one struct column ``doc``, so that added columns cannot clash."""
    return df.select(F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("doc"))


def annotate(df: DataFrame, text: str, found: T.StructType, start: Callable[[], Callable]) -> DataFrame:
    """The rows of ``df`` as struct ``doc``, each beside a struct ``found`` computed from its text.

    ``start()`` runs once per task and returns a function from a string array and its
    struct array ``doc`` to the arrays of ``found``.
    """
    packed = pack(df)
    names = found.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for docs, texts in text_blocks(batches, text):
            values = score(texts, docs)
            yield pa.RecordBatch.from_arrays([docs, pa.StructArray.from_arrays(values, names)], ["doc", "found"])

    return packed.mapInArrow(run, T.StructType([packed.schema["doc"], T.StructField("found", found)]))


def text_blocks(
    batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.StructArray, pa.StringArray]]:
    """Cut batches of a struct column ``doc`` into blocks of about ``size`` bytes; a null text counts as empty."""
    for batch in batches:
        docs = batch.column(0)
        texts = pc.fill_null(pc.struct_field(docs, text).cast(pa.string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.unique(ends // size, return_index=True)[1]
        for a, b in zip(starts, [*starts[1:], len(texts)], strict=True):
            yield docs.slice(a, b - a), texts.slice(a, b - a)


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text starts and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.StringArray, table: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts in a row, and where each text's words start and the last end."""
    if not len(texts):
        return pa.array([], pa.string()), np.zeros(1, np.int64)
    data, offsets = text_bytes(texts)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(table[data]))
    lists = pc.ascii_split_whitespace(plain)
    words, bounds = lists.flatten(), lists.offsets.to_numpy()
    full = pc.binary_length(words).to_numpy() > 0
    return words.filter(pa.array(full)), np.concatenate([[0], np.cumsum(full)])[bounds]


def hash_words(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    return hashes[coded.indices.to_numpy()] if len(words) else hashes


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring offsets."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


# The folder of each table that ``saved`` wrote in this process.
folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, codec: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read again: compressed, and safe from lost executors."""
    path = run_dir(df.sparkSession, "step")
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path, compression=codec)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    folders[out] = path
    return out


def discard(*steps: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned, once nothing reads them any more."""
    for step in steps:
        spark = step.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop(step))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside delete their shuffle files when they end, not at some later garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fold(row_id: Column | str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (a null id: of the empty text)."""
    col = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents of each label.

    Those with the smallest hash of their id are taken. Rows without text, id or a label of
    0 or 1 are left out; rows with the same id count once.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    # A sorted limit keeps the first rows of each partition before it merges them.
    first = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most) for value in (0, 1)]
    chosen = first[0].unionByName(first[1]).dropDuplicates(["id"])
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    return rows.join(F.broadcast(chosen), "id").dropDuplicates(["id"])


# Size of a ``Filter``; beyond about as many values it lets all others pass too.
FILTER_BITS = 1 << 27
CHUNK_BITS = 1 << 15
# Bits by which values of one slot are told apart.
TOLD_BITS = 17


class Filter:
    """A bitmap of fixed size that tells in every task which integers a column may hold.

    It leaves out most other rows before a shuffle; the join that follows leaves out the rest.
    """

    def __init__(self, values: DataFrame, column: str):
        slot = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
        chunks = values.select(slot.alias("slot")).groupBy((F.bitmap_bucket_number("slot") - 1).alias("chunk"))
        self.fill(chunks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))

    @classmethod
    def repeated(cls, rows: DataFrame, integers: Callable[[pa.RecordBatch], np.ndarray]) -> Filter:
        """A filter for the integers that more than one row has; ``integers`` lists those of a batch.

        Each task sends every integer once, packed with others of its chunk, or twice if it
        repeats there, so that a frequent one costs no more than the number of tasks.
        """
        parts = 1 + (size_bound(rows) >> 36)

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(integers(batch))
                size += len(held[-1])
                if size > 1 << 20:
                    yield packed_values(np.concatenate(held), parts)
                    held, size = [], 0
            if size:
                yield packed_values(np.concatenate(held), parts)

        def find(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [np.frombuffer(v, np.uint32) for batch in batches for v in batch.column("held").to_pylist()]
            values = np.sort(np.concatenate(held))
            bits = np.zeros(CHUNK_BITS, bool)
            bits[values[1:][values[1:] == values[:-1]] >> TOLD_BITS] = True
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["chunk", "bits"])

        sent = rows.mapInArrow(spread, "chunk long, part long, held binary")
        found = sent.groupBy("chunk", "part").applyInArrow(find, "chunk long, bits binary")
        self = cls.__new__(cls)
        self.fill(found.groupBy("chunk").agg(F.bitmap_or_agg("bits").alias("bits")))
        return self

    def fill(self, chunks: DataFrame) -> None:
        bits = np.zeros((FILTER_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
        with brief_shuffles(chunks.sparkSession):
            parts = chunks.select("chunk", "bits").collect()
        for part in parts:
            bits[part.chunk] = np.frombuffer(part.bits, np.uint8)
        # Every executor keeps a copy on disk, which is small once compressed.
        self.packed = chunks.sparkSession.sparkContext.broadcast(pa.compress(bits.tobytes(), "zstd", asbytes=True))

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(pa.decompress(self.packed.value, FILTER_BITS // 8, "zstd"), np.uint8)

    def holds(self, values: np.ndarray) -> np.ndarray:
        slots = values % FILTER_BITS
        return (self.bits[slots // 8] >> (slots % 8).astype(np.uint8) & 1).astype(bool)

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """The rows of ``df`` whose ``column`` may be held."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.holds(batch.column(column).to_numpy())))

        return df.mapInArrow(run, df.schema)


def size_bound(df: DataFrame) -> int:
    """The planner's bound for the size of ``df`` in bytes; no job runs."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def packed_values(values: np.ndarray, parts: int) -> pa.RecordBatch:
    """The distinct values, those that repeat twice, packed by their filter's chunk and one of ``parts``.

    Of each value 32 bits are sent: its place in the chunk and ``TOLD_BITS`` more, which leave
    hardly any others that look the same.
    """
    values = values.view(np.uint64)
    slots, more = values % np.uint64(FILTER_BITS), values // np.uint64(FILTER_BITS) % np.uint64(1 << TOLD_BITS)
    values = slots << np.uint64(TOLD_BITS) | more
    values.sort()
    # Of equal ones the first two stay.
    values = values[np.append([True, True], values[2:] != values[:-2])[: len(values)]]
    group = values >> np.uint64(32)
    if parts > 1:
        group = group * np.uint64(parts) + ((values & np.uint64(2**32 - 1)) * np.uint64(parts) >> np.uint64(32))
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    offsets = np.append(first, len(values)).astype(np.int32) * 4
    held = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint32))])
    group = group[first].astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(group // parts), pa.array(group % parts), held], ["chunk", "part", "held"])
