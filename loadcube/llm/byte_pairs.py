"""Byte-level BPE: encode texts to token ids and decode them, many words at a time.

Each distinct piece of a block is a row of a padded matrix with pieces of its length. In
each round every row merges its leftmost pair of lowest rank and closes the gap.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadcube.llm.blocks import annotate

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = int(np.iinfo(np.int32).max)
# Pieces of more bytes are merged one by one, since a matrix takes a round for each merge.
LONG = 1000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ranks."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    return [token for _, token in ranked]


class PairTable:
    """An open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = {
            (ids[token[:cut]] << 32) | ids[token[cut:]]: merged
            for token, merged in ids.items()
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        }
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, NONE, np.int32)
        keys, merged = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            first = np.unique(np.where(free, slots, -1), return_index=True)[1]
            first = first[free[first]]
            self.keys[slots[first]], self.ids[slots[first]] = keys[first], merged[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, merged, slots = keys[left], merged[left], (slots[left] + 1) % len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, which are also their ranks; ``NONE`` where a pair does not merge."""
        keys = (left.astype(np.int64) << 32) | right
        out = np.full(keys.shape, NONE, np.int32)
        open_, slots = np.flatnonzero((left >= 0) & (right >= 0)), None
        keys, flat = keys.ravel()[open_], out.ravel()
        slots = self.slots(keys)
        while len(open_):
            held = self.keys[slots]
            same = held == keys
            flat[open_[same]] = self.ids[slots[same]]
            on = ~same & (held != -1)
            open_, keys, slots = open_[on], keys[on], (slots[on] + 1) % len(self.keys)
        return flat.reshape(out.shape)


    def rank(self, left: int, right: int) -> int:
        """``merged`` for one pair."""
        key = left << 32 | right
        slot = (key * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> (64 - self.bits)
        while (held := int(self.keys[slot])) != key:
            if held == -1:
                return NONE
            slot = (slot + 1) % len(self.keys)
        return int(self.ids[slot])


class Encoder:
    def __init__(self, tokens: list[bytes]):
        self.pairs = PairTable(tokens)
        self.bytes = np.zeros(256, np.int32)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.bytes[token[0]] = i
        self.split = regex.compile(SPLIT)

    def merge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of byte ids of one width; gives the ids, -1 beyond each row's end, and their number."""
        out, lengths = rows.copy(), np.full(len(rows), rows.shape[1])
        live, at = rows, np.arange(len(rows))
        ranks = self.pairs.merged(live[:, :-1], live[:, 1:])
        columns = np.arange(rows.shape[1])
        while live.shape[1] > 1:
            best = ranks.argmin(axis=1)
            least = ranks[np.arange(len(live)), best]
            on = least < NONE
            out[at[~on], : live.shape[1]], out[at[~on], live.shape[1] :] = live[~on], -1
            lengths[at[~on]] = live.shape[1]
            live, ranks, at, best, least = live[on], ranks[on], at[on], best[on], least[on]
            if not len(live):
                return out, lengths
            n, row = live.shape[1], np.arange(len(live))
            # Every live row loses one id per round, so all stay equally wide.
            live[row, best] = least
            live = live[columns[:n] != best[:, None] + 1].reshape(len(live), n - 1)
            ranks = ranks[columns[: n - 1] != best[:, None]].reshape(len(live), n - 2)
            for side in (-1, 0):
                have = (best + side >= 0) & (best + side < n - 2)
                r, c = row[have], best[have] + side
                ranks[r, c] = self.pairs.merged(live[r, c], live[r, c + 1])
        out[at, :1], out[at, 1:] = live, -1
        lengths[at] = 1
        return out, lengths

    def merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge one long piece; a heap gives its leftmost pair of lowest rank without looking at all pairs."""
        ids, n = piece.tolist(), len(piece)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.pairs.merged(piece[:-1], piece[1:])
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(ranks.tolist()) if rank < NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            # Pairs of which a side has merged since are out of date.
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank = self.pairs.rank(ids[a], ids[b])
                    if rank < NONE:
                        heapq.heappush(heap, (rank, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids start and the last end."""
        found = [self.split.findall(text) for text in texts.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(pieces) for pieces in found])]).astype(np.int64)
        coded = pa.array([piece for pieces in found for piece in pieces], pa.string()).dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.int32), ends
        pieces = coded.dictionary.cast(pa.binary())
        sizes = pc.binary_length(pieces).to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        # Results lie in a pool, one run of ids for each distinct piece.
        pool, counts = np.empty(len(data), np.int32), np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            if size > LONG:
                for row in rows:
                    spots = slice(starts[row], starts[row] + size)
                    ids = self.merge_long(self.bytes[data[spots]])
                    pool[starts[row] : starts[row] + len(ids)], counts[row] = ids, len(ids)
                continue
            step = max(1, (1 << 20) // int(size))
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                spots = starts[part][:, None] + np.arange(size)
                ids, counts[part] = self.merge(self.bytes[data[spots]])
                pool[spots] = ids
        each = coded.indices.to_numpy()
        n = counts[each]
        first = np.concatenate([[0], np.cumsum(n)])
        return pool[np.repeat(starts[each] - first[:-1], n) + np.arange(first[-1])], first[ends]


def encode(docs: DataFrame, text: str, rank_file: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found.tokens``: its ids as packed little-endian 32-bit integers.

    A null or empty text has no tokens. The rank file is read where this function is called.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def start():
        encoder = Encoder(tokens.value)

        def score(texts: pa.StringArray, _: pa.StructArray) -> list[pa.Array]:
            ids, ends = encoder.encode(texts)
            packed = ids.astype("<u4").tobytes()
            return [pa.array([packed[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]

        return score

    return annotate(docs, text, T.StructType([T.StructField("tokens", T.BinaryType())]), start)


def decode(encoded: DataFrame, row_id: str, tokens: str, rank_file: str) -> DataFrame:
    """The bytes that each row's packed tokens stand for: ``row_id``, ``tokens`` and ``decoded``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    narrow = encoded.select(row_id, tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = np.array(vocabulary.value, object)
        for batch in batches:
            texts = [b"".join(token[np.frombuffer(ids or b"", "<u4")]) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [row_id, tokens, "decoded"])

    return narrow.mapInArrow(run, T.StructType([*narrow.schema, T.StructField("decoded", T.BinaryType())]))
