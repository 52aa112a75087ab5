"""Ranked search of documents for texts, exact, with ball trees over sparse term vectors.

A document's score for a text is the inner product of the text's term weights and the
document's term impacts. Each block of documents is a ball tree. A ball's centroid and radius
bound every score inside it, rounded up, so a search takes balls in the order of their bounds
and stops at the first that cannot reach the best scores so far. Leaves are scored in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.llm.blocks import PUNCTUATION, pack, split_words, text_blocks
from loadcube.llm.contamination import ragged

LEAF = 64
# Documents of one tree; a block of many short texts has several trees.
TREE = 4096
# The constants of term frequency saturation: scale, weight of the length in it, and its share of the mean length.
SCALE, SATURATION, LENGTH_SHARE = 1_000_000_000, 12, 25


class Queries:
    """The term numbers, weights and repeats of some texts to search for."""

    def __init__(self, texts: list[str | None]):
        words, ends = split_words(pa.array([t or "" for t in texts], pa.string()), PUNCTUATION)
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        of = np.repeat(np.arange(len(texts)), np.diff(ends))
        pairs, self.repeats = np.unique(np.column_stack([of, coded.indices.to_numpy()]), axis=0, return_counts=True)
        self.terms, self.ends = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))

    def vectors(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of words, and of every term of the queries in it: text, term, occurrences."""
        words, ends = split_words(texts, PUNCTUATION)
        term = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(ends))[term >= 0]
        n = max(len(self.vocabulary), 1)
        cells, times = np.unique(text * n + term[term >= 0], return_counts=True)
        return np.diff(ends), cells // n, cells % n, times

    def weigh(self, n_docs: int, n_words: int, found_in: np.ndarray) -> None:
        """Set the weights from the number of documents with words, of their words, and of each term's documents."""
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in found_in]
        self.n_docs, self.n_words = n_docs, n_words
        self.weights = np.array(weight, np.int64)[self.terms] * self.repeats

    def impacts(self, sizes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The impact of terms that occur ``times`` times in texts of ``sizes`` words."""
        # Python's integers do not overflow, however long the text.
        length = {n: 100 - LENGTH_SHARE + LENGTH_SHARE * n * self.n_docs // self.n_words for n in set(sizes.tolist())}
        return SCALE * times // (1000 * times + SATURATION * np.array([length[n] for n in sizes.tolist()], np.int64))


class Ball:
    """Documents ``rows`` with their centroid and radius, cut in two down to leaves."""

    def __init__(self, rows: np.ndarray, docs: Rows):
        spots, owner = ragged(docs.first[rows], docs.count[rows])
        terms, values = docs.terms[spots], docs.values[spots]
        floats = values.astype(float)
        self.centre = np.bincount(terms, floats, docs.width) / len(rows)
        own, size = docs.norms[rows], self.centre @ self.centre

        def to(point: np.ndarray) -> np.ndarray:
            return np.bincount(owner, floats * point[terms], len(rows))

        # The last part covers the rounding of the differences.
        apart = np.maximum(own - 2 * to(self.centre) + size, 0) + 1e-9 * (own + size)
        self.radius = math.sqrt(apart.max())
        self.rows, self.parts = rows, ()
        if len(rows) <= LEAF:
            self.used, place = np.unique(terms, return_inverse=True)
            self.table = np.zeros((len(self.used) + 1, len(rows)), np.int64)
            self.table[place, owner] = values
            return
        # Two documents far apart give the direction to cut along.
        one = docs.dense(rows[apart.argmax()])
        two = docs.dense(rows[(own - 2 * to(one)).argmax()])
        order = np.argsort(to(one - two), kind="stable")
        self.parts = tuple(Ball(part, docs) for part in np.array_split(rows[order], 2))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of a leaf's documents."""
        spot = np.minimum(np.searchsorted(self.used, terms), len(self.used) - 1)
        known = self.used[spot] == terms
        return weights[known] @ self.table[spot[known]]

    def all(self) -> Iterator[Ball]:
        yield self
        for part in self.parts:
            yield from part.all()


class Rows:
    """Sparse integer vectors of documents; ``text`` is sorted."""

    def __init__(self, n: int, text: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.first = np.searchsorted(text, np.arange(n))
        self.count = np.bincount(text, minlength=n)
        self.terms, self.values, self.width = terms, values, width
        self.norms = np.bincount(text, values.astype(float) ** 2, n)

    def dense(self, row: int) -> np.ndarray:
        out, part = np.zeros(self.width), slice(self.first[row], self.first[row] + self.count[row])
        out[self.terms[part]] = self.values[part]
        return out


class Best:
    """The ``top`` best documents of each query, as (-score, no id, id)."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.found: list[list[tuple]] = [[] for _ in range(len(queries.ends) - 1)]

    def least(self, query: int) -> int:
        """The score that a document needs to rank; one of equal score may rank by its id."""
        held = self.found[query]
        return -held[-1][0] if len(held) == self.top else 1

    def search(self, docs: Rows, ids: pa.Array) -> None:
        """Search the documents that hold any term of the queries."""
        rows, q = np.flatnonzero(docs.count), self.queries
        for part in np.array_split(rows, -(-len(rows) // TREE) or 1):
            if not len(part) or not len(q.terms):
                continue
            balls = list(Ball(part, docs).all())
            number = {id(ball): i for i, ball in enumerate(balls)}
            bounds = np.zeros((len(balls), len(self.found)))
            full = np.flatnonzero(np.diff(q.ends))
            weights = q.weights.astype(float)
            length = np.sqrt(np.add.reduceat(weights**2, q.ends[full]))
            for i, ball in enumerate(balls):
                near = np.add.reduceat(weights * ball.centre[q.terms], q.ends[full])
                bounds[i, full] = (near + length * ball.radius) * (1 + 1e-9) + 1
            for query in np.flatnonzero(bounds[0] >= [self.least(i) for i in range(len(self.found))]):
                self.descend(query, balls, number, bounds[:, query].tolist(), ids)

    def descend(self, query: int, balls: list[Ball], number: dict[int, int], bounds: list[float], ids: pa.Array) -> None:
        part = slice(self.queries.ends[query], self.queries.ends[query + 1])
        terms, weights, least = self.queries.terms[part], self.queries.weights[part], self.least(query)
        open_ = [(-bounds[0], 0)]
        while open_ and -open_[0][0] >= least:
            ball = balls[heapq.heappop(open_)[1]]
            for child in ball.parts:
                at = number[id(child)]
                if bounds[at] >= least:
                    heapq.heappush(open_, (-bounds[at], at))
            if ball.parts:
                continue
            scores = ball.scores(terms, weights)
            hit = np.flatnonzero(scores >= least)
            if len(hit):
                new = [(-s, i is None, i) for s, i in zip(scores[hit].tolist(), ids.take(pa.array(ball.rows[hit])).to_pylist(), strict=True)]
                self.found[query] = heapq.nsmallest(self.top, self.found[query] + new, key=lambda f: (f[0], f[1], f[2] or 0) if f[1] else f)
                least = self.least(query)


def rank_documents(
    docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str, top: int = 20, block_mb: float = 0.5
) -> DataFrame:
    """The ``top`` best documents for each row of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, in lower case, digits and all other non-ASCII characters.
    Rare terms weigh more, repeats in a document count less and less, and long documents less
    than short ones. Equal scores rank by document id, nulls last. Documents without a term of
    the item are not ranked; null and empty texts have no terms. Equal rows of either table
    count each. Other columns are ignored.

    Items are searched in blocks of about ``block_mb`` megabytes, each in two passes over the
    documents, so a task's memory does not grow with the number of items.
    """
    packed = pack(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")))
    asked = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // (block_mb * 1e6)) + 1
    out = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = search_block(packed, [r.text for r in rows], top)
        names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(rows)], T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", asked.schema["item"].dataType)]))
        found = found.join(F.broadcast(names), "query")
        out = found if out is None else out.unionByName(found)
    return out.select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")


def search_block(packed: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """``query`` (a place in ``texts``), ``rank``, ``id`` and ``score`` of the best documents."""
    queries = Queries(texts)
    queries.weigh(*count_terms(packed, queries))
    id_type = packed.schema["doc"].dataType["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, top)
        ids = pa.array([])
        for docs, block in text_blocks(batches, "text"):
            ids = pc.struct_field(docs, "id")
            sizes, text, terms, times = queries.vectors(block)
            impacts = queries.impacts(sizes[text], times) if len(text) else times
            best.search(Rows(len(block), text, terms, impacts, len(queries.vocabulary)), ids)
        found = [(query, TaskContext.get().partitionId(), i, -score) for query, rows in enumerate(best.found) for score, _, i in rows]
        columns = list(zip(*found, strict=True)) or [[]] * 4
        types = (pa.int32(), pa.int32(), ids.type if found else None, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query", "part", "id", "score"])

    found = packed.mapInArrow(run, f"query int, part int, id {id_type}, score long")
    # Each task's best rows meet in two steps, so that no task gets those of all tasks.
    for group in (["query", F.col("part") % 1024], ["query"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("query", "rank", "id", "score")


def count_terms(packed: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """The number of documents with words, of all their words, and of the documents with each term of the queries."""
    n = len(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 2, np.int64)
        for _, texts in text_blocks(batches, "text"):
            sizes, _, terms, _ = queries.vectors(texts)
            total[:n] += np.bincount(terms, minlength=n)
            total[n:] += np.count_nonzero(sizes), sizes.sum()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    total = np.zeros(n + 2, np.int64)
    for row in packed.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row.term] = row.n
    return int(total[n]), int(total[n + 1]), total[:n]
