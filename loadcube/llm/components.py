"""Link rows that share a key, and find the components of the links, without listing all pairs of a key.

In each turn every row is compared with the most similar of the leaders of its keys, others each
time, as long as this finds many links. Rows that end up in one component need no further comparison with each other; only
pairs of different components that still share a key are compared after that. A key of n
copies costs some n comparisons and not n squared, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcube.llm.blocks import Filter, discard, mix, saved, size_bound
from loadcube.runtime import ensure_checkpoint_dir

# Turns end when one finds fewer links than this share of the rows left; the last comparison finds the rest.
WORTHWHILE = 0.02
# A key has at most this many leaders.
LEADERS = 8
# Links are read by a task for each so many bytes, and shrunk in blocks of so many links.
TASK_BYTES, BLOCK = 64 << 20, 1 << 21
# Sets are sketched in this many 64-bit words.
SKETCH = 4


def unlike_bits(a: str, b: str, name: str = "s", words: int = SKETCH) -> Column:
    """How many bits differ between the sketches ``s0``, ``s1``... of two rows.

    Where each member of a set flips one bit, two sets have at least as many members that only
    one of them holds.
    """
    return sum((F.bit_count(F.col(f"{a}.{name}{i}").bitwiseXOR(F.col(f"{b}.{name}{i}"))) for i in range(words)), F.lit(0))


def sharing(rows: DataFrame) -> DataFrame:
    """The distinct ``rows`` that share a key with a different one; the others go, and keys that no other row has.

    ``rows`` has an array ``keys`` of integers, which become structs of ``key`` and its ``place``.
    """
    # Copies share all their keys, so they are only told from different rows once each stands alone.
    return still_sharing(saved(trimmed(with_places(rows), Filter.repeated(rows.select("keys"), listed).holds).distinct()))


def with_places(rows: DataFrame) -> DataFrame:
    placed = F.transform("keys", lambda key, place: F.struct(key.alias("key"), place.alias("place")))
    return rows.withColumn("keys", placed)


def still_sharing(rows: DataFrame) -> DataFrame:
    """Those of the distinct ``rows`` that share a key, after a first filter; their files go."""
    # Keys that passed the first filter by chance would pass it again; mixed, they meet others in the second.
    repeated = Filter.repeated(rows.select("keys.key"), lambda batch: remixed(listed(batch)))
    out = saved(trimmed(rows, lambda keys: repeated.holds(remixed(keys))))
    discard(rows)
    return out


def listed(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy()


def remixed(keys: np.ndarray) -> np.ndarray:
    """Other integers for the keys, different ones for different keys."""
    return mix(mix(keys.view(np.uint64))).view(np.int64)


def connect(
    rows: DataFrame,
    may_link: Callable[[str, str], Column],
    check: Callable[[DataFrame], DataFrame],
    refine: Callable[[DataFrame], tuple[DataFrame, Column]] | None = None,
    most_keys: int | None = None,
    rare: bool = True,
) -> DataFrame:
    """The component of every row that has a link, as ``id`` and ``component``, its smallest id.

    The result is a table that ``saved`` wrote, and reads nothing else. ``rows`` comes from ``sharing`` and has an integer ``id``, the ``size`` of a set, its sketch
    ``s0``, ``s1``... and further columns; rows can link only if they share a key.
    ``may_link(a, b)`` is a cheap necessary condition on two rows in the columns ``a`` and
    ``b``, with the key's ``place`` in each, and true for all links under at least one shared
    key. ``check`` keeps the true links of a table of pairs ``a``, ``b``. ``refine`` may add
    columns to the rows left at the end, and gives a sharper condition on ``one`` and ``two``
    to use instead. In a turn each row meets the leaders of its ``most_keys`` least keys, or of
    all; the last comparison takes all keys. ``rare`` says that most keys have few rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows, groups, own = rows.withColumn("component", F.col("id")), None, []
    for turn in count():
        led = rows if most_keys is None else rows.withColumn("keys", F.slice(F.sort_array("keys"), 1, most_keys))
        found = saved(check(led_pairs(led, may_link, turn, rare)).select("a", "b"))
        groups = grown(groups, found)
        placed = rows.drop("component").join(groups, "id", "left")
        rows = between_components(placed.withColumn("component", F.coalesce("component", "id")))
        left, new = rows.count(), found.count()
        discard(found, *own)
        own = [rows]
        if not left:
            discard(rows)
            return groups
        if new < WORTHWHILE * left:
            break

    near = may_link("one", "two")
    if refine is not None:
        rows, near = refine(rows)
    one, two = (by_key(rows).withColumnRenamed("row", name) for name in ("one", "two"))
    rest = one.join(two, "key").where((F.col("one.component") < F.col("two.component")) & near)
    rest = rest.select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct()
    found = saved(check(rest).select("a", "b"))
    groups = grown(groups, found)
    discard(found, *own)
    return groups


def grown(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components of ``links`` and of earlier ``groups``, whose files go."""
    if groups is None:
        return components(links)
    known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    out = components(links.unionByName(known))
    discard(groups)
    return out


def by_key(rows: DataFrame) -> DataFrame:
    """A row for each key: the ``key``, and in ``row`` the other columns and the key's ``place``."""
    names = [c for c in rows.columns if c != "keys"]
    return rows.select(*names, F.explode("keys").alias("at")).select("at.key", F.struct(*names, "at.place").alias("row"))


def led_pairs(rows: DataFrame, may_link: Callable[[str, str], Column], turn: int, rare: bool = True) -> DataFrame:
    """Pairs ``a``, ``b`` of a row and its most similar leader, at most one for each row and each two components."""
    keyed = by_key(rows)
    order = F.xxhash64("row.id", F.lit(turn))
    # Dealt by key first, leaders of rare keys need no second shuffle for the join. Rows of a document lie together in this one, so that
    # their equal sketches are compressed; reduced before it they would not be, and most keys have few rows to reduce.
    dealt = keyed.repartition("key") if rare else keyed
    leaders = dealt.groupBy("key", F.pmod(order, F.lit(LEADERS))).agg(F.min_by("row", order).alias("lead")).select("key", "lead")
    met = keyed.join(leaders, "key").where((F.col("row.component") != F.col("lead.component")) & may_link("lead", "row"))
    met = met.select(
        (unlike_bits("lead", "row") / (F.col("lead.size") + F.col("row.size"))).alias("apart"),
        F.col("lead.id").alias("a"),
        F.col("row.id").alias("b"),
        F.least("row.component", "lead.component").alias("low"),
        F.greatest("row.component", "lead.component").alias("high"),
    )
    for group in (["b"], ["low", "high"]):
        best = F.min(F.struct("apart", "a", "b", "low", "high")).alias("best")
        met = met.groupBy(*[F.col(c).alias(f"of_{c}") for c in group]).agg(best).select("best.*")
    return met.select("a", "b")


def between_components(rows: DataFrame) -> DataFrame:
    """``rows`` with only those keys that rows of different components share; rows without any go."""
    keys = rows.select(F.explode("keys.key").alias("key"), "component").groupBy("key")
    mixed = keys.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return saved(trimmed(rows, Filter(mixed, "key").holds))


def trimmed(rows: DataFrame, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``rows`` with only the wanted keys; rows without any go."""
    at = rows.columns.index("keys")

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            flat, ends = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            hit = wanted(pc.struct_field(flat, "key").to_numpy())
            ends = np.concatenate([[0], np.cumsum(hit)])[ends]
            kept = pa.ListArray.from_arrays(ends.astype(np.int32), flat.filter(pa.array(hit)))
            yield batch.set_column(at, "keys", kept).filter(pa.array(np.diff(ends) > 0))

    return rows.mapInArrow(trim, rows.schema)


def components(links: DataFrame) -> DataFrame:
    """Distributed union-find over links ``a``, ``b``: every linked ``id`` with the smallest of its component.

    Each task first shrinks the components of its own links to stars. Then each round joins
    every node's larger neighbours to its smallest one, and after that its smaller
    neighbours, until all components are stars. Rounds are written to the shared folder, so
    a lost executor does not start the work over.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        # One shuffle serves the aggregate and the join.
        both = both.repartition("a")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )

    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Edges run from the larger id to the smaller.
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = saved(links.coalesce(1 + size_bound(links) // TASK_BYTES).mapInArrow(own_stars, "a long, b long"))
    before, now = None, state(edges)
    while now != before:
        last, edges = edges, saved(star(star(edges, larger=True), larger=False).where("a > b").distinct())
        discard(last)
        before, now = now, state(edges)
    tops = edges.select(F.col("b").alias("a"), "b")
    out = saved(edges.unionByName(tops).groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")))
    discard(edges)
    return out


def own_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each id to the smallest of its component, for every ``BLOCK`` links or so."""
    held, size = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        size += len(batch)
        if size >= BLOCK:
            yield stars(np.concatenate(held, axis=1))
            held, size = [], 0
    if size:
        yield stars(np.concatenate(held, axis=1))


def stars(links: np.ndarray) -> pa.RecordBatch:
    ids, at = np.unique(links, return_inverse=True)
    one, two = at.reshape(2, -1)
    top = np.arange(len(ids))
    while (top[one] != top[two]).any():
        low, high = np.minimum(top[one], top[two]), np.maximum(top[one], top[two])
        np.minimum.at(top, high, low)
        while (top[top] != top).any():
            top = top[top]
    moved = np.flatnonzero(top != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[top[moved]])], ["a", "b"])
