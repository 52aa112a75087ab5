"""Shuffle rows into shards of exact size with a hypergeometric communication matrix.

A uniform shuffle sends a known number of rows from each partition to each shard. The
numbers are drawn first; each partition then permutes its rows and sends them, and each
shard permutes what it got.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.llm.blocks import pack, saved

# Rows that are ordered at once in a shard. They carry their texts.
RUN_ROWS = 5_000
# ``monotonically_increasing_id`` counts the rows of a partition in so many bits.
PLACE_BITS = 33


def hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good, for populations of any size.

    The distribution is inverted. Values further than ``5 * sqrt(n)`` from the mean have a
    probability below 1e-21 together, less than a random double can tell from 0.
    """
    mean, reach = n * good // max(good + bad, 1), 5 * math.isqrt(n) + 5
    k = np.arange(max(0, n - bad, mean - reach), min(good, n, mean + reach) + 1, dtype=np.float64)
    # Each value's probability follows from the one before.
    steps = np.log((good - k[:-1]) / k[1:]) + np.log((n - k[:-1]) / (bad - n + k[1:]))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(below, draw.random() * below[-1], side="right")])


def communication_matrix(held: np.ndarray, room: np.ndarray, seed: list[int]) -> np.ndarray:
    """How many rows each partition sends to each shard in a uniform shuffle.

    Row ``i`` sums to ``held[i]`` and column ``j`` to ``room[j]``; the two have the same total.
    """
    draw, left = np.random.default_rng(seed), np.array(room, np.int64)
    matrix = np.zeros((len(held), len(left)), np.int64)
    for i, n in enumerate(held):
        rest = left.sum()
        for j, free in enumerate(left):
            rest -= free
            matrix[i, j] = hypergeometric(draw, int(free), int(rest), int(n))
            n -= matrix[i, j]
        left -= matrix[i]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Each row of ``df`` as ``doc``, with its ``shard`` and its ``slot`` in the shard.

    Shard sizes differ by one row at most; slots count from 0 without gaps. Every order of
    the rows is equally likely, whatever they hold, so repeated rows spread like others. An
    empty table gives no rows.

    The rows are numbered and written first, so that a task that runs again places them alike.
    """
    # The upper bits of a row's number are its partition, the lower ones its place there.
    rows = saved(pack(df).withColumn("number", F.monotonically_increasing_id()), "zstd")
    counts = rows.groupBy(F.shiftright("number", PLACE_BITS).alias("part")).count().collect()
    held = np.zeros(max((row.part for row in counts), default=0) + 1, np.int64)
    for row in counts:
        held[row.part] = row["count"]
    total = int(held.sum())
    sizes = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)
    # Neighbouring partitions form groups. The matrix of the groups is drawn here, and each
    # task draws that of its own group, so neither grows with the square of the table.
    width = int(np.ceil(np.sqrt(len(held))))
    groups = np.add.reduceat(held, np.arange(0, len(held), width))
    between = communication_matrix(groups, sizes, [seed])

    def draw_places(part: int) -> tuple[np.ndarray, np.ndarray]:
        """The shard of each row of a partition, and a random number that orders it there."""
        group, member = divmod(part, width)
        own = communication_matrix(held[group * width : (group + 1) * width], between[group], [seed, group])[member]
        draw = np.random.default_rng([seed, group, member])
        return draw.permutation(np.repeat(np.arange(shards, dtype=np.int32), own)), draw.integers(0, 2**62, held[part])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = None
        for batch in batches:
            number = batch.column("number").to_numpy()
            parts, places = number >> PLACE_BITS, number & ((1 << PLACE_BITS) - 1)
            shard, order = np.zeros(len(number), np.int32), np.zeros(len(number), np.int64)
            for part in np.unique(parts).tolist():
                if part != drawn:
                    drawn, (targets, orders) = part, draw_places(part)
                here = parts == part
                shard[here], order[here] = targets[places[here]], orders[places[here]]
            yield batch.append_column("shard", pa.array(shard)).append_column("order", pa.array(order))

    # A shard is ordered in runs, cut by the random order; a run starts where the one before ends.
    runs = total // shards // RUN_ROWS + 1

    def place(numbered: DataFrame) -> DataFrame:
        shape = T.StructType([*numbered.schema, T.StructField("shard", T.IntegerType()), T.StructField("order", T.LongType())])
        return numbered.mapInArrow(send, shape).withColumn("run", F.floor(F.col("order") / F.lit(2.0**62) * runs).cast("long"))

    lengths = place(rows.select("number")).groupBy("shard", "run").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = lengths.select("shard", "run", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("order")) - 1
    placed = place(rows).withColumn("within", within).join(starts, ["shard", "run"])
    return placed.select("doc", "shard", (F.col("start") + F.col("within")).alias("slot"))
