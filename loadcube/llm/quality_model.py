"""Quality classifier: a factorisation machine over hashed words, text structure and length.

Every feature has a weight and a short vector; each pair of features adds the product of
their vectors. The sum over all pairs follows in linear time from the square of the sum
minus the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadcube.llm.blocks import WHITE_SPACE, annotate, hash_words, labelled_sample, pack, split_words, sums, text_bytes

WORDS = 1 << 15
BINS = 12
# Byte classes whose share of a text is a feature: capitals, digits, white space, sentence marks, symbols, separators, !?.
CLASSES = [bytes(range(65, 91)), b"0123456789", b" \t\n\r", b".,;:", b"#*$%&<>@", b"|\\/_=~^", b"!?"]
STRUCTURE = len(CLASSES) + 5
FEATURES = WORDS + STRUCTURE * BINS
FACTORS = 8


def features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's start and the last end."""
    n = len(texts)
    data, ends = text_bytes(texts)
    size = np.maximum(np.diff(ends), 1)
    words, word_ends = split_words(texts, WHITE_SPACE)
    buckets = (hash_words(words) % np.uint64(WORDS)).astype(np.int64)
    held = np.diff(word_ends)
    keys, counts = np.unique(np.repeat(np.arange(n), held) * WORDS + buckets, return_counts=True)
    row, word = keys // WORDS, keys % WORDS
    norm = np.sqrt(np.bincount(row, counts.astype(float) ** 2, minlength=n))
    distinct = np.bincount(row, minlength=n)

    shares = []
    for members in CLASSES:
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        shares.append(np.sqrt(sums(table[data], ends) / size))
    shares.append(distinct / np.maximum(held, 1))
    echo = np.zeros(len(buckets), np.int64)
    echo[1:] = buckets[1:] == buckets[:-1]
    shares.append(np.sqrt(sums(echo, word_ends) / np.maximum(held, 1)))
    shares.append(np.minimum(size / np.maximum(held, 1) / 24, 1))
    # Length is metadata of the document: its bytes and its lines, on a logarithmic scale.
    shares.append(np.minimum(np.log2(size) / 24, 1))
    shares.append(np.minimum(np.log2(1 + sums((data == 10).astype(np.int32), ends)) / 16, 1))
    bins = np.minimum((np.array(shares).T * BINS).astype(np.int64), BINS - 1)
    structure = WORDS + np.arange(STRUCTURE) * BINS + bins

    every = np.concatenate([row, np.repeat(np.arange(n), STRUCTURE)])
    order = np.argsort(every, kind="stable")
    number = np.concatenate([word, structure.ravel()])[order]
    value = np.concatenate([counts / norm[row], np.full(n * STRUCTURE, 0.3)])[order]
    return number, value.astype(np.float32), np.concatenate([[0], np.cumsum(distinct + STRUCTURE)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, number: np.ndarray, value: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logit of each row, and the sum of its features' vectors."""
        scaled = self.vectors[number] * value[:, None]
        total = np.add.reduceat(scaled, ends[:-1]) if len(ends) > 1 else np.zeros((0, FACTORS), np.float32)
        squares = np.add.reduceat((scaled**2).sum(axis=1), ends[:-1]) if len(ends) > 1 else np.zeros(0, np.float32)
        linear = np.add.reduceat(self.weights[number] * value, ends[:-1]) if len(ends) > 1 else np.zeros(0, np.float32)
        return self.bias + linear + ((total**2).sum(axis=1) - squares) / 2, total


def fit(number: np.ndarray, value: np.ndarray, ends: np.ndarray, label: np.ndarray, epochs: int = 12) -> FactorisationMachine:
    """Train on all rows by stochastic gradient descent with a step size per feature (Adagrad)."""
    draw = np.random.default_rng(5)
    share = (label.sum() + 1) / (len(label) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), draw.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32)
    )
    if label.min(initial=1) == label.max(initial=0) or not len(label):
        return model
    seen, seen_vectors, seen_bias = np.full(FEATURES, 1e-4), np.full((FEATURES, FACTORS), 1e-4), 1e-4
    sizes = np.diff(ends)
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for rows in np.array_split(order, -(-len(order) // 64)):
            at = np.concatenate([np.arange(ends[r], ends[r + 1]) for r in rows])
            f, x, bounds = number[at], value[at], np.concatenate([[0], np.cumsum(sizes[rows])])
            logit, total = model.logits(f, x, bounds)
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label[rows]
            each = np.repeat(np.arange(len(rows)), sizes[rows])
            slope = (error[each] * x)[:, None]
            names, place = np.unique(f, return_inverse=True)
            step = np.bincount(place, slope[:, 0], minlength=len(names)) / len(rows) + 1e-5 * model.weights[names]
            turn = slope * (total[each] - model.vectors[f] * x[:, None])
            turn = np.stack([np.bincount(place, t, minlength=len(names)) for t in turn.T], axis=1) / len(rows)
            turn += 1e-4 * model.vectors[names]
            seen[names] += step**2
            seen_vectors[names] += turn**2
            seen_bias += error.mean() ** 2
            model.weights[names] -= 0.1 * step / np.sqrt(seen[names])
            model.vectors[names] -= 0.02 * turn / np.sqrt(seen_vectors[names])
            model.bias -= 0.05 * error.mean() / np.sqrt(seen_bias)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int = 1500) -> FactorisationMachine:
    """Train on at most ``most`` documents of each label; classes keep their weight in ``labels``.

    Without labels of both kinds, the model gives every text the share of label 1 (one half
    if there is none).
    """
    kinds = {r[label]: r["count"] for r in labels.where(labels[label].isin(0, 1)).groupBy(label).count().collect()}
    sample = pack(labelled_sample(docs, labels, doc_id, text, label, most))

    def extract(batches):
        for batch in batches:
            number, value, ends = features(pc.struct_field(batch.column(0), "text"))
            lists = [pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(a)) for a in (number, value)]
            yield pa.RecordBatch.from_arrays([pc.struct_field(batch.column(0), "label").cast(pa.int32()), *lists], ["label", "number", "value"])

    table = sample.mapInArrow(extract, "label int, number array<long>, value array<float>").toArrow()
    label_of = table["label"].to_numpy().astype(np.float64)
    sizes = pc.list_value_length(table["number"]).to_numpy() if len(table) else np.zeros(0, np.int64)
    number, value = (pc.list_flatten(table[c]).to_numpy() for c in ("number", "value"))
    model = fit(number, value, np.concatenate([[0], np.cumsum(sizes)]), label_of)
    # The sample holds the classes in other shares than the labels; the bias makes up for it.
    for kind, sign in ((1, 1), (0, -1)):
        model.bias += sign * float(np.log((kinds.get(kind, 0) + 1) / ((label_of == kind).sum() + 1)))
    return model


def score_quality(docs: DataFrame, text: str, model: FactorisationMachine) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found.score`` from 0 to 1. A null text counts as empty."""

    def start():
        def score(texts: pa.StringArray, _: pa.StructArray) -> list[pa.Array]:
            logit = model.logits(*features(texts))[0].astype(np.float64)
            return [pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))]

        return score

    return annotate(docs, text, T.StructType([T.StructField("score", T.DoubleType())]), start)
