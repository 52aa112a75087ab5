"""Toxicity: a bidirectional gated recurrent network with attention over windows of words.

Each word enters by what is known of it and of its character sequences, so that unseen
words with telling parts count too. All overlapping windows of a text are scored, and the
text gets the score of its worst window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadcube.llm.blocks import PUNCTUATION, annotate, hash_words, labelled_sample, mix, split_words

WINDOW, STRIDE = 32, 16
UNITS = 8
CELLS = 1 << 18
GRAMS = (3, 4, 5)
INPUTS = 1 + 2 * len(GRAMS)


def gram_cells(words: pa.StringArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of the words' sequences of ``n`` bytes, ends marked, and where each word's start."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    ends = np.frombuffer(marked.buffers()[1], np.int32, len(words) + 1, marked.offset * 4).astype(np.int64)
    data = np.append(np.frombuffer(marked.buffers()[2], np.uint8), np.zeros(n, np.uint8)).astype(np.uint64)
    size = ends[-1]
    code = np.full(size, n, np.uint64)
    for i in range(n):
        code = code * np.uint64(257) + data[i : size + i]
    keep = np.repeat(ends[1:], np.diff(ends)) - np.arange(size) >= n
    keep[ends[:-1]] = True
    return (mix(code[keep]) % np.uint64(CELLS)).astype(np.int64), (np.cumsum(keep) - 1)[ends[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Weights of the network; ``odds`` holds the evidence of words and character sequences."""

    odds: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    shift: float = 0.0

    def inputs(self, words: pa.StringArray) -> np.ndarray:
        """A row for each distinct word, after a first row for blanks."""
        rows = np.zeros((len(words) + 1, INPUTS), np.float32)
        if len(words):
            rows[1:, 0] = self.odds[(hash_words(words) % np.uint64(CELLS)).astype(np.int64)]
            for i, n in enumerate(GRAMS):
                cells, starts = gram_cells(words, n)
                known = self.odds[cells]
                rows[1:, 1 + 2 * i] = np.maximum.reduceat(known, starts)
                rows[1:, 2 + 2 * i] = np.add.reduceat(known, starts) / np.diff(np.append(starts, len(cells)))
        return rows


def run_direction(w: dict[str, np.ndarray], side: str, gates: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The hidden states of one direction, as time, window, unit. ``gates``: each word's input to the gates."""
    steps = range(windows.shape[1]) if side == "f" else range(windows.shape[1] - 1, -1, -1)
    h = np.zeros((len(windows), UNITS), np.float32)
    states = np.empty((windows.shape[1], len(windows), UNITS), np.float32)
    for t in steps:
        x, r = gates[windows[:, t]], h @ w[f"u_{side}"]
        both = sigmoid(x[:, : 2 * UNITS] + r[:, : 2 * UNITS])
        z, s = both[:, :UNITS], both[:, UNITS:]
        new = np.tanh(x[:, 2 * UNITS :] + s * r[:, 2 * UNITS :])
        if keep is not None:
            keep.append((t, h, r, z, s, new))
        h = new + z * (h - new)
        states[t] = h
    return states


def forward(w: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The logit of each window of word numbers; 0 is a blank, which gets no attention."""
    logs = {side: [] if keep is not None else None for side in "fb"}
    states = [run_direction(w, side, inputs @ w[f"w_{side}"] + w[f"b_{side}"], windows, logs[side]) for side in "fb"]
    states = np.concatenate(states, axis=2)
    weight = states @ w["attend"] + np.where(windows.T > 0, 0, -1e4).astype(np.float32)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (states * weight[:, :, None]).sum(axis=0)
    if keep is not None:
        keep.update(logs=logs, states=states, weight=weight, pooled=pooled)
    return pooled @ w["out"] + w["bias"][0]


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray, error: np.ndarray, k: dict) -> dict[str, np.ndarray]:
    g = {name: np.zeros_like(value) for name, value in w.items()}
    g["out"], g["bias"] = k["pooled"].T @ error, np.array([error.sum()])
    pooled = error[:, None] * w["out"]
    states = k["weight"][:, :, None] * pooled
    pull = k["weight"] * ((k["states"] - k["pooled"]) * pooled).sum(axis=2)
    states = states + pull[:, :, None] * w["attend"]
    g["attend"] = np.einsum("tbu,tb->u", k["states"], pull)
    for i, side in enumerate("fb"):
        back = np.zeros((len(windows), UNITS), np.float32)
        for t, h, r, z, s, new in reversed(k["logs"][side]):
            back = back + states[t][:, i * UNITS : (i + 1) * UNITS]
            fresh = back * (1 - z) * (1 - new**2)
            gate = back * (h - new) * z * (1 - z)
            reset = fresh * r[:, 2 * UNITS :] * s * (1 - s)
            x = np.concatenate([gate, reset, fresh], axis=1)
            inner = np.concatenate([gate, reset, fresh * s], axis=1)
            g[f"w_{side}"] += inputs[windows[:, t]].T @ x
            g[f"b_{side}"] += x.sum(axis=0)
            g[f"u_{side}"] += h.T @ inner
            back = back * z + inner @ w[f"u_{side}"].T
    return g


def cut(ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of the texts' word numbers, and the text of each."""
    sizes = np.diff(ends)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = ends[:-1][text] + STRIDE * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
    spots = start[:, None] + np.arange(WINDOW)
    inside = spots < ends[1:][text][:, None]
    return np.where(inside, numbers[np.minimum(spots, max(len(numbers) - 1, 0))] if len(numbers) else 0, 0), text


def read(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct words, each word's number from 1, and where each text's words start and the last end."""
    words, ends = split_words(texts, PUNCTUATION)
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64) + 1, ends


def evidence(distinct: pa.StringArray, numbers: np.ndarray, ends: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each cell the logarithm of how much likelier words of toxic texts hold it, between -1 and 1."""
    pairs = np.unique(np.repeat(np.arange(len(label)), np.diff(ends)) * (len(distinct) + 1) + numbers)
    toxic, word = label[pairs // (len(distinct) + 1)] == 1, pairs % (len(distinct) + 1) - 1
    texts_with = np.array([np.bincount(word[toxic == kind], minlength=len(distinct)) for kind in (False, True)])
    held = np.zeros((2, CELLS))
    parts = [((hash_words(distinct) % np.uint64(CELLS)).astype(np.int64), np.arange(len(distinct)))]
    for cells, starts in parts + [gram_cells(distinct, n) for n in GRAMS]:
        for kind in (0, 1):
            held[kind] += np.bincount(cells, np.repeat(texts_with[kind], np.diff(np.append(starts, len(cells)))), CELLS)
    share = (held + 1) / (texts_with.sum(axis=1)[:, None] + 2)
    sure = held.sum(axis=0) / (held.sum(axis=0) + 5)
    return (np.clip(np.log(share[1] / share[0]) / 3, -1, 1) * sure).astype(np.float32)


def fit(texts: pa.StringArray, label: np.ndarray, epochs: int = 12) -> Network:
    """Train on the most suspect window of each text, and on one more of each text that isn't toxic."""
    distinct, numbers, ends = read(texts)
    draw = np.random.default_rng(3)
    net = Network(evidence(distinct, numbers, ends, label))
    small = lambda *shape: (draw.normal(0, 0.3, shape)).astype(np.float32)
    for side in "fb":
        net.weights |= {f"w_{side}": small(INPUTS, 3 * UNITS), f"u_{side}": small(UNITS, 3 * UNITS), f"b_{side}": np.zeros(3 * UNITS, np.float32)}
    net.weights |= {"attend": small(2 * UNITS), "out": small(2 * UNITS), "bias": np.zeros(1, np.float32)}
    w = net.weights
    # The network sees each half of the texts with evidence from the other half, as it will see new texts.
    half = draw.permutation(len(label)) % 2
    inputs = []
    for other in (1, 0):
        told = half == other
        rows = np.repeat(told, np.diff(ends))
        odds = evidence(distinct, numbers[rows], np.concatenate([[0], np.cumsum(np.diff(ends)[told])]), label[told])
        inputs.append(Network(odds).inputs(distinct))
    inputs = np.concatenate(inputs)
    windows, text = cut(ends, numbers)
    if not len(windows):
        return None
    windows = np.where(windows > 0, windows + half[text][:, None] * (len(distinct) + 1), 0)
    suspect = np.maximum(inputs, 0).sum(axis=1)[windows].max(axis=1) + 1e-3 * draw.random(len(windows))
    worst = np.lexsort((-suspect, text))
    worst = worst[np.unique(text[worst], return_index=True)[1]]
    chosen = np.concatenate([worst, draw.permutation(np.flatnonzero(label[text] == 0))[: len(worst)]])
    target = label[text[chosen]].astype(np.float32)
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(chosen)), -(-len(chosen) // 64)):
            keep: dict = {}
            used, part = np.unique(np.append(0, windows[chosen[rows]]), return_inverse=True)
            seen, part = inputs[used], part[1:].reshape(-1, WINDOW)
            error = ((sigmoid(forward(w, seen, part, keep)) - target[rows]) / len(rows)).astype(np.float32)
            step += 1
            for name, slope in gradients(w, seen, part, error, keep).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                w[name] = (w[name] - 0.01 * move).astype(np.float32)
    # Move the scores so that one half separates the training texts best.
    top = np.full(len(label), -30.0)
    np.maximum.at(top, text, forward(w, inputs, windows))
    order = np.argsort(top)
    wrong = np.cumsum(label[order] == 1) + (label == 0).sum() - np.cumsum(label[order] == 0)
    best = np.flatnonzero(wrong == wrong.min())
    at = best[len(best) // 2]
    net.shift = float(top[order[at]] + top[order[min(at + 1, len(order) - 1)]]) / 2
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int = 1500) -> Network | None:
    """Train on at most ``most`` documents of each label; ``None`` if a label has no documents or no text has a word."""
    table = labelled_sample(docs, labels, doc_id, text, label, most).select("text", "label").toArrow()
    label_of = table["label"].to_numpy()
    texts = table["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    return fit(texts.cast(pa.string()), label_of) if len(set(label_of.tolist())) == 2 else None


def score_toxicity(docs: DataFrame, text: str, net: Network | None) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found.score`` from 0 to 1.

    A text that is null or has no words gets 0, and so does every text without a network.
    """

    def start():
        def score(texts: pa.StringArray, _: pa.StructArray) -> list[pa.Array]:
            top = np.full(len(texts), -np.inf)
            distinct, numbers, ends = read(texts)
            if net and len(numbers):
                inputs = net.inputs(distinct)
                windows, row = cut(ends, numbers)
                for a in range(0, len(windows), 8192):
                    np.maximum.at(top, row[a : a + 8192], forward(net.weights, inputs, windows[a : a + 8192]) - net.shift)
            return [pa.array(sigmoid(np.clip(top, -700, 700)) * np.isfinite(top))]

        return score

    return annotate(docs, text, T.StructType([T.StructField("score", T.DoubleType())]), start)
