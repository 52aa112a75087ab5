"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1. A letter trigram is the product of its
letters' vectors, each rotated by its place; a text is the sum of its trigrams; a language
is the sum of its texts, each at length 1. A text gets the language with the nearest
profile by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcube.llm.blocks import annotate

UNKNOWN = "und"
# Code points share this many letter vectors; blanks and other non-letters use the first.
LETTERS = 4096
FOUND = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def letter_codes() -> np.ndarray:
    """For each code point the number of its lower-case letter's vector; 0 if it is no letter."""
    points = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x30000)]
    lower = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in points])
    return np.where(lower > 0, 1 + lower % (LETTERS - 1), 0).astype(np.int64)


class Profiles:
    """Turns texts into vectors of length 1."""

    def __init__(self, dimensions: int):
        signs = np.random.default_rng(7).integers(0, 2, (LETTERS, dimensions), dtype=np.int8) * 2 - 1
        self.places = [np.roll(signs, place, axis=1) for place in range(3)]
        self.codes = letter_codes()

    def vectors(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """A vector for each text, and whether the text has a letter."""
        out = np.zeros((len(texts), self.places[0].shape[1]), np.float32)
        lettered = np.zeros(len(texts), bool)
        for start in range(0, len(texts), 128):
            keys, rows = [], []
            for row, text in enumerate(texts[start : start + 128].to_pylist()):
                points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                codes = np.concatenate([[0], self.codes[np.minimum(points, len(self.codes) - 1)], [0]])
                codes = codes[(codes > 0) | (np.roll(codes, 1) > 0)]
                if not codes.any():
                    continue
                lettered[start + row] = True
                codes = np.concatenate([[0], codes])
                keys.append((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:])
                rows.append(np.full(len(keys[-1]), row))
            if not keys:
                continue
            grams, place = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.bincount(np.concatenate(rows) * len(grams) + place, minlength=128 * len(grams))
            counts = counts.reshape(128, -1)[: len(texts) - start].astype(np.float32)
            for part in range(0, len(grams), 8192):
                g = grams[part : part + 8192]
                a, b, c = self.places
                bound = a[g // LETTERS**2] * b[g // LETTERS % LETTERS] * c[g % LETTERS]
                out[start : start + 128] += counts[:, part : part + 8192] @ bound.astype(np.float32)
        length = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.maximum(length, 1e-9), lettered


def learn_profiles(
    docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int = 400, dimensions: int = 1024
) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and their profiles.

    Learns from at most ``per_language`` texts of each language, those with the smallest
    hash of their id. Rows without text or language teach nothing; a table without any
    gives no languages.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    sample = rows.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"]).dropDuplicates(["id", "lang"])

    def bundle(key: tuple, table: pa.Table) -> pa.Table:
        vectors, _ = Profiles(dimensions).vectors(table.column("text").combine_chunks())
        return pa.table({"lang": [key[0].as_py()], "profile": pa.array([vectors.sum(axis=0)], pa.list_(pa.float32()))})

    learned = sample.groupBy("lang").applyInArrow(bundle, "lang string, profile array<float>").collect()
    learned = sorted((row for row in learned if any(row.profile)), key=lambda row: row.lang)
    profiles = np.array([row.profile for row in learned], np.float32).reshape(len(learned), dimensions)
    return [row.lang for row in learned], profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, text: str, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found.lang_pred`` and ``found.score``.

    The score is the cosine with the nearest profile, 0 at least. A text that is null or
    has no letter gets ``und`` and 0, as does every text if no language was learned. Ties
    go to the language that sorts first.
    """

    def start():
        model = Profiles(profiles.shape[1])
        names = np.array([*languages, UNKNOWN], object)

        def score(texts: pa.StringArray, _: pa.StructArray) -> list[pa.Array]:
            vectors, lettered = model.vectors(texts)
            near = np.column_stack([vectors @ profiles.T, np.full(len(texts), -2.0)])
            best = np.where(lettered, near.argmax(axis=1), len(languages))
            cosine = np.clip(near[np.arange(len(texts)), best], 0, 1)
            return [pa.array(names[best], pa.string()), pa.array(cosine, pa.float64())]

        return score

    return annotate(docs, text, FOUND, start)
