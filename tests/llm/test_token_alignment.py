"""Aligned tokens against a plain reading with the tokenizer libraries. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

from loadcube.llm import token_alignment

draw = random.Random(3)
PARTS = ["the", "House's", "é", "日本語", "12345", "  ", "\n", " \n x", "\t", "<|endoftext|>", "<s>", "😀", "x" * 300, "\x1c", "　", "don't", "...", "\r\n\r\n", "\0"]


def brute_force(rows, folder):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level pieces write each byte as one character; single bytes tell which.
    plain = sorted(ByteLevel.alphabet(), key=ord)
    printable = {ord(c): c for c in plain if ord(c) < 256}
    shifted = iter(c for c in plain if ord(c) >= 256)
    byte_of = {(printable[n] if n in printable else next(shifted)): n for n in range(256)}

    def size_b(i):
        return 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())

    held, docs = [], defaultdict(set)
    for n, text in enumerate(rows):
        groups = []
        if text:
            ids_a = a.encode(f" {text}", add_special_tokens=False).ids
            ids_b = b.encode(text)
            joined = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b)
            assert bytes(byte_of[c] for i in ids_a for c in a.id_to_token(i)) == f" {text}".encode()
            if joined == f" {text}".encode():
                ends_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist()
                ends_b = np.cumsum([size_b(i) for i in ids_b]).tolist()
                last = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    groups.append([[i for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))])
                    last = end
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        for pair in links:
            docs[pair].add(n)
        held.append((groups, links))
    highest = Counter()
    for (x, _), of in docs.items():
        highest[x] = max(highest[x], len(of))
    out = []
    for n, (groups, links) in enumerate(held):
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        best = sum(times for pair, times in links.items() if len(docs[pair]) == highest[pair[0]])
        total = sum(times * len(docs[pair]) for pair, times in links.items())
        out.append((n, *sizes, len(groups), links.total(), hashlib.sha256(listed.encode()).hexdigest() if groups else "", best, total))
    return out


def test_alignment_matches_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["".join(draw.choice([" ", " ", "", *PARTS]) + draw.choice(PARTS) for _ in range(draw.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "  a", "a ", "one▁piece here", "▁", "same words here"] + ["same words here"] * 40 + ["the house " * 4000]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], "doc_id long, text string, found string, block string").repartition(4)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    got = token_alignment.align(docs, "text", *files)
    assert sorted(tuple(r) for r in got.select("doc.doc_id", "found.*").collect()) == brute_force(texts, folder)
    assert token_alignment.align(docs.limit(0), "text", *files).count() == 0


def test_bitmaps_are_read_back():
    for n in (1, 15, 16, 1000, 1 << 16):
        for share in (0, 0.01, 0.5, 1):
            places = np.flatnonzero(np.random.default_rng(n).random(n) < share)
            assert token_alignment.members(token_alignment.compress(places, n)).tolist() == places.tolist()
