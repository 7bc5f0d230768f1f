"""Importance resampling against a plain version, with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geostream.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text: str | None, most: int) -> list[int]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) for k in range(1, most + 1) for i in range(len(words) - k + 1)]


def plain_resample(docs, target, most, buckets, least, percent, seed):
    found = {i: [c % buckets for c in plain_features(t, most)] for i, t in docs}
    s = Counter(b for x in found.values() for b in x)
    t = Counter(c % buckets for x in target for c in plain_features(x, most))
    n_s, n_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets))))
    rows = {}
    for i, text in docs:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found[i]))
        rows[i] = [len(found[i]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    enough = [i for i, x in docs if len(plain_features(x, 1)) >= least]
    drawn = sorted(enough, key=lambda i: (-rows[i][2], i))[: len(enough) * percent // 100]
    return {i: (*r, drawn.index(i) + 1 if i in drawn else None) for i, r in rows.items()}


@pytest.mark.parametrize("most", [1, 3])
def test_equals_a_plain_version(spark, most):
    texts = ["Ein Haus, ein HAUS — größer als 3 Häuser!", None, "", "  ... ", "a", "a b", "naïve\u0085x y 日本語 a_b", "x" * 5_000 + " y", "one two three " * 40]
    docs = list(enumerate(texts + [f"word{i % 7} one w{i} two" * (1 + i % 3) for i in range(60)]))
    target = ["one two three", None, "größer two"]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, rank int").repartition(3)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    options = dict(most_words=most, buckets=97, least_words=3, percent=30, seed=5)
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.resample(df, aim, **options).collect()}
    assert got == plain_resample(docs, target, most, 97, 3, 30, 5)


def test_words_cut_over_several_blocks(monkeypatch):
    texts = [b"alpha beta Gamma alpha " * 20, b"", b"delta", "été beta".encode()]
    want = [resampling.text_features(texts, 2, size) for size in (10_000_000, 7, 50)]
    for got in want[1:]:
        assert all((a == b).all() for a, b in zip(got, want[0]))
    assert want[0][2].tolist() == [80, 0, 1, 2]


def test_crc_of_joined_texts():
    pairs = [(b"", b"x"), (b"abc", b""), (b"one ", b"two" * 1_000), ("ü".encode(), b"\0\0")]
    crc = lambda k: np.array([zlib.crc32(p[k]) for p in pairs], np.uint32)
    got = resampling.joined_crc(crc(0), crc(1), np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_odd_tables(spark):
    kind = "doc_id bigint, text string"
    empty = spark.createDataFrame([], kind)
    assert resampling.resample(empty, empty).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], kind)
    got = resampling.resample(rows, empty, percent=100).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [None, 1, 2, 3] and len({r["weight"] for r in got if r["rank"]}) == 1


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, " ".join(f"{'law' if i % 10 == 0 else 'sport'}{(i * 7 + j) % 50}" for j in range(40))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(f"law{j}" for j in range(50)),)], "text string")
    got = resampling.resample(spark.createDataFrame(docs, "doc_id bigint, text string"), target)
    assert {r["doc_id"] % 10 for r in got.where(F.col("rank").isNotNull()).collect()} == {0}
