"""Vector codes against plain Lloyd rounds over lists, with odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from geostream.llm import vector_codes

KIND = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """Code and error of each vector and the codebooks, one number at a time."""
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p]), []).append(v[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else old for e, old in enumerate(books[p])]
    codes = {}
    for i, v in cut.items():
        found = [nearest(v[p], books[p]) for p in range(parts)]
        codes[i] = "".join(f"{e:02x}" for e in found), sum(far(v[p], books[p][e]) for p, e in enumerate(found))
    return codes, books


@pytest.mark.parametrize("scale", [1.0, 1_500.0])  # the larger numbers need whole-number distances
def test_equals_plain_rounds(spark, scale):
    r = np.random.default_rng(3)
    vectors = [(i, (r.normal(size=12) * scale).astype(np.float32).tolist()) for i in range(120)]
    vectors += [(i, vectors[i % 5][1]) for i in range(120, 160)]  # repeated vectors
    df = spark.createDataFrame([(i, v, i % 3) for i, v in vectors], KIND).repartition(3)
    coded, books = vector_codes.encode_vectors(df, entries=16, rounds=3)
    codes, plain = plain_codes(vectors, 4, 16, 3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == codes
    assert books.tolist() == plain


def test_odd_vectors(spark):
    good = [0.5, -0.25, 0.0, 1.0]
    rows = [(1, good, 1), (1, good, None), (2, None, 1), (3, [], 1), (4, [1.0, None, 1.0, 1.0], 1), (5, [float("nan")] * 4, 1), (6, [float("inf")] * 4, 1), (7, [1.0] * 8, 1), (None, good, 2), (9, [3e38, 0.0, 0.0, 0.0], 1)]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, KIND))
    got = sorted((r["vec_id"] or 0, r["label"] or 0, r["error"]) for r in coded.collect())
    assert got == [(0, 2, 0), (1, 0, 0), (1, 1, 0), (9, 1, 0)]
    assert books.shape == (4, 4, 1)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 3, 1)], KIND))


def test_table_without_vectors(spark):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([], KIND))
    assert coded.count() == 0 and coded.columns == ["vec_id", "label", "code", "error"] and books.size == 0


def test_only_moving_parts_are_shuffled(spark, capsys):
    found = spark.createDataFrame([(i, 0, [i], 1, i % 2) for i in range(20)], "row bigint, position int, part array<int>, entry int, next int")
    members = vector_codes.next_members(found)
    assert sorted((r["row"], r["entry"]) for r in members.collect()) == [(i, i % 2) for i in range(20)]
    members.explain()
    plan = capsys.readouterr().out
    stay, leave = plan.split(":- ")[1].split("+- Exchange hashpartitioning")
    assert "Exchange" not in stay and "next" in stay and "NOT" in leave
