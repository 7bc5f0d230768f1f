"""Decontamination, near duplicates, mixing and sharding against brute force, with odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from geostream.llm import decontamination, mixing, sharding, simhash

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def greedy_tiles(text: list[str], item: list[str], k: int) -> int:
    """Covered words of the item, by the textbook: mark the longest common unmarked run until it is below k."""
    marked_t, marked_i = set(), set()
    while True:
        best = (0, 0, 0)
        for i, j in itertools.product(range(len(text)), range(len(item))):
            n = 0
            while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and i + n not in marked_t and j + n not in marked_i:
                n += 1
            best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < k:
            return len(marked_i)
        marked_t |= set(range(i, i + n))
        marked_i |= set(range(j, j + n))


@pytest.mark.parametrize("seed", range(40))
def test_tiling_matches_the_textbook(seed):
    r = random.Random(seed)
    item, text = ([r.choice("abc") for _ in range(n)] for n in (r.randint(2, 14), r.randint(2, 25)))
    index = decontamination.ItemIndex([(7, " ".join(item))], 2)
    got = index.matches(" ".join(text), 0.0)
    want = greedy_tiles(text, item, 2)
    assert (round(got[0][1] * len(item)) if got else 0) == want


def test_leaks_in_any_order_of_passages(spark):
    words = ITEM.split()
    docs = [(1, f"before {ITEM.upper()}! after"), (2, " ".join([*words[6:], "x", *words[:6]])), (3, " ".join(words[:5])), (4, " ".join(reversed(words))), (5, None), (6, ""), (1, ITEM), (None, ITEM)]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, leaks int")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, None), (None, ITEM), (12, "too short")], "item_id bigint, text string")
    found = decontamination.find_leaks(df, items)
    assert sorted((r["doc_id"] or 0, r["item_id"], r["n_tiles"]) for r in found.collect()) == [(0, 10, 1), (1, 10, 1), (1, 10, 1), (2, 10, 2)]
    for block_bytes in (1_000_000, 40):  # one block, and several
        kept = decontamination.drop_leaking(df, items, block_bytes=block_bytes)
        assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6]
    assert decontamination.find_leaks(df, items.limit(0)).count() == 0
    assert decontamination.drop_leaking(df, items.limit(0)).count() == len(docs)


def plain_simhash(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "  ", "One", "one TWO", "a b c", "É é x Y z z z z", "a b c d e f g a b c d"])
def test_fingerprints_match_plain_python(text):
    assert simhash.simhash(text.encode(), 3) == plain_simhash(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_bits_within_the_radius(radius):
    masks = simhash.covering_masks(radius)
    assert all(any(not m & sum(1 << b for b in bits) for m in masks) for bits in itertools.combinations(range(64), radius))


def reachable(prints: list[int], radius: int) -> dict[int, int]:
    """Smallest fingerprint (as signed) that each reaches."""
    own = np.unique(np.array(prints, np.int64))
    near = np.bitwise_count(own[:, None].view(np.uint64) ^ own[None].view(np.uint64)) <= radius
    low = own.copy()
    while True:
        new = np.where(near, low[None], np.iinfo(np.int64).max).min(axis=1)
        if (new == low).all():
            return dict(zip(own.tolist(), low.tolist()))
        low = new


@pytest.mark.parametrize("bucket_rows", [200_000, 20])
def test_groups_match_brute_force_with_large_buckets(spark, bucket_rows):
    r = random.Random(3)
    flip = lambda x, n: x ^ sum(1 << b for b in r.sample(range(64), n))
    centre = r.getrandbits(64)
    prints = [0, 0, *(r.getrandbits(64) for _ in range(100)), *(flip(centre, r.randint(0, 4)) for _ in range(150))]
    prints += [flip(p, 3) for p in prints[2:40]]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    got = {r["fp"]: r["component"] for r in simhash.near_groups(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 3, bucket_rows).collect()}
    assert {p: got.get(p, p) for p in set(signed)} == reachable(signed, 3)


def test_one_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"w{i % 97}x{i}" for i in range(400))
    docs = [(5, text), (3, text + " end"), (3, text + " end"), (None, text), (8, "other words here and there"), (9, None), (10, ""), (8, text.upper())]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, fp string")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"], (r["text"] or "")[:5]) for r in kept.collect()) == [(3, text[:5]), (8, "other"), (9, "")]
    classes = simhash.near_duplicate_classes(df).collect()
    assert len(classes) == len(docs) and {r["component_id"] for r in classes} == {3, 8, 9}
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("group_rows", [5_000, 40])
def test_mix_stays_within_a_block_of_the_targets(spark, group_rows):
    sources = {"a": 900, "b": 300, "c": 40, None: 130}
    rows = [(i, s, 1) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    df = spark.createDataFrame([*rows, (None, "a", 1), (5, "a", 1)], "doc_id bigint, source string, mix int")
    weights = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("c", 1.0), ("absent", 9.0), (None, 1.0)], "source string, weight double")
    out = mixing.mix(df, "m", weights=weights, block_rows=10, cycle=70, group_rows=group_rows).select("source", "m.*").collect()
    assert len(out) == len(rows) + 2 and len({(r["slot"], r["place"]) for r in out}) == len(out)
    share = {"a": 3 / 7, "b": 2 / 7, "c": 1 / 7, None: 1 / 7}
    for source, w in share.items():
        slots = sorted({r["slot"] for r in out if r["source"] == source})
        for had, slot in enumerate(slots):  # before and after its slot
            assert abs(had - w * slot) < 1 and abs(had + 1 - w * (slot + 1)) < 1
    ordered = mixing.in_mixed_order(df, weights=weights)
    assert ordered.columns == df.columns and ordered.count() == len(out)
    assert mixing.mix(df.limit(0)).count() == 0


def _worst_deviation(slots, weight):
    """How far a source that gets these slots is from its share, at most, before and after each of them."""
    return max(max(abs(had - weight * s), abs(had + 1 - weight * (s + 1))) for had, s in enumerate(sorted(slots)))


@pytest.mark.parametrize("weights", [
    [1 / 3] + [2 / 3 / 4999] * 4999,
    [1 / (3 + k * 0.7713) for k in range(20)],
], ids=["5000 sources", "20 uneven weights"])
def test_sources_keep_their_weights_over_a_million_rows(spark, weights):
    share = [w / sum(weights) for w in weights]
    rows = [(f"s{i}", w, max(1, round(w * 15_000))) for i, w in enumerate(share)]
    parts, whole, n_slots = mixing.source_parts(spark.createDataFrame(rows, "source string, weight double, blocks long"))
    slots = {}
    for r in mixing.pfair_slots(parts, whole, n_slots).collect():
        slots.setdefault(r["source"], []).append(r["slot"])
    assert sorted(s for own in slots.values() for s in own) == list(range(n_slots))
    assert all(len(slots[name]) >= blocks for name, _, blocks in rows)
    assert max(_worst_deviation(slots[f"s{i}"], w) for i, w in enumerate(share)) < 1


def test_odd_weights_count_as_the_smallest(spark):
    odd = [("a", 1.0), ("b", None), ("c", float("nan")), ("d", -2.0), ("e", float("inf")), ("f", 0.0)]
    parts, whole, _ = mixing.source_parts(spark.createDataFrame([(s, w, 5) for s, w in odd], "source string, weight double, blocks long"), 100)
    got = {r["source"]: r["parts"] for r in parts.collect()}
    assert sum(got.values()) == whole and got.pop("a") >= 99 and set(got.values()) == {1}


def test_mix_plan_has_no_python(spark):
    df = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"))
    assert "Python" not in mixing.mix(df)._jdf.queryExecution().toString()


def test_shards_are_even_whole_and_repeatable(spark, scratch):
    rows = [(i, "t" * (i % 50)) for i in range(1_003)] + [(None, None), (7, ""), (7, "")]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id bigint, text string, shard string")
    runs = []
    for n in range(2):
        out = sharding.write_shards(df, f"{scratch}/{n}", shards=7, bucket_bytes=5_000).collect()
        sizes = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(7)}
        assert all(x == list(range(len(x))) for x in sizes.values())
        assert max(map(len, sizes.values())) - min(map(len, sizes.values())) <= 1
        runs.append(sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "", r["shard"], r["slot"]) for r in out))
    assert runs[0] == runs[1]
    assert sorted(r[:2] for r in runs[0]) == sorted((i if i is not None else -1, t or "") for i, t in rows)
    order = [r[0] for r in sorted(runs[0], key=lambda r: r[2:])]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    assert sharding.write_shards(df.limit(0), f"{scratch}/none").count() == 0
    assert sharding.write_shards(df.limit(3), f"{scratch}/few").count() == 3


def test_shards_keep_the_order_of_stored_rows(spark, scratch):
    spark.range(1_000).select(F.col("id").alias("doc_id"), F.lit("text " * 20).alias("text"), F.lit(1).alias("place")).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/in")
    docs = spark.read.parquet(f"{scratch}/in")
    for parts in (10_000, 3):  # a task for each bucket, and several buckets a task
        sharding.MOST_PARTS, before = parts, sharding.MOST_PARTS
        try:
            got = sharding.write_shards(docs, f"{scratch}/out{parts}", shards=5, keep_order=True, bucket_bytes=11_600).orderBy("shard", "slot").collect()
        finally:
            sharding.MOST_PARTS = before
        ids = [r["doc_id"] for r in got]
        assert sorted(ids) == list(range(1_000)) and ids != sorted(ids)
        assert max(abs(i - at) for at, i in enumerate(ids)) <= 100  # nobody leaves its bucket of 100 rows
        assert [r["slot"] for r in got] == list(range(200)) * 5


def test_several_buckets_in_a_task_hold_all_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "MOST_PARTS", 2)
    docs = spark.createDataFrame([(i, None if i % 5 == 0 else "x" * (i % 90)) for i in range(500)], "doc_id bigint, text string")
    got = sharding.write_shards(docs, f"{scratch}/shards", shards=3, bucket_bytes=1_000).orderBy("shard", "slot").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(500))
    assert [(r["shard"], r["slot"]) for r in got] == [(s, k) for s, n in enumerate([167, 167, 166]) for k in range(n)]


@pytest.mark.parametrize("seed", range(40))
def test_tiles_by_length_are_the_same(seed):
    r = random.Random(seed)
    item, text = (np.array([r.choice([1, 2, 3]) for _ in range(n)], np.uint64) for n in (r.randint(2, 20), r.randint(2, 40)))
    pairs = [(i, j) for i in range(len(text) - 1) for j in range(len(item) - 1) if (text[i : i + 2] == item[j : j + 2]).all()]
    want = decontamination.tiles(*np.array(pairs, np.int64).reshape(-1, 2).T, 2, len(item)) if pairs else []
    assert decontamination.tiles_by_length(text, item, 2) == want


def test_short_items_and_scripts_without_blanks(spark):
    items = spark.createDataFrame([(1, "Prague spring"), (2, "yes"), (None, "unnamed test item here"), (3, "日本の首都は東京です")], "item_id bigint, text string")
    docs = [(1, "In the Prague Spring of 1968"), (2, "yes, of course"), (3, "Yes!"), (4, "an unnamed test item here"), (5, "問題：日本の首都は東京です。"), (6, "spring in Prague")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(df, items).collect()) == [(1, 1), (3, 2), (5, 3)]
    assert sorted(r["doc_id"] for r in decontamination.drop_leaking(df, items).collect()) == [2, 6]


def test_repetitive_texts_finish():
    item = "again " * 1_600
    found = decontamination.ItemIndex([(1, item)], 5).matches("again " * 1_000_000, 0.5)
    assert found == [(1, 1.0, 1, 1_600)]
