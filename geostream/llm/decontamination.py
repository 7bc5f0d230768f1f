"""Benchmark decontamination by greedy string tiling.

A text leaks a test item if passages of the item cover most of it, in whatever
order they appear. Seeds of a few words that text and item share are found by
their Karp-Rabin hashes. From them the longest common passage is marked first,
then the longest of what is left, until no unmarked passage of seed length
remains. The marked share of the item decides.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.session import shared_root
from geostream.sources.tables import read_table

SEED_WORDS = 5
LEAST_COVERAGE = 0.5
#: Test items are matched in blocks of about so many bytes of text, one block in memory at a time.
BLOCK_BYTES = 32_000_000
#: With more seed matches than this between a text and an item, tiles are searched by length instead.
MOST_MATCHES = 1_000_000
#: Scripts without blanks between words (Thai to Khmer, kana, Chinese characters): each character is a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORDS = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MATCHES = "array<struct<item_id:bigint,coverage:double,n_tiles:int,longest:int>>"


def rolling(ids: np.ndarray, k: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``k`` numbers."""
    total = np.zeros(max(0, len(ids) - k + 1), np.uint64)
    for j in range(k):
        total = total * _BASE + ids[j : j + len(total)]
    return total


def tiles(at_text: np.ndarray, at_item: np.ndarray, k: int, n_item: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seed matches: (text position, item position, words) of each tile, longest first.

    ``at_text`` and ``at_item`` are where seeds of ``k`` equal words start. Ties
    go to the earlier position in the text, then in the item.
    """
    shift = at_text - at_item
    order = np.lexsort((at_text, shift))
    t, d = at_text[order], shift[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(t) != 1) | (np.diff(d) != 0)]))
    runs = np.diff(np.append(first, len(t)))
    heap = [(-int(n) - k + 1, int(t[f]), int(t[f] - d[f])) for f, n in zip(first, runs)]
    heapq.heapify(heap)
    used_text: set[int] = set()
    used_item = np.zeros(n_item, bool)
    found = []
    while heap:
        n, i, j = heapq.heappop(heap)
        n = -n
        free = [not used_item[j + x] and i + x not in used_text for x in range(n)]
        if all(free):
            used_item[j : j + n] = True
            used_text.update(range(i, i + n))
            found.append((i, j, n))
            continue
        start = 0
        for x, ok in enumerate([*free, False]):  # what is left of a match that an earlier tile cut
            if not ok:
                if x - start >= k:
                    heapq.heappush(heap, (start - x, i + start, j + start))
                start = x + 1
    return found


def tiles_by_length(text: np.ndarray, item: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The same tiles as :func:`tiles`, without a list of all seed matches.

    The longest passage that both still have unmarked is found by halving its
    length, with one Karp-Rabin hash for each window. Repetitive texts have far
    more seed matches than tiles.
    """
    sides = []
    for ids in (text, item):
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(ids), _BASE)))
        inverse = np.cumprod(np.append(np.uint64(1), np.full(len(ids), np.uint64(pow(int(_BASE), -1, 1 << 64)))))
        sums = np.append(np.uint64(0), np.cumsum(ids * powers[:-1], dtype=np.uint64))
        sides.append((ids, sums, inverse, np.zeros(len(ids), bool)))

    def windows(side, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked windows of ``n`` words."""
        ids, sums, inverse, used = side
        marked = np.append(0, np.cumsum(used))
        free = np.flatnonzero(marked[n:] == marked[:-n])
        return free, (sums[free + n] - sums[free]) * inverse[free]

    def first_match(n: int) -> tuple[int, int] | None:
        (at_text, a), (at_item, b) = windows(sides[0], n), windows(sides[1], n)
        for i in np.flatnonzero(np.isin(a, b)):
            for j in np.flatnonzero(b == a[i]):
                if (text[at_text[i] : at_text[i] + n] == item[at_item[j] : at_item[j] + n]).all():
                    return int(at_text[i]), int(at_item[j])
        return None

    found, most = [], min(len(text), len(item))
    while most >= k:
        low, high, match = k, most, None
        while low <= high:
            n = (low + high) // 2
            at = first_match(n)
            if at:
                match, low = (*at, n), n + 1
            else:
                high = n - 1
        if not match:
            break
        i, j, most = match
        found.append(match)
        sides[0][3][i : i + most] = True
        sides[1][3][j : j + most] = True
    return found


class ItemIndex:
    """Seeds of a block of test items, looked up by hash. An item shorter than a seed is a seed of its own."""

    def __init__(self, items: list[tuple[int, str]], k: int) -> None:
        self.vocabulary: dict[str, int] = {}
        texts = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _WORDS.findall(t.lower())], np.uint64) for _, t in items]
        by_seed: dict[int, list[int]] = {}
        for i, x in enumerate(texts):
            if len(x):
                by_seed.setdefault(min(k, len(x)), []).append(i)
        self.groups = [SeedIndex([items[i][0] for i in own], [texts[i] for i in own], n) for n, own in sorted(by_seed.items())]

    def matches(self, text: str, least: float) -> list[tuple[int, float, int, int]]:
        """Items that tiles of ``text`` cover to at least ``least``: (item, coverage, tiles, longest tile)."""
        words = _WORDS.findall(text.lower())
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        # One word is no sign of a leak, unless the text has nothing else.
        return [m for g in self.groups if g.k > 1 or len(ids) == 1 for m in g.matches(ids, least)]


class SeedIndex:
    """Items with seeds of the same number of words."""

    def __init__(self, items: list[int], texts: list[np.ndarray], k: int) -> None:
        self.items, self.texts, self.k = items, texts, k
        hashes = [rolling(x, k) for x in texts]
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        seeds = np.concatenate(hashes)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]

    def matches(self, ids: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
        hashes = rolling(ids, self.k)
        low = np.searchsorted(self.seeds, hashes)
        hit = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == hashes)
        if not len(hit):
            return []
        # How often each item has each seed that the text has; the matches themselves come item by item.
        seed, times = np.unique(low[hit], return_counts=True)
        ends = np.searchsorted(self.seeds, self.seeds[seed], "right")
        entry = np.concatenate([np.arange(a, b) for a, b in zip(seed, ends)])
        owner, times = self.owner[entry], np.repeat(times, ends - seed)
        order = np.argsort(owner, kind="stable")
        first = np.flatnonzero(np.diff(owner[order], prepend=-1))
        found = []
        for own in np.split(order, first[1:]):
            item = owner[own[0]]
            text, n_matches = self.texts[item], times[own].sum()
            if self.k * len(own) < least * len(text):
                continue
            if n_matches > MOST_MATCHES:
                got = tiles_by_length(ids, text, self.k)
            else:
                places = entry[own]  # sorted by hash, as the seeds are
                keys = self.seeds[places]
                a, b = np.searchsorted(keys, hashes[hit]), np.searchsorted(keys, hashes[hit], "right")
                i = np.repeat(hit, b - a)
                j = self.place[places[np.repeat(a, b - a) + np.arange(len(i)) - np.repeat(np.cumsum(b - a) - (b - a), b - a)]]
                same = np.all([ids[i + x] == text[j + x] for x in range(self.k)], axis=0)  # equal hashes aren't proof
                got = tiles(i[same], j[same], self.k, len(text)) if same.any() else []
            coverage = sum(n for *_, n in got) / len(text)
            if got and coverage >= least:
                found.append((self.items[item], coverage, len(got), got[0][2]))
        return found


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``block_bytes`` of text, each small enough to be sent to every task."""
    rows = items.select(F.col(item_id).alias("i"), F.col(text).alias("t")).where("t IS NOT NULL").distinct()
    size = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for b in range(blocks):
        yield [(r["i"], r["t"]) for r in rows.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == b).orderBy("i", "t").collect()]


def leaked_items(text: Column, items: list[tuple[int, str]], seed_words: int = SEED_WORDS, least_coverage: float = LEAST_COVERAGE) -> Column:
    """The test items of one block that each whole text covers to ``least_coverage`` or more."""

    @F.arrow_udf(_MATCHES)
    def find(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, seed_words)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32()), ("longest", pa.int32())]))
        for part in parts:
            found = [index.matches(t, least_coverage) if t else [] for t in part.to_pylist()]
            yield pa.array([[dict(zip(("item_id", "coverage", "n_tiles", "longest"), m)) for m in x] for x in found], kind)

    return find(text)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES, **options) -> DataFrame:
    """One row (doc_id, item_id, coverage, n_tiles, longest) for each text and test item that it leaks.

    Case and punctuation don't count. Items shorter than a seed match as a whole,
    an item of one word only a text of that word alone. Null texts match nothing.
    Repeated documents each give their rows, and items without an id give none.
    """
    found = None
    for block in item_blocks(items.where(F.col(item_id).isNotNull()), item_id, item_text, block_bytes):
        part = docs.select(F.col(doc_id).alias("doc_id"), F.explode(leaked_items(F.col(text), block, **options)).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.unionByName(part)
    schema = "doc_id bigint, item_id bigint, coverage double, n_tiles int, longest int"
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def drop_leaking(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES, **options) -> DataFrame:
    """The rows of ``docs`` that leak no test item, whether it has an id or not, with all their columns as they were."""
    kept, mark = docs, free_name(docs, "leaks")
    for n, block in enumerate(item_blocks(items, item_id, item_text, block_bytes)):
        if n:  # one block's index at a time in the tasks' memory
            shared_root(docs.sparkSession)
            kept = kept.checkpoint()
        kept = kept.withColumn(mark, leaked_items(F.col(text), block, **options)).where(F.size(mark) == 0).drop(mark)
    return kept


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, whole or as reordered passages, with the covered share."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
