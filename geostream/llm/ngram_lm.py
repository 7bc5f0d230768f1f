"""Language-model scores from an n-gram trie that lies in memory-mapped files.

The trie has three levels, each cut into shards by value. The first holds the
words: their hashes as an Elias-Fano sequence, whose index numbers the words, and
running totals of their counts as another. The second holds the pairs: all
successors of a word lie together, between two pointers that follow from the
sequence itself, and a successor is searched among them only. The third holds the
words after each pair in the same way, by the pair's number. Each pair and triple has
its discounted probability, quantised. Tasks map the files and read the pages they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.eliasfano import EliasFano
from geostream.llm.frames import id_bucket
from geostream.session import run_folder
from geostream.sources.tables import read_table

#: A shard of the trie is built by one task from about so many bytes of text.
SHARD_BYTES = 64_000_000
#: Texts are counted and scored in chunks of about so many bytes.
CHUNK_BYTES = 8_000_000
#: Back-off weights are worked out for so many contexts at a time.
RESTS_AT_ONCE = 1_000_000
#: There are more triples than pairs or words: so many shards of them for each shard of the others.
TRIPLE_SHARDS = 4
DISCOUNT = 0.75
#: Quantised probabilities are so many steps apart per power of ten.
STEPS = 4_096
_POWERS = 10.0 ** (np.arange(1 << 16) / -STEPS)
END = b" "  # can't be a word
_SCORES = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
_STORED = pa.schema([("shard", pa.int64()), ("path", pa.string()), ("n", pa.int64()), ("tokens", pa.int64()), ("once", pa.int64()), ("least", pa.decimal128(20))])
_BLOB = "shard int, keys binary, counts binary"


class Shard(NamedTuple):
    path: str
    first: int  # number of the shard's first entry in its level
    n: int
    tokens: int  # in the shards before this one
    least: int  # its first key


class Trie(NamedTuple):
    words: list[Shard]
    pairs: list[Shard]
    triples: list[Shard]
    rests: tuple[list[str], ...]  # for words and pairs: a file for each shard, with what each entry leaves to shorter contexts
    n_words: int
    tokens: int
    texts: int
    once: int  # words that were seen once


def chunks(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts (null: empty), some at a time."""
    for part in parts:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(part), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1, len(part)]
        yield from (pc.fill_null(part.slice(a, b - a), "") for a, b in zip(cuts, cuts[1:]) if b > a)


def tokens_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens, how often each occurs, all tokens in order as indexes of them, and where each text starts."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    text = pc.list_parent_indices(words).to_numpy()
    coded = words.flatten().dictionary_encode()
    names, codes = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
    if b"" in names:  # before the first word, or after the last one; it becomes the end of a text
        full = codes != names.index(b"")
        text, codes = text[full], codes[full]
        names[names.index(b"")] = END
    else:
        names.append(END)
    sizes = np.bincount(text, minlength=len(texts)) + 1
    ends = np.cumsum(sizes)
    order = np.full(ends[-1] if len(ends) else 0, names.index(END), np.int64)
    inside = np.ones(len(order), bool)
    inside[ends - 1] = False
    order[inside] = codes
    return names, np.bincount(order, minlength=len(names)), order, ends - sizes


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _blobs(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard with its part of the sorted keys."""
    names, first = np.unique(shards, return_index=True)
    ends = np.append(first[1:], len(keys))
    small = counts.astype(np.uint32) if not len(counts) or counts.max() < 1 << 32 else counts
    cut = lambda x, pack: pa.array([pack(x[a:b]).tobytes() for a, b in zip(first, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), cut(keys, EliasFano.encode), cut(small, np.asarray)], ["shard", "keys", "counts"])


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray]], shard_of, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Add up counts until there are ``most`` of them, then pass them on by shard."""
    parts, size = [], 0
    for keys, counts in found:
        parts.append((keys, counts))
        size += len(keys)
        if size > most:
            keys, counts = summed(*(np.concatenate(x) for x in zip(*parts)))
            yield _blobs(shard_of(keys), keys, counts)
            parts, size = [], 0
    if parts:
        keys, counts = summed(*(np.concatenate(x) for x in zip(*parts)))
        yield _blobs(shard_of(keys), keys, counts)


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
    """All keys and counts of one shard."""
    shard, keys, counts = -1, [], []
    for batch in batches:
        for s, k, c in zip(*(batch.column(i).to_pylist() for i in range(3))):
            shard = s
            keys.append(EliasFano(np.frombuffer(k, np.uint64)).values())
            counts.append(np.frombuffer(c, np.uint32 if len(c) < 8 * len(keys[-1]) else np.int64).astype(np.int64))
    return (shard, *summed(np.concatenate(keys), np.concatenate(counts))) if keys else (shard, np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _store(folder: str, *parts: np.ndarray) -> str:
    """Write arrays of 64-bit words as one new file. A repeated task writes another file; the trie names those that count."""
    store, name = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.trie")
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        for part in parts:
            out.write(part.tobytes())
    return f"{folder}/{name.rpartition('/')[2]}"


def _mapped(path: str) -> np.ndarray:
    """The file's words: mapped if its file system is mounted, else read into memory."""
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, np.uint64, "r")
    with store.open_input_file(name) as f:
        return np.frombuffer(f.read(), np.uint64)


class WordLevel:
    """Numbers and counts of words."""

    def __init__(self, trie: Trie) -> None:
        self.trie, self.bits = trie, (len(trie.words) - 1).bit_length()
        self.parts = []
        for shard in trie.words:
            words = _mapped(shard.path) if shard.n else EliasFano.encode(np.zeros(0, np.uint64))
            hashes = EliasFano(words)
            self.parts.append((hashes, EliasFano(words[hashes.size :]) if shard.n else None))
        self.firsts = np.array([s.first for s in trie.words] + [trie.n_words])
        self.contexts = trie.n_words + 1  # each word, and the start of a text

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 if unknown."""
        found, shards = np.full(len(hashes), -1, np.int64), shard_of_hash(hashes, self.bits)
        for s in np.unique(shards):
            own = np.flatnonzero(shards == s)
            own = own[np.argsort(hashes[own])]
            at = self.parts[s][0].find(hashes[own])
            found[own] = np.where(at >= 0, at + self.firsts[s], -1)
        return found

    def totals(self, numbers: np.ndarray) -> np.ndarray:
        """Tokens of all words with smaller numbers. The number after the last word stands for the start of a text."""
        out = np.where(numbers > self.trie.n_words, self.trie.tokens + self.trie.texts, self.trie.tokens).astype(np.int64)
        shards = np.searchsorted(self.firsts, numbers, "right") - 1
        for s in np.unique(shards[numbers < self.trie.n_words]):
            own = np.flatnonzero((shards == s) & (numbers < self.trie.n_words))
            out[own] = self.parts[s][1].get(numbers[own] - self.firsts[s]).astype(np.int64) + self.trie.words[s].tokens
        return out


def shard_of_hash(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def shard_of_next(keys: np.ndarray, before: WordLevel | NextLevel, shards: int) -> np.ndarray:
    """Shards of a level in the order of its keys, about equal in tokens. A frequent context's successors spread over several."""
    size = np.uint64(before.trie.n_words)
    first, which = np.unique(keys // size, return_inverse=True)
    low, high = before.totals(first.astype(np.int64)), before.totals(first.astype(np.int64) + 1)
    place = low[which] + (high - low)[which] * ((keys % size) / float(size))
    return np.minimum(place * (shards / max(1, before.trie.tokens + before.trie.texts)), shards - 1).astype(np.int64)


class NextLevel:
    """Discounted probabilities of words after a context, which is an entry of the level ``before``."""

    def __init__(self, trie: Trie, shards: list[Shard], before: WordLevel | NextLevel, rests: list[str] | None = None) -> None:
        self.trie, self.shards, self.before, self.parts = trie, shards, before, []
        self.rests = [_mapped(path).view(np.uint16) for path in rests or []]
        for shard in shards:
            data = _mapped(shard.path) if shard.n else np.concatenate([EliasFano.encode(np.zeros(0, np.uint64))] * 2)
            keys = EliasFano(data)
            totals = EliasFano(data[keys.size :])
            self.parts.append((keys, totals, data[keys.size + totals.size :].view(np.uint16)))
        self.contexts = shards[-1].first + shards[-1].n
        self.firsts = np.array([s.first for s in shards] + [self.contexts])
        self.least = np.array([s.least for s in shards], np.uint64)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """The shard that has each key, if any has."""
        return np.maximum(np.searchsorted(self.least, keys, "right") - 1, 0)

    def pointers(self, contexts: np.ndarray) -> np.ndarray:
        """Where the successors of each context start among all entries."""
        keys = contexts.astype(np.uint64) * np.uint64(self.trie.n_words)
        out = np.full(len(keys), self.contexts, np.int64)
        inside = np.flatnonzero(contexts < self.before.contexts)
        shards = self.shard_of(keys[inside])
        for s in np.unique(shards):
            own = inside[shards == s]
            out[own] = self.parts[s][0].rank(keys[own]) + self.shards[s].first
        return out

    def rest(self, contexts: np.ndarray) -> np.ndarray:
        """The share that each context leaves to the level before."""
        out, shards = np.zeros(len(contexts)), np.minimum(np.searchsorted(self.before.firsts, contexts, "right"), len(self.rests)) - 1
        for s in np.unique(shards):
            own = np.flatnonzero(shards == s)
            out[own] = _POWERS[self.rests[s][contexts[own] - self.before.firsts[s]]]
        return out

    def rest_steps(self, contexts: np.ndarray) -> np.ndarray:
        """The same from the numbers of their successors and tokens, quantised, before it is stored."""
        successors = self.pointers(contexts + 1) - self.pointers(contexts)
        seen = self.before.totals(contexts + 1) - self.before.totals(contexts)
        # A context that nothing follows, such as the end of a text, is never asked for.
        return np.round(-np.log10(np.maximum(DISCOUNT * successors, 1e-9) / np.maximum(seen, 1)) * STEPS).clip(0, 65_535).astype(np.uint16)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each entry, -1 if unseen."""
        out, shards = np.full(len(keys), -1, np.int64), self.shard_of(keys)
        for s in np.unique(shards):
            own = np.flatnonzero(shards == s)
            at = self.parts[s][0].find(keys[own])
            out[own] = np.where(at >= 0, at + self.firsts[s], -1)
        return out

    def totals(self, numbers: np.ndarray) -> np.ndarray:
        """Tokens of all entries with smaller numbers."""
        out = np.full(len(numbers), self.shards[-1].tokens + int(self.parts[-1][1].get(np.array([self.shards[-1].n]))[0]) if self.shards[-1].n else self.shards[-1].tokens, np.int64)
        shards = np.searchsorted(self.firsts, numbers, "right") - 1
        for s in np.unique(shards[numbers < self.contexts]):
            own = np.flatnonzero((shards == s) & (numbers < self.contexts))
            out[own] = self.parts[s][1].get(numbers[own] - self.firsts[s]).astype(np.int64) + self.shards[s].tokens
        return out

    def shares(self, numbers: np.ndarray) -> np.ndarray:
        """The discounted share of each entry among its context's successors; 0 for unseen ones."""
        out, shards = np.zeros(len(numbers)), np.searchsorted(self.firsts, numbers, "right") - 1
        for s in np.unique(shards[numbers >= 0]):
            own = np.flatnonzero((shards == s) & (numbers >= 0))
            out[own] = _POWERS[self.parts[s][2][numbers[own] - self.firsts[s]]]
        return out

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        return self.shares(self.numbers(keys))


def pair_keys(order: np.ndarray, starts: np.ndarray, numbers: np.ndarray, n_words: int) -> np.ndarray:
    """A key for every token: the word before it (or the start of the text) and itself."""
    own = numbers[order]
    before = np.concatenate([[0], own[:-1]])
    before[starts] = n_words
    return before.astype(np.uint64) * np.uint64(n_words) + own.astype(np.uint64)


def triple_keys(pairs: np.ndarray, starts: np.ndarray, level: NextLevel) -> np.ndarray:
    """A key for every token but the first of each text: the number of the pair before it, and itself."""
    names, which = np.unique(pairs, return_inverse=True)
    later = np.ones(len(pairs), bool)
    later[starts] = False
    later = np.flatnonzero(later)
    size = np.uint64(level.trie.n_words)
    return level.numbers(names)[which[later - 1]].astype(np.uint64) * size + pairs[later] % size


def build_trie(texts: DataFrame, folder: str, text: str = "text", shard_bytes: int = SHARD_BYTES) -> Trie:
    """Count all ``texts`` and write the trie below ``folder``, which all executors must reach.

    Null texts are empty texts. The driver gets a few numbers for each shard.
    """
    rows = texts.select(F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (max(1, -(-size // shard_bytes)) - 1).bit_length()
    shards = 1 << bits

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (tokens_of(x)[:2] for x in chunks(b.column(0) for b in batches))
        return _counted(((hashes_of(w), n) for w, n in found), lambda keys: shard_of_hash(keys, bits))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = _gathered(batches)
        if len(keys):
            totals = np.concatenate([[0], np.cumsum(counts)])
            path = _store(folder, EliasFano.encode(keys), EliasFano.encode(totals))
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n": len(keys), "tokens": int(totals[-1]), "once": int((counts == 1).sum()), "least": Decimal(int(keys[0]))}], _STORED)

    stored = "shard bigint, path string, n bigint, tokens bigint, once bigint, least decimal(20)"

    def level(found: list, shards: int) -> list[Shard]:
        by, out, first, tokens = {r["shard"]: r for r in found}, [], 0, 0
        for s in range(shards):
            r = by.get(s)
            out.append(Shard(r["path"] if r else "", first, r["n"] if r else 0, tokens, int(r["least"]) if r else 0))
            first, tokens = first + (r["n"] if r else 0), tokens + (r["tokens"] if r else 0)
        least = (1 << 64) - 1
        for s in reversed(range(shards)):  # an empty shard begins where the next one does
            least = out[s].least if out[s].n else least
            out[s] = out[s]._replace(least=least)
        return out

    found = rows.mapInArrow(count_words, _BLOB).repartitionById(shards, F.col("shard")).mapInArrow(store_words, stored).collect()
    n_words, tokens = sum(r["n"] for r in found), sum(r["tokens"] for r in found)
    trie = Trie(level(found, shards), [], [], ([], []), n_words, tokens, rows.count(), sum(r["once"] for r in found))
    if not tokens:
        return trie

    def next_level(trie: Trie, shards: int) -> list[Shard]:
        """Count and store the pairs, or the triples once ``trie`` has pairs."""

        def before() -> tuple[WordLevel, WordLevel | NextLevel]:
            words = WordLevel(trie)
            return words, NextLevel(trie, trie.pairs, words) if trie.pairs else words

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, contexts = before()

            def keys() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for own in chunks(b.column(0) for b in batches):
                    names, _, order, starts = tokens_of(own)
                    found = pair_keys(order, starts, words.numbers(hashes_of(names)), n_words)
                    yield np.unique(triple_keys(found, starts, contexts) if trie.pairs else found, return_counts=True)

            return _counted(keys(), lambda k: shard_of_next(k, contexts, shards))

        def store_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, keys, counts = _gathered(batches)
            if len(keys):
                contexts = before()[1]
                first, which = np.unique(keys // np.uint64(n_words), return_inverse=True)
                seen = (contexts.totals(first.astype(np.int64) + 1) - contexts.totals(first.astype(np.int64)))[which]
                steps = np.round(-np.log10((counts - DISCOUNT) / seen) * STEPS).astype(np.uint16)
                steps = np.concatenate([steps, np.zeros(-len(steps) % 4, np.uint16)])
                totals = np.zeros(0, np.int64) if trie.pairs else np.concatenate([[0], np.cumsum(counts)])  # no level follows the triples
                path = _store(folder, EliasFano.encode(keys), EliasFano.encode(totals), steps.view(np.uint64))
                yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n": len(keys), "tokens": int(counts.sum()), "once": 0, "least": Decimal(int(keys[0]))}], _STORED)

        return level(rows.mapInArrow(count_keys, _BLOB).repartitionById(shards, F.col("shard")).mapInArrow(store_keys, stored).collect(), shards)

    def store_rests(trie: Trie) -> list[str]:
        """Write what each entry of the words, or of the pairs once there are triples, leaves to shorter contexts."""

        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last = WordLevel(trie)
            for shards in [trie.pairs, trie.triples] if trie.triples else [trie.pairs]:
                last = NextLevel(trie, shards, last)
            ends = [*last.before.firsts[1:-1], last.before.contexts]  # the start of a text comes after the last word
            for s in (s for batch in batches for s in batch.column(0).to_pylist()):
                blocks = range(last.before.firsts[s], ends[s], RESTS_AT_ONCE)
                steps = [last.rest_steps(np.arange(a, min(a + RESTS_AT_ONCE, ends[s]))) for a in blocks]
                steps = np.concatenate([*steps, np.zeros(4 - sum(map(len, steps)) % 4, np.uint16)])
                yield pa.RecordBatch.from_pylist([{"shard": s, "path": _store(folder, steps.view(np.uint64))}])

        n = len(trie.pairs if trie.triples else trie.words)
        found = rows.sparkSession.range(0, n, 1, n).mapInArrow(store, "shard bigint, path string").collect()
        return [r["path"] for r in sorted(found)]

    trie = trie._replace(pairs=next_level(trie, shards))
    if (trie.pairs[-1].first + trie.pairs[-1].n) * n_words >= 1 << 64:
        raise OverflowError("too many pairs and words to number their triples in 64 bits")
    after_words = store_rests(trie)
    trie = trie._replace(triples=next_level(trie, shards * TRIPLE_SHARDS))
    return trie._replace(rests=(after_words, store_rests(trie)))


class Scorer:
    """log10 probabilities of texts under the trie.

    A triple's discounted probability is joined by the pair's, and that by the
    word's own, each weighted by how many successors the context has. Unknown words share the probability that
    words seen once have together.
    """

    def __init__(self, trie: Trie) -> None:
        self.trie, self.words = trie, WordLevel(trie)
        self.pairs = NextLevel(trie, trie.pairs, self.words, trie.rests[0]) if trie.pairs else None
        self.triples = NextLevel(trie, trie.triples, self.pairs, trie.rests[1]) if trie.pairs else None
        self.new = min(0.5, max(trie.once, 1) / (trie.tokens + 1))

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokens, known tokens, add-one score and model score of each text."""
        t = self.trie
        names, _, order, starts = tokens_of(texts)
        numbers = self.words.numbers(hashes_of(names))
        known = numbers >= 0
        counts = np.where(known, self.words.totals(numbers + 1) - self.words.totals(np.maximum(numbers, 0)), 0) if t.tokens else np.zeros(len(names))
        base = np.log10((counts + 1) / (t.tokens + t.n_words + 1))
        single = np.where(known, (1 - self.new) * counts / max(1, t.tokens), self.new)[order]
        if self.pairs:
            own = numbers[order]
            before = np.concatenate([[0], own[:-1]])
            before[starts] = t.n_words
            single, pairs = self._joined(self.pairs, before, own, single)
            before = np.concatenate([[-1], pairs[:-1]])
            before[starts] = -1
            single, _ = self._joined(self.triples, before, own, single)
        total = np.log10(single)
        add = lambda x: np.add.reduceat(x, starts)
        return [np.diff(np.append(starts, len(order))), add(known[order].astype(np.int64)), add(base[order]), add(total)]


    def _joined(self, level: NextLevel, before: np.ndarray, own: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of tokens after their contexts (-1: unseen, ``lower`` stays), and the numbers of their entries."""
        out, numbers = lower.copy(), np.full(len(own), -1, np.int64)
        after_known = np.flatnonzero(before >= 0)
        out[after_known] *= level.rest(before[after_known])
        both = after_known[own[after_known] >= 0]
        keys, back = np.unique(before[both].astype(np.uint64) * np.uint64(self.trie.n_words) + own[both].astype(np.uint64), return_inverse=True)
        found = level.numbers(keys)
        numbers[both] = found[back]
        out[both] += level.shares(found)[back]
        return out, numbers


def text_scores(text: Column, trie: Trie) -> Column:
    """A struct (n_tokens, n_known, base_score, score) for each whole text; a null text is an empty one.

    Words are runs of anything but ASCII white space with A-Z in lower case, and
    the end of the text is a token. ``base_score`` is the add-one unigram score,
    ``score`` the trie's; both are log10 probabilities of the whole text.
    """

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(trie)
        for part in parts:
            found = [scorer.score(own) for own in chunks(iter([part]))]
            columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * len(_SCORES)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _SCORES)], [n for n, _ in _SCORES])

    return run(text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability; the model is learned from six sevenths of the documents, the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (id_bucket("doc_id", 7) == 2).alias("held_out"))
    trie = build_trie(docs.where(~F.col("held_out")), f"{run_folder(spark, 'ngrams')}/trie")
    found = docs.select("doc_id", "held_out", text_scores(F.col("text"), trie).alias("s"))
    return found.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(trie.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
