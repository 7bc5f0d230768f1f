"""Importance resampling: draw the documents that look most like a target collection.

Words and runs of words are hashed into buckets. How often a bucket is used in
the target and in the corpus gives its gain, a document's weight is the sum of
its gains, and random noise that depends on its id turns the highest weights
into a draw without replacement.

The hashes come from an Aho-Corasick automaton: each different word of a block
of text is entered once, between two delimiters, with its CRC-32 and its length
as payload. One scan gives the payloads of all words in order, and the CRC-32 of
a run of words follows from the payloads of its neighbours, without reading the
run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.session import run_folder
from geostream.sources.tables import read_table

BUCKETS = 10_000
#: Features are runs of one word up to so many.
MOST_WORDS = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percent of the documents with enough words that are drawn.
DRAWN_PERCENT = 10
SEED = 2024
#: An automaton holds the words of about so many bytes of text.
BLOCK_BYTES = 2_000_000

#: ASCII letters and digits, and all bytes of other characters, are parts of words; A-Z become a-z, the rest are delimiters.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MATCH = np.dtype([("end", np.int64), ("payload", np.int64)])


def _crc_steps() -> list[np.ndarray]:
    """For each k, what 2^k zero bytes do to a CRC-32: four tables, one for each byte of the CRC."""
    byte = np.arange(256, dtype=np.uint32)
    table = byte
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    steps = [np.stack([table, byte, byte << 8, byte << 16])]
    for _ in range(31):
        steps.append(_step(steps[-1], steps[-1]))
    return steps


def _step(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


_STEPS = _crc_steps()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts written one after the other; ``length`` is that of the second in bytes."""
    crc = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        on = (length >> k & 1).astype(bool)
        crc[on] = _step(_STEPS[k], crc[on])
    return crc ^ second


def word_payloads(block: bytes) -> np.ndarray:
    """Where each word of ``block`` ends, and its payload (length and CRC-32). Words have a blank on either side."""
    words = sorted(set(block.split()))
    if not words:
        return np.zeros(0, _MATCH)
    dictionary = ahocorasick.Automaton()
    for w in words:
        dictionary.add_word(f" {w.decode('latin-1')} ", len(w) << 32 | crc32(w))
    dictionary.make_automaton()
    return np.fromiter(dictionary.iter(block.decode("latin-1")), _MATCH)


def text_features(texts: list[bytes], most_words: int, block_bytes: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every feature of ``texts``, which text it is from, and each text's number of words."""
    parts = [x.translate(_WORD_BYTES) for x in texts]
    joined = b"".join([b" ", *(p + b" " for p in parts)])
    found, at = [np.zeros(0, _MATCH)], 0
    while at < len(joined) - 1:  # blocks end at a blank, which the next block begins with
        end = joined.rfind(b" ", at + 1, at + block_bytes)
        end = end if end > 0 else joined.find(b" ", at + 1)
        words = word_payloads(joined[at : end + 1])
        words["end"] += at
        found.append(words)
        at = end
    words = np.concatenate(found)
    text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), words["end"])
    crc, length = words["payload"].astype(np.uint32), words["payload"] >> 32
    runs, owners, run = [crc], [text], crc
    blank = np.full(len(crc), crc32(b" "), np.uint32)
    for k in range(1, most_words):
        if k >= len(crc):
            break
        run = joined_crc(run[:-1], blank[k:], np.ones(len(run) - 1, np.int64))
        run = joined_crc(run, crc[k:], length[k:])
        whole = text[k:] == text[:-k]
        runs.append(run[whole])
        owners.append(text[k:][whole])
    return np.concatenate(runs), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def feature_buckets(text: Column, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> Column:
    """A struct of each whole text's ``n_words`` and the bucket of every feature, repeats included. A null text has none."""

    @F.arrow_udf("struct<n_words:bigint,buckets:array<int>>")
    def find(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            raw = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in part.cast(pa.binary())]
            cuts = [0, *np.flatnonzero(np.diff(np.cumsum([len(x) for x in raw]) // BLOCK_BYTES)) + 1, len(raw)]
            words, sizes, found = [], [], []
            for a, b in zip(cuts, cuts[1:]):
                crc, owner, n = text_features(raw[a:b], most_words)
                words.append(n)
                sizes.append(np.bincount(owner, minlength=b - a))
                found.append((crc[np.argsort(owner, kind="stable")] % np.uint32(buckets)).astype(np.int32))
            ends = np.cumsum(np.concatenate([[0], *sizes]))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(words)), lists], ["n_words", "buckets"])

    return find(text)


def bucket_counts(buckets: DataFrame, column: str, n: int) -> np.ndarray:
    """How many features fall into each of ``n`` buckets."""
    counts = buckets.select(F.explode(column).alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    out = np.zeros(n, np.int64)
    for r in counts.collect():  # n rows at most
        out[r["b"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: a thousand times the log of how much likelier the target has it."""
    n = len(corpus)
    odds = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def summed_gains(buckets: Column, gains: np.ndarray) -> Column:
    """The sum of the gains of an array of buckets; 0 for an empty one."""

    @F.arrow_udf("bigint")
    def add(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            sums = np.concatenate([[0], np.cumsum(gains[part.flatten().to_numpy()])])
            ends = np.cumsum(part.value_lengths().to_numpy())
            yield pa.array(np.diff(sums[np.append(0, ends)]))

    return add(buckets)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times a thousand, from a hash of the seed and the id. A null id counts as the empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def with_rank(rows: DataFrame, column: str, order: list[Column], folder: str, most: int, ranked: Column) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, for the first ``most`` of those that are ``ranked``; others have null.

    The rows are dealt by ranges and sorted, so no task holds them all; only
    the ranges' sizes are added up.
    """
    place = free_name(rows, "place")
    by = [(~ranked).asc(), *order]
    rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(place, F.monotonically_increasing_id()).write.parquet(folder)
    done = rows.sparkSession.read.parquet(folder)
    part = F.shiftright(place, 33)  # the id has the partition's number above 33 bits with the row's
    sizes = {r["part"]: r["n"] for r in done.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        starts.append(total)
        total += sizes.get(p, 0)
    before = F.get(F.array(*map(F.lit, starts)).cast("array<bigint>"), part.cast("int"))
    rank = before + F.col(place).bitwiseAND((1 << 33) - 1) + 1
    return done.withColumn(column, F.when(ranked & (rank <= most), rank)).drop(place)


def resample(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    most_words: int = MOST_WORDS,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; those with a rank are drawn, the best first.

    Of the documents with ``least_words`` words or more, ``percent`` percent are
    drawn, rounded down; ties go to the smaller id, a null id first. A null or
    empty text has no features, the weight 0 and no rank. Without any target all
    gains follow from the corpus alone. Repeated rows are rows like any other.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "resampling")
    # Texts are scanned once; both the counts and the weights come from the buckets found.
    docs.select(F.col(doc_id).alias("doc_id"), feature_buckets(F.col(text), most_words, buckets).alias("f")).select("doc_id", "f.*").write.parquet(f"{folder}/features")
    found = spark.read.parquet(f"{folder}/features")
    wanted = target.select(feature_buckets(F.col(target_text), most_words, buckets).alias("f")).select("f.buckets")
    gains = bucket_gains(bucket_counts(found, "buckets", buckets), bucket_counts(wanted, "buckets", buckets))
    weighed = found.select("doc_id", "n_words", F.size("buckets").cast("bigint").alias("n_features"), summed_gains(F.col("buckets"), gains).alias("weight"))
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_rank(scored, "rank", [F.col("score").desc(), F.col("doc_id").asc()], f"{folder}/order", drawn, enough)
    return placed.select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the tenth of the documents that is drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
