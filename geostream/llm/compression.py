"""Quality rules from compression: text that compresses far better or worse than prose is dropped.

Repetitive text (the same words, lines or passages again and again) compresses
too well; keys, hashes and encoded data hardly compress at all. How well prose
compresses depends on its length and on the corpus, so every length has its own band of
accepted ratios, which follows from the corpus the more texts it has. The whole text is measured, and each fixed chunk of it, which finds a
long stretch of junk inside a text that looks normal on the whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.sources.tables import read_table

#: (from so many UTF-8 bytes, least ratio, greatest ratio) of raw to compressed size, for prose in general.
PROSE_BANDS = (
    (0, 0.0, 2.5),
    (256, 1.1, 2.5),
    (1_024, 1.3, 2.8),
    (4_096, 1.5, 3.0),
    (16_384, 1.6, 3.3),
    (65_536, 1.7, 3.8),
)
#: In the band of a length class, the limits for prose count like so many texts beside the corpus's own.
PRIOR_TEXTS = 100
#: A band ends three interquartile ranges beyond the quartiles, but not closer to the median than this share of it.
LEAST_MARGIN = 0.1
CHUNK_BYTES = 4_096
SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FIELDS = [(c, pa.int64()) for c in _COUNTS] + [
    ("base_failed", pa.bool_()),
    ("ratio", pa.float64()),
    ("odd_chunk_share", pa.float64()),
    ("kept", pa.bool_()),
]
_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in _COUNTS) + ",base_failed:boolean,ratio:double,odd_chunk_share:double,kept:boolean>"


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in ``words``."""
    n = len(words)
    if n < 4:
        return 0
    last = dict(zip(words, count()))  # one number for each distinct word
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # three numbers below n no longer fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= again
    return int(covered.sum())


def in_band(size: int, ratio: float, bands: Sequence[tuple[int, float, float]]) -> bool:
    """Whether ``ratio`` lies in the band for texts of ``size`` bytes."""
    low, high = next((lo, hi) for start, lo, hi in reversed(bands) if size >= start)
    return low <= ratio <= high


def corpus_bands(docs: DataFrame, text: str = "text", level: int = 3) -> list[tuple[int, float, float]]:
    """Bands from the ratios of all texts, two length classes for each doubling of the size.

    Texts of the same size and ratio count once, so copies don't narrow a band.
    The limits of :data:`PROSE_BANDS` are mixed in with the weight of a fixed
    number of texts, so they fade as a class fills, and no single text changes a
    band at once. The lower limit of shorter texts takes their place where it is
    higher, since longer texts compress better.
    """

    @F.arrow_udf("double")
    def ratio(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = zstandard.ZstdCompressor(level=level).compress
        for part in parts:
            raw = (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in part.cast(pa.binary()))
            yield pa.array([len(x) / len(pack(x)) if x else None for x in raw], pa.float64())

    sizes = docs.select(F.octet_length(text).alias("size"), F.round(ratio(F.col(text)), 2).alias("ratio")).where("size > 0").distinct()
    classes = sizes.groupBy(F.floor(2 * F.log2("size")).alias("k")).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("ratio", [0.25, 0.5, 0.75]).alias("q"))
    found = {r["k"]: (r["n"] / (r["n"] + PRIOR_TEXTS), r["q"]) for r in classes.collect()}
    bands, least = [(0, *PROSE_BANDS[0][1:])], 0.0
    for k in range(2, 63):
        start = math.ceil(2 ** (k / 2))
        low, high = next((lo, hi) for at, lo, hi in reversed(PROSE_BANDS) if start >= at)
        low = max(low, least)
        if k in found:
            share, (first, middle, third) = found[k]
            low += share * (min(first - 3 * (third - first), middle * (1 - LEAST_MARGIN)) - low)
            high += share * (max(third + 3 * (third - first), middle * (1 + LEAST_MARGIN)) - high)
        least = low
        bands.append((start, low, high))
    return bands


def measure(raw: bytes, pack, bands, chunk_bytes: int, odd_share: float) -> tuple:
    """All figures and verdicts of one text, in the order of the result's fields."""
    words = raw.split()
    n = len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeats = repeated_words(words)
    base_failed = n < 50 or 100 * repeats > 50 * n
    ratio = len(raw) / len(pack(raw)) if raw else 0.0
    chunks = [raw[i : i + chunk_bytes] for i in range(0, len(raw) - chunk_bytes + 1, chunk_bytes)] if len(raw) >= 2 * chunk_bytes else []
    odd = sum(not in_band(chunk_bytes, chunk_bytes / len(pack(c)), bands) for c in chunks) / max(1, len(chunks))
    kept = not base_failed and in_band(len(raw), ratio, bands) and odd <= odd_share
    return (
        n,
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        base_failed,
        ratio,
        odd,
        kept,
    )


def compression_quality(
    text: Column,
    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    odd_share: float = 0.25,
    level: int = 3,
) -> Column:
    """A struct with counts, compression ratios and the verdict ``kept`` for each whole text.

    Words are runs of characters other than ASCII white space. ``base_failed``
    marks texts of fewer than 50 words, or with over half of their words in
    repeated three-word windows. ``kept`` also needs the whole text's ratio in
    the band for its length, and at most ``odd_share`` of its full chunks of
    ``chunk_bytes`` outside the band for a chunk (texts of two chunks or more).
    A null or empty text has no words and isn't kept.
    """

    @F.arrow_udf(_TYPE)
    def assess(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = zstandard.ZstdCompressor(level=level).compress
        for part in parts:
            rows = [measure(x.as_buffer().to_pybytes() if x.is_valid else b"", pack, bands, chunk_bytes, odd_share) for x in part.cast(pa.binary())]
            columns = zip(*rows) if rows else [()] * len(_FIELDS)
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, (_, t) in zip(columns, _FIELDS)], [c for c, _ in _FIELDS])

    return assess(text)


def drop_badly_compressing(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text passes :func:`compression_quality`, with all their columns as they were.

    Without ``bands`` they are those of :func:`corpus_bands`.
    """
    if "bands" not in options:
        options["bands"] = corpus_bands(docs, text, options.get("level", 3))
    verdict = free_name(docs, "verdict")
    return docs.withColumn(verdict, compression_quality(F.col(text), **options)).where(F.col(verdict)["kept"]).drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, compression ratios, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    q = docs.select("doc_id", compression_quality(F.col("text"), corpus_bands(docs)).alias("q"))
    return q.select("doc_id", *(F.col("q")[c].alias(c) for c, _ in _FIELDS[:6]), F.col("q")["kept"].alias("kept"), F.col("q")["ratio"].alias("ratio"), F.col("q")["odd_chunk_share"].alias("odd_chunk_share"))
