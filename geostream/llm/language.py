"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of rank. A
text gets a profile of the same kind, and the language whose ranks are the least
out of place is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostream.llm.frames import id_bucket, keep_rate
from geostream.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 400
#: About so many labelled texts of each language are read to build its profile.
TEXTS_PER_LANGUAGE = 3_000
_BITS = 21  # a code point needs 21 bits, so three of them fit into one integer


def letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The one- to three-letter n-grams of the words of ``text`` as integers, and their counts.

    Text is lower-cased; everything but letters separates words, and a blank at
    each end of a word is part of its n-grams.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(letters[codes], codes, 32)
    blank = codes == 32
    start = np.concatenate([[True], ~(blank[1:] & blank[:-1])])
    codes, blank = codes[start], blank[start]  # one blank between words
    one = codes[~blank]
    if not len(one):
        return one, one
    two = (codes[:-1] << _BITS) | codes[1:]
    three = (two[:-1] << _BITS) | codes[2:]
    return np.unique(np.concatenate([one, two, three[~blank[1:-1]]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by the n-gram's code."""
    return grams[np.lexsort((grams, -counts))[:size]]


def language_profiles(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams, most frequent first.

    Rows without text or language are ignored. About ``texts_per_language``
    texts of each language are read, chosen by a hash of ``key``, so the result
    (a few hundred integers per language) doesn't depend on the corpus size.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    totals = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # One row for each language; every task gets a profile of each in the end anyway.
    chosen = rows.join(F.broadcast(totals), "lang").where(keep_rate(F.col("key"), F.lit(float(texts_per_language)) / F.col("n"), 11))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found: dict[str, list] = {}
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(name, []).append(ngram_counts(t, letters))
            for name, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    grams = chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for r in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class RankMatcher:
    """Finds the language profile that a text's ranks are the least out of place in."""

    def __init__(self, profiles: dict[str, list[int]], size: int) -> None:
        self.size, self.names, self.letters = size, sorted(profiles), letter_table()
        self.grams = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in self.names] or [np.zeros(0, np.int64)]))
        #: The last column stands for n-grams that no language has.
        self.ranks = np.full((len(self.names), len(self.grams) + 1), size, np.int64)
        for k, name in enumerate(self.names):
            self.ranks[k, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ties go to the first name in order."""
        grams = ranked(*ngram_counts(text, self.letters), self.size) if text and self.names else []
        if not len(grams):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, grams)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == grams[known]
        own = np.where(known, np.arange(len(grams)), 0)
        at = np.where(known, at, len(self.grams))
        away = np.abs(self.ranks[:, at] - own).sum(axis=1) / (self.size * len(grams))
        best = int(away.argmin())
        rest = np.delete(away, best)
        return self.names[best], float(rest.min() / (rest.min() + away[best])) if len(rest) and rest.min() else 1.0 - float(away[best]) / 2


def identify_language(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct (lang, score) for each whole text.

    ``score`` compares the distance to the best and to the second language: 0.5
    if they are equal, near 1 if only one fits. Null texts and texts without
    letters are ``und`` with score 0, as is every text if there are no profiles.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = RankMatcher(profiles, size)
        for part in parts:
            found = [matcher.predict(t) for t in part.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; profiles come from four fifths of the documents, the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (id_bucket("doc_id", 5) == 0).alias("held_out"))
    profiles = language_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify_language(F.col("text"), profiles).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
