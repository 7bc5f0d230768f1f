"""SimHash near-duplicates, found without misses by covering locality-sensitive hashing.

Two texts are linked if their 64-bit fingerprints differ in at most ``radius``
bits. Fingerprints are dealt into tables, each by the bits of its own mask. The
masks are made so that whichever ``radius`` bits two fingerprints differ in, at
least one mask leaves all of them out: there the two meet in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.operators.clustering import connected_components
from geostream.session import run_folder
from geostream.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
#: Buckets with more fingerprints are split, and their parts are compared with each other in several tasks.
BUCKET_ROWS = 200_000


def simhash(raw: bytes, shingle_words: int) -> int:
    """The fingerprint of a text in UTF-8, as an unsigned number; 0 without words."""
    words = raw.lower().split()  # of bytes, so only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(shingle_words, len(words))
    spans = zip((ends - lengths)[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text as a bigint (the unsigned number's bits).

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Shingles are hashed with XXH64 (seed 42), repeats included; fewer words than
    a shingle are hashed as they are. Null and empty texts get 0.
    """

    @F.arrow_udf("bigint")
    def hash_all(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            found = [simhash(x.as_buffer().to_pybytes(), shingle_words) if x.is_valid else 0 for x in part.cast(pa.binary())]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return hash_all(text)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks, one of which is 0 at any ``radius`` bits.

    Bit i gets a vector over {0, 1} of length radius + 1, and mask v has the bits
    whose vector has an odd product with v. ``radius`` vectors never span the
    whole space, so some v is orthogonal to all of them.
    """
    n = 1 << (radius + 1)
    vectors = [1 + i % (n - 1) for i in range(64)]  # every vector about equally often, so masks have about 32 bits
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, n)]


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever links of ``radius`` connect among distinct ``prints``, one less than the members of each group."""
    rest, sources, targets = prints, [], []
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            x = todo.pop()
            near = np.bitwise_count(rest ^ x) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                sources.append(np.full(len(found), x))
                targets.append(found)
                todo.extend(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate(sources or [none]), np.concatenate(targets or [none])


def _bucket_links(radius: int, key_columns: int):
    """Link the fingerprints of each bucket; rows come sorted by bucket, the fingerprint last."""

    def link(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(first, len(prints)))
        pairs = first[sizes == 2]  # nearly all buckets with company
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        parts = [(prints[pairs], prints[pairs + 1])]
        parts += [spanning_links(np.unique(prints[a : a + n]), radius) for a, n in zip(first[sizes > 2], sizes[sizes > 2])]
        src, dst = (np.concatenate(x).view(np.int64) for x in zip(*parts))
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, key_columns), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(key_columns + 1)]
            keys = np.concatenate([keys, np.column_stack(columns[:-1])])
            prints = np.concatenate([prints, columns[-1].view(np.uint64)])
            if not len(keys):
                continue
            last = np.flatnonzero((keys != keys[-1]).any(axis=1))
            done = last[-1] + 1 if len(last) else 0  # the last bucket may go on in the next batch
            if done:
                yield link(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield link(keys, prints)

    return run


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (src, dst) between the distinct values of ``prints.fp``.

    They connect the same fingerprints as all pairs within ``radius`` bits do,
    but are far fewer: no bucket gives more links than it has members.
    """
    masks = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint").alias("mask")) for t, m in enumerate(covering_masks(radius))))
    dealt = prints.select("fp").distinct().select("fp", F.explode(masks).alias("m")).select(F.col("m.t").alias("t"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("key"), "fp")
    sizes = dealt.groupBy("t", "key").count().where(F.col("count") > bucket_rows)
    large = {(r["t"], r["key"]): -(-r["count"] // bucket_rows) for r in sizes.collect()}  # at most rows * masks / bucket_rows
    schema = "src bigint, dst bigint"
    if not large:
        return dealt.repartition("t", "key").sortWithinPartitions("t", "key").mapInArrow(_bucket_links(radius, 2), schema)
    parts = dealt.sparkSession.createDataFrame([(*k, n) for k, n in large.items()], "t int, key bigint, n int")
    dealt = dealt.join(F.broadcast(parts), ["t", "key"], "left").withColumn("n", F.coalesce("n", F.lit(1)))
    part = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    # Part i meets part j in task (min, max), so every pair of a large bucket is still compared.
    dealt = dealt.withColumn("p", part).withColumn("q", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    dealt = dealt.select("t", "key", F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "fp")
    return dealt.repartition("t", "key", "a", "b").sortWithinPartitions("t", "key", "a", "b").mapInArrow(_bucket_links(radius, 4), schema)


def near_groups(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``fp, component`` for each fingerprint with a near one; ``component`` is the same for all that links connect."""
    found = connected_components(prints.sparkSession, near_links(prints, radius, bucket_rows))
    return found.withColumnRenamed("node", "fp")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest id among all documents reachable by links.

    Every row gives one row. Null ids stay null and only name a component if it
    has no other id.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'simhash')}/prints"
    docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp")).write.parquet(path)
    prints = spark.read.parquet(path)
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("low")).join(near_groups(prints, radius), "fp", "left")
    group = F.coalesce("component", "fp")
    named = lowest.groupBy(group.alias("group")).agg(F.min("low").alias("component_id"))
    classes = lowest.select("fp", group.alias("group")).join(named, "group").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns as they were."""
    spark = docs.sparkSession
    fp, row = free_name(docs, "fp"), free_name(docs, "row")
    path = f"{run_folder(spark, 'simhash')}/docs"
    docs.withColumn(fp, fingerprint(F.col(text), shingle_words)).withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    marked = spark.read.parquet(path)
    own = marked.select(F.col(fp).alias("fp"), F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col(row).alias("row")).alias("who"))
    first = own.groupBy("fp").agg(F.min("who").alias("who"))
    kept = first.join(near_groups(own, radius), "fp", "left").groupBy(F.coalesce("component", "fp")).agg(F.min("who").alias("who"))
    return marked.join(kept.select(F.col("who.row").alias(row)), row, "left_semi").drop(fp, row)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
