"""Short codes for vectors: product quantisation with codebooks from Lloyd's rounds over resident members.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook. The parts are dealt by position, entry
and a salt, so an entry's owners have its members with them, and an entry that
most parts choose has many owners. In each round the owners move their entry to
the middle of its members, and every part looks for its nearest entry again.
Those that stay are read where they lie; only those that change their entry go
through the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.session import run_folder
from geostream.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are whole numbers of so many steps for 1.
STEPS = 1_024
#: Components beyond this, in steps, count as this: squared distances stay within 64 bits.
FARTHEST = 1 << 24
#: The members of one entry are spread over so many owners.
SALTS = 64
#: Distances between numbers up to this are exact in floating point, which is faster.
_EXACT = 1 << 20


def whole_steps(vector: Column, steps: int = STEPS) -> Column:
    """A vector's components as whole numbers, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.floor(x.cast("double") * steps))).cast("int"))


def usable(vector: Column) -> Column:
    """False for a vector that is null or empty, or has a null or non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each of ``parts`` (ties: the first), and its squared distance."""
    far = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    if far <= _EXACT and parts.shape[1] <= 1_024:
        x, c = parts.astype(np.float64), book.astype(np.float64)
        distance = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
        entry = distance.argmin(axis=1)
        return entry, distance[np.arange(len(parts)), entry].astype(np.int64)
    entry, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for e, centre in enumerate(book):
        distance = ((parts - centre) ** 2).sum(axis=1)
        entry[distance < least] = e
        least = np.minimum(least, distance)
    return entry, least


def assigned(position: Column, part: Column, books: np.ndarray) -> Column:
    """A struct (entry, distance): the nearest entry of each part in the codebook of its position."""

    @F.arrow_udf("struct<entry:int,distance:bigint>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for positions, parts in batches:
            where = positions.to_numpy()
            rows = parts.flatten().to_numpy().astype(np.int64).reshape(len(where), -1)
            entry, distance = np.zeros(len(where), np.int64), np.zeros(len(where), np.int64)
            for p in np.unique(where):
                own = where == p
                entry[own], distance[own] = nearest_entries(rows[own], books[p])
            yield pa.StructArray.from_arrays([pa.array(entry, pa.int32()), pa.array(distance)], ["entry", "distance"])

    return find(position, part)


def next_members(found: DataFrame) -> DataFrame:
    """The members of each entry after a round: parts that stay are read where they are, the others are dealt to their new owners."""
    stay = found.where("next = entry").select("row", "position", "part", "entry")
    leave = found.where("next != entry").select("row", "position", "part", F.col("next").alias("entry"))
    salt = F.pmod(F.xxhash64("row"), F.lit(SALTS))
    return stay.unionByName(leave.repartition("position", "entry", salt))


def _moved_entries(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry in the middle of its members, rounded down; an entry without members stays."""
    width = books.shape[2]
    sums = [F.sum(F.get("part", F.lit(i)).cast("bigint")).alias(f"s{i}") for i in range(width)]
    moved = books.copy()
    for r in members.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # one row for each entry
        moved[r["position"], r["entry"]] = [r[f"s{i}"] // r["n"] for i in range(width)]
    return moved


def learn_codebooks(parts: DataFrame, books: np.ndarray, folder: str, rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Codebooks after ``rounds`` rounds from ``books``, and all parts with their entry and distance in them.

    ``parts`` has ``row``, ``position`` and ``part``. Each round's parts are
    written below ``folder`` and read back, so a lost executor repeats one round.
    """
    spark = parts.sparkSession
    members = parts.withColumn("entry", F.lit(-1))  # nobody owns them yet
    for n in range(rounds + 1):
        found = members.withColumn("next", assigned(F.col("position"), F.col("part"), books))
        found.select("row", "position", "part", "entry", "next.distance", F.col("next.entry").alias("next")).write.parquet(f"{folder}/{n}")
        found = spark.read.parquet(f"{folder}/{n}")
        if n == rounds:
            break
        members = next_members(found)
        books = _moved_entries(members, books)
    return books, found.select("row", "position", F.col("next").alias("entry"), "distance")


def encode_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code and error of each usable vector, and the codebooks.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between a vector and what its code stands for. The codebooks start from the
    vectors with the smallest ids, fewer than ``entries`` if there aren't so
    many. Vectors that aren't :func:`usable` are left out, as are those of
    another length than the first one. Repeated rows each give a row.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so 256 entries at most")
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vector-codes")
    rows = vectors.where(usable(F.col(vector))).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), whole_steps(F.col(vector)).alias("steps"))
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("steps")]
    first = rows.orderBy(*by_id).select("steps").first()
    size = len(first["steps"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    rows, width = rows.where(F.size("steps") == size), size // parts
    start = np.array([r["steps"] for r in rows.orderBy(*by_id).select("steps").limit(entries).collect()], np.int64).reshape(-1, parts, width)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("steps", p * width + 1, F.lit(width)))
    books, coded = learn_codebooks(rows.select("row", F.posexplode(cut).alias("position", "part")), start.transpose(1, 0, 2), f"{folder}/rounds", rounds)
    code = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: F.lpad(F.lower(F.hex(x["entry"])), 2, "0")), "")
    codes = coded.groupBy("row").agg(code.alias("code"), F.sum("distance").alias("error"))  # as many rows a group as there are parts
    return rows.select("row", "vec_id", "label").join(codes, "row").drop("row"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and its error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = encode_vectors(read_table(spark, data_dir, "embeddings"))
    coded.write.parquet(path := f"{run_folder(spark, 'vector-codes')}/codes")
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
