"""Exact copies of texts, found by progressive refinement.

Only texts of equal length can be equal, so texts are first grouped by length.
Where a length occurs more than once, the texts' beginnings are hashed, and only
where length and beginning occur more than once, the whole texts are. Every step
is a grouped count, so a text that is copied a million times is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.session import run_folder
from geostream.sources.tables import read_table

PREFIX_BYTES = 256
#: So many groups of equal length and beginning are sent to every task at most. With more, all texts of repeated lengths are hashed.
BROADCAST_GROUPS = 2_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as lowercase hex; a null text counts as an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _repeated(docs: DataFrame, *keys: str) -> DataFrame:
    return docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", prefix_bytes: int = PREFIX_BYTES, broadcast_groups: int = BROADCAST_GROUPS) -> DataFrame:
    """``docs`` without their text, with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id is kept, one of them if it occurs
    again; a null id is smaller than any other. Null and empty texts are equal.
    Every row gives a row. Columns of ``docs`` with the new names give way.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "copies")
    size, start, digest, row, who = (free_name(docs, x) for x in ("size", "start", "digest", "row", "who"))
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    sized = docs.withColumn(size, F.octet_length(raw))

    # n repeated lengths need over n * n bytes of text: ten million of them at 100 TB.
    lengths = F.broadcast(_repeated(sized, size))
    begun = sized.join(lengths, size, "left_semi").withColumn(start, F.xxhash64(F.substring(raw, 1, prefix_bytes)))
    _repeated(begun, size, start).write.parquet(f"{folder}/beginnings")
    beginnings = spark.read.parquet(f"{folder}/beginnings")
    if beginnings.count() <= broadcast_groups:
        candidate, keys = F.broadcast(beginnings.withColumn(who, F.lit(True))), [size, start]
    else:
        candidate, keys = lengths.withColumn(who, F.lit(True)), [size]

    # From here on rows travel without their text.
    carried = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    hashed = sized.withColumn(start, F.xxhash64(F.substring(raw, 1, prefix_bytes))).join(candidate, keys, "left")
    hashed = hashed.select(*carried, F.col(doc_id).alias(who + "id"), F.when(F.col(who), F.sha2(raw, 256)).alias(digest))
    hashed.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    name = F.struct(F.col(who + "id"), F.col(row))
    found = rows.where(F.col(digest).isNotNull()).groupBy(digest).agg(F.max(name).alias(who), F.count(F.lit(1)).alias("group_size"))
    found.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")  # read anew, so that Spark can split a large group's rows in the join
    copies = rows.where(F.col(digest).isNotNull()).join(groups, digest)
    copies = copies.select(*carried, F.col(who)[who + "id"].alias("keep_id"), "group_size", (F.col(who)[row] == F.col(row)).alias("kept"))
    single = rows.where(F.col(digest).isNull()).select(*carried, F.col(who + "id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    return copies.unionByName(single)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each group of equal texts, the one with the largest id, with all its columns as they were."""
    row = free_name(docs, "number")
    path = f"{run_folder(docs.sparkSession, 'copies')}/docs"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    kept = mark_copies(numbered.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), row), "id", "text", **options).where("kept")
    return numbered.join(kept.select(row), row, "left_semi").drop(row)


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, which of them stays, and the text's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", text_digest(F.col("text")).alias("text_sha256"))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
