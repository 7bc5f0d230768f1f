"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the rows into buckets by a seeded hash, as many as it
takes for each to fit into a task's memory. The second pass loads one bucket at
a time, shuffles it with Fisher-Yates and writes it. The parts' sizes are
known in between, so every row knows its place in the whole order, and the order
is cut into shards whose row counts differ by one at most. Documents that come
in an order worth keeping are scattered by their place instead of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geostream.llm.frames import free_name
from geostream.session import run_folder
from geostream.sources.tables import read_table

SHARDS = 40
BUCKET_BYTES = 32_000_000
ROW_BYTES = 16
#: The first pass scatters into so many parts at most; a part has several buckets then.
MOST_PARTS = 10_000


def shuffled(docs: DataFrame, position: str, doc_id: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES, stretch: Column | None = None) -> tuple[DataFrame, int]:
    """All rows of ``docs`` in a random order that ``seed`` fixes, and their number.

    ``position`` names the new column with each row's place, from 0 without
    gaps. With ``stretch``, a number from 0 up to below 1 for each row, rows only
    move among those with about the same number. Rows with equal id and text may
    swap places between two runs.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    check = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    scattered = F.pmod(F.xxhash64(F.col(doc_id), check, F.lit(seed)), F.lit(buckets)) if stretch is None else F.floor(stretch * buckets)
    names = docs.columns
    part, number, order = (free_name(docs, x) for x in ("part", "bucket", "order"))
    # A task has several buckets, one after the other, so there are never more tasks than a shuffle can bear.
    each = -(-buckets // MOST_PARTS)
    parts = -(-buckets // each)
    rows = docs.withColumn(number, scattered.cast("int")).withColumn(part, F.floor(F.col(number) / each).cast("int"))
    counts = dict(rows.groupBy(part).count().collect())  # MOST_PARTS rows at most
    starts = np.concatenate([[0], np.cumsum([counts.get(p, 0) for p in range(parts)])])

    def one_bucket(own: list[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(own)
        swap, index = np.random.default_rng((seed, own[0].column(number)[0].as_py())), np.arange(table.num_rows)
        for i, j in zip(range(len(index) - 1, 0, -1), swap.integers(0, np.arange(len(index), 1, -1)).tolist()):
            index[i], index[j] = index[j], index[i]
        for at in range(0, len(index), 1_000):  # long texts: take a part at a time
            some = table.select(range(len(names))).take(pa.array(index[at : at + 1_000]))
            place = pa.array(np.arange(at, at + some.num_rows) + first)
            yield from some.append_column(position, place).combine_chunks().to_batches()

    def fisher_yates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first, bucket = [], None, None
        for batch in batches:
            numbers = batch.column(number).to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(numbers)) + 1, len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if first is None:
                    first, bucket = int(starts[batch.column(part)[0].as_py()]), numbers[a]
                if numbers[a] != bucket:
                    yield from one_bucket(own, first)
                    first, own, bucket = first + sum(x.num_rows for x in own), [], numbers[a]
                own.append(batch.slice(a, b - a))
        if own:
            yield from one_bucket(own, first)

    schema = StructType([*docs.schema.fields, StructField(position, LongType())])
    rows = rows.withColumn(order, F.xxhash64(F.col(doc_id), check, F.lit(seed + 1)))
    # Sorted, so that a repeated task sees the same rows in the same order.
    dealt = rows.repartitionById(parts, F.col(part)).sortWithinPartitions(number, order)
    return dealt.mapInArrow(fisher_yates, schema), int(starts[-1])


def stored_place(docs: DataFrame, column: str) -> DataFrame:
    """``docs``, read from files, with each row's place in them, from 0 up to below 1: file after file by name, then row after row."""
    file, before = free_name(docs, "file"), free_name(docs, "before")
    placed = docs.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(column))
    starts, total = [], 0
    for name, n in sorted(map(tuple, placed.groupBy(file).count().collect())):  # one row for each file
        starts.append((name, total))
        total += n
    known = docs.sparkSession.createDataFrame(starts, f"{file} string, {before} long")
    return placed.join(F.broadcast(known), file).withColumn(column, (F.col(column) + F.col(before)) / max(total, 1)).drop(file, before)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, keep_order: bool = False, **options) -> DataFrame:
    """Write ``docs`` as ``path/shard=<n>``, shuffled, and read them back with the columns ``shard`` and ``slot``.

    ``slot`` counts the rows of a shard from 0. Row counts of two shards differ
    by one at most; with fewer rows than shards some shards have no folder. With
    ``keep_order`` the rows of ``docs``, which must come from files, are shuffled
    within consecutive stretches only, so shards read in turn keep their order. A
    column of ``docs`` with one of the two names gives way to the new one.
    """
    own = docs.drop("shard", "slot")
    position, place = free_name(own, "position"), free_name(own, "place")
    if keep_order:
        rows, total = shuffled(stored_place(docs, place).drop("shard", "slot"), position, stretch=F.col(place), **options)
        rows = rows.drop(place)
    else:
        rows, total = shuffled(own, position, **options)
    big, small = total % shards, total // shards  # the first `big` shards have one row more
    at, edge = F.col(position), big * (small + 1)
    shard = F.when(at < edge, F.floor(at / (small + 1))).otherwise(big + F.floor((at - edge) / max(small, 1))).cast("int")
    start = F.col("shard") * small + F.least(F.col("shard"), F.lit(big))
    rows = rows.withColumn("shard", shard).withColumn("slot", (at - start).cast("long")).drop(position)
    rows.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 40 shuffled shards; where each one went, with its size and checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    written = write_shards(docs, f"{run_folder(spark, 'shards')}/data")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return written.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
