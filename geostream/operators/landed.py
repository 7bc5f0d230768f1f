"""Operators for landed batches: copy detection and newest-record-wins merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geostream.functions.batchfile import batch_id_of, stamp_text_of
from geostream.schema import LOCATION_FIELDS

_MAX_LONG = (1 << 63) - 1


def _row_hash(seed: int):
    """A 64-bit hash of the nine fields as a non-negative decimal, for order-free multiset sums."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(f) for f in LOCATION_FIELDS]), F.lit(_MAX_LONG)).cast("decimal(38,0)")


def copy_free_files(landed: DataFrame) -> DataFrame:
    """``source_file`` of every file to keep: files without a copy, and the earliest-stamped file of each copy group.

    Two files are copies when their batch ids are equal and their multisets of
    rows over the nine fields are equal (nulls equal nulls). Files are first
    grouped by batch id and an order-free fingerprint (row count and two sums
    of independent row hashes); every candidate is then checked exactly
    against the earliest file of its group by joining their per-row counts.
    """
    files = landed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_row_hash(17)).alias("fp1"),
        F.sum(_row_hash(4099)).alias("fp2"),
    )
    files = files.withColumn("batch_id", batch_id_of("source_file")).withColumn("stamp", stamp_text_of("source_file"))
    group = ["batch_id", "n", "fp1", "fp2"]
    w = Window.partitionBy(*group).orderBy(F.col("stamp").asc_nulls_last(), F.col("source_file").asc())
    files = files.withColumn("anchor", F.first("source_file").over(w)).withColumn(
        "group_size", F.count(F.lit(1)).over(Window.partitionBy(*group))
    )
    candidates = files.where((F.col("group_size") > 1) & (F.col("source_file") != F.col("anchor"))).select(
        "source_file", "anchor"
    )
    # Exact check: per-row multiplicities of each candidate must equal those of its anchor. Other files' rows aren't grouped.
    compared = candidates.select(F.explode(F.array("source_file", "anchor")).alias("source_file")).distinct()
    rows = landed.join(compared, on="source_file", how="left_semi")
    row_counts = rows.groupBy("source_file", *LOCATION_FIELDS).agg(F.count(F.lit(1)).alias("m"))
    cand_rows = row_counts.join(candidates, on="source_file")
    anchor_rows = row_counts.select(
        F.col("source_file").alias("anchor"), *[F.col(f).alias(f"a_{f}") for f in LOCATION_FIELDS], F.col("m").alias("am")
    )
    cond = [cand_rows["anchor"] == anchor_rows["anchor"], cand_rows["m"] == anchor_rows["am"]] + [
        cand_rows[f].eqNullSafe(anchor_rows[f"a_{f}"]) for f in LOCATION_FIELDS
    ]
    matched = cand_rows.join(anchor_rows, on=cond, how="inner").groupBy(cand_rows["source_file"]).agg(
        F.count(F.lit(1)).alias("matched")
    )
    distinct_rows = row_counts.groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    copies = (
        candidates.join(matched, on="source_file")
        .join(distinct_rows, on="source_file")
        .join(distinct_rows.withColumnRenamed("source_file", "anchor").withColumnRenamed("distinct_rows", "anchor_rows"), on="anchor")
        .where((F.col("matched") == F.col("distinct_rows")) & (F.col("matched") == F.col("anchor_rows")))
        .select("source_file")
    )
    return files.select("source_file").join(copies, on="source_file", how="left_anti")


def _neg(c):
    """Negated for ascending order; null (unknown) sorts last."""
    return F.coalesce(-c, F.lit(_MAX_LONG))


def pick_latest_per_id(landed: DataFrame, topic_decoded: DataFrame) -> DataFrame:
    """One row per non-null id from landed rows and decoded topic records; the newest wins.

    Topic records beat landed rows. Among topic records the latest record time
    wins, then the greater partition, then the greater offset. Among landed rows
    the latest file stamp wins, then the greater batch id, then the row whose
    fields (timestamp onwards) are smallest, nulls first. Columns: the nine
    fields, ``source`` ('topic' or 'landed') and ``__in_landed``.
    """
    rest = [f for f in LOCATION_FIELDS if f != "id"]
    stamp_num = F.regexp_replace(stamp_text_of("source_file"), "_", "").try_cast("long")
    t = topic_decoded.where(F.col("id").isNotNull()).select(
        "id",
        F.struct(
            F.lit(0).alias("o1"),
            _neg(F.unix_micros("record_time")).alias("o2"),
            _neg(F.col("partition").cast("long")).alias("o3"),
            _neg(F.col("offset")).alias("o4"),
            *[F.lit(None).cast(topic_decoded.schema[f].dataType).alias(f"k_{f}") for f in rest],
        ).alias("o"),
        F.struct(*[F.col(f) for f in rest], F.lit("topic").alias("source")).alias("v"),
        F.lit(False).alias("landed_flag"),
    )
    lt = landed.where(F.col("id").isNotNull()).select(
        "id",
        F.struct(
            F.lit(1).alias("o1"),
            _neg(stamp_num).alias("o2"),
            _neg(batch_id_of("source_file")).alias("o3"),
            F.lit(0).cast("long").alias("o4"),
            *[F.col(f).alias(f"k_{f}") for f in rest],
        ).alias("o"),
        F.struct(*[F.col(f) for f in rest], F.lit("landed").alias("source")).alias("v"),
        F.lit(True).alias("landed_flag"),
    )
    both = t.unionByName(lt)
    best = both.groupBy("id").agg(F.min_by("v", "o").alias("v"), F.max("landed_flag").alias("__in_landed"))
    return best.select("id", *[F.col(f"v.{f}").alias(f) for f in rest], F.col("v.source").alias("source"), "__in_landed").select(
        *LOCATION_FIELDS, "source", "__in_landed"
    )
