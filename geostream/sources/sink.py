"""Parquet sinks: plain writes, per-batch publishing, one-file batches, versioned tables.

Spark's commit protocol stages task output in hidden folders (``_temporary``,
``.spark-staging-*``) and moves it into place only when the job commits, so
readers never see a half-written batch and a retried task never adds twice.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geostream.operators.codec import all_fields_null

log = logging.getLogger("geostream.sink")


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, by default replacing whatever ``path`` held."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def publish_batch(
    df: DataFrame,
    batch_id: int,
    path: str,
    files_per_batch: int | None = None,
    compression: str = "snappy",
) -> dict:
    """Write one micro-batch under ``<path>/batch_id=<id>/``, replacing that id's earlier output.

    Dynamic partition overwrite touches only this batch id, so a replay of the
    same id (after a failure) replaces, never adds to, its files. A batch with
    no rows writes no data file. Row counts are observed during the write
    (one pass) and returned as ``{"n_rows", "n_null_rows"}``.
    """
    obs = Observation(f"batch_{batch_id}_{uuid.uuid4().hex[:8]}")
    out = df.observe(
        obs,
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(all_fields_null().cast("long")), F.lit(0)).alias("n_null_rows"),
    ).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    if files_per_batch:
        out = out.repartition(files_per_batch)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("batch_id")
        .parquet(path)
    )
    metrics = {k: int(v) for k, v in obs.get.items()}
    log.info("batch %s: landed %s rows (%s all-null)", batch_id, metrics["n_rows"], metrics["n_null_rows"])
    return metrics


def write_one_file_per_group(df: DataFrame, group_col: str, path: str, compression: str = "snappy") -> None:
    """Write each value of ``group_col`` to its own folder as exactly one Parquet file.

    Hash-partitioning on the group column sends every row of a group to one
    task, which writes one file per group folder.
    """
    (
        df.repartition(group_col)
        .write.mode("overwrite")
        .option("compression", compression)
        .partitionBy(group_col)
        .parquet(path)
    )


# ---------------------------------------------------------------- versioned tables
#
# A versioned table is a folder of immutable versions ``v-<id>/`` plus a small
# pointer file ``_CURRENT`` naming the live one. A new version is written in
# full first; the switch is one atomic rename of the pointer, so readers see
# either the old or the new table, never a mix.


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the live version, or None when the table has none yet."""
    fs, _, jvm = _fs(spark, root)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_CURRENT")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


def switch_version(spark: SparkSession, root: str, version_path: str) -> None:
    """Make ``version_path`` the live version of ``root`` by renaming a new pointer over the old."""
    fs, _, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    name = version_path.rstrip("/").rsplit("/", 1)[-1]
    tmp = Path(f"{root.rstrip('/')}/._CURRENT-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    target = Path(f"{root.rstrip('/')}/_CURRENT")
    # FileContext.rename with OVERWRITE replaces the pointer atomically on HDFS and local file systems.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, target, opts)
    log.info("table %s now serves %s", root, name)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"versioned table {root} has no version yet")
    return spark.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` from the file system's metadata (no data is read)."""
    fs, hpath, _ = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each data file directly under ``path`` (no data is read)."""
    fs, hpath, _ = _fs(spark, path)
    found = [s for s in fs.listStatus(hpath) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    return [int(s.getLen()) for s in found]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write into ``path`` has been committed (Spark then leaves a ``_SUCCESS`` file)."""
    fs, hpath, _ = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.exists(hpath)
