"""A training corpus from raw documents: clean, without copies and test items, mixed and sharded.

Each stage is a function (spark, docs, data_dir) -> DataFrame. Its result is
written as Parquet and read back as the next stage's documents, so a lost
executor repeats one stage at most. All stages but the last keep the columns of
``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geostream.llm.compression import drop_badly_compressing
from geostream.llm.decontamination import drop_leaking
from geostream.llm.mixing import in_mixed_order
from geostream.llm.sharding import write_shards
from geostream.llm.simhash import drop_near_duplicates
from geostream.session import run_folder
from geostream.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or compress unlike prose."""
    return drop_badly_compressing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents so that sources come in their target proportions throughout."""
    return in_mixed_order(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into shards of equal row counts, shuffled within stretches, so that shards read in turn keep the mix."""
    return write_shards(docs, f"{run_folder(spark, 'corpus')}/shards", keep_order=bool(docs.inputFiles()))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the sharded corpus."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
