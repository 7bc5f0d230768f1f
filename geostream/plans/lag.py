"""How far the landing consumer was behind the topic, hour by hour.

A record waits from the first full hour at or after its own time until the first
hour by which the consumer had landed its offset or a later one. So every record
adds one to a count at one hour and takes it away at another, and only these
changes are summed over the hours: no record is copied for each hour it waits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostream.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND
from geostream.operators.sequence import fill_forward
from geostream.plans.topic_reports import topic_table
from geostream.sources.tables import LANDED_OFFSETS, read_table

#: Offsets are scanned in stretches of this many.
OFFSETS_PER_STRETCH = 1 << 20


def _hour_from(micros: Column) -> Column:
    """The first full hour at or after a time, as a number."""
    return F.ceil(micros / F.lit(MICROS_PER_HOUR)).cast("long")


def consumer_lag(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Waiting records per partition and full hour.

    ``records`` has partition, offset and timestamp, ``landed`` has partition,
    offset and landed_at. ``landed_to`` is the greatest offset landed by then; a
    record up to it doesn't wait, even if it was skipped. All partitions have the
    same hours, from the first after the earliest record to the last before the
    latest one.
    """
    own = records.select("partition", "offset", F.unix_micros("timestamp").alias("at"))
    span = own.agg(_hour_from(F.min("at")).alias("first"), F.floor(F.max("at") / MICROS_PER_HOUR).cast("long").alias("last"))
    hours = span.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("hour"))
    grid = own.select("partition").distinct().join(hours)  # partitions times hours, whatever the number of records

    by_hour = Window.partitionBy("partition").orderBy("hour")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = landed.groupBy("partition", _hour_from(F.unix_micros("landed_at")).alias("hour")).agg(F.max("offset").alias("offset"))
    steps = steps.withColumn("offset", F.max("offset").over(so_far))

    # Offsets downwards: the last step before a record is the earliest one that reaches its offset.
    reached = steps.groupBy("partition", "offset").agg(F.min("hour").alias("done"))
    both = own.unionByName(reached, allowMissingColumns=True).withColumn("down", -F.col("offset")).withColumn("is_record", F.col("done").isNull())
    stretch = F.floor(F.col("down") / OFFSETS_PER_STRETCH)
    ended = fill_forward(both, ["partition"], ["down", "is_record"], stretch, value="done", out="end").where("is_record")
    waits = ended.withColumn("start", _hour_from(F.col("at"))).where("end IS NULL OR start < end")

    come = waits.groupBy("partition", F.col("start").alias("hour")).agg(F.count(F.lit(1)).alias("change"))
    gone = waits.where("end IS NOT NULL").groupBy("partition", F.col("end").alias("hour")).agg((-F.count(F.lit(1))).alias("change"), F.min("at").alias("oldest"))
    never = waits.where("end IS NULL").groupBy("partition").agg(F.min("at").alias("kept"))
    changes = come.unionByName(gone, allowMissingColumns=True).unionByName(steps.withColumnRenamed("offset", "landed_to"), allowMissingColumns=True)
    table = grid.withColumn("shown", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    table = table.groupBy("partition", "hour").agg(F.max("shown").alias("shown"), F.sum("change").alias("change"), F.min("oldest").alias("oldest"), F.max("landed_to").alias("landed_to"))

    # Of the records that go later, the earliest is the oldest one waiting, if it has come yet.
    later = by_hour.rowsBetween(1, Window.unboundedFollowing)
    table = table.select("partition", "hour", "shown", F.max("landed_to").over(so_far).alias("landed_to"), F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("n_waiting"), F.min("oldest").over(later).alias("oldest"))
    now = F.col("hour") * MICROS_PER_HOUR
    oldest = F.least("oldest", "kept")
    return table.where("shown").join(never, "partition", "left").select(
        "partition", F.timestamp_micros(now).alias("hour"), "landed_to", "n_waiting",
        F.when(F.col("n_waiting") > 0, (now - oldest) / F.lit(float(MICROS_PER_SECOND))).alias("oldest_seconds"),
    )


def consumer_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each topic partition and hour: what was landed, how many records waited, and since when the oldest did."""
    return consumer_lag(topic_table(spark, data_dir), read_table(spark, data_dir, LANDED_OFFSETS))


CONSUMER_LAG_HOURLY_SQL = """
WITH span AS (
  SELECT CAST(ceil(min(epoch_us(timestamp)) / 3.6e9) AS BIGINT) AS a, CAST(floor(max(epoch_us(timestamp)) / 3.6e9) AS BIGINT) AS b FROM topic_messages),
grid AS (
  SELECT partition, make_timestamptz(h * 3600000000) AS hour, h * 3600000000 AS us
  FROM (SELECT DISTINCT partition FROM topic_messages), (SELECT unnest(range(a, b + 1)) AS h FROM span)),
landed AS (
  SELECT g.partition, g.hour, max(l."offset") AS landed_to
  FROM grid g LEFT JOIN landed_offsets l ON l.partition = g.partition AND epoch_us(l.landed_at) <= g.us
  GROUP BY ALL)
SELECT g.partition, g.hour, any_value(landed_to) AS landed_to, count(m."offset") AS n_waiting,
       (any_value(g.us) - min(epoch_us(m.timestamp))) / 1e6 AS oldest_seconds
FROM grid g JOIN landed USING (partition, hour)
LEFT JOIN topic_messages m
  ON m.partition = g.partition AND epoch_us(m.timestamp) <= g.us AND (landed_to IS NULL OR m."offset" > landed_to)
GROUP BY g.partition, g.hour
"""
