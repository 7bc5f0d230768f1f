"""Mixing sources to target weights with a Pfair schedule.

The rows of each source are cut into blocks, and blocks are given to slots one
at a time. A source of weight w releases its k-th block when (k-1)/w slots have
passed, and it is due when k/w have. Each slot takes the released block with the
earliest deadline. So at any slot every source is less than one block from its
share. With n sources, blocks are released and due 1/2n of a block's time nearer
to each other; that is always possible and leaves room for rounded weights.

The schedule is a table with a row for each slot, joined to the rows' blocks.
Sources of equal weight take turns, so the next slot is sought among the
different weights, not among all sources. Very long schedules repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostream.llm.frames import free_name
from geostream.session import shared_root
from geostream.sources.tables import read_table

BLOCK_ROWS = 64
#: So many slots are worked out at most. A longer schedule repeats them, with weights rounded to whole slots.
CYCLE = 2**17
#: A schedule that needn't repeat has weights this many times finer. Rounding then stays below 1/2n block for 32,000 sources.
FINER = 2**16
#: A source's default weight is its number of rows to this power. Below 1, small sources come earlier than by size alone.
TEMPERATURE = 0.7
#: Rows are numbered within groups of about this size.
GROUP_ROWS = 5_000
#: Source and schedule tables are broadcast for so many sources at most; the schedule has ``CYCLE`` rows or one a source.
BROADCAST_SOURCES = 10_000
#: Weights are counted in units of the greatest one over this, so that their sums don't depend on the order of adding.
UNITS = 2**40
#: Slots are worked out in runs of this length, which keeps the lists that grow short.
RUN_SLOTS = 512


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def source_parts(sources: DataFrame, cycle: int = CYCLE) -> tuple[DataFrame, int, int]:
    """Each source's whole ``parts`` of a cycle; the parts of all; and how many slots to work out.

    ``sources`` has ``source``, ``weight`` and ``blocks``, one row for each
    source. A weight that is null, NaN, infinite, zero or negative counts as the
    smallest possible. Each source gets one part at least. If all blocks fit in
    ``cycle`` slots, parts are ``FINER`` times finer and nothing repeats.
    """
    weight = F.col("weight").cast("double")
    usable = (weight > 0) & (weight < float("inf"))  # NaN is greater than any number
    heaviest = sources.where(usable).agg(F.max(weight)).first()[0] or 1.0
    units = F.when(usable, F.greatest(F.lit(1), F.round(weight / heaviest * UNITS))).otherwise(1).cast("long")
    sources = sources.withColumn("units", units).withColumn("lot", F.pmod(F.xxhash64("source"), F.lit(64)))
    total, longest = sources.agg(F.sum("units"), F.max(F.col("blocks") / F.col("units"))).first()
    needed = int((longest or 0) * (total or 1)) + 2
    parts_of_all = cycle if needed > cycle else cycle * FINER
    # Rounding the running sum keeps every source within one part and the sum exact.
    lots = sources.groupBy("lot").agg(F.sum("units").alias("n"))
    lots = lots.select("lot", F.coalesce(F.sum("n").over(Window.orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    upto = F.col("before") + F.sum("units").over(Window.partitionBy("lot").orderBy("source"))
    sources = sources.join(lots, "lot").withColumn("upto", upto)
    mark = lambda c: F.round(c / F.lit(total or 1) * parts_of_all)
    sources = sources.withColumn("parts", F.greatest(F.lit(1), mark(F.col("upto")) - mark(F.col("upto") - F.col("units"))).cast("long"))
    whole, last = sources.agg(F.sum("parts"), F.max(F.col("blocks") / F.col("parts"))).first()
    whole = whole or 1
    return sources.select("source", "parts"), whole, min(whole, int((last or 0) * whole) + 2)


def pfair_slots(sources: DataFrame, whole: int, n_slots: int) -> DataFrame:
    """``source, turn, slot``: which slots the blocks of each source get, earliest deadline first; ``turn`` counts from 0.

    ``sources`` has a row (source, parts) for each source, and ``whole`` is the
    sum of all parts. The first ``n_slots`` slots are worked out. Ties go to the
    source with fewer parts, then to the first by name, null before all others.
    """
    margin = 1 / (2 * max(1, sources.count()))
    sources = sources.withColumn("member", F.row_number().over(Window.partitionBy("parts").orderBy("source")) - 1)

    def waiting(parts: Column, members: Column, had: Column) -> Column:
        """The next block of the sources with so many parts, after ``had`` blocks of them all."""
        turn = F.floor(had / members)
        return F.struct(
            ((turn + 1 - margin) * whole / parts).alias("due"), parts.alias("parts"),
            (F.ceil((turn + margin) * whole / parts) - 1).alias("released"), members.alias("members"), had.alias("had"),
        )

    def next_block(state: Column, slot: Column) -> Column:
        chosen = F.array_min(F.filter(state["queue"], lambda q: q["released"] <= slot))
        return _with(chosen, lambda c: F.struct(
            F.concat(F.filter(state["queue"], lambda q: q["parts"] != c["parts"]), F.array(waiting(c["parts"], c["members"], c["had"] + 1))).alias("queue"),
            F.concat(state["order"], F.array(F.struct(slot.alias("slot"), c["parts"].alias("parts"), F.pmod(c["had"], c["members"]).alias("member"), F.floor(c["had"] / c["members"]).alias("turn")))).alias("order"),
        ))

    def next_run(state: Column, first: Column) -> Column:
        slots = F.sequence(first, F.least(first + RUN_SLOTS, F.lit(n_slots)) - 1)
        start = F.struct(state["queue"].alias("queue"), F.array().cast(order).alias("order"))
        return _with(F.aggregate(slots, start, next_block), lambda run: F.struct(run["queue"].alias("queue"), F.concat(state["runs"], F.array(run["order"])).alias("runs")))

    order = "array<struct<slot:bigint,parts:bigint,member:bigint,turn:bigint>>"
    same = sources.groupBy("parts").agg(F.count(F.lit(1)).alias("members"))
    queue = same.agg(F.collect_list(waiting(F.col("parts"), F.col("members"), F.lit(0).cast("long"))).alias("queue"))
    runs = F.sequence(F.lit(0).cast("long"), F.lit(n_slots - 1).cast("long"), F.lit(RUN_SLOTS).cast("long"))
    start = F.struct(F.col("queue"), F.array().cast(f"array<{order}>").alias("runs"))
    slots = queue.select(F.explode(F.flatten(F.aggregate(runs, start, next_run, lambda s: s["runs"]))).alias("s")).select("s.*")
    return slots.join(sources, ["parts", "member"]).select("source", "turn", "slot")


def mix(docs: DataFrame, column: str = "mix", doc_id: str = "doc_id", source: str = "source", weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS, cycle: int = CYCLE, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` with a new column ``column``: a struct (slot, block, place) that sorts its sources into target proportions.

    ``weights`` has ``source`` and ``weight``; without it they follow from the
    sources' sizes. ``block`` counts the blocks of a source from 0, ``slot`` is
    when the block comes, and ``place`` is the row's position in it. Every row
    gets a place, so nothing is dropped or repeated: once a source has run out,
    its slots stay empty and the others go on in their proportions. A null
    source is a source of its own. Rows with the same id and source may swap
    places between two runs.

    At any slot a source is less than one block from its share. A schedule of
    more than ``cycle`` slots repeats; then rounding can move a source by up to
    one block more in each cycle.
    """
    shared_root(docs.sparkSession)  # names the folder for checkpoints
    key, group, number, plan, turn, at = (free_name(docs, x) for x in ("source", "group", "number", "plan", "turn", "slot"))
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))  # joins without nulls
    sized = docs.groupBy(named(source).alias("source")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    if weights is None:
        chosen = sized.withColumn("weight", F.pow("n", F.lit(TEMPERATURE)))
    else:
        given = weights.groupBy(named("source").alias("source")).agg(F.max("weight").alias("weight"))
        chosen = sized.join(given, "source", "left")
    parts, whole, n_slots = source_parts(chosen.select("source", "weight", F.ceil(F.col("n") / block_rows).alias("blocks")), cycle)
    parts = parts.checkpoint()
    schedule = pfair_slots(parts, whole, n_slots).select(F.col("source").alias(key), F.col("turn").alias(turn), F.col("slot").alias(at)).checkpoint()
    # All copies of an id fall into one group, groups of a source are numbered one after the other.
    plans = sized.join(parts, "source").select(F.col("source").alias(key), F.struct(F.ceil(F.col("n") / group_rows).alias("groups"), "parts").alias(plan))
    if sized.count() <= BROADCAST_SOURCES:
        plans, schedule = F.broadcast(plans), F.broadcast(schedule)
    rows = docs.withColumn(key, named(source)).join(plans, key)
    # Dealt by group, not by source: a source with most of the rows is numbered by many tasks.
    rows = rows.withColumn(group, F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.col(plan)["groups"])).repartition(key, group)
    before = Window.partitionBy(key).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, group).agg(F.count(F.lit(1)).alias("n")).select(key, group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(number))
    rank = F.row_number().over(Window.partitionBy(key, group).orderBy(F.xxhash64(F.col(doc_id), F.lit(seed + 1)), doc_id))
    place = free_name(docs, "rank")
    rows = rows.withColumn(place, rank).join(starts, [key, group])
    n = F.col(number) + F.col(place) - 1  # the row's number in its source, from 0
    block = F.floor(n / block_rows)
    rows = rows.withColumn(turn, F.pmod(block, F.col(plan)["parts"])).join(schedule, [key, turn])
    slot = F.floor(block / F.col(plan)["parts"]) * whole + F.col(at)
    return rows.withColumn(column, F.struct(slot.alias("slot"), block.alias("block"), F.pmod(n, F.lit(block_rows)).alias("place"))).drop(key, group, number, plan, place, turn, at)


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` sorted into the order of :func:`mix`, with their columns as they were.

    Written as files and read one after the other, they come in target
    proportions from the first row on.
    """
    order = free_name(docs, "mix")
    rows = mix(docs, order, **options)
    return rows.repartitionByRange(order).sortWithinPartitions(order).select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's slot, block and place in a mix of all sources at their target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix(docs).select("doc_id", "source", "mix.*")
