"""Mixing sources to target weights that may change during training.

Every source follows a schedule of phases with a weight each. The area under the schedule is
its share of the words; no source is taken more than ``max_passes`` times, and what it can't
give is shared among the others by weight. A document's place in its source's stream of words
is turned into a training position by inverting the source's cumulative demand, so a source
is dense where its weight is high. Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, saved

# Phases as (end, weight), the last end being 1. Areas: 5, 2 and 1. Taken in turn by the sources.
SCHEDULES = (((0.5, 6.0), (1.0, 4.0)), ((1.0, 2.0),), ((0.5, 0.5), (1.0, 1.5)))
Schedule = Sequence[tuple[float, float]]
NEEDED, ADDED = ("doc_id", "source", "size"), ("source_size", "target", "taken", "positions")


def _areas(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """(start, end, area before, area after) of each phase."""
    out, start, area = [], 0.0, 0.0
    for end, weight in schedule:
        out.append((start, end, area, area + (end - start) * weight))
        start, area = end, out[-1][3]
    return out


def _position(schedule: Schedule, share: Column) -> Column:
    """The training time by which the source has given ``share`` of its words."""
    phases = _areas(schedule)
    need = share * phases[-1][3]
    time = F.lit(1.0)
    for start, end, low, high in reversed(phases):
        if high > low:
            time = F.when(need <= high, start + (need - low) * ((end - start) / (high - low))).otherwise(time)
    return time


def source_targets(buckets: DataFrame, schedules: Sequence[Schedule], total: float, max_passes: int) -> DataFrame:
    """One row per source: its size, schedule number and target in words.

    ``buckets`` has ``source`` and ``words``. The windows here see one row per source.
    """
    weights = F.array(*(F.lit(_areas(s)[-1][3]) for s in schedules))
    sources = (buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
               .withColumn("schedule", ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
                                        % len(schedules)).cast("int"))
               .withColumn("weight", weights[F.col("schedule")]))
    # A source whose limit is small for its weight fills up first. Words per weight among the
    # rest peak where exactly the sources that fill up are set aside.
    limit = max_passes * F.col("source_size")
    every = Window.partitionBy()
    from_here = Window.orderBy(limit / F.col("weight"), "schedule", F.asc_nulls_last("source"))
    before = from_here.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(from_here.rowsBetween(0, Window.unboundedFollowing))
    free = total * F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    return (sources.withColumn("level", free / rest)
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "schedule", "target"))


def mix(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, total: float = 1.5,
        max_passes: int = 2) -> DataFrame:
    """Plan the mix of ``docs``, which has ``doc_id``, ``source`` and ``size`` in words.

    Adds ``source_size``, ``target`` (its source's words in the mix), ``taken`` (words taken
    of this document, repeats counted) and ``positions`` (one training position in 0..1 for
    each time it is taken). A source's stream runs through its documents in a fixed random
    order and stops at its target, so one document a source may be taken in part. Null sources
    form one source. Repeated rows are separate documents. No rows give no rows. Other columns of
    ``docs`` follow; those with the names of added ones are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in NEEDED + ADDED]
    docs = docs.select(*NEEDED, *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("others")] if others else []))
    salts = 64 + docs.count() // 50_000
    salted = docs.withColumns({"salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts)),
                               "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))})
    buckets = salted.groupBy("source_key", "source", "salt").agg(F.sum("size").alias("words"))
    targets = (source_targets(buckets, schedules, total, max_passes)
               .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"))
    earlier = Window.partitionBy("source_key").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    placed = (buckets.withColumn("words_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .drop("source", "words").join(targets, "source_key"))
    within = (Window.partitionBy("source_key", "salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    streamed = (salted.withColumn("own_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
                .join(placed, ["source_key", "salt"])
                .withColumn("before", F.col("own_before") + F.col("words_before")))
    taken_in = lambda p: F.greatest(F.lit(0), F.least(
        F.col("size"), F.round("target").cast("long") - F.col("before") - p * F.col("source_size")))
    middle = lambda p: ((p * F.col("source_size") + F.col("before") + taken_in(p) / 2)
                        / F.greatest(F.col("target"), F.lit(1.0)))
    at = lambda p: reduce(lambda other, i: F.when(F.col("schedule") == i, _position(schedules[i], middle(p)))
                          .otherwise(other), range(len(schedules)), F.lit(None).cast("double"))
    passes = range(max_passes)
    return (streamed
            .withColumn("taken", sum((taken_in(p) for p in passes), F.lit(0)).cast("long"))
            .withColumn("positions", F.array_compact(F.array(*(F.when(taken_in(p) > 0, at(p)) for p in passes))))
            .select(*NEEDED, *ADDED, *(F.col(f"others.`{c}`") for c in others)))


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def training_order(docs: DataFrame, **plan) -> DataFrame:
    """The documents as training reads them: one row each time one is taken, by position.

    Returns the columns of ``docs``. A document that a source's target cuts stays whole.
    """
    columns = docs.columns
    packed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                         F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    return (mix(packed, **plan).select("row", F.explode("positions").alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of every document of the folder, in training order of first use."""
    sized = saved(corpus_table(spark, tables_dir, "documents")
                  .select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    first = F.try_element_at("positions", F.lit(1))
    return (mix(sized).select("doc_id", "size", "source_size", "target", "taken", "positions")
            .withColumn("first_position", first)
            # Documents that aren't taken have no position; their ids spread them over many tasks.
            .repartitionByRange(F.asc_nulls_last("first_position"), F.col("doc_id"))
            .sortWithinPartitions(F.asc_nulls_last("first_position")))
