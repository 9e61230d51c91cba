"""Near-duplicate documents by MinHash, with every link confirmed on the full shingle sets.

One permutation fills all bins of a document's sketch at once; an empty bin borrows from a
bin that its own random sequence points to. Bands of the sketch form buckets. A document is
compared with a few centres of all its larger buckets, so the number of pairs grows with the
members and not with their square. Where a bucket then still holds several components, an exact
join on the rarest shingles finds the links between them. Texts with equal sets are one node from
the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.store import corpus_table, saved
from tidemark.llm.words import mix, shingle_set
from tidemark.session import ship_package

SHINGLE, SIMILARITY = 5, 75  # words, percent
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
SMALL = 4  # members of a bucket that are all compared with each other
CENTRES = 2  # that a member of larger buckets is compared with
FILTER_BITS = 1 << 24
_BIN_BITS = np.uint64(64 - BINS.bit_length() + 1)
_EDGES = np.arange(BINS, dtype=np.uint64) << _BIN_BITS
_PROBES = (mix(np.arange(1, 4096 * BINS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(-1, BINS)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a sorted, non-empty set, empty bins filled."""
    first = np.searchsorted(shingles, _EDGES)
    values = shingles[np.minimum(first, len(shingles) - 1)]
    full = (first < len(shingles)) & (values >> _BIN_BITS == _EDGES >> _BIN_BITS)
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for probe in _PROBES:
        if not len(empty):
            break
        hit = full[probe[empty]]
        source[empty[hit]] = probe[empty[hit]]
        empty = empty[~hit]
    return values[source]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set((t or "").encode("utf-8", "surrogatepass"), SHINGLE) for t in batch[1].to_pylist()]
        sketches = np.array([sketch(s) if len(s) else _EDGES for s in sets], np.uint64).reshape(-1, BINS)
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        keys = mix((mix(sketches).reshape(-1, BANDS, ROWS) * np.array([1, 3, 5, 7], np.uint64)).sum(2) + band)
        checks = [np.array([f(s) for s in sets], np.uint64).view(np.int64)
                  for f in (lambda s: mix(s).sum(), lambda s: mix(s ^ np.uint64(0x5DEECE66D)).sum())]
        yield pa.RecordBatch.from_arrays(
            [batch[0], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, checks),
             pa.array(keys.view(np.int64).tolist(), pa.list_(pa.int64())),
             pa.array([s.tobytes() for s in mix(sketches).astype(np.uint8)], pa.binary())],
            ["doc_id", "n_shingles", "check_a", "check_b", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.encode("utf-8", "surrogatepass"), SHINGLE).view(np.int64) for t in batch[1].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _equal_bins(a: pd.Series, b: pd.Series) -> pd.Series:
    rows = [np.frombuffer(b"".join(s), np.uint8).reshape(-1, BINS) for s in (a, b)]
    return pd.Series((rows[0] == rows[1]).sum(1).astype(np.int32))


def _perhaps(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those that are not ``wanted``, before their texts are shuffled.

    A bit per hash of a wanted id, 64 to a row, makes a table of bounded size to broadcast. Ids
    that share a bit with a wanted one pass too; none that is wanted is lost.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    word = F.floor(bit / 64).alias("word")
    words = wanted.select(word, flag.alias("flag")).groupBy("word").agg(F.bit_or("flag").alias("flags"))
    return (docs.withColumn("word", word).join(F.broadcast(words), "word")
            .where(F.col("flags").bitwiseAND(flag) != 0).drop("word", "flags"))


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of ``nodes``, which hold no node twice."""
    wanted = nodes.select(F.col("node").alias("doc_id"))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    # An inner join, since Spark would move a semi-join before the filter and shuffle every text.
    return (_perhaps(texts, wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"])
            .mapInArrow(_sets, "node long, shingles array<long>"))


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets are similar enough.

    Pairs are dropped unread when their sizes alone rule a link out, or when fewer than half
    of their bins agree, which lies over six standard deviations from a link.
    """
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                  F.col("sketch").alias(f"sketch_{c}"))
    likely = saved(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))
                   .where(F.pandas_udf(_equal_bins, "int")("sketch_a", "sketch_b") >= BINS // 2).select("a", "b", "n_a", "n_b"), "likely")
    full = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(full("a"), "a").join(full("b"), "b")
            .where(100 * both >= SIMILARITY * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _within_small(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of the members of small buckets."""
    members = F.array_sort(F.collect_list("node")).alias("members")
    held = buckets.where(F.col("size") <= SMALL).groupBy("bucket").agg(members)
    return held.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b")).where("a < b")


def _with_centres(buckets: DataFrame) -> DataFrame:
    """At most ``CENTRES`` pairs (a, b) for each member of larger buckets.

    A text that many others were made from meets more of them in buckets than they meet each
    other, so the members with the greatest ``reach`` are the best centres. Further centres weigh
    it with a random number, so that they differ.
    """
    placed = buckets.where(F.col("size") > SMALL)
    weights = [F.lit(1000), *(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) for turn in range(1, CENTRES))]
    drawn = [F.min(F.struct((-weight * F.col("reach")).alias("rank"), F.col("node").alias("centre"))).alias(f"first_{turn}")
             for turn, weight in enumerate(weights)]
    best = [F.min(F.when(F.col(f"first_{turn}.centre") != F.col("node"), F.col(f"first_{turn}")))["centre"] for turn in range(CENTRES)]
    found = (placed.join(placed.groupBy("bucket").agg(*drawn), "bucket").groupBy("node")
             .agg(F.array(*best).alias("centres")).select("node", F.explode("centres").alias("centre")).where("centre is not null"))
    return found.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))


def _across_components(buckets: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of different components that hold every link still missing.

    Taken are the members of larger buckets that hold several components. With the shingles of
    each set in one order, rarest first, two similar sets share one among their first few, and
    what follows the first shared one must be long enough for a link. For each shingle, members of
    its most frequent component are paired only with those of others.
    """
    placed = buckets.where(F.col("size") > SMALL).join(labels, "node")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = saved(placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "unsettled")
    held = sets.join(left, "node").select(
        "node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    most = F.max(F.struct("count", "component"))["component"]
    shared = (held.groupBy("shingle", "component").count().groupBy("shingle")
              .agg(F.sum("count").alias("times"), most.alias("main"), (F.count("*") > 1).alias("several"))
              .where("times > 1"))
    # Shingles of one set only come first in the order; they take places but match nothing.
    own = Window.partitionBy("node")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "shingle"))
    first = saved(held.join(shared, "shingle").withColumn("place", place)
                  .where((F.col("place") - 1) * 100 <= F.col("n") * (100 - SIMILARITY)).where("several")
                  .select("shingle", "node", "component", "n", "place", (F.col("component") == F.col("main")).alias("in_main")),
                  "rarest")
    side = lambda c: first.select("shingle", *(F.col(x).alias(f"{x}_{c}") for x in first.columns[1:]))
    smaller = side("a").where((F.col("place_a") - 1) * (100 + SIMILARITY) <= F.col("n_a") * (100 - SIMILARITY))
    rest = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    pairs = [x.join(y, "shingle").where("component_a <> component_b and (n_a < n_b or n_a = n_b and node_a < node_b)")
             .where(100 * F.col("n_a") >= SIMILARITY * F.col("n_b"))
             .where((100 + SIMILARITY) * rest >= SIMILARITY * (F.col("n_a") + F.col("n_b")))
             for x, y in ((smaller.where("not in_main_a"), side("b")),
                          (smaller.where("in_main_a"), side("b").where("not in_main_b")))]
    return pairs[0].union(pairs[1]).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _joined(labels: DataFrame, joined: DataFrame) -> DataFrame:
    """``labels`` after some components have ``joined`` others: ``node`` became part of ``component``."""
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return saved(labels.join(joined, "component", "left")
                 .select("node", F.coalesce("joined", "component").alias("component")), "labels")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    A component's id is the smallest ``doc_id`` reachable over links; that document is kept.
    Texts without words, nulls included, are linked with nothing.
    """
    ship_package(docs.sparkSession)
    sketched = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketches, "doc_id long, n_shingles long, check_a long, check_b long, bands array<long>, sketch binary"),
        "sketches")
    same = ["n_shingles", "check_a", "check_b"]
    nodes = saved(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.min("bands").alias("bands"), F.min("sketch").alias("sketch")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = saved(members.join(shared, "bucket").groupBy("node")
                    .agg(F.sum("size").alias("reach"), F.collect_list(F.struct("bucket", "size")).alias("held"))
                    .select("node", "reach", F.inline("held")), "buckets")
    # The only texts that are read again; all comparisons share their sets.
    sets = saved(_full_sets(docs, buckets.select("node").distinct()), "sets")
    pairs = _within_small(buckets).unionByName(_with_centres(buckets)).distinct()
    labels = _joined(nodes.select("node", F.col("node").alias("component")), components(_confirmed(pairs, nodes, sets)))
    links = _confirmed(_across_components(buckets, labels, sets), nodes, sets)
    home = lambda c: labels.select(F.col("node").alias(c), F.col("component").alias(f"home_{c}"))
    labels = _joined(labels, components(links.join(home("a"), "a").join(home("b"), "b")
                                        .select(F.col("home_a").alias("a"), F.col("home_b").alias("b"))))
    named = nodes.select(*same, "node").join(labels, "node").select(*same, F.col("component").alias("found"))
    alone = sketched.where("n_shingles = 0").withColumn("found", F.lit(None).cast("long"))
    return (sketched.where("n_shingles > 0").join(named, same, "left").select("doc_id", "n_shingles", "found")
            .unionByName(alone.select("doc_id", "n_shingles", "found"))
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder with its group of near copies."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"))
