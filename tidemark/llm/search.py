"""Exact top-k search by inner product over vectors grouped by length.

Vectors of similar length form a bucket, and large buckets are split into blocks. A query
starts with the k-th best score it finds among the longest vectors. From that score follows,
for each block, the cosine a better vector must reach. A low one prunes by length alone; a
high one confines the largest coordinates of the query to a narrow range. What is left is
verified with exact integer products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm.store import corpus_table, saved
from tidemark.session import ship_package

BLOCK, QUERY_BLOCK = 4096, 1024  # vectors
STEEP = 0.6  # local cosine from which coordinates prune better than lengths
FOCUS = 4  # coordinates looked at
ROWS = "vec_id long, v array<long>, length double"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), width), np.int64)
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def _products(rows: np.ndarray, columns: np.ndarray, largest: float) -> np.ndarray:
    """``rows @ columns`` in whole numbers, exact however large the components are.

    ``largest`` bounds the products. Beyond 63 bits Python's own integers take over, and a
    product that no 64-bit number can hold becomes the nearest one that can.
    """
    if largest < 2.0**62:
        return rows @ columns
    exact = rows.astype(object) @ columns.astype(object)
    return np.clip(exact, -2**63, 2**63 - 1).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def candidates(query: np.ndarray, query_length: float, floor: float, units: np.ndarray,
               lengths: np.ndarray) -> np.ndarray:
    """Places of the vectors of a block that may score ``floor`` or more.

    ``units`` are the block's vectors scaled to length 1.
    """
    if not len(lengths) or floor <= 0 or query_length == 0:
        return np.arange(len(lengths)) if floor <= 0 else np.zeros(0, np.int64)
    cosine = floor / (query_length * lengths.max()) - 1e-9
    if cosine > 1:
        return np.zeros(0, np.int64)
    if cosine < STEEP:
        return np.flatnonzero(lengths * query_length >= floor * (1 - 1e-9))
    unit = query / query_length
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    reach = np.sqrt((1 - cosine ** 2) * np.maximum(0, 1 - unit[focus] ** 2)) + 1e-9
    low = unit[focus] * cosine - reach
    low = np.where(-unit[focus] >= cosine, -1.0, low)
    high = np.where(unit[focus] >= cosine, 1.0, unit[focus] * cosine + reach)
    near = np.ones(len(lengths), bool)
    for i, a, b in zip(focus, low, high):
        near &= (units[:, i] >= a - 1e-9) & (units[:, i] <= b + 1e-9)
    return np.flatnonzero(near)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``; both have ``vec_id`` and ``v``.

    ``v`` is an array of whole numbers; missing trailing components are 0. A vector never
    matches a query of its own id. Equal scores rank by smaller id. Fewer than ``k`` vectors give
    fewer rows. Scores are exact; one beyond 64 bits is held at the limit.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = saved(vectors.select("vec_id", "v", length.alias("length")), "vectors")
    asked = queries.select("vec_id", "v", length.alias("length")).dropDuplicates(["vec_id", "v"])
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(BLOCK).toArrow()
    first_ids, first = longest["vec_id"].to_numpy(), _matrix(longest["v"], width)

    reach = max(longest["length"].to_pylist(), default=0.0)

    def start(batches):
        for batch in batches:
            q, own = _matrix(batch["v"], width), batch["vec_id"].to_numpy()
            floors = []
            for low in range(0, len(q), 64):
                scores = _products(q[low:low + 64], first.T, reach * max(batch["length"][low:low + 64].to_pylist()))
                for row, one in zip(scores, own[low:low + 64]):
                    others = row[first_ids != one]
                    floors.append(float(np.partition(others, -k)[-k]) if len(others) >= k else -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors, pa.float64())],
                                             [*batch.schema.names, "floor"])

    # Buckets of equal length ratio; each is dealt into blocks by a hash of the id.
    bucket = F.when(F.col("length") > 0, F.floor(F.log2("length") * 8)).otherwise(-1).cast("int")
    sizes = rows.groupBy(bucket.alias("bucket")).count()
    blocks = (rows.withColumn("bucket", bucket).join(F.broadcast(sizes), "bucket")  # at most 8 buckets a power of two
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / BLOCK))).drop("count"))
    query_blocks = 1 + asked.count() // QUERY_BLOCK
    parts = F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))
    started = (asked.mapInArrow(start, ROWS + ", floor double")
               .withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks))))
    pairs = saved(blocks.select("bucket", "block").distinct(), "blocks")
    every_block = started.join(pairs.withColumn("part", F.explode(parts)), "part")
    every_part = blocks.withColumn("part", F.explode(parts))

    def search(asked_block: pa.Table, block: pa.Table) -> pa.Table:
        q, p = _matrix(asked_block["v"], width), _matrix(block["v"], width)
        ids, lengths = block["vec_id"].to_numpy(), block["length"].to_numpy()
        units = p / np.maximum(lengths, 1e-300)[:, None]
        found = []
        for one, own, size, floor in zip(q, asked_block["vec_id"].to_pylist(), asked_block["length"].to_pylist(),
                                         asked_block["floor"].to_pylist()):
            near = candidates(one, size, floor, units, lengths)
            near = near[ids[near] != own]
            scores = _products(p[near], one, size * lengths.max())
            best = _best(ids[near], scores, k)
            found += zip([own] * len(best), ids[near][best].tolist(), scores[best].tolist())
        columns = zip(*found) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["part", "bucket", "block"]
    found = (every_block.groupBy(*keys).cogroup(every_part.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding, scale: int = 256):
    """Components as ``floor(scale * x)``, null if any is null or not finite.

    Scaled components beyond 62 bits are held at that limit.
    """
    limit = float(2**62)
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale))
    return F.when(sound, F.transform(embedding, lambda x: F.floor(held(x)).cast("long")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th vector of the folder among all others."""
    vectors = (corpus_table(spark, tables_dir, "embeddings")
               .select("vec_id", whole_numbers(F.col("embedding")).alias("v")).where("v is not null"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
