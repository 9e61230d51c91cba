"""Token ids on disk as directly addressable codes.

A block holds the ids of consecutive documents. Each id is split into 8-bit chunks: level 0
has the lowest chunk of every id, level 1 the next chunk of those ids that need one, and so
on. A bitmap per level marks the ids that continue, and a directory counts its set bits
before every 512th position. The n-th id is read by following one chunk per level, without
decoding its neighbours.

The files are Parquet, one row per block, in ascending order of document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table
from tidemark.llm.tokens import text_encoder, tokenizer_path
from tidemark.session import new_warehouse, ship_package

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                   ("doc_lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("levels", pa.list_(LEVEL))])
BLOCK_DDL = ("part int, block int, doc_ids array<long>, doc_lengths array<long>, n_tokens long, "
             "levels array<struct<chunks: binary, more: binary, ranks: binary>>")
STEP = 512


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of unsigned 32-bit ids."""
    levels = []
    while True:
        rest = ids >> 8
        more = rest > 0
        ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(more, range(0, len(more), STEP)))[:-1])) \
            if len(more) else np.zeros(0)
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        ids = rest[more]
        if not len(ids):
            return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    above = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids)).astype(bool)
        ids[more] |= above << 8
        above = ids
    return above


def id_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position: one chunk and one rank per level, nothing else is decoded."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        bits = level["more"]
        if not bits[position >> 3] >> (7 - (position & 7)) & 1:
            break
        block = position // STEP
        first = block * STEP >> 3
        whole = int.from_bytes(bits[first:position >> 3], "big").bit_count()
        part = (bits[position >> 3] >> (8 - (position & 7))).bit_count()
        position = int(np.frombuffer(level["ranks"], "<u4", 1, 4 * block)[0]) + whole + part
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                 block_tokens: int = 1 << 20) -> None:
    """Encode whole texts, append ``end_id`` and write them to ``path`` by ascending ``doc_id``.

    A null text is empty; a null ``doc_id`` sorts first; an empty table writes no blocks.
    """
    ship_package(docs.sparkSession)
    tail = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int] = []
        waiting = 0

        def full() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), "<u4")
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "doc_ids": doc_ids, "doc_lengths": [len(x) // 4 for x in ids],
                "n_tokens": len(tokens), "levels": encode_levels(tokens)}], BLOCK)

        for batch in batches:
            texts, keys = batch[1], batch[0].to_pylist()
            for at in range(0, len(keys), 200):
                for key, found in zip(keys[at:at + 200], encoder.encode(texts[at:at + 200].to_pylist())):
                    ids.append(found + tail)
                    doc_ids.append(key)
                    waiting += len(ids[-1]) // 4
                    if waiting >= block_tokens:
                        yield full()
                        ids, doc_ids, waiting, block = [], [], 0, block + 1
        if ids:
            yield full()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCK_DDL).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    return _starts(spark, path).mapInArrow(_documents(lambda ids: ids.tobytes(), pa.binary()),
                                           "doc_id long, start long, n_tokens long, ids binary")


def _starts(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with the number of ids before each; the running sum sees one small row a block."""
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "doc_lengths", "levels")


def _documents(value, kind: pa.DataType):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, doc_ids, lengths, levels = (c[row].as_py() for c in batch.columns)
                ids, ends = decode_levels(levels).astype("<u4"), np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first + starts), pa.array(lengths, pa.int64()),
                     pa.array([value(ids[a:b]) for a, b in zip(starts, ends)], kind)],
                    ["doc_id", "start", "n_tokens", "ids"])
    return decode


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the folder's documents as token files, read them back and sum up each document."""
    path = new_warehouse(spark, "tokens")
    write_tokens(corpus_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    digests = _documents(lambda ids: zlib.crc32(ids.tobytes()), pa.int64())
    return _starts(spark, path).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids long") \
        .withColumnRenamed("ids", "ids_crc32")
