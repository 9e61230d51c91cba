"""Packing token pieces into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. The pieces' length histogram has at
most ``capacity`` bars, whatever the corpus holds, so the packing itself is planned on the
histogram: lengths are placed longest first, each into the shortest pack that still has
room, updating the number of packs per pattern. A piece then finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, saved
from tidemark.llm.tokens import text_encoder, tokenizer_path
from tidemark.session import ship_package

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids, ``end_id`` appended, into pieces of ``capacity``.

    Returns ``PIECES``; a null or empty text gives one piece that holds only the end id.
    """
    ship_package(docs.sparkSession)
    tail = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch[0].to_pylist(), encoder.encode(batch[1].to_pylist())):
                ids += tail
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns as (number of packs, [(length, copies), ...]).

    Works on counts, so its time depends on the number of lengths, not of pieces.
    """
    done: list[tuple[int, list[tuple[int, int]]]] = []
    open_packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []  # -room, tie, packs, pattern
    ties = iter(range(1 << 62))

    def keep(room: int, packs: int, pattern: list[tuple[int, int]]) -> None:
        if packs and room:
            heapq.heappush(open_packs, (-room, next(ties), packs, pattern))
        elif packs:
            done.append((packs, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and open_packs and -open_packs[0][0] >= length:
            room, _, packs, pattern = heapq.heappop(open_packs)
            used = min(packs, left)
            last, copies = pattern[-1]
            longer = pattern[:-1] + [(length, copies + 1)] if last == length else pattern + [(length, 1)]
            keep(-room - length, used, longer)
            keep(-room, packs - used, pattern)
            left -= used
        # Placed one by one, each new pack takes this length until it is full.
        per_pack = capacity // length
        keep(capacity - per_pack * length, left // per_pack, [(length, per_pack)])
        keep(capacity - left % per_pack * length, int(left % per_pack > 0), [(length, left % per_pack)])
    return done + [(packs, pattern) for _, _, packs, pattern in open_packs]


def slot_table(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """One row per length within a pattern: length, first rank, copies, first sequence, offset.

    Sorted by length and first rank. Its size depends on the patterns, not on the corpus.
    """
    rows, used, sequence = [], {}, 0
    for packs, pattern in patterns:
        offset = 0
        for length, copies in pattern:
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + packs * copies
            offset += length * copies
        sequence += packs
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece of ``PIECES`` its ``sequence_id`` and ``offset``.

    Ranks within a length are counted per salt, so a length that holds most pieces is
    spread over many tasks. The padding is what the last packs leave open.
    """
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = slot_table(plan_patterns(histogram, capacity))
    salts = 64 + sum(histogram.values()) // 200_000
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks_before"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "salt"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            row = np.empty(len(length), np.int64)
            for one in np.unique(length):
                mine = length == one
                low, high = np.searchsorted(slots[:, 0], [one, one + 1])
                row[mine] = low + np.searchsorted(slots[low:high, 1], rank[mine], "right") - 1
            _, first, copies, sequence, offset = slots[row].T.reshape(5, -1)
            at = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
                 pa.array(sequence + at // copies), pa.array(offset + at % copies * length)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("rank") + F.col("ranks_before")).alias("rank")
                         ).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack documents; an empty table gives no rows.

    Repeated documents are packed as often as they occur. A null ``doc_id`` stays null.
    """
    return pack(saved(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder packed into sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
