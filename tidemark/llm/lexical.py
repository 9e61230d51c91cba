"""Ranked word search over whole texts with an inverted index.

The index is cut into shards of documents. A shard has one row per term: the documents that hold
it and how often, coded in blocks of ``BLOCK`` postings, and each block's greatest count and
shortest document. Those two bound the score of any posting in the block under any
statistics of the whole corpus, so shards can be added without writing the others again.

A query takes a shard's lists in descending order of their bounds. As soon as the lists left can't
lift a new document into the best ``k``, they only add to the documents found so far, and a
block of theirs is decoded only if its own bound could still keep one of these in the race.
Every shard gives its best ``k``, and the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, saved
from tidemark.session import new_warehouse, ship_package

BLOCK = 128
SHARD_TERMS = 1 << 22  # terms, repeats included
QUERY_TERMS = 200_000  # of the queries that a task answers at once, about
PIECE = 1 << 20  # bytes of text taken apart at once
# Terms are runs of digits, letters and all characters outside ASCII; only A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
INDEX = "shard long, term binary, df long, most long, shortest long, heads binary, postings binary"
INDEX_COLUMNS = [field.split()[0] for field in INDEX.split(", ")]
DOCS = b""  # the term of the row that holds a shard's documents: their ids as heads, their lengths as postings
NO_ID = -2**63


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, a piece of it at a time."""
    data = (text or "").encode().translate(LETTERS)
    low = 0
    while low < len(data):
        high = data.find(b" ", low + PIECE)
        high = len(data) if high < 0 else high
        yield data[low:high].split()
        low = high


def encode_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers in seven bits a byte, lowest first, and where each one ends."""
    width = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in range(7, 35, 7))
    ends = np.cumsum(width)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(5):
        longer = np.flatnonzero(width > i)
        out[(ends - width)[longer] + i] = (values[longer] >> 7 * i & 127) | (width[longer] > i + 1) * 128
    return out, ends


def decode_numbers(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    if len(last) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate(([0], last[:-1] + 1))
    place = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


class Shard:
    """Documents gathered until they make a shard."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        numbers, length = self.numbers, 0
        for terms in terms_of(text):
            found = [numbers.setdefault(term, len(numbers)) for term in terms]
            self.terms.append(np.array(found, np.int32))
            length += len(found)
        if length:
            self.doc_ids.append(doc_id)
            self.lengths.append(length)
            self.size += length

    def rows(self, shard: int) -> list[pa.RecordBatch]:
        """The shard's part of the index; documents are numbered by ascending id."""
        ids = np.array([NO_ID if i is None else i for i in self.doc_ids], "<i8")
        order = np.argsort(ids, kind="stable")
        lengths = np.array(self.lengths, np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        words = sorted(self.numbers)
        rank = np.empty(len(words), np.int64)
        rank[[self.numbers[word] for word in words]] = np.arange(len(words))
        keys = rank[np.concatenate(self.terms)] << 32 | np.repeat(place, lengths)
        keys, counts = np.unique(keys, return_counts=True)
        lengths = lengths[order]
        term, doc = keys >> 32, keys & 0xFFFFFFFF

        first = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(first, append=len(term))
        in_list = np.arange(len(term)) - np.repeat(first, df)
        blocks = np.flatnonzero(in_list % BLOCK == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[blocks] = doc[blocks]
        data, ends = encode_numbers(np.stack([gaps, counts], 1).ravel())
        ends = ends[1::2]
        last = np.append(blocks[1:], len(term)) - 1
        begins = np.concatenate(([0], ends[last]))
        most, shortest = np.maximum.reduceat(counts, blocks), np.minimum.reduceat(lengths[doc], blocks)
        # A head per block: its last document, greatest count, shortest document and bytes.
        heads = np.stack([doc[last], most, shortest, np.diff(begins)], 1).astype("<i8")
        n_blocks = -(-df // BLOCK)
        list_start = np.concatenate(([0], np.cumsum(n_blocks)))
        # Lists of one block need no heads.
        long = n_blocks > 1
        lists = pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(words), shard)), pa.array(words, pa.binary()), pa.array(df),
             pa.array(np.maximum.reduceat(most, list_start[:-1])), pa.array(np.minimum.reduceat(shortest, list_start[:-1])),
             _slices(np.cumsum(n_blocks * long) * 32, heads[np.repeat(long, n_blocks)]), _slices(begins[list_start[1:]], data)],
            INDEX_COLUMNS)
        docs = pa.RecordBatch.from_pylist([{
            "shard": shard, "term": DOCS, "df": len(ids), "most": int(lengths.sum()), "shortest": 0,
            "heads": ids[order].tobytes(), "postings": lengths.astype("<i8").tobytes()}], lists.schema)
        return [docs, lists]


def _slices(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``."""
    offsets = np.concatenate(([0], ends)).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _index(shard_terms: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, number = Shard(), TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(*batch.columns):
            shard.add(doc_id.as_py(), text.as_py())
            if shard.size >= shard_terms:
                yield from shard.rows(number)
                shard, number = Shard(), number + 1
    if shard.size:
        yield from shard.rows(number)


def write_index(docs: DataFrame, path: str, shard_terms: int = SHARD_TERMS) -> None:
    """Index the whole ``text`` of every row of ``docs`` under its ``doc_id``.

    Texts that are null or have no terms are left out. Repeated rows are documents of their own.
    A shard holds ``shard_terms`` terms or a single longer text.
    """
    ship_package(docs.sparkSession)
    docs.select("doc_id", "text").mapInArrow(partial(_index, shard_terms), INDEX).write.parquet(path)


class Postings:
    """One term's list in a shard."""

    def __init__(self, most: int, shortest: int, heads: bytes, postings: bytes):
        self.data = np.frombuffer(postings, np.uint8)
        self.most, self.shortest = most, shortest
        self.heads = np.frombuffer(heads, "<i8").reshape(-1, 4)
        self.ends = np.cumsum(self.heads[:, 3])

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents and their counts, of all blocks or of some in ascending order."""
        data = self.data
        if blocks is not None and len(blocks) < len(self.ends):
            data = np.concatenate([data[self.ends[b] - self.heads[b, 3]:self.ends[b]] for b in blocks])
        gaps, counts = decode_numbers(data).reshape(-1, 2).T
        docs = np.cumsum(gaps)
        if len(docs) > BLOCK:  # every block starts with a document's number, not a gap
            starts = np.arange(0, len(docs), BLOCK)
            docs -= np.repeat(docs[starts] - gaps[starts], BLOCK)[:len(docs)]
        return docs, counts


class Searcher:
    """The documents of one shard with the lists that a block of queries asks for."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        self.lists: dict[bytes, Postings] = {}
        for row in rows.to_pylist():
            if row["term"] == DOCS:
                self.doc_ids = np.frombuffer(row["heads"], "<i8")
                lengths = np.frombuffer(row["postings"], "<i8")
            else:
                self.lists[row["term"]] = Postings(row["most"], row["shortest"], row["heads"], row["postings"])
        # Python's own integers where 64 bits would not do.
        kind = object if int(lengths.max()) * 75 * n_docs >= 2**63 else np.int64
        self.damping = lambda n: (25 + np.asarray(n, kind) * (75 * n_docs) // n_terms).astype(np.int64)
        self.damped = self.damping(lengths)

    @staticmethod
    def impact(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 8 * damping)

    def best(self, query: list[tuple[bytes, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for weighted terms, equal scores by ascending number."""
        asked = [(weight, self.lists[term]) for term, weight in query if term in self.lists]
        bounds = np.array([w * self.impact(x.most, self.damping(x.shortest)) for w, x in asked], np.int64)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the lists from here on can add
        scores, floor, at = np.zeros(len(self.doc_ids), np.int64), 1, 0

        # Essential lists: a document that only they or later ones hold may still be among the best.
        while at < len(order) and rest[at] >= floor:
            weight, postings = asked[order[at]]
            docs, counts = postings.read()
            scores[docs] += weight * self.impact(counts, self.damped[docs])
            at += 1
            if 2 * rest[at] < rest[0]:  # before that, no score can be above the rest
                floor = max(floor, _kth(scores, k))
        found = np.flatnonzero(scores + rest[at] >= floor)
        found = found[scores[found] > 0]

        for at in range(at, len(order)):
            weight, postings = asked[order[at]]
            blocks = None
            if len(postings.heads):
                last, most, shortest, _ = postings.heads.T
                limit = np.append(weight * self.impact(most, self.damping(shortest)), 0)
                blocks = np.searchsorted(last, found)
                stay = scores[found] + limit[blocks] + rest[at + 1] >= floor
                found, blocks = found[stay], np.unique(blocks[stay])
                blocks = blocks[blocks < len(last)]
                if not len(blocks):
                    continue
            docs, counts = postings.read(blocks)
            scores[docs] += weight * self.impact(counts, self.damped[docs])
            floor = max(floor, _kth(scores[found], k))
            found = found[scores[found] + rest[at + 1] >= floor]
        best = found[np.lexsort((found, -scores[found]))][:k]
        return best, scores[best]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _answer(queries: list[tuple[int, list[tuple[bytes, int]]]], n_docs: int, n_terms: int, k: int):
    """The function that gives one shard's best documents for a block of queries."""
    def answer(rows: pa.Table) -> pa.Table:
        shard = Searcher(rows, n_docs, n_terms)
        found = [(number, *shard.best(query, k)) for number, query in queries]
        hits = [(number, None if i == NO_ID else i, score) for number, best, scores in found
                for i, score in zip(shard.doc_ids[best].tolist(), scores.tolist())]
        return pa.table([pa.array([hit[i] for hit in hits], pa.int64()) for i in range(3)], ["number", "doc_id", "score"])
    return answer


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, text in zip(*batch.columns):
            terms = [term for part in terms_of(text.as_py()) for term in part]
            yield pa.RecordBatch.from_arrays([pa.array([number.as_py()] * len(terms), pa.int64()), pa.array(terms, pa.binary())],
                                             ["number", "term"])


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``item_id``, ``text``).

    A term counts as often as the query has it. Only scores above 0 count; equal ones rank by
    ascending ``doc_id``, null first. Queries that are repeated rows are answered once; a null
    text has no answers. Queries are answered in blocks that a task can hold.
    """
    ship_package(index.sparkSession)
    size = index.where(F.col("term") == DOCS).agg(F.sum("df"), F.sum("most")).first()
    items = saved(queries.select("item_id", "text").distinct().withColumn("number", F.monotonically_increasing_id()), "queries")
    terms = items.select("number", "text").mapInArrow(_terms, "number long, term binary")
    asked = saved(terms.groupBy("number", "term").count(), "asked")
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    hits = [_search(index, asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == i), size[0] or 0, size[1] or 0, k)
            for i in range(blocks)]
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, hits).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(items.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def _search(index: DataFrame, asked: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every shard for one block of queries."""
    terms = asked.select("term").union(asked.sparkSession.range(1).select(F.lit(DOCS))).distinct()
    lists = saved(index.join(terms, "term", "left_semi"), "lists")
    rarity = F.log(F.lit(2.0 * n_docs + 2) / (2.0 * F.sum("df") + 1))
    weights = lists.where(F.col("term") != DOCS).groupBy("term").agg(F.floor(1000 * rarity).alias("weight"))
    weighted = asked.join(weights, "term").groupBy("number").agg(
        F.collect_list(F.struct("term", (F.col("weight") * F.col("count")).alias("weight"))).alias("terms"))
    # One block of queries, which every shard answers.
    block = [(row["number"], [(bytes(t["term"]), t["weight"]) for t in row["terms"]]) for row in weighted.collect()]
    return lists.groupBy("shard").applyInArrow(_answer(block, n_docs, n_terms, k), "number long, doc_id long, score long")


def ranked_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of the folder's documents for each benchmark item."""
    path = new_warehouse(spark, "index")
    write_index(corpus_table(spark, tables_dir, "documents"), path)
    return search(spark.read.schema(INDEX).parquet(path), corpus_table(spark, tables_dir, "benchmark"))
