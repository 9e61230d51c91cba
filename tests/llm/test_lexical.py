"""Word search against scoring every document, and the coding of its lists."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    df = Counter(term for _, c, _ in counts for term in c)
    found = {}
    for item, text in queries:
        scores = []
        for i, c, n in counts:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score:
                scores.append((-score, i is not None, i, score))
        found[item] = [(i, score) for *_, i, score in sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k]]
    return found


@pytest.mark.parametrize("shard_terms", [1, 3000, 1 << 22])
def test_the_best_of_all_documents(spark, tmp_path, shard_terms):
    # Made-up texts: few common words, many rare ones, copies, and odd texts.
    draw = random.Random(shard_terms)
    words = [f"W{i}é" if i % 3 else f"w{i}" for i in range(900)]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(words[int(900 * draw.random() ** 3)] for _ in range(n))
    n = 40 if shard_terms == 1 else 700
    docs = [(i, text(draw.choice([3, 30, 200]))) for i in range(n)]
    docs += [(i, docs[7][1]) for i in range(1000, 1030)] + [(2000, None), (2001, ""), (2002, " ;-) "), (None, "w1 w2 Σ")]
    queries = [(i, text(12)) for i in range(25)] + [(50, docs[7][1]), (51, None), (52, "unheard"), (53, "w0 w0 W0 σ Σ w2")]
    lexical.write_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), f"{tmp_path}/i", shard_terms)
    found = {item: [] for item, _ in queries}
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    for r in lexical.search(spark.read.parquet(f"{tmp_path}/i"), asked).orderBy("item_id", "rank").collect():
        found[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == plain_search(docs, queries, 10)


def test_no_documents(spark, tmp_path):
    lexical.write_index(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/i")
    asked = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical.search(spark.read.schema(lexical.INDEX).parquet(f"{tmp_path}/i"), asked).count() == 0


def test_numbers_come_back():
    values = np.array([0, 1, 127, 128, 300, 2**14, 2**21 - 1, 2**28, 2**31, 5])
    data, ends = lexical.encode_numbers(values)
    assert lexical.decode_numbers(data).tolist() == values.tolist() and ends[-1] == len(data)


def test_blocks_that_cannot_matter_are_not_decoded(monkeypatch):
    shard = lexical.Shard()
    for i in range(5000):
        shard.add(i, "common " * (1 + (i < 200)) + ("rare " if i % 1000 == 5 else "") + f"own{i}")
    docs, lists = shard.rows(0)
    searcher = lexical.Searcher(pa.Table.from_batches([docs, lists]), 5000, 10205)
    decoded, plain = [], lexical.Postings.read

    def read(self, blocks=None):
        decoded.append(blocks)
        return plain(self, blocks)

    monkeypatch.setattr(lexical.Postings, "read", read)
    best, _ = searcher.best([(b"common", 1), (b"rare", 6000)], 3)
    # Document 5 is longer than the other four. "common" has 40 blocks.
    assert best.tolist() == [1005, 2005, 3005] and decoded[0] is None and len(decoded[1]) <= 5


def test_long_texts_are_taken_apart_in_pieces(monkeypatch):
    monkeypatch.setattr(lexical, "PIECE", 5)
    text = "Aa bb,cc  dddddddddd e\n" * 3
    assert [t.decode() for part in lexical.terms_of(text) for t in part] == terms(text)
