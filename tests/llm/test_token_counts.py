"""Token counts against the libraries' own, and what the cache saves."""

import random

import pytest

from tidemark.llm import token_counts
from tidemark.llm.tokens import tokenizer_path

MODEL = "piece_bpe_32k.model"
# Made-up texts of spaces, breaks, special strings and letters.
PARTS = [" ", "  ", "\n", "\t", "▁", "a", "the", "é", "中", "　", "\xa0", "<s>", "</s>", "\r\n", "it's", "\x00", "1234"]


def made_up_texts(n=3000):
    draw = random.Random(2)
    return ["", " ", "\n", "\n\n ", *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(n))]


def library_counts(texts):
    from sentencepiece import SentencePieceProcessor
    return list(map(len, SentencePieceProcessor(model_file=tokenizer_path(MODEL)).encode(texts)))


def test_counts_equal_the_librarys(monkeypatch):
    texts, counter = made_up_texts(), token_counts.PieceCounter(tokenizer_path(MODEL))
    assert counter.separable
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    assert [n for i in range(0, len(texts), 100) for n in counter.count(texts[i:i + 100])] == library_counts(texts)
    counter.separable = False
    assert counter.count(texts[:50]) == library_counts(texts[:50])


def test_every_row_gets_its_count_and_unknown_texts_are_encoded_once(spark, tmp_path):
    texts = made_up_texts(60)
    rows = [(i, t, i, "x") for i, t in enumerate([None, *texts, *texts[:20], *["often"] * 500])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, digest string").repartition(4)
    path, cache = tokenizer_path(MODEL), f"{tmp_path}/cache"
    expected = dict(enumerate(library_counts([t or "" for _, t, *_ in rows])))
    for new in (docs.where("doc_id % 3 = 0"), docs, docs):
        got = token_counts.count_tokens(new, path, cache)
        assert got.columns == ["doc_id", "text", "digest", "n_tokens"]
        found = {r.doc_id: r.n_tokens for r in got.collect()}
        assert found == {i: n for i, n in expected.items() if len(found) == len(rows) or i % 3 == 0}
    distinct = {(t or "").replace("▁", " ") for _, t, *_ in rows}
    assert spark.read.parquet(cache).count() == len(distinct)
    other = tokenizer_path("byte_bpe_50k.json")
    assert token_counts.read_cache(spark, cache, other).count() == 0


def test_json_tokenizers_and_empty_tables(spark, tmp_path):
    from tokenizers import Tokenizer
    path, texts = tokenizer_path("byte_bpe_50k.json"), ["a  b", "it's", "", "▁x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    got = token_counts.count_tokens(docs, path, f"{tmp_path}/cache").orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.count_tokens(docs.limit(0), path, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("limit, over", [(1, True), (100, False)])
def test_over_limit(spark, tmp_path, limit, over):
    spark.createDataFrame([(1, "some é words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = token_counts.counted_corpus(spark, str(tmp_path), limit).first()
    assert (row.doc_id, row.n_bytes, row.over_limit) == (1, 13, over)
