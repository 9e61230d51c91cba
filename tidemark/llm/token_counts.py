"""Token counts of whole texts, remembered by what was counted and with which tokenizer.

The cache is a Parquet folder with one row per text and tokenizer: the digest of the text as
the tokenizer sees it, the digest of the tokenizer's file and library version, and the count.
A run looks all its texts up, encodes each unknown one once, however many copies there are,
and appends the new counts. A new tokenizer file finds none of the old counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, saved
from tidemark.llm.tokens import text_encoder, tokenizer_path
from tidemark.session import new_warehouse, ship_package

CACHE = "tokenizer string, digest binary, n_tokens long"
SPACE = "▁"  # how SentencePiece models write a space
HOT = 1000  # a text with more than this fraction of all rows is joined by broadcast
REMEMBERED = 600_000  # words
TEXTS = 200  # counted at once
RUNS = re.compile(" +[^ ]*")


class PieceCounter:
    """Token counts of texts under a SentencePiece model, added up from those of their words.

    No piece goes on after a space or holds a line break, so both are safe places to cut.
    For a model with such pieces, and for a long run without either, the whole is encoded.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.separable = all(re.fullmatch(f"{SPACE}*[^{SPACE}\n]*", piece) for piece in pieces)
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return list(map(len, self.model.encode(texts, num_threads=1)))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if not self.separable:
            return self._encoded(texts)
        split = [text_words(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(words for words, _ in split)).difference(self.known))
        self.known.update(zip(new, self._encoded(new)))
        self.known[""] = 1  # a space that ends a line
        # The model puts a space before each line, which is one too many after a break.
        return [sum(map(self.known.__getitem__, words)) - breaks for words, breaks in split]


def text_words(text: str) -> tuple[list[str], int]:
    """A text's words, each without the one space that the model puts there, and its line breaks."""
    found: list[str] = []
    lines = text.replace(SPACE, " ").split("\n") if text else []
    for i, line in enumerate(lines):
        line = "\n" + line if i else line
        words = line.split(" ")
        found += [run[1:] for run in RUNS.findall(" " + line)] if "" in words else words
    return found, max(0, len(lines) - 1)


@lru_cache(maxsize=2)
def counter(path: str) -> Callable[[list[str]], list[int]]:
    """The function that counts texts' tokens, one per file and Python worker."""
    if path.endswith(".model"):
        return PieceCounter(path).count
    return lambda texts: [len(ids) // 4 for ids in text_encoder(path).encode(texts)]


def tokenizer_digest(path: str) -> str:
    """Digest of all that decides a count besides the text."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    return hashlib.sha256(f"{library} {version(library)} ".encode() + Path(path).read_bytes()).hexdigest()


def content_digest(text: Column, path: str) -> Column:
    """Digest of a text as the tokenizer sees it; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.replace(text, F.lit(SPACE), F.lit(" ")) if path.endswith(".model") else text, 256))


def read_cache(spark: SparkSession, cache: str, path: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of all texts that this tokenizer has counted before."""
    try:
        known = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException:  # nothing counted yet
        known = spark.createDataFrame([], CACHE)
    # Two runs may have counted the same text at the same time.
    return known.where(F.col("tokenizer") == tokenizer_digest(path)).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = counter(path)
    for batch in batches:
        numbers = [n for at in range(0, len(batch), TEXTS) for n in count(batch["text"][at:at + TEXTS].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(numbers, pa.int64())], ["digest", "n_tokens"])


def count_tokens(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole ``text`` without any added ones.

    Nulls count as empty texts, repeated rows stay, and an empty table gives an empty one. A
    column ``n_tokens`` of ``docs`` is replaced. ``cache`` is a folder that all executors
    reach; it is made on first use, and texts counted there before are not encoded again.
    """
    ship_package(docs.sparkSession)
    digest = content_digest(F.col("text"), path)
    copies = saved(docs.select(digest.alias("digest")).groupBy("digest").count(), "digests")
    missing = saved(copies.join(read_cache(docs.sparkSession, cache, path), "digest", "left_anti").select("digest"), "missing")
    texts = docs.select(digest.alias("digest"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["digest"])
    counted = texts.join(missing, "digest", "left_semi").mapInArrow(partial(_encode, path), "digest binary, n_tokens long")
    counted.select(F.lit(tokenizer_digest(path)).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = copies.join(read_cache(docs.sparkSession, cache, path), "digest")
    rows = copies.agg(F.sum("count")).first()[0] or 0
    row = docs.select(F.struct(*docs.columns).alias("row"), digest.alias("digest"))
    # At most HOT texts can have so many copies each; all others fit any task.
    hot = F.broadcast(counts.where(F.col("count") * HOT > rows).select("digest", F.col("n_tokens").alias("often")))
    marked = row.join(hot, "digest", "left")
    rare = marked.where("often IS NULL").drop("often").join(counts.select("digest", "n_tokens"), "digest")
    found = marked.where("often IS NOT NULL").select("row", F.col("often").alias("n_tokens")).unionByName(rare.select("row", "n_tokens"))
    return found.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != "n_tokens"), "n_tokens")


def counted_corpus(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each of the folder's documents, and whether it has more than ``limit``."""
    docs = corpus_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counts = count_tokens(sized, tokenizer_path("piece_bpe_32k.model"), new_warehouse(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
