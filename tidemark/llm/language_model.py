"""Scoring texts with a log-bilinear model of words over exact corpus counts.

Every word that is frequent enough has vectors of its own, and all rarer ones share a set. The
vectors say how much likelier than usual a word is after the word before it, and after the one
before that; the model's probability is the mean of both answers. Executors train the vectors with
noise-contrastive estimation on all training documents, each on its own share, and the vectors'
means go into the next turn. Products of all context vectors with all word vectors then give the
sums that make the probabilities of all words add up to 1 after any context.

A word has vectors if it occurs ``least_count`` times. The number of such words grows with the
root of the text, so the products grow no faster than the text, and never passes 2 ** 21.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, saved
from tidemark.llm.words import word_hashes
from tidemark.session import ship_package

SIZE, TURNS, BATCH, NOISE = 16, 4, 4096, 32  # vector size, parts of the training text, words a step, noise words a step
END, RARE = 0, 1  # places of the end mark and of all words without vectors of their own
END_HASH = np.uint64(1)
SLICE = 1 << 17  # words handled at a time, whatever the length of a text
LONGEST = 8.0  # of a vector, so that no probability leaves the range of its type


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, an end mark after each, and the number of each text's."""
    words = [np.append(word_hashes((t or "").encode("utf-8", "surrogatepass")), END_HASH) for t in texts]
    return np.concatenate(words) if words else np.zeros(0, np.uint64), np.array([len(w) for w in words], np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``, its count in the documents that aren't ``held_out``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = _tokens(batch["text"].to_pylist())
            learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool), lengths)
            words, at = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(at, learned, len(words)).astype(np.int64))],
                ["word", "n"])
    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_count(total: int) -> float:
    """How often a word must occur among ``total`` training words to have vectors of its own."""
    return total ** 0.5 / 64 + total / 2 ** 21


def with_context(texts: list[bytes]) -> np.ndarray:
    """Three rows: every word of the texts, the word before it, and the one before that.

    A text is its words' places as 32-bit numbers, and starts after two end marks.
    """
    lengths = np.array([len(t) // 4 for t in texts], np.int64)
    joined = np.frombuffer(b"".join(part for t in texts for part in (bytes(8), t)), np.int32)
    at = np.arange(lengths.sum()) + np.repeat(2 * np.arange(1, len(texts) + 1), lengths)
    return np.stack([joined[at], joined[at - 1], joined[at - 2]])


def new_vectors(words: int, seed: int = 5) -> np.ndarray:
    """Vectors [distance, context or word, place, :] under which every context leaves words as likely as usual."""
    vectors = np.zeros((2, 2, words, SIZE), np.float32)
    vectors[:, 0] = np.random.default_rng(seed).standard_normal((2, words, SIZE)) / SIZE ** 0.5
    return vectors


def train(vectors: np.ndarray, usual: np.ndarray, parts: Iterator[np.ndarray], rate: float = 0.3,
          seed: int = 5) -> np.ndarray:
    """Train ``vectors`` in place on ``parts`` as ``with_context`` gives them.

    ``usual`` holds the words' probabilities without context; noise is drawn from them. Returns how
    often each vector was changed.
    """
    rng = np.random.default_rng(seed)
    ends, odds = np.cumsum(usual), np.float32(np.log(NOISE))
    changes, squares = np.zeros(vectors.shape[:3], np.int64), np.ones(vectors.shape[:3], np.float32)

    def descend(distance: int, side: int, places: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(places, kind="stable")
        places = places[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        slopes, places = np.add.reduceat(slopes[order], first), places[first]
        squares[distance, side, places] += np.einsum("ij,ij->i", slopes, slopes)
        vectors[distance, side, places] -= rate * slopes / np.sqrt(squares[distance, side, places])[:, None]
        changes[distance, side, places] += np.diff(first, append=len(order))

    for part in parts:
        part = part[:, rng.permutation(part.shape[1])]
        for start in range(0, part.shape[1], BATCH):
            words, *before = part[:, start:start + BATCH]
            noise = np.searchsorted(ends, rng.random(NOISE) * ends[-1], "right").clip(max=len(usual) - 1)
            for distance, context in enumerate(before):
                given, true, false = vectors[distance, 0, context], vectors[distance, 1, words], vectors[distance, 1, noise]
                up = -1 / (1 + np.exp(np.einsum("ij,ij->i", given, true) - odds))[:, None]
                down = 1 / (1 + np.exp(odds - given @ false.T))
                descend(distance, 0, context, up * true + down @ false)
                descend(distance, 1, np.concatenate((words, noise)), np.concatenate((up * given, down.T @ given)))
    return changes


def context_sums(vectors: np.ndarray, usual: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """For each context and distance, the sum over all words that makes their probabilities add up to 1."""
    step = max(1, (1 << 22) // len(usual))
    sums = [[np.exp(vectors[d, 0, contexts[i:i + step]] @ vectors[d, 1].T) @ usual.astype(np.float32)
             for i in range(0, len(contexts), step)] for d in (0, 1)]
    return np.stack([np.concatenate(s) for s in sums])


def likelier(vectors: np.ndarray, sums: np.ndarray, part: np.ndarray) -> np.ndarray:
    """How many times likelier than usual each word of ``part`` is in its context."""
    words, *before = part
    return np.mean([np.exp(np.einsum("ij,ij->i", vectors[d, 0, context], vectors[d, 1, words])) / sums[d, context]
                    for d, context in enumerate(before)], axis=0)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        part = with_context(batch["words"].to_pylist())
        for start in range(0, part.shape[1], SLICE):
            yield part[:, start:start + SLICE]


def fit(texts: DataFrame, usual: np.ndarray, passes: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Vectors learned from ``texts`` (``row``, ``words``), and their context sums."""
    vectors, spark = new_vectors(len(usual)), texts.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    names = [f"v{i}" for i in range(SIZE)]

    def learn(start: np.ndarray, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = start.copy()
            changes = train(own, usual, _slices(batches), 0.3 / (1 + turn) ** 0.5, TaskContext.get().partitionId()).ravel()
            moved = np.flatnonzero(changes)
            for some in np.array_split(moved, len(moved) // SLICE + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(changes[some]), *map(pa.array, own.reshape(-1, SIZE)[some].T.copy())],
                    ["place", "n", *names])
        return run

    for turn in range(TURNS * passes):
        # As many copies of the vectors as there are cores, each trained on an equal share of the text.
        learned = texts.where(F.col("row") % TURNS == turn % TURNS).select("words").coalesce(tasks).mapInArrow(
            learn(vectors, turn), "place long, n long, " + ", ".join(f"{v} float" for v in names))
        means = learned.groupBy("place").agg(*((F.sum(F.col(v) * F.col("n")) / F.sum("n")).cast("float").alias(v)
                                               for v in names)).toArrow()
        vectors = vectors.copy()
        flat = vectors.reshape(-1, SIZE)
        flat[means["place"].to_numpy()] = np.stack([means[v].to_numpy() for v in names], 1)
        flat /= np.maximum(1, np.linalg.norm(flat, axis=1, keepdims=True) / LONGEST)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, far = context_sums(vectors, usual, batch["id"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(near), pa.array(far)], ["id", "near", "far"])

    sums = spark.range(len(usual)).mapInArrow(add_up, "id long, near float, far float").toArrow().sort_by("id")
    return vectors, np.stack([sums["near"].to_numpy(), sums["far"].to_numpy()])


def score_texts(docs: DataFrame, passes: int = 1) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``held_out``), learning from the others.

    ``base_score`` is the add-one unigram score, ``score`` the model's; words without vectors of
    their own share what the model gives them by their counts. Null texts are empty and hold only
    the end mark; without training documents every word is unknown and both scores are equal.
    ``passes`` is how often the training text is read; small corpora need several.
    """
    ship_package(docs.sparkSession)
    counts = saved(word_counts(docs.select("text", "held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    end = int(END_HASH)
    ends = counts.where(F.col("word") == end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = (F.col("word") != end) & (F.col("n") > 0) & (F.col("n") >= least_count(total))
    table = counts.where(frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    hashes = np.concatenate(([end, 0], table["word"].to_numpy())).astype(np.int64).view(np.uint64)
    table_n = np.concatenate(([ends, 0], table["n"].to_numpy())).astype(np.int64)
    places = total + distinct + 1
    usual = (table_n + 1.0) / places
    # The shared place also holds one unknown word.
    usual[RARE] = max(0.0, 1 - usual.sum() + usual[RARE])
    order = np.argsort(hashes[2:]) + 2
    order = np.insert(order, np.searchsorted(hashes[order], END_HASH), END)
    sorted_hashes = hashes[order]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        logs = np.log10(table_n + 1.0)
        for batch in batches:
            tokens, lengths = _tokens(batch["text"].to_pylist())
            at = np.searchsorted(sorted_hashes, tokens).clip(max=len(order) - 1)
            words = np.where(sorted_hashes[at] == tokens, order[at], RARE).astype(np.int32)
            rare = words == RARE
            cuts = np.concatenate(([0], np.cumsum(lengths)))
            per_text = lambda x: np.add.reduceat(x, cuts[:-1]) if len(lengths) else x
            rare_cuts = np.concatenate(([0], np.cumsum(rare)))[cuts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(lengths))), batch["doc_id"], batch["held_out"], pa.array(lengths),
                 pa.array(per_text((table_n[words] > 0).astype(np.int64))), pa.array(per_text(logs[words])),
                 pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rare_cuts), pa.array(tokens[rare].view(np.int64)))],
                ["row", "doc_id", "held_out", "n_tokens", "table_known", "table_log", "words", "rare"])
            row += len(lengths)

    # Folders of their own keep the sizes of held-out texts from changing how the others are dealt to tasks.
    texts = saved(docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(
        read, "row long, doc_id long, held_out boolean, n_tokens long, table_known long, table_log double, "
              "words binary, rare array<long>"), "words", "held_out")
    vectors, sums = fit(texts.where(~F.col("held_out")), usual, passes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = [np.log10(likelier(vectors, sums, part)).astype(np.float64) for part in _slices([batch])]
            starts = np.cumsum(batch["n_tokens"].to_numpy()) - batch["n_tokens"].to_numpy()
            gain = np.add.reduceat(np.concatenate(gains), starts) if gains else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(gain)], [*batch.schema.names[:-1], "gain"])

    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts.where("n > 0"), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    scored = texts.select("row", "doc_id", "held_out", "n_tokens", "table_known", "table_log", "words").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, table_known long, table_log double, gain double")
    base = (F.col("table_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(places)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("table_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder scored; a seventh, by a checksum of the id, is held out."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(part == 2, F.lit(False)).alias("held_out")))
