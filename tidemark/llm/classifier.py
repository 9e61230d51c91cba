"""A byte-level convolutional network that scores the quality of whole texts.

A text's bytes are embedded and covered by overlapping chunks: 16 bytes wide, 8 apart. Learned
filters look at every chunk, each filter keeps its strongest response anywhere in the text,
and a logistic layer combines these into one probability. The network is trained on the
driver with numpy, on a bounded sample of labelled texts, and applied inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table
from tidemark.session import ship_package

STEP, SIZE, FILTERS = 8, 8, 16  # bytes between chunks, embedding size, filters
SCORED_BYTES = 1 << 20
STRETCH = 1 << 17  # steps scored at a time, so a long text needs little more memory than its bytes


def _layout(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in steps, each text ended by an empty step, with first and last step."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    steps = np.array([max(1, -(-len(d) // STEP)) for d in data])
    joined = b"".join(d.ljust((n + 1) * STEP, b"\0") for d, n in zip(data, steps))
    starts = np.cumsum(steps + 1) - steps - 1
    return np.frombuffer(joined, np.uint8), starts, starts + steps


@dataclass
class ByteNetwork:
    """``embedding`` (256, SIZE), ``filters`` (2, STEP * SIZE, FILTERS), and the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 11) -> ByteNetwork:
        """Small random weights; scores are 0.5 for every text."""
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        return cls(draw(0.5, 256, SIZE), draw(0.1, 2, STEP * SIZE, FILTERS), draw(0.0, FILTERS),
                   draw(0.0, FILTERS), draw(0.0, 1))

    def responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embedded steps, and every filter's response to the chunk that starts at each."""
        steps = self.embedding[data].reshape(-1, STEP * SIZE)
        out = steps @ self.filters[0]
        out[:-1] += steps[1:] @ self.filters[1]
        return steps, out

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability of good quality of each text."""
        data, starts, ends = _layout(texts)
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        for low in range(0, len(data) // STEP, STRETCH):
            # One step more, since a chunk reaches into the next step.
            _, out = self.responses(data[low * STEP:(low + STRETCH + 1) * STEP])
            here = slice(np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + STRETCH))
            bounds = np.stack([starts[here], ends[here]], 1).clip(low, low + STRETCH) - low
            if len(bounds):
                best[here] = np.maximum(best[here], np.maximum.reduceat(out, bounds.ravel())[::2])
        return _sigmoid(np.maximum(best + self.bias, 0) @ self.output + self.offset[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gradients(net: ByteNetwork, texts: Sequence[str | None], labels: np.ndarray,
               weigh: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss; only the chunk that won the maximum passes them on."""
    data, starts, ends = _layout(texts)
    steps, out = net.responses(data)
    at = np.stack([a + out[a:b].argmax(0) for a, b in zip(starts, ends)])
    hidden = np.maximum(np.take_along_axis(out, at, 0) + net.bias, 0)
    error = (_sigmoid(hidden @ net.output + net.offset[0]) - labels) * weigh / len(labels)
    back = (error[:, None] * net.output * (hidden > 0)).astype(np.float32)
    filters, embedding = np.empty_like(net.filters), np.zeros_like(net.embedding)
    bytes_of = data.reshape(-1, STEP)
    for half in (0, 1):
        filters[half] = np.einsum("dfk,df->kf", steps[at + half], back)
        moved = back[..., None] * net.filters[half].T
        np.add.at(embedding, bytes_of[at + half].reshape(-1), moved.reshape(-1, SIZE))
    return [embedding, filters, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]


def train(texts: Sequence[str | None], labels: np.ndarray, epochs: int = 16, batch: int = 32,
          rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Fit a network with Adam; without both labels it stays untrained."""
    net, rng = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    if len(set(np.asarray(labels).tolist())) < 2:
        return net
    labels = np.asarray(labels, np.float32)
    weigh = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    net.output = (0.1 * rng.standard_normal(FILTERS)).astype(np.float32)
    weights = [net.embedding, net.filters, net.bias, net.output, net.offset]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            part, step = order[low:low + batch], step + 1
            for w, g, m, s in zip(weights, _gradients(net, [texts[i] for i in part], labels[part], weigh[part]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) \
                    / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
    return net


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1200) -> ByteNetwork:
    """Train on at most ``rows_per_class`` documents of each label, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown). Both labels weigh
    the same, however rare one is.
    """
    known = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", "quality").distinct()
    picked = {r.doc_id: r.quality for q in (0, 1) for r in
              known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class).collect()}
    rows = docs.select("doc_id", "text").where(F.col("doc_id").isin(list(picked))).collect() if picked else []
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return train([r.text for r in rows], np.array([picked[r.doc_id] for r in rows], np.float32))


def _scores(net: ByteNetwork, texts: list[str | None]) -> np.ndarray:
    """The scores of a batch of texts, about ``SCORED_BYTES`` at a time."""
    scores, low, size = [np.zeros(0)], 0, 0
    for high, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= SCORED_BYTES or high == len(texts):
            scores.append(net.score(texts[low:high]))
            low, size = high, 0
    return np.concatenate(scores).astype(np.float64)


def score_documents(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts score alike."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(_scores(net, batch[1].to_pylist()))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def good_documents(docs: DataFrame, net: ByteNetwork, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``threshold`` or more."""
    ship_package(docs.sparkSession)
    text = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(net, batch[text].to_pylist()) >= threshold))

    return docs.mapInArrow(kept, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document of the folder with its quality score and the label predicted from it."""
    docs = corpus_table(spark, tables_dir, "documents")
    net = fit(docs, corpus_table(spark, tables_dir, "labels"))
    return score_documents(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
