"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if a string of ``MATCH`` bytes around it also starts in a document of smaller id.
Any two equal strings of that length select the same sample within them, the smallest hash of
their short grams. So a text is cut into fragments of equal sample, samples that only one
document has are dropped, and the fragments of each shared sample meet in one task. There a
suffix array brings equal strings together, whatever fragments they come from.

Documents are handled in batches. A batch sends each distinct fragment once, for the first of
its documents that has it, so a passage found everywhere costs one row a batch. Where a common
passage begins or ends, nearly every document has a fragment of its own. Fragments of such a
sample are sent as single strings of ``MATCH`` bytes, which a hash spreads over all tasks.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.words import mix
from tidemark.session import ship_package

MATCH, GRAM = 50, 20  # bytes of a match, bytes of a sampled gram
BATCH_CHARS = 1 << 23
KEY_BYTES = 6  # lowest bytes of a sample that are sent; its part stands for the highest
COMMON = 1 << 14  # strings of a sample from which they are spread over all tasks
_RANDOM = np.random.default_rng(7)
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
# How a span is sent: with its text, as held by an earlier document of its batch, as a single string
# that fills it, or as another place of the string before.
FRAGMENT, HELD, STRING, AGAIN = range(4)
NUMBERS = {"rows": np.int32, "starts": np.int32, "ends": np.int32, "docs": np.int64}
FOUND = pa.schema([("batch", pa.int64()), ("rows", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())])
FOUND_DDL = "batch long, rows binary, starts binary, ends binary"
SENT = pa.schema([("part", pa.int64()), *FOUND, ("docs", pa.binary()), ("kinds", pa.binary()), ("texts", pa.binary())])
SENT_DDL = f"part long, {FOUND_DDL}, docs binary, kinds binary, texts binary"


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on."""
    power = lambda n: np.uint64(pow(_BASE, n, 2**64))
    whole, done, step, length = None, 0, _BYTES[data], 1
    while size:
        if size & 1:
            if whole is None:
                whole = step
            else:
                n = len(step) - done
                whole = whole[:n] * power(length) + step[done:]
            done += length
        size >>= 1
        if size:
            step, length = step[:-length] * power(length) + step[length:], 2 * length
    return mix(whole)


def fragments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample, start and end of the fragments of a text; every match lies within one."""
    if len(data) < MATCH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, span, left = _grams(data, GRAM), 1, MATCH - GRAM + 1
    while 2 * span <= left:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < left:
        low = np.minimum(low[:span - left], low[left - span:])
    cuts = np.flatnonzero(low[1:] != low[:-1]) + 1
    starts = np.concatenate(([0], cuts))
    return mix(low[starts]), starts, np.append(cuts, len(low)) + MATCH - 1


def _documents(table: pa.Table) -> tuple[pa.Table, list[bytes], np.ndarray]:
    """A batch in an order that doesn't depend on how its rows arrived, its texts and ids."""
    table = table.sort_by([("doc", "ascending"), ("text", "ascending")])
    return table, [(t or "").encode("utf-8", "surrogatepass") for t in table["text"].to_pylist()], table["doc"].to_numpy()


def _cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sample, start, end and row of all fragments of a batch."""
    found = [fragments(np.frombuffer(t, np.uint8)) for t in texts]
    return (*(np.concatenate([f[i] for f in found]) for i in range(3)),
            np.repeat(np.arange(len(texts)), [len(f[0]) for f in found]))


def _distinct(samples: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct samples in order, and whether several documents have each."""
    order = np.lexsort((docs, samples))
    samples, docs = samples[order], docs[order]
    first = np.flatnonzero(np.concatenate(([True], samples[1:] != samples[:-1])))[:len(samples)]
    last = np.append(first[1:], len(samples)) - 1 if len(first) else first
    return samples[first], docs[first] != docs[last]


def _sample(table: pa.Table) -> pa.Table:
    """A batch's distinct samples, split by the part that counts them.

    Parts are ranges of samples in ascending order. A part without samples gets no row, so
    the rows of a batch never outnumber its samples, however many parts there are.
    """
    batch, parts = table["batch"][0].as_py(), table["parts"][0].as_py()
    _, texts, docs = _documents(table)
    samples, starts, ends, row = _cut(texts)
    keys, many = _distinct(samples, docs[row])
    strings = np.bincount(np.searchsorted(keys, samples), ends - starts - MATCH + 1, len(keys)).clip(max=COMMON)
    part, first = np.unique((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
    split = lambda x: pa.array([piece.tobytes() for piece in np.split(x, first)[1:]], pa.binary())
    return pa.table({"part": part.astype(np.int64), "batch": np.full(len(part), batch),
                     "keys": split(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]), "many": split(many), "strings": split(strings.astype(np.uint16))})


def _shared(table: pa.Table) -> pa.Table:
    """For each batch's samples, in their order: 0 if no other document has them, 2 if they have
    ``COMMON`` strings or more, else 1."""
    keys = [np.pad(np.frombuffer(k, np.uint8).reshape(-1, KEY_BYTES), ((0, 0), (0, 8 - KEY_BYTES))).view("<u8").ravel()
            for k in table["keys"].to_pylist()]
    many = np.frombuffer(b"".join(table["many"].to_pylist()), bool)
    _, at, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    strings = np.frombuffer(b"".join(table["strings"].to_pylist()), np.uint16)
    hit = (times > 1) | (np.bincount(at, many, len(times)) > 0)
    kind = (hit * np.where(np.bincount(at, strings, len(times)) >= COMMON, 2, 1)).astype(np.uint8)
    flags = np.split(kind[at], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"part": table["part"], "batch": table["batch"],
                     "shared": pa.array([f.tobytes() for f in flags], pa.binary())})


def _send(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The batch's fragments of shared samples, each distinct text once per document that is
    the first of the batch to have it; later documents have it whole. Fragments of common samples
    are sent string by string."""
    if not len(table):
        return SENT.empty_table()
    batch, parts = table["batch"][0].as_py(), table["parts"][0].as_py()
    _, texts, docs = _documents(table)
    samples, starts, ends, row = _cut(texts)
    keys, _ = _distinct(samples, docs[row])
    kinds = np.frombuffer(b"".join(answers.sort_by("part")["shared"].to_pylist()), np.uint8)
    hits, common = keys[kinds > 0], np.isin(samples, keys[kinds == 2])
    mine = np.flatnonzero(hits[np.searchsorted(hits, samples).clip(max=len(hits) - 1)] == samples) \
        if len(hits) else np.zeros(0, np.int64)
    owner: dict[bytes, int] = {}
    sent: dict[int, list[tuple]] = {}
    to = (samples[mine] % np.uint64(parts)).tolist()
    for part, r, a, b, spread in zip(to, row[mine].tolist(), starts[mine].tolist(), ends[mine].tolist(),
                                     common[mine].tolist()):
        text, doc = texts[r][a:b], int(docs[r])
        if spread:
            known: list[list[int]] = []  # what earlier documents of the batch have
            for text, spans in _strings(texts[r], a, b).items():
                if owner.setdefault(text, doc) < doc:
                    known += spans
                    continue
                there = sent.setdefault(crc32(text) % parts, [])
                there += [(r, *span, doc, AGAIN if i else STRING, b"" if i else text) for i, span in enumerate(spans)]
            if known:
                spans = zip(*(x.tolist() for x in merged(*np.array(known).T)))
                sent.setdefault(r % parts, []).extend((r, *span, doc, HELD, b"") for span in spans)
            continue
        held = owner.setdefault(text, doc) < doc
        sent.setdefault(part, []).append((r, a, b, doc, HELD if held else FRAGMENT, b"" if held else text))
    return pa.Table.from_pylist([
        {"part": part, "batch": batch, "kinds": bytes(f[4] for f in found), "texts": b"".join(f[5] for f in found),
         **{name: np.array([f[i] for f in found], kind).tobytes() for i, (name, kind) in enumerate(NUMBERS.items())}}
        for part, found in sent.items()], SENT)


def _strings(text: bytes, a: int, b: int) -> dict[bytes, list[list[int]]]:
    """Each distinct string of a fragment with the spans it covers; a long run of one character has one."""
    places: dict[bytes, list[list[int]]] = {}
    for at in range(a, b - MATCH + 1):
        spans = places.setdefault(text[at:at + MATCH], [])
        if spans and spans[-1][1] == at + MATCH - 1:
            spans[-1][1] += 1
        else:
            spans.append([at, at + MATCH])
    return places


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``MATCH`` bytes, a piece at a time to need little memory."""
    out = np.empty(len(data) - MATCH + 1, np.uint64)
    for low in range(0, len(out), 1 << 15):
        out[low:low + (1 << 15)] = _grams(data[low:low + (1 << 15) + MATCH - 1], MATCH)
    return out


def earlier_windows(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each text, the starts of its ``MATCH``-byte strings that a smaller document has too.

    No text is shorter than such a string. Stretches whose strings nothing else resembles are set aside by hash first. Each distinct one
    of the rest goes into one suffix array, in which equal strings are neighbours.
    """
    nothing = [np.zeros(0, np.int64)] * len(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    if len(texts) < 2 or lengths.sum() < MATCH:
        return nothing
    data, begins = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    inside = np.ones(len(data), bool)  # strings that end in the text they start in
    inside[(begins + lengths - np.arange(1, MATCH)[:, None]).ravel()] = False
    places = np.flatnonzero(inside[:len(data) - MATCH + 1]).astype(np.int32)
    hashes = _string_hashes(data)[places]
    # Most strings occur once; a count of short hashes spares them the sorting.
    short = (hashes >> np.uint64(40)).astype(np.int32)
    often = np.flatnonzero(np.bincount(short, minlength=1 << 24)[short] > 1)
    places, hashes = places[often], hashes[often]
    if not len(places):
        return nothing
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    of = docs[owner[places[order]]]
    several = np.minimum.reduceat(of, first) != np.maximum.reduceat(of, first)
    alike = np.zeros(len(data), bool)
    alike[places[order[np.repeat(several, np.diff(first, append=len(order)))]]] = True
    if not alike.any():
        return nothing
    # Stretches of such strings with the bytes they reach over. Of equal ones, later documents
    # have all their strings from the first.
    runs = np.flatnonzero(alike & ~np.concatenate(([False], alike[:-1] & (owner[1:] == owner[:-1]))))
    stops = np.flatnonzero(alike & ~np.concatenate((alike[1:] & (owner[1:] == owner[:-1]), [False]))) + MATCH
    least: dict[bytes, int] = {}
    stretches = [data[a:b].tobytes() for a, b in zip(runs.tolist(), stops.tolist())]
    for stretch, doc in zip(stretches, docs[owner[runs]].tolist()):
        least[stretch] = min(doc, least.get(stretch, doc))
    early = dict(zip(least, _earlier_in_order(list(least), np.fromiter(least.values(), np.int64, len(least)))))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for stretch, a, text in zip(stretches, runs.tolist(), owner[runs].tolist()):
        strings = np.arange(len(stretch) - MATCH + 1) if least[stretch] < docs[text] else early[stretch]
        found[text].append(strings + (a - begins[text]))
    return [np.concatenate(x) if x else nothing[0] for x in found]


def _earlier_in_order(pieces: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """``earlier_windows`` by a suffix array over all of ``pieces``."""
    lengths = np.array([len(p) for p in pieces])
    # Each piece ends in a mark of its own kind, and the whole in the only smallest one.
    text = np.append(np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int16) + 2, 0)
    ends = np.cumsum(lengths + 1) - 1
    text[ends] = 1
    owner = np.repeat(np.arange(len(pieces)), lengths + 1)
    ranked = np.array(suffix_array(text.tolist()), np.int64)[1:]
    ranked = ranked[ends[owner[ranked]] - ranked >= MATCH]
    windows = np.lib.stride_tricks.sliding_window_view(text, MATCH)
    new = np.ones(len(ranked), bool)
    for low in range(1, len(ranked), 1 << 16):
        part = ranked[low - 1:low + (1 << 16)]
        new[low:low + (1 << 16)] = (windows[part[1:]] != windows[part[:-1]]).any(1)
    first, of = np.flatnonzero(new), docs[owner[ranked]]
    smallest = np.repeat(np.minimum.reduceat(of, first), np.diff(first, append=len(of)))
    at = np.sort(ranked[smallest < of])
    begins = ends - lengths
    return [at[a:b] - begin for a, b, begin in zip(np.searchsorted(at, begins), np.searchsorted(at, ends), begins)]


def _compare(table: pa.Table) -> pa.Table:
    """The spans of all fragments of a part that documents of smaller id hold."""
    owner: dict[bytes, int] = {}
    number: dict[bytes, int] = {}
    out: dict[int, list[tuple[int, int, int]]] = {}
    sent = []
    for i, batch in enumerate(table["batch"].to_pylist()):
        rows, starts, ends, docs = (np.frombuffer(table[c][i].as_py(), kind) for c, kind in NUMBERS.items())
        kinds, texts = np.frombuffer(table["kinds"][i].as_py(), np.uint8), table["texts"][i].as_py()
        held = kinds == HELD
        out.setdefault(batch, []).extend(zip(rows[held].tolist(), starts[held].tolist(), ends[held].tolist()))
        rest, text, at = np.flatnonzero(~held), b"", 0
        of = np.empty(len(rest), np.int32)
        for j, (kind, length, doc) in enumerate(zip(kinds[rest].tolist(), (ends - starts)[rest].tolist(), docs[rest].tolist())):
            if kind != AGAIN:
                length = length if kind == FRAGMENT else MATCH
                text, at = texts[at:at + length], at + length
            owner[text] = min(doc, owner.get(text, doc))
            of[j] = number.setdefault(text, len(number))
        sent.append((batch, rows[rest], starts[rest], ends[rest], docs[rest], kinds[rest], of))
    least = np.fromiter(owner.values(), np.int64, len(owner))
    windows = earlier_windows(list(owner), least)
    some = np.array([len(w) > 0 for w in windows], bool)
    for batch, rows, starts, ends, docs, kinds, of in sent:
        whole = (least[of] < docs) | ((kinds != FRAGMENT) & some[of])
        out[batch].extend(zip(rows[whole].tolist(), starts[whole].tolist(), ends[whole].tolist()))
        for j in np.flatnonzero(~whole & some[of]).tolist():
            found, row, start = windows[of[j]], int(rows[j]), int(starts[j])
            for run in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1):
                out[batch].append((row, start + int(run[0]), start + int(run[-1]) + MATCH))
    return pa.Table.from_pylist([
        {"batch": batch, **{name: np.array([s[i] for s in spans], np.int32).tobytes()
                            for i, name in enumerate(("rows", "starts", "ends"))}}
        for batch, spans in out.items() if spans], FOUND)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching spans cover."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return starts[first], reach[np.append(first[1:] - 1, len(reach) - 1)]


def _remove(table: pa.Table, found: pa.Table) -> pa.Table:
    table, texts, _ = _documents(table)
    rows, starts, ends = (np.frombuffer(b"".join(found[c].to_pylist()), np.int32) for c in ("rows", "starts", "ends"))
    order = np.argsort(rows, kind="stable")
    rows, starts, ends = rows[order], starts[order], ends[order]
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    kept, spans = [], []
    for text, low, high in zip(texts, edges, edges[1:]):
        a, b = merged(starts[low:high], ends[low:high])
        spans.append(len(a))
        kept.append(b"".join(text[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(text)])))
    return pa.table({"row": table["row"], "kept": pa.array(kept, pa.binary()),
                     "n_bytes": pa.array([len(t) for t in texts], pa.int64()), "n_spans": pa.array(spans, pa.int64())})


def _remove_from_text(table: pa.Table, found: pa.Table) -> pa.Table:
    left = _remove(table, found)
    return left.set_column(1, "kept", pa.array([t.decode("utf-8", "ignore") for t in left["kept"].to_pylist()], pa.string()))


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Every row of ``docs`` without the passages that a document of smaller ``doc_id`` holds.

    Returns ``row`` (all columns but ``text``), ``kept`` (the bytes that stay), ``n_bytes`` (of
    the whole text) and ``n_spans`` (maximal runs removed). Strings are judged on the input,
    so a passage may go from a document because of text that itself goes. Null texts are
    empty; null ids count as larger than all others. Rows of one id are one document, which
    never loses text to itself. ``as_text`` gives ``kept`` as text, where a character that a cut
    split is gone altogether.
    """
    ship_package(docs.sparkSession)
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + chars // BATCH_CHARS
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    batches = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("batch"),
                          F.lit(parts).cast("long").alias("parts"),
                          F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                          F.col("text").cast("string").alias("text"), F.struct(*others).alias("row"))
    grouped = batches.groupBy("batch")
    answers = (grouped.applyInArrow(_sample, "part long, batch long, keys binary, many binary, strings binary")
               .groupBy("part").applyInArrow(_shared, "part long, batch long, shared binary"))
    found = (grouped.cogroup(answers.groupBy("batch")).applyInArrow(_send, SENT_DDL)
             .groupBy("part").applyInArrow(_compare, FOUND_DDL))
    row = batches.schema["row"].dataType.simpleString()
    return grouped.cogroup(found.groupBy("batch")).applyInArrow(
        _remove_from_text if as_text else _remove,
        f"row {row}, kept {'string' if as_text else 'binary'}, n_bytes long, n_spans long")


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder with what is left of it and a digest of the rest."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
