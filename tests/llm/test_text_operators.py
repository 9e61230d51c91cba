"""Operators on texts against plain Python versions, on small made-up documents."""

import math
import random
import re
import unicodedata
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (classifier, language_model, mixing, near_duplicates, packing, quality_rules, repeats, search,
                          token_files, tokens)
from tidemark.llm.components import components
from tidemark.llm.suffixes import suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, row string, salt int, score double"


def made_up_texts() -> list[str | None]:
    """Odd texts, near copies, shared passages and one long text, all made up for the tests."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = text(120), text(20)
    near = base.split()
    near[60] = "changed"
    return [None, "", " \n\t ", "one", "One two", base, base, " ".join(near), text(60) + "\n" + passage + "\n" + text(40),
            passage, passage.upper(), text(30) + " " + passage, text(6000), "a a a a a a a a", "é" * 60, "x" * 300,
            "<|endoftext|> it's  \x1c ½ Σας", *(text(n) for n in (3, 5, 8, 50, 70, 90))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", "r", 1, 0.5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_librarys(name):
    from tokenizers import Tokenizer
    path, texts = tokens.tokenizer_path(name), made_up_texts()
    library = Tokenizer.from_file(path)
    expected = [array("I", library.encode(t or "", add_special_tokens=False).ids).tobytes() for t in texts]
    assert tokens.text_encoder(path).encode(texts) == expected


def test_control_characters_keep_their_ids():
    from tokenizers import Tokenizer
    path = tokens.tokenizer_path("word_bpe_49k.json")
    texts = [f"ab{chr(c)}cd {chr(c)} ef" for c in [*range(1, 33), *range(127, 161), 0x2028, 0x3000]]
    library = Tokenizer.from_file(path)
    expected = [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert tokens.text_encoder(path).encode(texts) == expected


def test_letters_newer_than_pythons_tables_keep_their_ids():
    from tokenizers import Tokenizer
    path = tokens.tokenizer_path("word_bpe_49k.json")
    unassigned = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
    letters = [0x130, 0xA7CB, 0x105C0, *unassigned[::97]]
    texts = [t for c in letters for t in (f" {chr(c)} x", f"ab{chr(c)}cd {chr(c)}\u064b", f"{chr(c)}")]
    library = Tokenizer.from_file(path)
    expected = [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    encoder = tokens.WordTokenizer(path)
    assert [encoder.encode([t])[0] for t in texts] == expected and encoder.encode(texts) == expected


def test_packing_places_every_token_once(docs, empty):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    ids = {i: np.append(np.frombuffer(b, "<u4"), 0).astype("<u4")
           for i, b in enumerate(tokens.text_encoder(path).encode(made_up_texts()))}
    ends, places = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        ends[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for pieces in places.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_patterns_hold_every_length():
    histogram = {1: 1000, 3: 7, 40: 11, 60: 5, 64: 2}
    patterns = packing.plan_patterns(histogram, 64)
    held = Counter()
    for packs, pattern in patterns:
        assert sum(length * copies for length, copies in pattern) <= 64
        held.update({length: packs * copies for length, copies in pattern})
    assert held == histogram


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path, texts = tokens.tokenizer_path("word_bpe_49k.json"), made_up_texts()
    token_files.write_tokens(docs, f"{tmp_path}/tokens", path, block_tokens=500)
    start = 0
    encoded = [np.append(np.frombuffer(b, "<u4"), 1) for b in tokens.text_encoder(path).encode(texts)]
    for row, ids in zip(token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect(), encoded):
        assert (row.start, row.n_tokens) == (start, len(ids)) and np.array_equal(np.frombuffer(row.ids, "<u4"), ids)
        start += len(ids)
    token_files.write_tokens(empty, f"{tmp_path}/none", path)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_any_id_is_read_without_decoding():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 49407, 70000, 2**32 - 1], 2000).astype(np.uint32)
    levels = token_files.encode_levels(ids)
    assert np.array_equal(token_files.decode_levels(levels), ids)
    assert [token_files.id_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_quality_measures(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.measured(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + d for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")) and r.n_dup_lines == len(lines) - len(set(lines))
    assert quality_rules.measured(empty).count() == 0


def test_texts_are_filtered_before_they_are_matched_by_id(docs):
    nodes = docs.select(docs.doc_id.cast("long").alias("node")).distinct()
    plan = near_duplicates._full_sets(docs, nodes)._jdf.queryExecution().optimizedPlan().toString()
    outer, inner = [line for line in plan.splitlines() if "Join" in line][:2]
    assert "doc_id" in outer and "word" in inner


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = lowered(text)
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    home = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    home[a] = home[b] = min(home[a], home[b])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {i: (len(sets[i]), home[i], home[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_among_texts_of_one_template(spark):
    # Made-up texts: any two share 100 of 136 shingles, just too few; each copy shares two more with its original.
    shared = " ".join(f"t{i}" for i in range(104))
    own = lambda i, n=18: [f"w{i}x{j}" for j in range(n)]
    texts = {i: " ".join([shared, *own(i)]) for i in range(1500)}
    texts |= {1500 + i: " ".join([shared, *own(i, 2), *own(1500 + i, 16)]) for i in range(12)}
    rows = near_duplicates.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 1500 for i in texts}


def test_near_copies_are_dropped_by_row(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (2, b), (3, c), (None, d), (None, None), (4, None)])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(200, 201), (201, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(10, 60)]}, 200: 200, 201: 200}


def test_components_of_a_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.components.FEW", 5)
    edges = [(i, i + 1) for i in range(100, 120)] + [(7, i) for i in range(10, 30)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 121)}, **{i: 7 for i in [7, *range(10, 30)]}}


def test_suffix_arrays_match_sorting():
    draw = random.Random(5)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_brute_force(docs, empty):
    first, expected = {}, {}
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - 49):
            if first.setdefault(data[j:j + 50], i) < i:
                gone[j:j + 50] = True
        expected[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]),
                       int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
    rows = repeats.without_repeats(docs).select("row.*", "kept", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in rows} == expected
    assert repeats.without_repeats(empty).count() == 0


def test_a_common_passage_is_compared_in_many_parts():
    # Made-up texts around one passage.
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, n, parts = text(300), 2000, 16
    texts = [text(100) + passage + text(100) for _ in range(n)]
    batches = [pa.table({"batch": [i] * (n // 2), "parts": [parts] * (n // 2), "doc": range(i, n, 2),
                         "text": texts[i::2], "row": range(i, n, 2)}) for i in (0, 1)]
    shared = repeats._shared(pa.concat_tables(map(repeats._sample, batches)))
    sent = pa.concat_tables(repeats._send(b, shared.filter(pc.equal(shared["batch"], i))) for i, b in enumerate(batches))
    tasks = [sent.filter(pc.equal(sent["part"], i)) for i in range(parts)]
    sizes = [sum(map(len, t["texts"].to_pylist())) for t in tasks]
    assert max(sizes) < 2 * sum(sizes) / parts
    found = pa.concat_tables(map(repeats._compare, tasks))
    kept = {r["row"]: r["kept"] for i, b in enumerate(batches)
            for r in repeats._remove(b, found.filter(pc.equal(found["batch"], i))).to_pylist()}
    first = {}
    for i, one in enumerate(texts):
        gone = np.zeros(len(one), bool)
        for j in range(len(one) - 49):
            if first.setdefault(one[j:j + 50], i) < i:
                gone[j:j + 50] = True
        assert kept[i] == bytes(np.frombuffer(one.encode(), np.uint8)[~gone])


def test_a_long_run_of_one_character_is_sent_once():
    # Made-up texts: the second repeats one character, the third two in turn.
    texts = ["start " + "x" * 300, "x" * 40_000, "yz" * 20_000, "end " + "yz" * 50 + "x" * 60]
    batches = [pa.table({"batch": [i] * 2, "parts": [2, 2], "doc": [i, i + 2], "text": texts[i::2], "row": [i, i + 2]}) for i in (0, 1)]
    shared = repeats._shared(pa.concat_tables(map(repeats._sample, batches)))
    sent = pa.concat_tables(repeats._send(b, shared.filter(pc.equal(shared["batch"], i))) for i, b in enumerate(batches))
    assert sum(map(len, sent["texts"].to_pylist())) < 2 * sum(map(len, texts))
    found = pa.concat_tables(repeats._compare(sent.filter(pc.equal(sent["part"], i))) for i in (0, 1))
    kept = {r["row"]: r["kept"] for i, b in enumerate(batches)
            for r in repeats._remove(b, found.filter(pc.equal(found["batch"], i))).to_pylist()}
    assert kept == {0: texts[0].encode(), 1: b"", 2: texts[2].encode(), 3: b"end "}


def test_texts_below_the_match_length_stay_whole(spark):
    docs = spark.createDataFrame([(1, "the same words"), (2, "the same words"), (3, None)], "doc_id long, text string")
    rows = repeats.without_repeats(docs).select("row.doc_id", "kept", "n_spans").collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_spans) for r in rows) == \
        [(1, b"the same words", 0), (2, b"the same words", 0), (3, b"", 0)]


def test_mix_meets_its_targets(docs, empty):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix(sized).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    total, full = 1.5 * sum(sizes.values()), set()
    while True:  # share by weight, set aside what is above its limit, share the rest again
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / sum(w for s, w in weights.items() if s not in full)
        above = {s for s in weights if s not in full and weights[s] * level > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for s in weights:
        assert targets[s] == pytest.approx(2 * sizes[s] if s in full else weights[s] * level)
        assert abs(taken[s] - targets[s]) <= 1
    assert mixing.mix(empty.withColumn("size", F.lit(1).cast("long"))).count() == 0
    assert mixing.training_order(docs).columns == docs.columns


def test_mix_keeps_other_columns(docs):
    plain = docs.withColumn("size", mixing.word_count(F.col("text")))
    clashing = plain.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in ("Target", "salt", "before", "schedule", "a.b")})
    expected = {r.doc_id: (r.target, r.taken, r.positions) for r in mixing.mix(plain).collect()}
    for r in mixing.mix(clashing).collect():
        assert (r.target, r.taken, r.positions) == expected[r.doc_id]
        assert [r[c] for c in ("salt", "before", "schedule", "a.b")] == \
            [f"{c}{r.doc_id}" for c in ("salt", "before", "schedule", "a.b")]


def test_positions_follow_the_schedules(spark):
    # Made-up documents of three words each in three sources of equal size.
    rows = [(i, "abc"[i % 3], 3) for i in range(6000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    for source, schedule in zip("abc", mixing.SCHEDULES):
        positions = np.sort([p for r in mixed if r.source == source for p in r.positions])
        starts, ends = [0.0, *(end for end, _ in schedule)], [*(end for end, _ in schedule), 1.0]
        asked = lambda t: sum(w * max(0, min(t, e) - b) for b, e, (_, w) in zip(starts, ends, schedule))
        for time in (0.1, 0.25, 0.5, 0.8, 1.0):
            given = np.searchsorted(positions, time, "right") / len(positions)
            assert given == pytest.approx(asked(time) / asked(1.0), abs=0.002)


def test_quality_rules_name_what_a_text_breaks(spark, tmp_path):
    # Made-up texts, each breaking the rules it is listed with.
    words = [f"{a}{b}er" for a in ("bak", "lov", "tim", "sun", "wat", "riv", "pap", "hol") for b in "aeiouyst"]
    text = " ".join(w if i % 4 else f"the {w}" for i, w in enumerate(words))
    cases = [(text, []), (" ".join(words), ["stop_word_share"]), (text + " #" * 9, ["symbols_per_word"]),
             (text.replace("er", "er" * 9), ["mean_word_length"]), (text + "\nyes" * 8, ["repeated_line_share"]),
             (" ".join(text.split()[:49]), ["n_words"]), (" ".join(text.split()[:50]), []),
             ("the old cat " * 30, ["repeated_word_share"]), (None, ["n_words", "mean_word_length", "stop_word_share"])]
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    for r in quality_rules.rule_verdicts(spark, str(tmp_path)).collect():
        broken = cases[r.doc_id][1]
        assert r.broken == broken and r.kept == (not broken)
        assert r.base_failed == bool({"n_words", "repeated_word_share"} & set(broken))


def test_language_model_scores(docs, empty):
    split = docs.withColumn("held_out", F.col("doc_id") % 4 == 1)
    rows = language_model.score_texts(split).collect()
    words = [lowered(t) + [None] for t in made_up_texts()]
    counts = Counter(w for i, text in enumerate(words) if i % 4 != 1 for w in text)
    total, places = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for r in rows:
        text = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(counts[w] > 0 for w in text), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / places) for w in text))
        assert r.score < 0 and math.isfinite(r.score)
    assert language_model.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_held_out_texts_do_not_change_the_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "least_count", lambda total: 12)
    learned = [(i, " ".join(f"w{j}" for j in range(i, 100)), False) for i in range(0, 100, 5)]
    scores = []
    for text in ("w99", "w0 w1 w2 w3 w4 w5 w6 w7 " * 50):
        docs = spark.createDataFrame([*learned, (1000, text, True)], "doc_id long, text string, held_out boolean")
        scores.append({r.doc_id: r.score for r in language_model.score_texts(docs).collect() if not r.held_out})
    assert scores[0] == pytest.approx(scores[1])


def test_language_model_probabilities_add_up_to_one():
    draw = np.random.default_rng(2)
    texts = [draw.integers(0, 30, n).astype(np.int32).tobytes() for n in (0, 1, 5, 4000)]
    part = language_model.with_context(texts)
    assert part.shape == (3, 4006) and part[1, 1] == 0 and part[2, 2] == 0 and (part[1, 3:6] == part[0, 2:5]).all()
    usual = np.bincount(part[0], minlength=30) / part.shape[1]
    vectors = language_model.new_vectors(30)
    assert language_model.train(vectors, usual, iter([part] * 5))[:, 0].sum() == 2 * 5 * 4006
    sums = language_model.context_sums(vectors, usual, np.arange(30))
    for before, last in ((3, 4), (0, 0), (29, 3)):
        every = np.stack([np.arange(30), np.full(30, before), np.full(30, last)])
        assert (usual * language_model.likelier(vectors, sums, every)).sum() == pytest.approx(1, abs=1e-5)


def test_context_tells_equally_frequent_words_apart(spark):
    # Made-up sentences in which each noun follows its own adjective.
    draw = random.Random(1)
    learned = [(i, " ".join(draw.sample(["ripe apple", "deep ocean"] * 20, 40)), False) for i in range(400)]
    held_out = [(1000, "ripe apple", True), (1001, "ripe ocean", True), (1002, "deep ocean", True), (1003, "deep apple", True)]
    docs = spark.createDataFrame(learned + held_out, "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, passes=5).collect()}
    assert min(score[1000] - score[1001], score[1002] - score[1003]) > math.log10(2)


def test_without_training_texts_the_model_is_its_base(docs):
    for r in language_model.score_texts(docs.withColumn("held_out", F.lit(True))).collect():
        assert r.train_tokens == 0 and r.score == pytest.approx(r.base_score)


def test_classifier_learns_and_takes_odd_texts(spark, empty):
    draw = random.Random(9)
    words = lambda: ["".join(draw.choices("etaoinsh", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 90))]
    good = [" ".join(words()) for _ in range(120)]
    bad = [" ".join(words()[:40] + [w + "$%#" for w in words()[:20]]) for _ in range(120)]
    net = classifier.train(good[:90] + bad[:90], np.array([1] * 90 + [0] * 90), epochs=30)
    scores = net.score(good[90:] + bad[90:])
    assert ((scores > 0.5) == np.array([True] * 30 + [False] * 30)).mean() > 0.9
    alone = [net.score([t])[0] for t in made_up_texts()]
    assert np.allclose(net.score(made_up_texts()), alone, atol=1e-5)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert classifier.score_documents(empty, classifier.fit(empty, labels)).count() == 0


def random_network() -> classifier.ByteNetwork:
    draw = np.random.default_rng(6).standard_normal
    return classifier.ByteNetwork(draw((256, classifier.SIZE)), 0.1 * draw((2, classifier.STEP * classifier.SIZE, classifier.FILTERS)),
                                  0.1 * draw(classifier.FILTERS), 0.3 * draw(classifier.FILTERS), 0.1 * draw(1))


@pytest.mark.parametrize("stretch", [1, 3, 1 << 17])
def test_classifier_scores_equal_a_plain_loop_over_chunks(monkeypatch, stretch):
    monkeypatch.setattr(classifier, "STRETCH", stretch)
    net, texts = random_network(), [t[:400] if t else t for t in made_up_texts()]
    kernel = net.filters.reshape(16, classifier.SIZE, classifier.FILTERS)
    expected = []
    for text in texts:
        data = (text or "").encode()
        chunks = [data[i:i + 16].ljust(16, b"\0") for i in range(0, max(1, len(data)), 8)]
        best = np.max([sum(net.embedding[b] @ kernel[i] for i, b in enumerate(chunk)) for chunk in chunks], axis=0)
        expected.append(1 / (1 + math.exp(-(np.maximum(best + net.bias, 0) @ net.output + net.offset[0]))))
    assert np.allclose(net.score(texts), expected, atol=1e-5)


def test_classifier_gradients_equal_measured_slopes():
    net, texts = random_network(), [t[:400] if t else t for t in made_up_texts()]
    labels, weigh = np.arange(len(texts)) % 2, 1 + np.arange(len(texts)) % 3

    def loss() -> float:
        data, starts, ends = classifier._layout(texts)
        _, out = net.responses(data)
        best = np.stack([out[a:b].max(0) for a, b in zip(starts, ends)])
        good = 1 / (1 + np.exp(-(np.maximum(best + net.bias, 0) @ net.output + net.offset[0])))
        return -(weigh * np.log(np.where(labels, good, 1 - good))).mean()

    weights = [net.embedding, net.filters, net.bias, net.output, net.offset]
    for weight, slopes in zip(weights, classifier._gradients(net, texts, labels, weigh)):
        way = np.random.default_rng(8).standard_normal(weight.shape)
        weight += 1e-6 * way
        above = loss()
        weight -= 2e-6 * way
        below = loss()
        weight += 1e-6 * way
        assert (above - below) / 2e-6 == pytest.approx((slopes * way).sum(), rel=1e-3, abs=1e-5)


def test_search_finds_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 40)
    draw = np.random.default_rng(4)
    vectors = draw.integers(-50, 50, (300, 8)) * draw.choice([0, 1, 1, 30], (300, 1))
    vectors[10:20] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    found = {}
    for r in search.top_k(df, df.where("vec_id % 7 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 7):
        scores = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in best]
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [0.5, -0.001]), (5, [])],
                                "i long, e array<float>")
    assert [r.v for r in odd.select("i", search.whole_numbers(F.col("e")).alias("v")).orderBy("i").collect()] == \
        [None, None, None, [128, -1], []]


def test_search_is_exact_for_large_components(spark):
    # Made-up vectors whose products need up to 75 bits.
    rows = [(0, [9e6, 9e6, 9e6]), (1, [9e6, 9e6, 8.9e6]), (2, [9e6, 9e6, 9e6 + 1]), (3, [-9e6, 1.0, 0.0]), (4, [3e8, -3e8, 0.5]),
            (5, [3e8, -3e8, 0.25]), (6, [1e30, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", search.whole_numbers(F.col("e")).alias("v"))
    whole = {i: [max(-2**62, min(2**62, math.floor(256 * x))) for x in v] for i, v in rows}
    found = {}
    for r in search.top_k(vectors, vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in whole:
        scores = {i: max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))) for i, v in whole.items() if i != q}
        assert found[q] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
