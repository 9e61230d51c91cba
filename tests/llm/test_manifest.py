"""The persistent tree against one built whole in plain Python."""

import hashlib
import random
import zlib

import pytest

from tidemark.llm import manifest


def h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root and each node's siblings, in one list."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % 8
            path += nodes[first:at] + nodes[at + 1:first + 8]
        places = [at // 8 for at in places]
        nodes = [h(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_versions(rows):
    """Per row: subroot, root, proof and the root with its changed leaf, by building every tree anew."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1], r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(row[1], []).append(row)
    built = {name: plain_tree([r[2] for r in trees[name]]) for name in sorted(trees)}
    root, above = plain_tree([built[name][0] for name in built])
    found = []
    for i, name in enumerate(built):
        for at, row in enumerate(trees[name]):
            leaves = [r[2] for r in trees[name]]
            leaves[at] = row[3] or row[2]
            tops = [built[n][0] for n in built]
            tops[i] = plain_tree(leaves)[0]
            found.append((row[0], row[2], built[name][0], root, h(built[name][1][at] + above[i]), plain_tree(tops)[0]))
    return found


@pytest.mark.parametrize("sizes", [[1], [8], [1, 9, 64], [65, 2, 1, 1, 1, 7, 1, 1, 1, 130]])
def test_versions_equal_trees_built_anew(spark, sizes):
    draw = random.Random(len(sizes))
    rows = [(draw.randint(1, 60) if i % 9 else None, f"t{t}", h(f"{t} {i % 50}"), h(f"new {i}") if draw.random() < 0.4 else None)
            for t, n in enumerate(sizes) for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, node string, changed string").repartition(5)
    order = lambda r: (r[0] is not None, *map(str, r))
    for levels in (1, 4):
        got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.new_root) for r in manifest.versions(leaves, levels).collect()]
        assert sorted({r[:4] for r in got}, key=order) == sorted({r[:4] for r in plain_versions(rows)}, key=order)
        if len({(r[0], r[1], r[2]) for r in rows}) == len(rows):
            assert sorted(got, key=order) == sorted(plain_versions(rows), key=order)


def test_a_version_copies_only_the_path(spark):
    rows = [(i, "t", h(str(i)), h("new") if i == 70 else None) for i in range(100)]
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, node string, changed string")
    first, second = (r.copies for r in manifest.versions(leaves, 1).where("doc_id IN (69, 70)").orderBy("doc_id").collect())
    assert len(first) == len(second) == 3 and not set(first) & set(second)
    assert manifest.versions(leaves.limit(0)).count() == 0


def test_rows_that_read_alike_have_their_own_digests(spark):
    rows = [(None, "a", "b"), (None, "ab", ""), (None, None, "ab"), (1, "a", "b"), (None, "é", "b"), (None, "-", "b")]
    df = spark.createDataFrame(rows, "n long, a string, b string")
    got = [r[0] for r in df.select(manifest.row_digest(df.n, df.a, df.b)).collect()]
    plain = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert got == [h(map(plain, r)) for r in rows] and len(set(got)) == len(rows)


def test_documents_without_capitals_pass(spark, tmp_path):
    rows = [(i, text, [None, "en", "de"][i % 3], "web", 3) for i, text in enumerate(["Abc", "abc", None, "", "ÉA"] * 6)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.verified for r in manifest.verified_corpus(spark, str(tmp_path)).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 3 != 0 or text in ("abc", None, "") for i, text, *_ in rows}
