"""A persistent Merkle tree over the rows of a dataset.

Every row is a leaf. Leaves form one tree per group, in key order; ``FAN`` consecutive nodes
become one node above until one is left, and the groups' roots form a last tree in the same way.
The root therefore changes with any value of any row.

Aligned blocks of ``FAN ** levels`` nodes are the unit of work. A task reduces a block to its
top node, and the blocks' tops are the next layer's nodes, grouped into blocks again. A changed leaf makes
a new version of the tree: only the nodes above it are written anew, all others are shared
with the first version. Its block's task copies the path up to the block's top and goes on with
the path of the layers above, which all versions of a block share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, saved
from tidemark.session import ship_package

FAN, LEVELS = 8, 4
PATH = "array<struct<left: string, right: string>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
VERSION = "doc_id long, leaf string, subroot string, proof string, copies array<string>, new_root string"
VERSION_COLUMNS = ["doc_id", "leaf", "subroot", "proof", "copies", "new_root"]
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reduce_block(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """The levels of a block, its nodes first; ``size`` nodes are in the whole tree."""
    found = [nodes]
    while size > 1 and len(found) <= levels:
        nodes = [digest("".join(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)]
        found.append(nodes)
        size = -(-size // FAN)
    return found


def siblings(block: list[list[str]], at: int) -> list[dict[str, str]]:
    """What stands left and right of a node and of its ancestors, up to the block's top."""
    path = []
    for nodes in block[:-1]:
        first = at - at % FAN
        path.append({"left": "".join(nodes[first:at]), "right": "".join(nodes[at + 1:first + FAN])})
        at //= FAN
    return path


def copied_path(node: str, path: list[dict[str, str]]) -> list[str]:
    """The ancestors that a new ``node`` needs, upwards; all other nodes are shared."""
    copies = []
    for beside in path:
        node = digest(beside["left"] + node + beside["right"])
        copies.append(node)
    return copies


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` and the tree's ``size``.

    The rows are sorted over all tasks; only counts per tree and task meet in a window.
    """
    ranked = saved(nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "tie")
                   .sortWithinPartitions("tree", *order, "tie").withColumn("slot", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("slot", 33)), "leaves")
    parts = ranked.groupBy("tree", "part").agg(F.min("slot").alias("first"), F.count("*").alias("n"))
    before = "coalesce(sum(n) OVER (PARTITION BY tree ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    starts = parts.selectExpr("tree", "part", f"{before} - first AS shift", "sum(n) OVER (PARTITION BY tree) AS size")
    return (ranked.join(starts, ["tree", "part"]).withColumn("position", F.col("slot") + F.col("shift"))
            .drop("slot", "part", "shift", "tie"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block: its ``tree``, number, the tree's ``size`` and the nodes in order."""
    rest = [c for c in nodes.columns if c not in ("tree", "size")]
    rows = F.array_sort(F.collect_list(F.struct("position", *(c for c in rest if c != "position"))))
    block = F.floor(F.col("position") / FAN ** levels).alias("block")
    return saved(nodes.groupBy("tree", "size", block).agg(rows.alias("nodes")), "blocks")


def _tops(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [reduce_block([x["node"] for x in nodes.as_py()], size.as_py(), levels)[-1][0]
                for nodes, size in zip(batch["nodes"], batch["size"])]
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["size"], batch["block"], pa.array(tops, pa.string())],
                                         ["tree", "size", "position", "node"])


def _layers(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all layers and every tree's root."""
    layers, largest = [], None
    while largest is None or largest > 1:
        layers.append(_blocks(nodes, levels))
        tops = layers[-1].select("tree", "size", "block", "nodes").mapInArrow(
            partial(_tops, levels), "tree string, size long, position long, node string")
        nodes = saved(tops.withColumn("size", F.ceil(F.col("size") / FAN ** levels)), "tops")
        largest = nodes.agg(F.max("size")).first()[0] or 0
    return layers, nodes.select("tree", F.col("node").alias("subroot"))


def _descend(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path from every node of a block to the root of all trees."""
    for batch in batches:
        for tree, subroot, size, nodes, above in zip(*batch.columns):
            nodes, above = nodes.as_py(), above.as_py()
            block = reduce_block([x["node"] for x in nodes], size.as_py(), levels)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree.as_py()] * len(nodes), pa.string()), pa.array([subroot.as_py()] * len(nodes), pa.string()),
                 pa.array([x["position"] for x in nodes], pa.int64()),
                 pa.array([siblings(block, i) + above for i in range(len(nodes))], PATH_TYPE)],
                ["tree", "subroot", "block", "above"])


def _paths(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The paths of the nodes of the last of ``layers``, given those of the trees' roots."""
    for layer in reversed(layers):
        nodes = layer.join(above, ["tree", "block"]).select("tree", "subroot", "size", "nodes", "above")
        above = nodes.mapInArrow(partial(_descend, levels), f"tree string, subroot string, block long, above {PATH}")
    return above


def _versions(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for subroot, size, leaves, above in zip(*batch.columns):
            subroot, leaves, above = subroot.as_py(), leaves.as_py(), above.as_py()
            block = reduce_block([x["node"] for x in leaves], size.as_py(), levels)
            rows = []
            for i, leaf in enumerate(leaves):
                path = siblings(block, i) + above
                now = leaf["changed"] or leaf["node"]
                copies = copied_path(now, path)
                rows.append((leaf["doc_id"], leaf["node"], subroot, digest("".join(x["left"] + x["right"] for x in path)),
                             copies, copies[-1] if copies else now))
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], VERSION_COLUMNS)


def versions(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """One version of the tree per leaf, with that leaf alone as it is now.

    ``leaves`` has ``doc_id``, ``tree`` (the name of the leaf's group), the digest ``node`` and
    ``changed``, the digest of the row as it is now, or null where it is the same. Other columns
    are left out. Leaves stand in order of ``doc_id``, nulls first, then of their digests, so
    repeated rows don't make the root depend on their order. An empty table has no versions.

    Result: ``leaf``; ``subroot`` and ``root`` of the first version; ``proof``, the digest of all
    siblings on the leaf's path; ``copies``, the nodes that the new version does not share, from
    below upwards; and ``new_root``, which equals ``root`` only for an unchanged leaf.
    """
    ship_package(leaves.sparkSession)
    layers, roots = _layers(in_order(leaves.select("tree", "doc_id", "node", "changed"), "doc_id", "node"), levels)
    groups = saved(in_order(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("node")),
                            "name"), "groups")
    top, root = _layers(groups.drop("name"), levels)
    start = root.select("tree", "subroot", F.lit(0).cast("long").alias("block"), F.array().cast(PATH).alias("above"))
    places = groups.select(F.col("position").alias("block"), "name", "node")
    above = _paths(top, start, levels).select("block", "above").join(places, "block").select(
        F.col("name").alias("tree"), F.col("node").alias("subroot"), F.lit(0).cast("long").alias("block"), "above")
    blocks = layers[0].join(_paths(layers[1:], above, levels), ["tree", "block"]).select("subroot", "size", "nodes", "above")
    first = root.first()
    return blocks.mapInArrow(partial(_versions, levels), VERSION).withColumn("root", F.lit(first and first["subroot"]))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes and text, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def group_name(value: Column) -> Column:
    """A tree's name, which sorts like the value, null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def verified_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each of the folder's documents against the manifest after a third lost its capitals."""
    lowered = F.translate("text", UPPER, UPPER.lower())
    row = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = corpus_table(spark, tables_dir, "documents").select(
        "doc_id", group_name(F.col("lang")).alias("tree"), row(F.col("text")).alias("node"),
        F.when(tampered, row(lowered)).alias("changed"))
    return versions(leaves).select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                                   F.col("new_root").alias("folded_root"), (F.col("new_root") == F.col("root")).alias("verified"))
