"""Prepare a text corpus for training: filter, remove repeats, mix and pack.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the stage before
it kept, and returns the columns of ``docs``; the last one returns packed pieces. ``run`` writes
each stage's documents to the shared folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import classifier, mixing, near_duplicates, packing, repeats
from tidemark.llm.store import corpus_table, saved
from tidemark.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    return classifier.good_documents(docs, classifier.fit(docs, corpus_table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies: that of the smallest id, then of the smallest text.

    Rows are numbered first, since ids may be missing or repeated.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "rows")
    groups = saved(near_duplicates.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"))
                   .select(F.col("doc_id").alias("number"), "component_id"), "groups")
    several = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    copies = rows.join(groups.join(several, "component_id"), "number")
    first = F.min(F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row.text", "number"))["number"]
    kept = copies.groupBy("component_id").agg(first.alias("number"))
    dropped = groups.join(several, "component_id").join(kept, "number", "left_anti").select("number")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without what a document of smaller id already says; a character cut in half goes too.

    A null text comes back empty, and rows that share an id lose nothing to each other.
    """
    left = repeats.without_repeats(docs, as_text=True)
    length = F.when(F.col("n_spans") > 0, F.length("kept")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None
    new = {"text": F.col("kept"), "n_chars": None if length is None else length.cast("long")}
    return left.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, each as often as its source's target asks for."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
