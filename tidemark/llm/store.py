"""Intermediate tables in the shared folder, and reading a corpus folder's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import shared_dir


def saved(df: DataFrame, label: str, *folders_by: str) -> DataFrame:
    """Write ``df`` once to the shared folder, in folders by some columns if named, and read it back.

    Later steps then start from files that every executor can read, so neither a lost
    executor nor a second use of the table repeats the work behind it.
    """
    path = f"{shared_dir(df.sparkSession)}/tidemark-{label}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*folders_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
