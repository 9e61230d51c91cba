"""Spark session settings for the mart and the shared folder its jobs write to."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every mart job relies on: UTC wall clock for date math, adaptive execution
# for skewed keys and small shuffles, and exact decimal arithmetic (ANSI mode). Batch
# runs need no web UI; pass {"spark.ui.enabled": "true"} in ``extra`` to have one.
MART_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # A repeated key in a JSON object keeps its last value, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams remember every request number, which may outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the mart's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**MART_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and job output.

    It comes from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    a machine-local folder would be lost with its executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no executors elsewhere, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a location every executor can reach")
    return folder.rstrip("/")


def new_warehouse(spark: SparkSession, label: str = "mart") -> str:
    """A fresh, uniquely named warehouse folder under the shared folder."""
    return f"{shared_dir(spark)}/tidemark-{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidemark`` importable in the Python workers of this session.

    Jobs that run Python on executors (fetching, per-series helpers) refer to functions of
    this package. When the package is not installed on the executors, a zip of it is
    added to the session once, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    # The archive is built on the driver, and Spark ships it to the executors from there.
    target = Path(tempfile.mkdtemp(prefix="tidemark-pkg-")) / "tidemark"
    archive = shutil.make_archive(str(target), "zip", root_dir=package_dir.parent,
                                  base_dir=package_dir.name)
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
