"""Reading the mart's tables and publishing new versions of them.

``read_table`` reads one Parquet table with its explicit schema, so dirty files never
change a column's type. ``TableStore`` adds writes: every write lands in a fresh folder
and becomes visible only when one commit record naming it is appended to the store's
commit log. A job that stops half-way therefore leaves no partial table for readers, and
the log also tells a restarted run which of its stages already finished.

The long tables (raw and typed) are written in one folder per year of ``ref_date``. A
version lists its year folders, so a merge that touches two years rewrites those two
years and keeps pointing at the folders of every other year.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.conform import conform
from tidemark.schemas import TABLES

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("commit_seq", T.LongType()),
])


COMPRESSION = "zstd"  # batches rewrite whole years, so small files spare the most

# Tables stored in one folder per year of ref_date.
YEAR_PARTITIONED = {"series_raw", "series_daily", "bronze_winners"}
YEAR_COLUMN = "ref_year"
_YEAR_DIR = re.compile(rf"/{YEAR_COLUMN}=(-?\d+)/?$")


def year_of_path(path: str) -> int | None:
    """The year a year folder holds, or None for a folder holding any year."""
    m = _YEAR_DIR.search(path)
    return int(m.group(1)) if m else None


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


class StaleTable(RuntimeError):
    """Another writer published a table after this stage had read it."""


class TableStore:
    """The mart's tables: a read-only base folder plus versions written by jobs.

    A table is read from its newest committed version, or from the base folder when no
    job has written it yet. A version is a list of Parquet folders, so an append publishes
    the previous folders plus one new folder without copying old rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str, warehouse_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.warehouse_dir = warehouse_dir.rstrip("/")
        self.log_dir = f"{self.warehouse_dir}/_commits"
        self._log: list[dict] | None = None
        self._base_exists: dict[str, bool] = {}
        self._read_at: dict[str, int] = {}

    # -- commit log -------------------------------------------------------------------
    def commits(self, refresh: bool = False) -> list[dict]:
        """All commit records, oldest first. The log holds one row per write.

        The log is read once per store and then extended by this store's own commits;
        ``refresh=True`` reads it again, to see commits made by another process.
        """
        if self._log is None or refresh:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_dir).collect()
            except AnalysisException:
                rows = []
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["commit_seq"])
        return list(self._log)

    def _current(self) -> dict[str, list[str]]:
        current: dict[str, list[str]] = {}
        for rec in self.commits():
            current[rec["table_name"]] = list(rec["paths"])
        return current

    def refresh(self) -> None:
        """Start a stage: see what other writers have published and forget earlier reads."""
        self._read_at.clear()
        self.commits(refresh=True)

    def _newest(self, name: str) -> int:
        return max((r["commit_seq"] for r in self.commits() if r["table_name"] == name), default=0)

    def finished_stages(self, run_id: str) -> set[str]:
        return {r["stage"] for r in self.commits() if r["run_id"] == run_id}

    def _commit(self, records: list[tuple[str, list[str]]], run_id: str, stage: str) -> None:
        seq = time.time_ns()
        rows = [(name, paths, run_id, stage, seq + i) for i, (name, paths) in enumerate(records)]
        # One append holds every table of a stage, so they become visible together.
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_dir))
        self._log.extend(dict(zip(COMMIT_SCHEMA.fieldNames(), r)) for r in rows)
        self._read_at.clear()

    # -- reads --------------------------------------------------------------------------
    def paths(self, name: str) -> list[str]:
        self._read_at.setdefault(name, self._newest(name))
        current = self._current()
        if name in current:
            return current[name]
        return [table_path(self.base_dir, name)]

    def read(self, name: str, years: Iterable[int] | None = None) -> DataFrame:
        """The table's current rows; with ``years``, only rows whose ref_date falls in them.

        A declared table that was never written is empty, so a new mart needs only its catalog.
        Year folders outside ``years`` are not read at all; a folder holding any year is
        read and filtered.
        """
        paths = self.paths(name)
        wanted = None if years is None else set(years)
        if wanted is not None:
            paths = [p for p in paths if year_of_path(p) in wanted or year_of_path(p) is None]
        schema = TABLES.get(name)
        if not paths or schema is not None and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        df = reader.parquet(*paths)
        if wanted is not None and any(year_of_path(p) is None for p in paths):
            df = df.where(F.year("ref_date").isin(sorted(wanted)))
        return df

    def added(self, name: str, run_id: str) -> DataFrame:
        """The rows of a declared table that one run has added to it."""
        paths = [p for p in self.paths(name) if f"/{name}/{run_id}-" in p]
        return self.spark.read.schema(TABLES[name]).parquet(*paths) if paths else self.spark.createDataFrame([], TABLES[name])

    def fully_year_partitioned(self, name: str) -> bool:
        """Whether every current folder of the table holds a single year."""
        return name in YEAR_PARTITIONED and all(
            year_of_path(p) is not None for p in self.paths(name))

    def exists(self, name: str) -> bool:
        if name in self._current():
            return True
        if name not in self._base_exists:
            try:
                self.spark.read.parquet(table_path(self.base_dir, name)).schema
                self._base_exists[name] = True
            except AnalysisException:
                self._base_exists[name] = False
        return self._base_exists[name]

    # -- writes -------------------------------------------------------------------------
    def stage(self, df: DataFrame, run_id: str, label: str) -> DataFrame:
        """Write an intermediate result to the store's staging area and read it back.

        Later steps then read the written rows instead of recomputing them, and the
        lineage is cut there. Staging folders are never part of a table version.
        """
        folder = f"{self.warehouse_dir}/_staging/{run_id}-{label}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _new_folder(self, name: str, run_id: str, stage: str) -> str:
        return f"{self.warehouse_dir}/{name}/{run_id}-{stage}-{uuid.uuid4().hex[:8]}"

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        if name not in TABLES:
            return df
        return conform(df, name, dt.datetime.now(dt.timezone.utc))

    def _write_folder(self, name: str, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` under ``folder``; return the folders to list in a version."""
        df = self._conform(name, df)
        if name not in YEAR_PARTITIONED:
            df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
            return [folder]
        # Grouping by year first keeps the number of files to what the rows need.
        (df.withColumn(YEAR_COLUMN, F.year("ref_date")).hint("rebalance", YEAR_COLUMN)
         .write.mode("errorifexists").partitionBy(YEAR_COLUMN).parquet(folder, compression=COMPRESSION))
        try:
            files = self.spark.read.parquet(folder).inputFiles()
        except AnalysisException:
            return []
        return sorted({f.rsplit("/", 1)[0] for f in files})

    def write_stage(self, run_id: str, stage: str,
                    overwrite: dict[str, DataFrame] | None = None,
                    append: dict[str, DataFrame] | None = None,
                    replace_years: dict[str, tuple[DataFrame, Iterable[int]]] | None = None) -> None:
        """Write every table of one stage, then publish them with a single commit record.

        ``overwrite`` tables get a new version holding exactly the given rows; ``append``
        tables keep their current folders and gain the given rows; ``replace_years``
        tables get the given rows for the listed years and keep their folders of every
        other year (the table must be fully year-partitioned).

        Raises ``StaleTable``, publishing nothing, when another writer has changed a table
        that this stage read and writes; the stage then has to be built again.
        """
        records: list[tuple[str, list[str]]] = []
        added: list[tuple[str, list[str]]] = []
        for name, df in (overwrite or {}).items():
            records.append((name, self._write_folder(name, df, self._new_folder(name, run_id, stage))))
        for name, df in (append or {}).items():
            added.append((name, self._write_folder(name, df, self._new_folder(name, run_id, stage))))
        for name, (df, years) in (replace_years or {}).items():
            if not self.fully_year_partitioned(name):
                raise ValueError(f"{name} is not fully year-partitioned; overwrite it instead")
            years = set(years)
            kept = [p for p in self.paths(name) if year_of_path(p) not in years]
            new = self._write_folder(name, df, self._new_folder(name, run_id, stage))
            records.append((name, kept + new))
        self.commits(refresh=True)
        for name in [name for name, _ in records + added]:
            if self._read_at.get(name, self._newest(name)) != self._newest(name):
                raise StaleTable(name)
        records += [(name, (self.paths(name) if self.exists(name) else []) + new) for name, new in added]
        self._commit(records, run_id, stage)
