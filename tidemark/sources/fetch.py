"""Fetching series answers from the statistics API on the executors.

Requests are spread over ``parallelism`` partitions (by default the session's shuffle
partitions), which also sets the number of concurrent connections to the API. Each partition fetches its requests through
``mapInPandas``; a failed request becomes a row with its error text instead of failing
the job, and every body is kept whole. Fetching is a side effect that Spark may retry,
so save the result (``TableStore.write_stage``) before parsing it.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package

# (http_status, body, error) for one URL.
Transport = Callable[[str], tuple]

ANSWERS_HELD = 20  # answers a task holds in memory at once
RETRIES = 2
ANSWER_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def http_get(url: str, timeout: float = 30.0) -> tuple:
    """GET ``url``; return ``(status, body, error)``. Also reads ``data:`` URLs."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            status = getattr(answer, "status", None) or 200
            return status, answer.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, f"HTTP {exc.code}"
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def _patient(transport: Transport, url: str) -> tuple:
    """One answer; a busy server or a timeout is tried again, ``RETRIES`` times at most."""
    for wait in range(RETRIES + 1):
        answer = transport(url)
        if answer[0] != 429 and "timeout" not in (answer[2] or "").lower():
            break
        if wait < RETRIES:
            time.sleep(2 ** wait)
    return answer


def fetch_series(requests: DataFrame, transport: Transport = http_get,
                 parallelism: int | None = None) -> DataFrame:
    """Requests plus ``http_status, received_at, body, error``: one GET per request row.

    ``requests`` needs a ``url`` column; a ``request_seq`` is added from the series id
    and window when absent, so answers stay matched to requests by key, never by position.
    """
    ship_package(requests.sparkSession)
    if "request_seq" not in requests.columns:
        requests = requests.withColumn("request_seq", F.xxhash64("series_id", "window_start",
                                                                "window_end", "url"))
    schema = T.StructType(list(requests.schema.fields) + ANSWER_FIELDS)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[low:low + ANSWERS_HELD] for b in batches for low in range(0, len(b), ANSWERS_HELD)):
            answers = [_patient(transport, url) + (dt.datetime.now(dt.timezone.utc),) for url in batch["url"]]
            batch = batch.copy()
            batch["http_status"] = pd.array([a[0] for a in answers], dtype="Int32")
            batch["received_at"] = [a[3] for a in answers]
            batch["body"] = [a[1] for a in answers]
            batch["error"] = [a[2] for a in answers]
            yield batch

    spread = requests.repartition(*([parallelism] if parallelism else []), "request_seq")
    return spread.mapInPandas(fetch, schema)


def attach_request(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Saved answers with their request's fields, matched by ``request_seq``.

    Answers are matched by key, never by position, so a lost answer cannot shift the
    rest onto the wrong series; an answer without a request drops out.
    """
    fields = [c for c in requests.columns if c not in answers.columns or c == "request_seq"]
    return answers.join(requests.select(*fields), "request_seq", "inner")
