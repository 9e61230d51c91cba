"""Saved API answers: classify bodies, flatten arrays into observations, quarantine rejects.

An answer's body is normally a JSON array of ``{"data": "dd/MM/yyyy", "valor": ...}``.
Bodies are parsed once with ``try_parse_json`` into a variant and flattened with
``posexplode``; all checks are native expressions, so no Python runs per row.

Answers may land more than once under the same ``request_seq`` as whole-row copies.
Where copies matter they are dropped by request number before parsing: one even shuffle
that also spreads the parsing over all tasks. Keyed merges and distinct counts are not
changed by copies and parse straight from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_date, computed, json_value_text
from tidemark.schemas import DEFAULT_SOURCE

BODY_NULL = "no_body"
BODY_BAD_JSON = "bad_json"
BODY_NOT_ARRAY = "not_array"
EL_NOT_OBJECT = "not_object"
EL_MISSING_DATA = "missing_data"
EL_MISSING_VALOR = "missing_valor"
EL_BAD_DATE = "bad_date"


def parse_whole(rows: DataFrame, column: str) -> DataFrame:
    """Add ``_doc``, whose first element is the text's JSON value, and ``_valid``.

    Parsing stops at the end of the first value, so a text with more behind a good value would
    pass. Put between a bracket and an end mark, a good text makes an array of two: its value and
    the mark. The mark is the text's own hash, which no text can hold.
    """
    mark = F.xxhash64(column).cast("string")
    text = F.concat(F.lit("["), F.col(column), F.lit(',"'), mark, F.lit('"]'))
    valid = ((F.try_variant_get("_doc", "$[1]", "string") == mark)
             & F.try_variant_get("_doc", "$[2]", "variant").isNull())
    # Separate projections, so each step runs once per row and not once per use.
    return rows.withColumn("_doc", F.try_parse_json(text)).withColumn("_valid", F.coalesce(valid, F.lit(False)))


def _parsed(responses: DataFrame) -> DataFrame:
    """Add ``_valid`` (the body is one whole JSON value) and ``_arr``, its array or NULL."""
    array = F.when(F.col("_valid"), F.try_variant_get("_doc", "$[0]", "array<variant>"))
    return parse_whole(responses, "body").withColumn("_arr", array).drop("_doc")


def _classified(responses: DataFrame) -> DataFrame:
    """Add ``_arr`` (the body's array, or NULL) and ``body_class``, parsing each body once."""
    return _parsed(responses).withColumn(
        "body_class",
        F.when(F.col("body").isNull(), F.lit(BODY_NULL))
        .when(~F.col("_valid"), F.lit(BODY_BAD_JSON))
        .when(F.col("_arr").isNull(), F.lit(BODY_NOT_ARRAY))
        .when(F.size("_arr") == 0, F.lit("empty_array"))
        .otherwise(F.lit("array"))).drop("_valid")


def classify_bodies(responses: DataFrame) -> DataFrame:
    """Add ``body_class``: no_body, bad_json, not_array, empty_array or array."""
    return _classified(responses).drop("_arr")


def _element_checks(exploded: DataFrame, keep: list[str]) -> DataFrame:
    """Fields and reject reason of the element in column ``el``."""
    # One cast reads both keys: a missing key gives SQL NULL, a JSON null a variant null,
    # and an element that is not an object gives a NULL struct.
    fields = exploded.withColumn(
        "_f", F.try_variant_get(F.col("el"), "$", "struct<data:variant,valor:variant>"))
    data_v = F.col("_f.data")
    valor_v = F.col("_f.valor")
    data_text = F.when(F.schema_of_variant(data_v) == "STRING",
                       F.variant_get(data_v, "$", "string"))
    is_object = F.col("_f").isNotNull()
    return fields.select(
        *keep, F.col("pos").cast("int").alias("pos"), "el",
        data_text.alias("data"), data_v.alias("data_v"), valor_v.alias("valor_v"),
        F.when(~is_object, F.lit(EL_NOT_OBJECT))
        .when(data_text.isNull() | (data_text == ""), F.lit(EL_MISSING_DATA))
        .when(valor_v.isNull(), F.lit(EL_MISSING_VALOR))
        .alias("element_reject"))


def _elements(responses: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per array element of every array body, with the element's checks."""
    keep = ["series_id", "request_seq", *carry]
    # A plain explode brings a filter for empty arrays with it, which parses every body again.
    exploded = _parsed(responses.select(*keep, "body")).select(*keep, F.posexplode_outer("_arr").alias("pos", "el"))
    return _element_checks(exploded.where(F.col("pos").isNotNull()), keep)


def _quoted() -> Column:
    return F.concat(F.lit('"'), F.col("valor"), F.lit('"'))


def _with_valor_json(rows: DataFrame) -> DataFrame:
    """``rows`` with the value's JSON text, or NULL where that is a plain number text in quotes."""
    plain = F.col("valor").rlike(r"\A[0-9.,-]*\z") & (F.schema_of_variant("valor_v") == "STRING")
    return rows.withColumn("_valor_json", F.when(~F.coalesce(plain, F.lit(False)), F.to_json("valor_v"))).drop("valor_v")


def payload() -> Column:
    """The payload of a dated element, whose ``data`` holds digits and slashes only."""
    valor = F.coalesce(F.col("_valor_json"), _quoted())
    return F.concat(F.lit('{"data":"'), F.col("data"), F.lit('","valor":'), valor, F.lit("}"))


def explode_observations(responses: DataFrame, drop_copies: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """One row per usable element: ``series_id, request_seq, pos, data, valor``.

    An element is usable when it is an object whose ``data`` is a non-empty string and
    whose ``valor`` key is present (a JSON null counts). ``valor`` is the value's text.
    ``drop_copies=False`` skips removing repeated landings, for callers whose next step
    is insensitive to identical copies (keyed merges, distinct counts). ``carry`` names columns
    of the answer that its elements keep.
    """
    if drop_copies:
        responses = responses.dropDuplicates(["request_seq"])
    els = computed(_elements(responses, carry).drop("el", "data_v")).where(F.col("element_reject").isNull())
    return _with_valor_json(els.select(
        "series_id", "request_seq", *carry, "pos", "data",
        json_value_text(F.col("valor_v")).alias("valor"),
        "valor_v"))


def observation_dates(observations: DataFrame) -> DataFrame:
    """Add ``ref_date`` and ``reject_reason`` from the element's ``data`` text."""
    ref_date, reason = clean_date(F.col("data"))
    return observations.withColumn("ref_date", ref_date).withColumn("reject_reason", reason)


def dated_elements(observations: DataFrame) -> DataFrame:
    """Usable elements whose date parses, with ``ref_date``; ``payload()`` makes their payload."""
    return computed(observation_dates(observations)).where(F.col("ref_date").isNotNull())


def to_bronze_rows(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Raw-table rows from usable elements whose date parses, with the ``carry`` columns.

    ``payload_json`` holds exactly ``data`` and ``valor``, the value keeping its JSON
    type; repeated dates stay, the merge decides between them later.
    """
    return dated_elements(observations).select(
        "series_id", "request_seq", *carry, "pos", "ref_date",
        F.col("valor").alias("value_raw"), payload().alias("payload_json"),
        F.lit(DEFAULT_SOURCE).alias("source"))


def dated_values(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``to_bronze_rows`` without payload and source, for callers that need only the values."""
    return dated_elements(observations.drop("_valor_json")).select(
        "series_id", "request_seq", *carry, "pos", "ref_date", F.col("valor").alias("value_raw"))


def parse_answers(responses: DataFrame) -> DataFrame:
    """Every answer parsed once: one row per array element, one row per body without any.

    Columns: ``series_id, request_seq, pos`` (NULL on body rows), ``data, valor, ref_date``,
    the JSON text of ``valor`` where it is more than a number text in quotes, ``reason`` (NULL when the
    element becomes a raw row, and on the row of an empty array) and ``raw`` (the
    rejected element's JSON text). Both the raw-table batch (``usable_rows``) and the
    quarantine (``rejected_rows``) can be cut from one staged copy of this.
    """
    classed = _classified(responses.select("request_seq", "series_id", "body").dropDuplicates(["request_seq"]))
    exploded = classed.select("request_seq", "series_id", "body_class",
                              F.posexplode_outer("_arr").alias("pos", "el"))
    checked = _element_checks(exploded, ["request_seq", "series_id", "body_class"])
    ref_date, _ = clean_date(F.col("data"))
    dated = checked.withColumn("ref_date", ref_date)
    reason = F.when(
        F.col("pos").isNull(),
        F.when(F.col("body_class").isin(BODY_NULL, BODY_BAD_JSON, BODY_NOT_ARRAY),
               F.col("body_class"))).otherwise(
        F.coalesce(F.col("element_reject"), F.when(F.col("ref_date").isNull(), F.lit(EL_BAD_DATE))))
    return _with_valor_json(dated.select(
        "series_id", "request_seq", "pos", "data",
        json_value_text(F.col("valor_v")).alias("valor"), "ref_date",
        "valor_v",
        reason.alias("reason"),
        F.when(F.col("pos").isNotNull() & reason.isNotNull(), F.to_json(F.col("el"))).alias("raw")))


def usable_rows(parsed: DataFrame) -> DataFrame:
    """Raw-table candidate rows (as ``to_bronze_rows``) from ``parse_answers`` output."""
    return (parsed.where(F.col("pos").isNotNull() & F.col("reason").isNull())
            .select("series_id", "request_seq", "pos", "ref_date",
                    F.col("valor").alias("value_raw"), payload().alias("payload_json"),
                    F.lit(DEFAULT_SOURCE).alias("source")))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows from ``parse_answers`` output."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("request_seq", "pos", "series_id", "reason", "raw"))


def payload_rejects(responses: DataFrame) -> DataFrame:
    """Quarantine rows: every body or element that yields no raw row, with one reason.

    Body rows (``pos`` NULL): no_body, bad_json, not_array. Element rows: not_object,
    missing_data, missing_valor, bad_date; ``raw`` is the element's JSON text. Each body is
    parsed once: ``posexplode_outer`` gives body-level rows for bodies without elements.
    """
    return rejected_rows(parse_answers(responses))


def response_health(responses: DataFrame) -> DataFrame:
    """Fetch outcomes per series: answers, usable arrays, empty arrays, failures, last good run."""
    classified = (classify_bodies(
        responses.select("request_seq", "series_id", "run_ts", "http_status", "body"))
        .select("request_seq", "series_id", "run_ts", "http_status", "body_class")
        .dropDuplicates(["request_seq"]))
    ok = (F.col("http_status") == 200) & (F.col("body_class") == "array")
    empty = F.col("body_class") == "empty_array"
    ok = F.coalesce(ok, F.lit(False))
    return classified.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(empty & ~ok).alias("n_empty"),
        F.count_if(~ok & ~empty).alias("n_failed"),
        F.max(F.when(ok, F.col("run_ts"))).alias("last_ok_run_ts"))


def duplicate_landings(responses: DataFrame) -> DataFrame:
    """Request numbers saved more than once, with their series and number of copies."""
    return (responses.groupBy("request_seq")
            .agg(F.first("series_id").alias("series_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def observation_revisions(bronze_rows: DataFrame) -> DataFrame:
    """Series and dates whose value text changed between saved answers.

    ``bronze_rows`` is ``to_bronze_rows`` output over answers without repeated landings.
    """
    order = F.struct("request_seq", "pos")
    return (bronze_rows.groupBy("series_id", "ref_date")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.count_distinct("value_raw").alias("n_values"),
                 F.min_by("value_raw", order).alias("first_value"),
                 F.max_by("value_raw", order).alias("last_value"))
            .where(F.col("n_values") > 1))


def approx_distinct_dates(bronze_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct dates per series (HyperLogLog++, relative error ``rsd``)."""
    return (bronze_rows.groupBy("series_id")
            .agg(F.approx_count_distinct("ref_date", rsd).cast("double")
                 .alias("n_dates_approx")))
