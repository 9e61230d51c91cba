"""Whole-column cleaning of the API's day/month/year dates and locale-formatted numbers.

Every function returns native Spark expressions, so cleaning runs inside whole-stage
code generation. Each cleaner returns the parsed value and a reject reason; exactly one
of the two is NULL, so callers can keep rejected rows for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import DEC_STR

# Day and month of one or two digits, a four-digit year, nothing around.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# An optional sign, digits with at most one decimal point and at least one digit,
# and an optional exponent.
NUMBER_SHAPE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Leading and trailing white space: spaces, tabs and line breaks.
OUTER_SPACE = r"^\s+|\s+$"
# Values of this magnitude or more do not fit the tables' decimal(18,6).
MAX_ABS_VALUE = 10 ** 12

NUMBER_FORMATS = ("pt_br", "dot")
# Texts without marks and spaces, by far the most; their only change is the decimal point.
SIMPLE_NUMBER = {"pt_br": r"\A-?[0-9]+(,[0-9]+)?\z", "dot": r"\A-?[0-9]+([.][0-9]+)?\z"}


def computed(rows: DataFrame) -> DataFrame:
    """``rows`` with every column worked out before later filters see it.

    A filter on a computed column is otherwise moved below the steps that compute it and repeats
    all of them, which for text parsed out of JSON costs more than the parsing itself.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def clean_date(text: Column) -> tuple[Column, Column]:
    """Parse ``d/M/yyyy`` text into a date; ``3/1/2024`` is 2024-01-03.

    Returns ``(ref_date, reject_reason)``. Impossible calendar dates such as
    ``31/02/2024`` are rejected rather than rolled over.
    """
    shaped = text.rlike(DATE_SHAPE)
    parsed = F.when(shaped, F.try_to_date(text, "d/M/yyyy"))
    reason = (F.when(text.isNull() | (text == ""), F.lit("missing_date"))
              .when(~shaped, F.lit("bad_date_format"))
              .when(parsed.isNull(), F.lit("impossible_date")))
    return parsed, reason


def normalize_number_text(text: Column, number_format: str = "pt_br") -> Column:
    """Rewrite number text to plain dot-decimal form.

    ``pt_br`` (the API's format): every ``.`` is a thousands mark and is deleted, and the
    first ``,`` becomes the decimal point, so ``1.234,56`` is ``1234.56`` and ``5.1``
    becomes ``51``. ``dot``: every ``,`` is a thousands mark and ``.`` stays the point.
    """
    stripped = F.regexp_replace(text, OUTER_SPACE, "")
    if number_format == "pt_br":
        no_marks = F.regexp_replace(stripped, r"[.]", "")
        return F.regexp_replace(no_marks, r"^([^,]*),", "$1.")
    if number_format == "dot":
        return F.regexp_replace(stripped, r",", "")
    raise ValueError(f"number_format must be one of {NUMBER_FORMATS}, got {number_format!r}")


def number_value(text: Column, number_format: str = "pt_br") -> Column:
    """Parse value text into ``decimal(18,6)``, or NULL when it is rejected.

    Blank text means 0. Rounds half away from zero to six places and rejects magnitudes
    of 10^12 or more (they do not fit the type), as well as anything that is not a plain
    signed decimal with an optional exponent (``NaN``, ``0x10``, ``1d``). Simple texts skip the
    normalization, which is one chain in which each step uses the previous one once.
    """
    norm = normalize_number_text(text, number_format)
    blank_is_zero = F.regexp_replace(norm, "^$", "0")
    shaped = F.regexp_extract(blank_is_zero, NUMBER_SHAPE, 0)
    plain = F.when(text.rlike(SIMPLE_NUMBER[number_format]), F.replace(text, F.lit(","), F.lit("."))).otherwise(
        F.nullif(shaped, F.lit("")))
    return plain.try_cast("decimal(38,6)").try_cast(DEC_STR)


def number_reject_reason(text: Column, number_format: str = "pt_br") -> Column:
    """Why ``number_value`` rejects the text, or NULL when it parses."""
    norm = normalize_number_text(text, number_format)
    return (F.when(text.isNull(), F.lit("missing_value"))
            .when((norm != "") & ~norm.rlike(NUMBER_SHAPE), F.lit("not_a_number"))
            .when(number_value(text, number_format).isNull(), F.lit("out_of_range")))


def clean_number(text: Column, number_format: str = "pt_br") -> tuple[Column, Column]:
    """``(value_num, reject_reason)`` for value text; exactly one of the two is NULL."""
    return number_value(text, number_format), number_reject_reason(text, number_format)


def json_value_text(value) -> Column:
    """Text of a JSON value held in a variant, as the API's consumer prints it.

    A string gives its content unchanged, ``null`` the text ``null``, booleans ``true`` or
    ``false``, and a number its shortest decimal form (``5.10`` gives ``5.1``, ``1e3``
    gives ``1000``). A missing value (SQL NULL) stays NULL.
    """
    value = F.expr(value) if isinstance(value, str) else value
    is_double = F.schema_of_variant(value).isin("DOUBLE", "FLOAT")
    as_double = F.try_variant_get(value, "$", "double")
    # Fractions need many places, large numbers many digits; outside both, the exponent stays.
    plain = F.coalesce(F.when(F.abs(as_double) < 1, as_double.try_cast("decimal(38,37)").cast("string")),
                       as_double.try_cast("decimal(38,16)").cast("string"), F.lower(as_double.cast("string")))
    double_text = F.when(plain.contains("e"), plain).otherwise(F.regexp_replace(plain, "[.]?0+$", ""))
    double_text = F.when(as_double == 0, F.lit("0")).otherwise(double_text)
    # Strings, decimals, integers and booleans print as they should; only doubles
    # (numbers written with an exponent) need their own form.
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(is_double, double_text)
            .otherwise(F.try_variant_get(value, "$", "string")))
