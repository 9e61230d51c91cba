"""Date and number cleaning on made-up texts, including the kept parsing quirks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_date, clean_number

PT_BR = [
    ("4,89", "4.89"), ("1.234,56", "1234.56"), ("  -0,08\t", "-0.08"), ("\t-0,08\n", "-0.08"),
    ("5.1234", "51234"), ("5.1", "51"), ("", "0"), ("   ", "0"), (".", "0"), ("1,5e3", "1500"),
    ("1,0000005", "1.000001"), ("-1,0000005", "-1.000001"), ("+5", "5"),
    ("null", None), ("abc", None), ("1,2,3", None), (",", None), ("1d", None), ("NaN", None),
    ("Infinity", None), ("0x10", None), ("4'89", None), ("-", None), ("1e400", None),
    ("1.000.000.000.000", None), ("999.999.999.999,9999999", None), (None, None),
]
DOT = [("5.1", "5.1"), ("1,234.5", "1234.5"), ("4,89", "489"), ("1.2.3", None), ("", "0"),
       (" 7 ", "7"), ("1e3", "1000")]


def _parse(spark, cases, fmt):
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    value, reason = clean_number(F.col("t"), fmt)
    return df.select("t", value.alias("v"), reason.alias("r")).collect()


@pytest.mark.parametrize("fmt,cases", [("pt_br", PT_BR), ("dot", DOT)])
def test_numbers(spark, fmt, cases):
    got = {r.t: r for r in _parse(spark, cases, fmt)}
    for text, want in cases:
        row = got[text]
        if want is None:
            assert row.v is None and row.r, text
        else:
            assert row.v == Decimal(want) and row.r is None, (text, row)


def test_dates(spark):
    cases = [("02/01/2024", "2024-01-02"), ("3/1/2024", "2024-01-03"), ("29/02/2024", "2024-02-29"),
             ("31/02/2024", None), ("3/13/2024", None), ("03/01/24", None), (" 03/01/2024", None),
             ("2024-01-03", None), ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    parsed, reason = clean_date(F.col("t"))
    got = {r.t: r for r in df.select("t", parsed.alias("v"), reason.alias("r")).collect()}
    for text, want in cases:
        row = got[text]
        if want is None:
            assert row.v is None and row.r, text
        else:
            assert str(row.v) == want and row.r is None, text
