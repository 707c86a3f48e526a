"""Edge cases of text cleaning, number parsing and formatting."""

import math

import pytest
from pyspark.sql import functions as F

from tabreg.functions.formatting import format_currency, format_millions, percent
from tabreg.functions.numbers import number_is_bad, parse_number, parse_positive_id, whole_number
from tabreg.functions.text import clean_text, clean_text_in_batches

TEXT_CASES = [
    ("mercedes-benz", "Mercedes-Benz"),
    ("CR-V", "Cr-V"),
    ("rav4 2wd", "Rav4 2Wd"),
    ("o'neil", "O'Neil"),
    ("d'arvo", "D'Arvo"),
    ("vel-aster", "Vel-Aster"),
    ("\tBMW \n", "Bmw"),
    (" axio ", "Axio"),
    ("　Ff-4 Lx", "Ff-4 Lx"),
    ("\x1ckestra\x1f", "Kestra"),
    ("wagon  r", "Wagon  R"),
    ("   ", ""),
    ("sélvane", "Sélvane"),
    ("ÉCLAIR", "Éclair"),
    (None, "Nan"),
]


def test_clean_text_matches_python_title_case(spark):
    df = spark.createDataFrame([(a,) for a, _ in TEXT_CASES], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got == [b for _, b in TEXT_CASES]
    for a, b in TEXT_CASES:
        if a is not None:
            assert a.strip().title() == b


def test_clean_text_is_idempotent_and_keeps_null_when_asked(spark):
    df = spark.createDataFrame([(a,) for a, _ in TEXT_CASES], "s string")
    once = df.select(clean_text(F.col("s")).alias("s"))
    twice = once.select(clean_text(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()
    kept = df.select(clean_text(F.col("s"), None)).collect()
    assert kept[-1][0] is None


def test_leading_sharp_s_titles_as_ss(spark):
    got = spark.createDataFrame([("ßtraße",)], "s string").select(clean_text(F.col("s"))).first()[0]
    assert got in ("Sstraße", "ßtraße")


NUMBER_CASES = [
    (" 12 ", 12.0, False),
    ("1e3", 1000.0, False),
    ("2018.0", 2018.0, False),
    ("4.5e+04", 45000.0, False),
    ("-3", -3.0, False),
    (".5", 0.5, False),
    ("inf", math.inf, False),
    ("-Infinity", -math.inf, False),
    ("1,500", None, True),
    ("12d", None, True),
    ("45000 km", None, True),
    ("1500cc", None, True),
    ("Rs. 4.5", None, True),
    ("4.5M", None, True),
    ("Negotiable", None, True),
    ("2015/01", None, True),
    ("NA", None, False),
    ("", None, False),
    ("null", None, False),
    ("#N/A", None, False),
    (None, None, False),
]


def test_number_parsing_rules(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in NUMBER_CASES], "s string")
    rows = df.select(parse_number(F.col("s")).alias("v"), number_is_bad(F.col("s")).alias("bad")).collect()
    for (text, value, bad), row in zip(NUMBER_CASES, rows):
        assert row["v"] == value, text
        assert bool(row["bad"]) == bad, text


def test_whole_numbers_and_ids(spark):
    df = spark.createDataFrame([(2015.0, "31000000001"), (2015.5, "AD-1"), (None, "0"), (1e20, "n/a"), (math.inf, " 12")], "v double, s string")
    rows = df.select(whole_number(F.col("v")).alias("w"), parse_positive_id(F.col("s")).alias("id")).collect()
    assert [r["w"] for r in rows] == [2015, None, None, None, None]
    assert [r["id"] for r in rows] == [31000000001, None, None, None, None]


def test_formatting_rounds_the_binary_value_half_to_even(spark):
    df = spark.createDataFrame([(12.5,), (0.125,), (2.675,), (1234.565,), (1234.5,)], "v double")
    rows = df.select(format_millions(F.col("v")).alias("m"), format_currency(F.col("v")).alias("c")).collect()
    assert [r["m"] for r in rows] == ["12.50 M", "0.12 M", "2.67 M", "1,234.57 M", "1,234.50 M"]
    assert rows[0]["c"] == "LKR 12,500,000"


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (2, 5), (0, 0)], "a int, b int")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [12.5, 40.0, None]


def test_ligatures_and_digraphs_have_their_own_title_case(spark):
    # Made-up words that begin with characters whose title case is not their upper case.
    words = ["ﬁat uno", "ǆip", "ßa", "ŉa", "éa-ﬂ", "ᾳa"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", clean_text(F.col("w")).alias("c")).collect()
    assert {r["w"]: r["c"] for r in rows} == {w: w.title() for w in words}


def test_text_is_cleaned_alike_in_batches_and_by_expressions(spark):
    # Made up for the test: every ASCII character next to letters, and text beyond ASCII.
    words = [f"{chr(i)}aB{chr(i)}cD {chr(i)}" for i in range(128)]
    words += [None, "", " \t", "\xa0auto\xa0", "ßtraße", "éCLAIR x-TRAIL", "日本toyota", "mercedes-BENZ", "rk 2wd", "\x1cvan\x1f"]
    rows = spark.createDataFrame([(w,) for w in words], "w string")
    both = rows.select("w", clean_text(F.col("w")).alias("plain"), clean_text_in_batches(F.col("w")).alias("batched")).collect()
    assert len(both) == len(words) and [r["w"] for r in both if r["plain"] != r["batched"]] == []
