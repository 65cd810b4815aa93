"""Column functions against plain-Python statements of the same rules.

The ids, category lists and texts below are made up for the test.
"""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.functions.categories import parse_categories
from revlens.functions.ids import strip_id
from revlens.functions.numbers import render_float32
from revlens.functions.words import has_word, words


def test_strip_id(spark):
    values = ["b6\t", " x ", "\x01y\x1f", "in ner", "", " z"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_id("s")).collect()]
    expected = [v.strip("".join(chr(c) for c in range(0x21))) for v in values]
    assert got == expected


def test_parse_categories(spark):
    cases = {
        "['Food', 'Bars']": ["Food", "Bars"],
        "['Books, Mags, Music & Video', 'Food']": ["Books, Mags, Music & Video", "Food"],
        "['Shops']": ["Shops"],
        "[]": [],
        "NaN": [],
        """["Children's Clothing", 'Toys']""": ["Children's Clothing", "Toys"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = [r[0] for r in df.select(parse_categories("c")).collect()]
    assert got == list(cases.values()) + [[]]


def shortest_float32(x: float) -> str:
    """Shortest round-trip digits of the nearest 32-bit float, written without exponent."""
    text = np.format_float_positional(np.float32(x), unique=True, trim="0")
    return text if "." in text and not text.endswith(".") else text.rstrip(".") + ".0"


def test_render_known_values(spark):
    df = spark.createDataFrame([(5.0,), (13 / 3,), (3.5,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(render_float32("x")).collect()]
    assert got == ["5.0", "4.3333335", "3.5", "NaN", None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32), min_size=1, max_size=40))
def test_render_matches_shortest_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(render_float32("x")).collect()]
    assert got == [shortest_float32(v) for v in values]


def python_words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def test_words(spark):
    texts = ["SERVICE! self-service, services", "Café  naïve 日本 2x", "it's ok's", "", "emoji😀word"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(words("t")).collect()]
    assert got == [python_words(t) for t in texts]


def test_has_word(spark):
    texts = ["SERVICE!", "self-service", "services", "the service.", None, "Service_x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(has_word("t", "service")).collect()]
    assert got == [True, True, False, True, None, True]


def test_utc_parts_ignore_session_time_zone(spark):
    import datetime as dt

    from revlens.functions.time import before, utc_date, utc_month, utc_year

    moment = dt.datetime(2020, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(moment,)], "ts timestamp")
        row = df.select(
            utc_date("ts").alias("d"), utc_month("ts").alias("m"), utc_year("ts").alias("y"),
            before("ts", "2021-01-01").alias("b"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.d, row.m, row.y, row.b) == (dt.date(2020, 12, 31), dt.date(2020, 12, 1), 2020, True)


def test_a_letter_that_gains_a_mark_in_lower_case_stays_in_its_word(spark):
    from revlens.functions.words import has_word, words

    row = spark.createDataFrame([("İstanbul İservice Good",)], "t string").select(
        words("t").alias("w"), has_word("t", "service").alias("s"), has_word("t", "good").alias("g")
    ).first()
    assert len(row.w) == 3 and not row.s and row.g
