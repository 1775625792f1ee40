"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from stowage.functions import coerce, names


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,index,expected", [
    ("Blå-Bær", 1, "blaa_baer"), ("Date", 2, "date_"), ("Pris$", 3, "pris"),
    ("a" * 31, 4, "a" * 25 + "_4"), ("Kunde Register", 5, "kunde_register"), ("WINDOW", 6, "window_"),
])
def test_portable_name(spark, raw, index, expected):
    assert names.normalize_name_py(raw, index) == expected
    got = spark.createDataFrame([(raw, index)], "n string, i int").select(
        names.portable_name(F.col("n"), F.col("i")).alias("r")).first().r
    assert got == expected


def test_collisions_take_the_index_suffix():
    assert names.scoped_names([("a b", 1), ("a-b", 2), ("A_B", 3)]) == ["a_b", "a_b_2", "a_b_3"]


@pytest.mark.parametrize("value,expected", [
    ("SI", True), ("s", True), ("no", False), ("2", False), (None, None), (" yes", False), ("Y", True), ("nei", False),
])
def test_booleans(spark, value, expected):
    assert _one(spark, coerce.to_boolean, value, "string") == expected


@pytest.mark.parametrize("value,expected", [
    ("2001-02-03", dt.date(2001, 2, 3)), ("2001-02-03T04:05:06.7+02:00", dt.date(2001, 2, 3)),
    ("2001-02-03 04:05:06Z", dt.date(2001, 2, 3)), ("2001-02-30", None), ("03/02/2001", None), ("junk", None),
])
def test_iso_dates(spark, value, expected):
    assert _one(spark, coerce.to_date_iso, value, "string") == expected


def test_coerce_values_by_kind(spark):
    df = spark.createDataFrame(
        [("3.0", "2.5", "Si", "2001-02-03 04:05:06.7", "12:30:00", "31.12.2020"),
         ("x", None, "0", "2001-02-03T04:05:06+02:00", "junk", "1.1.2020")],
        "i string, f string, b string, d string, t string, p string")
    out = coerce.coerce_values(df, {"i": "int", "f": "float", "b": "bool", "d": "datetime", "t": "datetime",
                                    "p": "dd.MM.yyyy"}).collect()
    assert (out[0].i, out[0].f, out[0].b) == (3, 2.5, True)
    assert out[0].d == dt.datetime(2001, 2, 3, 4, 5, 6, 700000)
    assert out[0].t == dt.datetime(1900, 1, 1, 12, 30)
    assert out[0].p == dt.datetime(2020, 12, 31)
    assert (out[1].i, out[1].f, out[1].b, out[1].t, out[1].p) == (None, None, False, None, None)
    assert out[1].d == dt.datetime(2001, 2, 3, 4, 5, 6)


def test_scale_settings_grow_with_the_input():
    from stowage.session import scale_settings

    small = scale_settings(10 * 1024**2, 8)
    big = scale_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
