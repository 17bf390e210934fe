"""GUID order, hashed ids and the date helpers, on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from acctmend.functions import guid_sort_key, hashed_guid, is_guid, minus_years, plus_one_month_yyyymmdd


def test_guid_order_makes_last_group_most_significant(spark):
    ids = [
        "FFFFFFFF-FFFF-FFFF-FFFF-000000000001",
        "00000000-0000-0000-0000-000000000002",
        "00000000-0000-0000-0001-000000000001",
        "00000000-0000-0001-0000-000000000001",
        "01000000-0000-0000-0000-000000000001",
        "00000001-0000-0000-0000-000000000001",
    ]
    df = spark.createDataFrame([(i,) for i in ids], "g string")
    got = [r.g for r in df.orderBy(guid_sort_key("g")).collect()]
    assert got == [
        "01000000-0000-0000-0000-000000000001",
        "00000001-0000-0000-0000-000000000001",
        "00000000-0000-0001-0000-000000000001",
        "00000000-0000-0000-0001-000000000001",
        "FFFFFFFF-FFFF-FFFF-FFFF-000000000001",
        "00000000-0000-0000-0000-000000000002",
    ]


def test_guid_order_ignores_case(spark):
    df = spark.createDataFrame([("abcdef01-0000-0000-0000-00000000000a",)], "g string")
    row = df.select(guid_sort_key("g").alias("a"), guid_sort_key(F.upper("g")).alias("b")).first()
    assert row.a == row.b


def test_hashed_guid_is_stable_and_well_formed(spark):
    df = spark.createDataFrame([("0001", 5, "X"), ("0001", 5, "X"), ("0002", 5, "X")], "p string, n int, g string")
    out = [r.h for r in df.select(hashed_guid("p", "n", "g").alias("h")).collect()]
    assert out[0] == out[1] != out[2]
    checked = spark.createDataFrame([(h,) for h in out], "h string").select(is_guid("h").alias("ok")).collect()
    assert all(r.ok for r in checked)


def test_is_guid_rejects_malformed_values(spark):
    values = [
        (" 2a3b4c5d-0000-1111-2222-333344445555 ", True),
        ("2A3B4C5D-0000-1111-2222-33334444555", False),
        ("2A3B4C5D00001111222233334444555566", False),
        ("ZZZZZZZZ-0000-1111-2222-333344445555", False),
        ("", False),
    ]
    df = spark.createDataFrame(values, "g string, want boolean")
    for r in df.select(is_guid("g").alias("got"), "want").collect():
        assert r.got == r.want


def test_one_month_on_clamps_to_month_end(spark):
    got = spark.range(1).select(
        plus_one_month_yyyymmdd(dt.datetime(2027, 1, 31, 10, 0)).alias("a"),
        plus_one_month_yyyymmdd(dt.datetime(2028, 1, 31, 10, 0)).alias("b"),
        plus_one_month_yyyymmdd(dt.datetime(2026, 12, 15, 9, 59)).alias("c"),
    ).first()
    assert (got.a, got.b, got.c) == ("20270228", "20280229", "20270115")


def test_minus_years_clamps_a_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2028, 2, 29),), (dt.date(2026, 12, 15),)], "d date")
    got = [r.x for r in df.select(minus_years(F.col("d"), 18).alias("x")).collect()]
    assert got == [dt.date(2010, 2, 28), dt.date(2008, 12, 15)]
