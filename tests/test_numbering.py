"""Distributed gap-free numbering equals the plain window, also on skewed input."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from acctmend.functions import guid_sort_key
from acctmend.operators.numbering import RANGE, in_ranges, number_rows, take_batch


def _skewed_rows(n: int, seed: int) -> list[tuple[str, str, str]]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One practice holds most rows; ids are made up for the test.
        practice = "0001" if rnd.random() < 0.6 else f"{rnd.randint(2, 6):04d}"
        gid = str(uuid.UUID(int=rnd.getrandbits(128))).upper()
        rows.append((practice, gid, rnd.choice(["P", "E", None])))
    # Repeated guarantor ids with different types, and lower-case spellings.
    rows += [(p, g.lower(), "E") for p, g, _ in rows[:20]]
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "practice_id string, guar_id string, guar_type string")
    return df.withColumn("k", guid_sort_key("guar_id"))


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Keeps small inputs in several ranges, which adaptive execution would merge into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def _window_numbers(df, parts, order):
    return df.withColumn("rn", F.row_number().over(Window.partitionBy(*parts).orderBy(*[c.asc_nulls_first() for c in order])))


def _same(got, want, cols) -> bool:
    return sorted(got.select(*cols).collect(), key=repr) == sorted(want.select(*cols).collect(), key=repr)


def test_number_rows_equals_window(spark):
    df = _frame(spark, _skewed_rows(3000, 7)).repartition(7)
    order = [F.col("k"), F.col("guar_type"), F.col("guar_id")]
    rows = in_ranges(df, order)
    assert rows.select(RANGE).distinct().count() > 1
    cols = ["practice_id", "guar_id", "guar_type", "rn"]
    assert _same(number_rows(rows, ["practice_id"], order), _window_numbers(df, ["practice_id"], order), cols)
    assert _same(number_rows(rows, [], order), _window_numbers(df, [], order), cols)


@pytest.mark.parametrize("limit", [0, 1, 437, 1499, 5000])
def test_take_batch_keeps_the_first_rows(spark, limit):
    df = _frame(spark, _skewed_rows(1500, 3))
    order = [F.col("k"), F.col("practice_id"), F.col("guar_type"), F.col("guar_id")]
    first = df.orderBy(*[c.asc_nulls_first() for c in order]).limit(limit)
    batch = take_batch(in_ranges(df, order), order, limit)
    assert _same(batch, first, df.columns)
    # A batch is numbered from its own first row on.
    assert _same(number_rows(batch, ["practice_id"], order), _window_numbers(first, ["practice_id"], order), [*df.columns, "rn"])


def test_take_batch_without_a_limit_keeps_all_and_refuses_a_negative_one(spark):
    order = [F.col("k"), F.col("guar_id")]
    rows = in_ranges(_frame(spark, _skewed_rows(50, 5)), order)
    assert take_batch(rows, order, None).count() == rows.count()
    with pytest.raises(ValueError):
        take_batch(rows, order, -1)


def test_one_key_with_all_rows_is_spread_by_its_ties(spark):
    data = [("0001", None if i < 40 else "SAMEKEY", i) for i in range(600)] + [(None, "SAMEKEY", i) for i in range(9)]
    df = spark.createDataFrame(data, "practice_id string, k string, i int")
    order = [F.col("k"), F.col("i")]
    rows = in_ranges(df, order)
    assert rows.groupBy(RANGE).count().agg(F.max("count")).first()[0] < 300
    assert _same(number_rows(rows, ["practice_id"], order), _window_numbers(df, ["practice_id"], order), [*df.columns, "rn"])


def test_no_rows_give_no_numbers(spark):
    df = spark.createDataFrame([], "practice_id string, k string")
    rows = in_ranges(df, [F.col("k")])
    assert number_rows(take_batch(rows, [F.col("k")], 5), ["practice_id"], [F.col("k")]).collect() == []
