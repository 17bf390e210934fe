"""Gap-free numbering and ordered batches.

A plain ``row_number() OVER (PARTITION BY practice_id ORDER BY ...)`` sends a
whole practice to one task, and one practice may hold a third of all rows.
The functions here compute the same numbers in parallel.  A load does it in this way:

1. ``in_ranges`` deals the rows into ranges of their order, as Spark's own sort
   does from a sample of the keys, and stores them with the number of their range;
2. rows are counted per range (and practice), which gives each range its offset;
3. rows are numbered within their range and the offset is added.

Storing fixes the ranges, so counting and numbering agree even when an executor is
lost.  What computes the rows runs twice in its last stage, which Spark samples first.

A preview must write nothing, so ``in_drawn_ranges`` fixes the bounds of the ranges instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctmend.sources.fs import shared_work_dir

RANGE = "_range"


def in_ranges(df: DataFrame, order_cols: Sequence[Column], path: str | None = None) -> DataFrame:
    """The rows, stored in ``path`` or the shared work folder, with the number of their range in ``_range``.

    ``order_cols`` should order the rows totally: only rows equal in all of them must
    share a range.  NULLs come first.
    """
    path = path or shared_work_dir(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(*[c.asc_nulls_first() for c in order_cols]).withColumn(RANGE, F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def in_drawn_ranges(df: DataFrame, key: str, ranges: int = 64) -> DataFrame:
    """The rows, lazily, with the number of their range of the text column ``key`` in ``_range``.

    The bounds are keys drawn by their hash, one for each of ``ranges`` equal shares of the
    hashes, so ranges have much the same size whatever the keys look like.  NULLs come first.
    """
    share = F.pmod(F.xxhash64(F.lit("share"), key), F.lit(ranges))
    drawn = df.where(F.col(key).isNotNull()).groupBy(share).agg(F.max_by(key, F.xxhash64(key)).alias("bound"))
    bounds = F.array(*[F.lit(r.bound) for r in drawn.select("bound").distinct().collect()]).cast("array<string>")
    return df.withColumn(RANGE, F.size(F.filter(bounds, lambda bound: bound <= F.col(key))))


def _with_offsets(rows: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Adds ``_before``: how many rows of the same partition lie in earlier ranges."""
    keys = [*parts, RANGE]
    # One row per partition and range, so the running sum is small.
    earlier = Window.partitionBy(*parts).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    offsets = counts.select(*[F.col(c).alias(f"_o{c}") for c in keys], before)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o{c}")) for c in keys])
    return rows.join(offsets, same).select(*rows.columns, "_before")


def number_rows(
    rows: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column], rn_col: str = "rn"
) -> DataFrame:
    """Adds ``rn_col`` = row_number() per ``partition_cols`` in ``order_cols`` order.

    ``rows`` come from ``in_ranges`` with the same order, or are a part of such rows.
    """
    within = Window.partitionBy(*partition_cols, RANGE).orderBy(*[c.asc_nulls_first() for c in order_cols])
    number = (F.col("_before") + F.row_number().over(within)).cast("bigint")
    return _with_offsets(rows, partition_cols).withColumn(rn_col, number).drop("_before")


def take_batch(rows: DataFrame, order_cols: Sequence[Column], limit: int | None) -> DataFrame:
    """Keeps the first ``limit`` rows in ``order_cols`` order; ``None`` keeps all.

    ``rows`` come from ``in_ranges`` with the same order.  Ranges beyond the limit are
    dropped before anything is sorted.
    """
    if limit is None:
        return rows
    if limit < 0:
        raise ValueError("limit must be non-negative")
    within = Window.partitionBy(RANGE).orderBy(*[c.asc_nulls_first() for c in order_cols])
    reached = _with_offsets(rows, []).where(F.col("_before") < limit)
    ranked = reached.withColumn("_rank", F.col("_before") + F.row_number().over(within))
    return ranked.where(F.col("_rank") <= limit).drop("_rank", "_before")
