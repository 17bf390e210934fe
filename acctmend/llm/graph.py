"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.llm.text import stored


def components(links: DataFrame, work: str) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has two columns of longs.  Two steps take turns until nothing changes:
    each node ties its larger neighbours to the smallest node it knows, then its smaller
    ones.  Groups of any shape become stars in a few turns, and the number of links
    never grows.  Each turn's links are stored under ``work``.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    now, before, turn = stored(pairs.distinct(), f"{work}/0"), None, 0
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())
        both = now.union(now.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("x"))
        turn, before = turn + 1, state
        now = stored(small.select(F.col("x.u").alias("u"), F.col("x.m").alias("v")).where("u <> v").distinct(), f"{work}/{turn}")
