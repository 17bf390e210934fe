"""Mixing sources to target weights without sorting documents; SQL functions only.

Every document has a hash, and a source gives the documents with the smallest hashes, up to
its budget of words.  The threshold is found by histograms: words are summed by source and
the first ``BITS`` bits of the hash, which shows the bucket in which the budget ends; only that
bucket is then divided by the next bits, and so on.  A larger budget takes the same
documents and more, so mixes of different sizes are nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctmend.llm.text import stored
from acctmend.sources.fs import shared_work_dir

#: Bits of the hash that each histogram adds; four of them tell all hashes apart.
BITS = 16
#: How often a document may be taken at most.
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Each source's budget of words: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Sources in the order of their names, null last, get
    ``weights`` in turn and divide ``share`` times all words among them.  No budget is above
    ``MAX_REPEATS`` times its source, and what that leaves goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    limited = sizes.withColumns({"weight": weight, "most": F.col("source_size") * float(MAX_REPEATS)})
    # Sources reach their limit in the order of limit to weight. With the first k at their limit, the
    # others get this much per unit of weight; it rises up to the right k and falls after it.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    per_weight = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    level = limited.withColumn("per_weight", per_weight).withColumn("level", F.max("per_weight").over(everything))
    return level.select("source", "source_size", F.least(F.col("level") * F.col("weight"), "most").alias("target"))


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    A size is a number of words, none for a null text.  A budget above its source's size takes
    every document once and then repeats some.  The document at the threshold gives only what
    the budget lacks, so that a source's ``taken`` adds up to its target; rows equal in id and
    text share one hash and divide it.  Reruns take the same.  Ids may be null or repeated.
    """
    work = shared_work_dir(docs.sparkSession, "mixing")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("hash")), f"{work}/sized")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budget = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    # Per source: the start of the hashes at which the budget ends, and what is left of it there.
    ends = targets.withColumn("whole", whole).withColumns({"start": F.lit(0).cast("long"), "budget": budget, "there": F.col("source_size")})
    ends = stored(ends, f"{work}/ends-0")

    def beside(ends: DataFrame) -> DataFrame:
        own = ends.withColumnRenamed("source", "_source")
        return sized.join(own, sized["source"].eqNullSafe(own["_source"])).drop("_source")

    for shift in range(64 - BITS, -1, -BITS):
        bucket = F.shiftrightunsigned("hash", shift)
        inside = F.lit(True) if shift == 64 - BITS else F.shiftrightunsigned("hash", shift + BITS) == F.col("start")
        held = beside(ends).where(inside).groupBy("source", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        # One row per bucket, at most 2 ** BITS per source.
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        reached = held.withColumn("before", before).where(F.col("before") <= F.col("budget"))
        last = reached.groupBy("source").agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("last"))
        old = ends.withColumnRenamed("source", "_source")
        found = last.join(old, last["source"].eqNullSafe(old["_source"]))
        left = F.col("budget") - F.col("last.before")
        ends = found.select("source", "source_size", "target", "whole", F.col("last.bucket").alias("start"), left.alias("budget"), F.col("last.words").alias("there"))
        ends = stored(ends, f"{work}/ends-{64 - shift}")

    # Hashes compare as unsigned numbers; flipping the highest bit makes signed ones do so.
    unsigned = lambda c: F.col(c).bitwiseXOR(F.lit(-(1 << 63)))
    part = F.when(F.col("there") > 0, F.floor(F.col("size") * F.least(F.col("budget") / F.col("there"), F.lit(1.0)))).otherwise(0)
    more = F.when(unsigned("hash") < unsigned("start"), F.col("size")).when(F.col("hash") == F.col("start"), part).otherwise(0)
    return beside(ends).select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + more).cast("long").alias("taken"))
