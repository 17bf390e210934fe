"""Near copies by SimHash fingerprints, found with multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.llm.graph import components
from acctmend.llm.text import row_key, stored, unused, utf8
from acctmend.sources.fs import shared_work_dir

SHINGLE = 3
SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 16
#: Most differing bits of linked fingerprints; the look-up below is made for two.
MAX_BITS = 2
#: Fingerprints with the same half that are still compared one by one.
CROWD = 1_000


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word runs."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(shingle)]) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start : start + BLOCK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle: int = SHINGLE) -> Column:
    """The SimHash of a text column as a (signed) long; 0 for a null text or one without words."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return simhash(utf8(text))


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at most ``MAX_BITS`` = 2 bits apart.

    Two such fingerprints differ by at most one bit in one of their halves.  So each half is
    indexed, each fingerprint looks up the 33 values within one bit of its own half, and
    the whole distance of each match is verified.  Where very many share a half, every one
    concerned is linked to the 64 values one bit away from it instead: two fingerprints
    meet in such a value exactly if they are at most two bits apart, and the links grow
    with the fingerprints, not with their pairs.  ``prints`` has distinct values in ``fp``.
    """
    half = lambda value, k: F.shiftrightunsigned(value, 32 * k).bitwiseAND(0xFFFFFFFF)
    halves = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), half(F.col("fp"), k).alias("value")) for k in (0, 1)]))
    entries = prints.select("fp", halves.alias("half")).select("fp", "half.*")
    crowds = entries.groupBy("k", "value").count().where(F.col("count") > CROWD).select("k", "value")

    ball = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(1 << b) for b in range(32)]))
    probes = entries.withColumn("flip", ball).select("k", F.col("value").bitwiseXOR(F.col("flip").cast("long")).alias("value"), F.col("fp").alias("b"))
    quiet = entries.join(crowds, ["k", "value"], "left_anti").withColumnRenamed("fp", "a")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes exploded rows for as few as before and would broadcast them, 66 for each fingerprint.
    matched = quiet.join(probes.hint("merge"), ["k", "value"]).where((F.col("a") < F.col("b")) & (apart <= MAX_BITS)).select("a", "b")

    crowded = probes.join(crowds, ["k", "value"], "left_semi").select(F.col("b").alias("a")).distinct()
    one_away = F.explode(F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]))
    met = crowded.withColumn("flip", one_away).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
    return matched.union(met).distinct()


def near_copies(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most two bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` of the group, one row per input row.  Texts without words (null
    ones too) have fingerprint zero and are linked like any others.

    Fingerprints take few bytes when stored, so Spark would broadcast them for a long time
    while the documents grow.  Joins by fingerprint are sorted instead, to keep them out of
    the driver's memory; only groups of several fingerprints may be broadcast.
    """
    spark = docs.sparkSession
    work = shared_work_dir(spark, "near-copies")
    printed = stored(docs.select("doc_id", fingerprint(shingle=shingle).alias("fp")), f"{work}/prints")
    prints = stored(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), f"{work}/distinct")
    roots = components(near_pairs(prints), f"{work}/links")
    rooted = prints.join(roots.hint("merge"), prints["fp"] == roots["node"], "left")
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("least_id"))
    # A fingerprint without links looks itself up in vain, as a null would bring all of them to one task.
    keyed = rooted.select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    groups = keyed.join(smallest, "root", "left").select("fp", F.coalesce("least_id", "first_id").alias("component_id"))
    return printed.join(groups.hint("merge"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The documents without near copies: the row with the smallest id of each group stays.

    Rows are told apart by id and text, so ids may be repeated or null; a row without an
    id stays only if no row of its group has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("key"))
    groups = near_copies(docs.select(row.alias("doc_id"), "text"), shingle)
    (key,) = unused(docs, "key")
    others = groups.where("doc_id.key <> component_id.key").select(F.col("doc_id.key").alias(key)).distinct()
    left = docs.withColumn(key, row_key()).join(others, key, "left_anti")
    return left.dropDuplicates([key]).select(*docs.columns)
