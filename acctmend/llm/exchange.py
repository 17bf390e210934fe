"""Looking up what the whole corpus says about the keys of each part of it.

Texts are dealt into parts of a few megabytes.  A part sends its distinct keys (hashes
of words or passages), packed as arrays, to the bucket that each belongs to; a bucket
sees a key's occurrences in all parts and answers each part.  However common a key is, a
part sends it once, so no bucket gets more than its share.  Memory is bounded by the size
of a part (or of one text, if longer) and of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.llm.text import utf8

PART_BYTES = 6 << 20

SENT = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
SENT_DDL = "kind int, bucket int, part long, keys binary, counts binary"


def in_parts(docs: DataFrame, **columns: Column) -> tuple[DataFrame, int]:
    """Documents as ``part``, ``text`` (bytes, null as empty) and ``columns``, and the number of parts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // PART_BYTES + 1
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("long")
    return docs.select(part.alias("part"), utf8().alias("text"), *[c.alias(name) for name, c in columns.items()]), n


def packed(kind: int, part: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[dict]:
    """Rows that send sorted 64-bit keys to their buckets, which are ranges of the keys' first 16 bits.

    Buckets follow the keys' order, so a part that gets answers by bucket has them in the order of its keys.
    """
    bucket = ((keys >> np.uint64(48)) * np.uint64(min(buckets, 1 << 16))) >> np.uint64(16)
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(1 << 17))) if len(keys) else []
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        sent = keys[start:end].astype("<u8").tobytes(), counts[start:end].astype("<u4").tobytes()
        yield {"kind": kind, "bucket": int(bucket[start]), "part": part, "keys": sent[0], "counts": sent[1]}


def unpacked(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), dtype) for value in column]


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def repeated_keys(sent: DataFrame) -> DataFrame:
    """For each part, those of its keys that occur more than once in the corpus: ``part``, ``keys``."""

    def repeated(table: pa.Table) -> pa.Table:
        keys = unpacked(table["keys"], "<u8")
        known, totals = summed(keys, unpacked(table["counts"], "<u4"))
        again = Places(known[totals > 1])
        found = [k[again.find(k)[1]].tobytes() for k in keys]
        return pa.table({"part": table["part"], "keys": pa.array(found, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(repeated, "part long, keys binary")


def distinct(keys: list[np.ndarray]) -> np.ndarray:
    """Distinct keys in order; with counts, NumPy sorts, which is far faster here than its hashing."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)[0]


class Places:
    """Finds keys among ordered distinct ones by a hash table, and by bisection where two share a slot."""

    def __init__(self, ordered: np.ndarray):
        self._ordered = ordered
        bits = (4 * len(ordered) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._table = np.zeros(1 << bits, np.int32)
        self._table[self._slots(ordered)] = np.arange(len(ordered), dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is there at all."""
        if not len(self._ordered):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = self._table[self._slots(keys)]
        other = np.flatnonzero(self._ordered[at] != keys)
        at[other] = np.minimum(np.searchsorted(self._ordered, keys[other]), len(self._ordered) - 1)
        there = np.ones(len(keys), bool)
        there[other] = self._ordered[at[other]] == keys[other]
        return at, there


def contains(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are among the ordered distinct ones."""
    return Places(ordered).find(keys)[1]
