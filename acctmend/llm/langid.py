"""Language of a text by rank-order profiles of letter n-grams.

A profile is a language's most frequent runs of one to three letters, most
frequent first.  A document's own list is compared with each profile by the
out-of-place distance: the sum of how far each run stands from its place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctmend.llm.text import Batches, unused

#: Runs in a profile, and the steps a run counts that the profile lacks.
PROFILE = 300
UNKNOWN = "und"
#: Distinct runs that a task holds per language before it sends them on.
HELD_RUNS = 2_000_000

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of one to three letters with their counts.

    A run is a number of 21 bits per letter; 0 stands for the border of a word.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    pairs = (codes[:-1] << 21) | codes[1:]
    triples = (pairs[:-1] << 21) | codes[2:]
    pairs = pairs[(codes[:-1] > 0) | (codes[1:] > 0)]
    return np.unique(np.concatenate([codes[codes > 0], pairs, triples[codes[1:-1] > 0]]), return_counts=True)


def _most_frequent(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return runs[np.lexsort((runs, -counts))[:PROFILE]]


def _count_runs(batches: Batches) -> Batches:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def summed() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            runs, where = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs)), pa.array(runs), pa.array(counts)], ["lang", "run", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            part = letter_runs(text.as_py())
            held.setdefault(lang, []).append(part)
            size += len(part[0])
            if size > HELD_RUNS:
                yield from summed()
                held, size = {}, 0
    yield from summed()


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of every language among documents with ``text`` and ``lang``; nulls teach nothing.

    All text is counted on the executors; the driver gets ``PROFILE`` runs per language.
    """
    usable = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = usable.mapInArrow(_count_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))
    rows = counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect()
    profiles: Profiles = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["run"])
    return profiles


def predicted(profiles: Profiles, text: str = "text") -> Column:
    """Language and confidence of a text: ``struct<lang string, score double>``.

    The score is how much nearer the best profile is than the second best, as a share
    (0 to 1).  A null text or one without letters is ``und`` with score 0; equal
    distances go to the first language by name.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        runs = np.array(profiles[name], np.int64)
        order = np.argsort(runs)
        tables.append((runs[order], order))

    def nearest(value: str | None) -> tuple[str, float]:
        own = _most_frequent(*letter_runs(value)) if value and names else np.zeros(0, np.int64)
        if not len(own):
            return UNKNOWN, 0.0
        places, far = np.arange(len(own)), []
        for runs, order in tables:
            at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
            far.append(int(np.where(runs[at] == own, np.abs(order[at] - places), PROFILE).sum()))
        best, *rest = sorted(zip(far, names))
        second = rest[0][0] if rest else PROFILE * len(own)
        return best[1], 1 - best[0] / second if second else 0.0

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))


def with_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with ``lang`` filled in where it was null.

    Profiles come from the documents' own labels.  Without any label nothing can be
    recognised; then every document with a letter stays as it is.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    (name,) = unused(docs, "found")
    found = docs.withColumn(name, predicted(profiles)["lang"]).where(F.col(name) != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", name)).select(*docs.columns)
