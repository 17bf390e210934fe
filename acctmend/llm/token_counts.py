"""Token totals by source, language and tokenizer, kept current by signed batches.

Totals are sums, so a change needs no recount: a new document adds its tokens,
a deleted one takes them away, a revised one does both.  Each batch of changes
is summed by group, written once under its id and then marked as committed; a
batch that is sent again after a failure changes nothing.  One writer at a time.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.llm.text import Batches, per_row, utf8
from acctmend.llm.tokens import library_ids
from acctmend.sources.fs import Fs

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["n_docs", "n_tokens", "n_chars"]
LEDGER = pa.schema(
    [("doc_id", pa.int64()), ("source", pa.string()), ("lang", pa.string()), ("tokenizer", pa.string())]
    + [("n_tokens", pa.int64()), ("n_chars", pa.int64())]
)
CHANGES_DDL = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_chars long"


def count_tokens(docs: DataFrame, content: str, version: str) -> DataFrame:
    """The ledger: one row per document with its tokens under one tokenizer version.

    ``content`` is the text of the tokenizer file that ``version`` names.  A null text counts no tokens.
    """

    def run(batches: Batches) -> Batches:
        ids = library_ids(content)

        def count(doc_id, source, lang, n_chars, text):
            n_tokens = len(ids(text)) // 4
            return {"doc_id": doc_id, "source": source, "lang": lang, "tokenizer": version, "n_tokens": n_tokens, "n_chars": n_chars}

        return per_row(count, LEDGER)(batches)

    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", "lang", length.alias("n_chars"), utf8().alias("text"))
    return rows.mapInArrow(run, "doc_id long, source string, lang string, tokenizer string, n_tokens long, n_chars long")


def inserted(ledger: DataFrame) -> DataFrame:
    """Changes that add every document of a ledger."""
    return ledger.select(*GROUP, F.lit(1).cast("long").alias("n_docs"), "n_tokens", "n_chars")


def deleted(ledger: DataFrame) -> DataFrame:
    """Changes that take every document of a ledger away."""
    return inserted(ledger).select(*GROUP, *[(-F.col(c)).alias(c) for c in SUMS])


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that put the counts of ``after`` in place of those of ``before``.

    Both are ledgers of the changed documents only, so the cost follows the change, not the corpus.
    """
    return deleted(before).unionByName(inserted(after))


def commit(spark: SparkSession, state: str, batch_id: str, changes: DataFrame) -> bool:
    """Adds a batch of changes to the totals under ``state``; False if that batch is there already.

    The batch is complete before its marker appears, and only marked batches count,
    so a writer that dies in between leaves the totals as they were.
    """
    fs = Fs(spark)
    if any(name.rpartition("@")[0] == batch_id for name in fs.list_dirs(f"{state}/commits")):
        return False
    attempt = uuid.uuid4().hex
    changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]).write.parquet(f"{state}/batches/{attempt}")
    fs.mkdirs(f"{state}/commits/{batch_id}@{attempt}")
    return True


def totals(spark: SparkSession, state: str) -> DataFrame:
    """Current totals: ``source``, ``lang``, ``tokenizer``, ``n_docs``, ``n_tokens``, ``n_chars``.

    Nulls form groups of their own.  A group whose documents have all gone has no row.
    """
    committed = [name.rpartition("@")[2] for name in Fs(spark).list_dirs(f"{state}/commits")]
    batches = [f"{state}/batches/{attempt}" for attempt in committed]
    changes = spark.read.schema(CHANGES_DDL).parquet(*batches) if batches else spark.createDataFrame([], CHANGES_DDL)
    return changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]).where("n_docs <> 0")
