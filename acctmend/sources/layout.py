"""Billing tables stored by visit, so that repeated reports join visits without a shuffle.

Visits, balances and charges are written as catalog tables in equally many
buckets of their visit id.  Ids are stored in upper case and marked so in the
column's metadata, which Spark keeps with the table; ``stored_guid`` then
compares them as they are, and Spark sees that both sides of a join are
already partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.functions import norm_guid

UPPER_CASE = "upper_case"
#: The column that holds the visit id in each table stored by visit.
VISIT_KEYS = {"patient_encounter": "enc_id", "vw_enc_balance": "enc_id", "charges": "source_id"}


def stored_guid(df: DataFrame, column: str) -> Column:
    """The column's GUIDs in upper case: as stored where they are marked so."""
    marked = df.schema[column].metadata.get(UPPER_CASE, False)
    return F.col(column) if marked else norm_guid(column)


def write_by_key(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Writes a new catalog table in ``buckets`` files by ``key``, its GUIDs in upper case.

    Rows without a key share a bucket but are dealt to all tasks, each of which
    adds a file to it, so that many of them hold up no single task.
    """
    upper = norm_guid(key).alias(key, metadata={UPPER_CASE: True})
    rows = df.select(*[upper if c == key else F.col(c) for c in df.columns])
    dealt = F.coalesce(F.col(key), F.xxhash64(*rows.columns).cast("string"))
    rows.repartition(buckets, dealt).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table)
