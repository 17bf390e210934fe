"""Ingest jobs: normalise a raw extract once and set malformed rows aside.

Each job reads one raw table of ``root`` with its declared schema, writes the
normalised rows and the quarantined rows (with a reason) into a fresh folder
under the cluster's checkpoint folder (or ``out``), and returns the normalised
table as read back from what was written.  Later jobs can point at that folder
and compare ids and codes as plain columns, which keeps their filters
pushable into the Parquet scan.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.sources import ingest
from acctmend.sources.fs import shared_work_dir
from acctmend.sources.layout import VISIT_KEYS, write_by_key
from acctmend.sources.schemas import TABLE_SCHEMAS
from acctmend.sources.tables import CATALOG_PREFIX, read_table, table_path

NORMALIZE_ENCOUNTERS_SQL = ingest.NORMALIZE_ENCOUNTERS_SQL
NORMALIZE_ACCOUNTS_SQL = ingest.NORMALIZE_ACCOUNTS_SQL


def _ingest(spark: SparkSession, root: str, table: str, mark, normalise, out: str | None) -> DataFrame:
    """Mark every row once (the repeated-id check shuffles the whole extract), then split.

    The marked extract is written under ``work/`` and both outputs are read
    from it, so the check runs once for the two outputs.
    """
    folder = (out or shared_work_dir(spark, f"ingest-{table}")).rstrip("/")
    mark(read_table(spark, root, table)).write.mode("overwrite").parquet(f"{folder}/work/{table}-marked")
    marked = spark.read.parquet(f"{folder}/work/{table}-marked")
    marked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine/{table}")
    valid = marked.where(F.col("reason").isNull()).drop("reason")
    normalise(valid).write.mode("overwrite").parquet(table_path(folder, table))
    return spark.read.parquet(table_path(folder, table))


def normalize_encounters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalised visit table; malformed or repeated visits go to ``quarantine/patient_encounter``."""
    return _ingest(spark, root, "patient_encounter", ingest.mark_encounters, ingest.normalized_encounters, out)


def normalize_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalised account table; malformed or repeated accounts go to ``quarantine/accounts``."""
    return _ingest(spark, root, "accounts", ingest.mark_accounts, ingest.normalized_accounts, out)


def store_by_visit(spark: SparkSession, root: str, database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Copy the billing tables into a catalog database whose visit tables join without a shuffle.

    Every job then takes ``catalog:<database>`` as its root.  Visits, balances and charges
    get ``buckets`` buckets by visit id (default: the session's shuffle partitions); choose
    so many that a bucket of the largest table fits a task.  The database is created if it
    is absent (default: a new name); tables that it already has are an error.
    Returns ``database``, ``table_name``, ``n_rows`` and ``buckets`` (null for a table without).
    """
    database = database or f"billing_{uuid.uuid4().hex[:12]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in TABLE_SCHEMAS:
        rows, table = read_table(spark, root, name), f"`{database}`.{name}"
        if name in VISIT_KEYS:
            write_by_key(rows, table, VISIT_KEYS[name], buckets)
        else:
            rows.write.format("parquet").saveAsTable(table)
    counts = [
        read_table(spark, f"{CATALOG_PREFIX}{database}", name).agg(
            F.lit(database).alias("database"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(buckets if name in VISIT_KEYS else None).cast("int").alias("buckets"),
        )
        for name in TABLE_SCHEMAS
    ]
    return reduce(DataFrame.unionAll, counts)
