"""The billing tables as one bundle of DataFrames.

``Tables.load`` reads each table of a folder as Parquet with its declared
schema (``<root>/<name>.parquet``, a file or a folder of part files), or each
table of a catalog database when ``root`` is ``catalog:<database>``.  Reads are
lazy: a job only scans the tables and columns its plan touches, and Catalyst
pushes its filters into the Parquet scan.  Jobs that change a table return a
new bundle through ``replace``; nothing is modified in place.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one billing table with its declared schema.

    ``root`` is a folder of ``<name>.parquet`` files or folders, or
    ``catalog:<database>`` for tables (or views) of the session's catalog, whose
    columns are cast to the declared types.  An empty database name reads the
    current database.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    if root.startswith(CATALOG_PREFIX):
        database = root[len(CATALOG_PREFIX) :].strip()
        df = spark.table(f"{database}.{name}" if database else name).select(*schema.names)
        # A column of the right type stays as it is: a cast would drop what is noted about how it is stored.
        same = {f.name for f in schema.fields if df.schema[f.name].dataType == f.dataType}
        return df.select(*[F.col(f.name) if f.name in same else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


@dataclasses.dataclass(frozen=True)
class Tables:
    """Every billing table a job may read; fields are named as the tables."""

    patient_encounter: DataFrame
    vw_enc_balance: DataFrame
    charges: DataFrame
    person: DataFrame
    accounts: DataFrame
    system_counters: DataFrame
    practice: DataFrame
    enterprise: DataFrame
    location_mstr: DataFrame
    employer_mstr: DataFrame
    user_mstr: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Tables:
        return cls(**{name: read_table(spark, root, name) for name in schemas.TABLE_SCHEMAS})

    def replace(self, **frames: DataFrame) -> Tables:
        return dataclasses.replace(self, **frames)

    @property
    def spark(self) -> SparkSession:
        return self.accounts.sparkSession
