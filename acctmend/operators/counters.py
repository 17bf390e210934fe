"""Account-number counters: advancing, repairing, checking.

The counter table is a fixed-size dimension (a few rows per practice), so
every operator here keeps its shape: one output row per counter row, with
counter types compared exactly.  Next states are returned, never written here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.functions import as_of_date
from acctmend.operators.common import counter_key


def set_counters(counters: DataFrame, new_values: DataFrame) -> DataFrame:
    """Assign ``new_values`` (counter_type, new_value) to existing counter rows.

    Rows without a new value keep theirs; a new value for a counter type that
    has no row adds nothing.  A value may be lower than the old one.
    Columns: counter_type, last_generated.
    """
    nv = new_values.select(F.col("counter_type").alias("nv_type"), F.col("new_value").alias("nv_value"))
    joined = counters.join(nv, counters.counter_type == nv.nv_type, "left")
    return joined.select(
        "counter_type",
        F.coalesce(F.col("nv_value"), F.col("last_generated")).cast("decimal(12,0)").alias("last_generated"),
    )


def highest_numbers(rows: DataFrame) -> DataFrame:
    """Per practice, the highest acct_nbr of ``rows``, keyed by its counter type."""
    return rows.groupBy(counter_key("practice_id").alias("counter_type")).agg(
        F.max("acct_nbr").alias("new_value")
    )


def advance_counters(counters: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each practice with loaded rows moves its counter to its highest new number."""
    return set_counters(counters, highest_numbers(loaded))


def repair_counters_by_day(accounts: DataFrame, counters: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per practice, the counter becomes the highest number among accounts created on the as_of date."""
    todays = accounts.where(F.to_date("create_timestamp") == as_of_date(as_of))
    return set_counters(counters, highest_numbers(todays))


def resync_counter(accounts: DataFrame, counters: DataFrame, practice_id: str) -> DataFrame:
    """One practice's counter becomes its highest existing account number (it may move down).

    A practice without accounts or without a counter row changes nothing.
    """
    mine = accounts.where(F.col("practice_id") == practice_id)
    return set_counters(counters, highest_numbers(mine))


def account_counters(counters: DataFrame) -> DataFrame:
    """Distinct account-number counters (type contains 'account', case-sensitive)."""
    return counters.where(F.col("counter_type").contains("account")).select(
        "last_generated", "counter_type"
    ).distinct()


def practice_account_counter(counters: DataFrame, practice_id: str) -> DataFrame:
    """The counter rows named exactly practice_id || 'account'."""
    return counters.where(F.col("counter_type") == f"{practice_id}account").select("last_generated", "counter_type")


def highest_counters(counters: DataFrame) -> DataFrame:
    """Every counter row, of any kind, tied at the table's highest value."""
    top = counters.agg(F.max("last_generated").alias("top"))
    return counters.join(top, counters.last_generated == top.top, "left_semi").select("counter_type", "last_generated")


def counter_drift(practice: DataFrame, accounts: DataFrame, counters: DataFrame) -> DataFrame:
    """Compare each practice's account counter with its highest account number.

    status, first match wins: missing (no counter row), repeated (several),
    no_accounts, behind (new numbers may collide), ahead, equal.
    """
    ctr = counters.groupBy("counter_type").agg(
        F.count(F.lit(1)).alias("counter_rows"), F.max("last_generated").alias("_value")
    )
    top = accounts.groupBy(F.col("practice_id").alias("a_practice_id")).agg(F.max("acct_nbr").alias("max_acct_nbr"))
    p = practice.select("practice_id")
    joined = p.join(ctr, counter_key("practice_id") == ctr.counter_type, "left").join(
        top, F.col("practice_id") == top.a_practice_id, "left"
    )
    rows = F.coalesce(F.col("counter_rows"), F.lit(0)).cast("bigint")
    last = F.when(rows == 1, F.col("_value")).cast("decimal(12,0)")
    status = (
        F.when(rows == 0, "missing")
        .when(rows > 1, "repeated")
        .when(F.col("max_acct_nbr").isNull(), "no_accounts")
        .when(last < F.col("max_acct_nbr"), "behind")
        .when(last > F.col("max_acct_nbr"), "ahead")
        .otherwise("equal")
    )
    return joined.select(
        "practice_id",
        rows.alias("counter_rows"),
        last.alias("last_generated"),
        F.col("max_acct_nbr").cast("decimal(12,0)").alias("max_acct_nbr"),
        status.alias("status"),
    )


COUNTER_DRIFT_SQL = """
WITH ctr AS (SELECT counter_type, count(*) AS n, max(last_generated) AS v FROM system_counters GROUP BY counter_type),
top AS (SELECT practice_id, max(acct_nbr) AS m FROM accounts GROUP BY practice_id)
SELECT p.practice_id, CAST(coalesce(c.n, 0) AS BIGINT) AS counter_rows,
  CAST(CASE WHEN c.n = 1 THEN c.v END AS DECIMAL(12,0)) AS last_generated,
  CAST(t.m AS DECIMAL(12,0)) AS max_acct_nbr,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n > 1 THEN 'repeated' WHEN t.m IS NULL THEN 'no_accounts'
       WHEN c.v < t.m THEN 'behind' WHEN c.v > t.m THEN 'ahead' ELSE 'equal' END AS status
FROM practice p
LEFT JOIN ctr c ON c.counter_type = p.practice_id || 'account'
LEFT JOIN top t ON t.practice_id = p.practice_id
"""

ACCOUNT_COUNTERS_SQL = """
SELECT DISTINCT last_generated, counter_type FROM system_counters WHERE counter_type LIKE '%account%'
"""

PRACTICE_ACCOUNT_COUNTER_SQL = """
SELECT last_generated, counter_type FROM system_counters WHERE counter_type = '{practice_id}' || 'account'
"""

HIGHEST_COUNTERS_SQL = """
SELECT counter_type, last_generated FROM system_counters
WHERE last_generated = (SELECT max(last_generated) FROM system_counters)
"""

REPAIR_COUNTERS_BY_DAY_SQL = """
WITH nv AS (
  SELECT practice_id || 'account' AS counter_type, max(acct_nbr) AS v FROM accounts
  WHERE CAST(create_timestamp AS DATE) = CAST({as_of} AS DATE) GROUP BY 1)
SELECT c.counter_type, CAST(coalesce(nv.v, c.last_generated) AS DECIMAL(12,0)) AS last_generated
FROM system_counters c LEFT JOIN nv ON nv.counter_type = c.counter_type
"""

RESYNC_PRACTICE_COUNTER_SQL = """
WITH nv AS (
  SELECT practice_id || 'account' AS counter_type, max(acct_nbr) AS v FROM accounts
  WHERE practice_id = '{practice_id}' GROUP BY 1)
SELECT c.counter_type, CAST(coalesce(nv.v, c.last_generated) AS DECIMAL(12,0)) AS last_generated
FROM system_counters c LEFT JOIN nv ON nv.counter_type = c.counter_type
"""
