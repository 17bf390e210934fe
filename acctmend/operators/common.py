"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.sources.layout import stored_guid


def employer_filter(employer_ids: Iterable[str], col: str = "guar_id") -> Column:
    """Visits billed to any of the given employers, ignoring case."""
    ids = sorted({str(i).strip().upper() for i in employer_ids})
    if not ids:
        return F.lit(False)
    return norm_guid(col).isin(ids)


def zero_balance_visits(balances: DataFrame, key: str = "bal_enc_id") -> DataFrame:
    """Upper-case ids of visits with a balance row whose enc_bal is exactly 0.

    NULL balances, credits and visits without a row never qualify.  Repeated
    balance rows are harmless because callers only test membership.
    """
    return balances.where(F.col("enc_bal") == 0).select(stored_guid(balances, "enc_id").alias(key))


def account_holders(accounts: DataFrame, key: str = "held_id") -> DataFrame:
    """Upper-case guarantor ids that hold at least one account, in any practice or type."""
    return accounts.select(norm_guid("guar_id").alias(key))


def without_account(rows: DataFrame, key_col: str, accounts: DataFrame) -> DataFrame:
    """Rows whose ``key_col`` (upper case) holds no account in any practice or type.

    Written as a left outer join to the distinct holders plus a NULL test rather
    than an anti join: Catalyst pushes an anti join below a preceding
    de-duplicating aggregate, so the join's shuffle would carry every raw row,
    with all rows of a hot guarantor in one partition.  The outer join keeps
    the aggregate, and its map-side combine, in front of the join.  A NULL key
    never matches, so it counts as holding no account.
    """
    held = accounts.select(norm_guid("guar_id").alias("_held_id")).distinct()
    joined = rows.join(held, rows[key_col] == held._held_id, "left")
    return joined.where(F.col("_held_id").isNull()).drop("_held_id")


def counter_key(practice_col: str | Column = "practice_id") -> Column:
    """The account counter of a practice is named practice_id || 'account'."""
    c = F.col(practice_col) if isinstance(practice_col, str) else practice_col
    return F.concat(c, F.lit("account"))
