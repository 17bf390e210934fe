"""Spot checks: people, visits and accounts for a list of ids, and value profiles.

Id lists may be Python sequences (turned into an ``IN`` list) or DataFrames
with one id column (a semi join, so a list of any size stays distributed).
A repeated id never repeats a row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.functions import norm_guid

Ids = Iterable[str] | DataFrame


def _having_ids(df: DataFrame, col: str, ids: Ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        wanted = ids.select(norm_guid(ids.columns[0]).alias("_wanted_id")).distinct()
        return df.join(wanted, norm_guid(df[col]) == wanted["_wanted_id"], "left_semi")
    wanted_list = sorted({str(i).strip().upper() for i in ids})
    return df.where(norm_guid(col).isin(wanted_list))


def lookup_people(person: DataFrame, ids: Ids) -> DataFrame:
    """Person rows for the ids, led by the person number without its leading blanks."""
    rows = _having_ids(person, "person_id", ids)
    return rows.select(F.ltrim("person_nbr").alias("person_nbr_trimmed"), "person_id", "person_nbr", "date_of_birth")


def encounters_for(encounters: DataFrame, person_ids: Ids) -> DataFrame:
    """Every visit of the given patients, all columns as stored."""
    return _having_ids(encounters, "person_id", person_ids)


def accounts_for(accounts: DataFrame, guar_ids: Ids) -> DataFrame:
    """Every account of the given guarantors, in any practice and type, as stored."""
    return _having_ids(accounts, "guar_id", guar_ids)


def system_users(users: DataFrame) -> DataFrame:
    """Users with an id of zero or less."""
    return users.where(F.col("user_id") <= 0)


SYSTEM_USERS_SQL = "SELECT * FROM user_mstr WHERE user_id <= 0"


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, compared exactly as stored."""
    return df.select(column).distinct()
