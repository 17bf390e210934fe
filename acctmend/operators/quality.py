"""Checks that find data a backfill or report would silently mishandle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.sources import Tables


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Guarantors with more than one account of one practice and type.

    Groups are counted first (map-side combined); only the rows of duplicated
    groups are gathered into the sorted number and id lists.
    """
    keyed = accounts.select(
        "practice_id",
        norm_guid("guar_id").alias("guar_id"),
        "guar_type",
        "acct_nbr",
        norm_guid("acct_id").alias("acct_id"),
    )
    keys = ["practice_id", "guar_id", "guar_type"]
    dup = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*keys)
    same = [keyed[k].eqNullSafe(dup[k]) for k in keys]
    rows = keyed.join(dup, same, "left_semi")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_accounts"),
        F.sort_array(F.collect_list("acct_nbr")).alias("acct_nbrs"),
        F.sort_array(F.collect_list("acct_id")).alias("acct_ids"),
    )


DUPLICATE_ACCOUNTS_SQL = """
SELECT practice_id, upper(guar_id) AS guar_id, guar_type, count(*) AS n_accounts,
       list_sort(list(acct_nbr)) AS acct_nbrs, list_sort(list(upper(acct_id))) AS acct_ids
FROM accounts GROUP BY practice_id, upper(guar_id), guar_type HAVING count(*) > 1
"""


def account_number_collisions(accounts: DataFrame) -> DataFrame:
    """Account numbers used by more than one account within a practice."""
    keys = ["practice_id", "acct_nbr"]
    dup = accounts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*keys)
    rows = accounts.join(dup, on=keys, how="left_semi")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_accounts"),
        F.sort_array(F.collect_list(norm_guid("acct_id"))).alias("acct_ids"),
    )


ACCOUNT_NUMBER_COLLISIONS_SQL = """
SELECT practice_id, acct_nbr, count(*) AS n_accounts, list_sort(list(upper(acct_id))) AS acct_ids
FROM accounts GROUP BY practice_id, acct_nbr HAVING count(*) > 1
"""


def guarantor_type_mismatches(db: Tables) -> DataFrame:
    """Accounts typed E whose guarantor is a person, or typed P whose guarantor is an employer."""
    acc = db.accounts.select(
        norm_guid("acct_id").alias("acct_id"), "practice_id", norm_guid("guar_id").alias("guar_id"), "guar_type"
    )
    people = db.person.select(norm_guid("person_id").alias("k"))
    employers = db.employer_mstr.select(norm_guid("employer_id").alias("k"))
    as_person = acc.where(F.col("guar_type") == "E").join(people, acc.guar_id == people.k, "left_semi")
    as_employer = acc.where(F.col("guar_type") == "P").join(employers, acc.guar_id == employers.k, "left_semi")
    return as_person.withColumn("expected_type", F.lit("P")).unionByName(
        as_employer.withColumn("expected_type", F.lit("E"))
    )


GUARANTOR_TYPE_MISMATCHES_SQL = """
SELECT upper(acct_id) AS acct_id, practice_id, upper(guar_id) AS guar_id, guar_type, 'P' AS expected_type
FROM accounts WHERE guar_type = 'E' AND upper(guar_id) IN (SELECT upper(person_id) FROM person)
UNION ALL
SELECT upper(acct_id), practice_id, upper(guar_id), guar_type, 'E'
FROM accounts WHERE guar_type = 'P' AND upper(guar_id) IN (SELECT upper(employer_id) FROM employer_mstr)
"""


def orphan_charges(db: Tables) -> DataFrame:
    """Charge lines with no source (no_source) or naming no visit (unknown_visit)."""
    charges = db.charges.select(
        norm_guid("charge_id").alias("charge_id"),
        norm_guid("source_id").alias("source_id"),
        "practice_id",
        "amt",
        "create_timestamp",
    ).distinct()
    visits = db.patient_encounter.select(norm_guid("enc_id").alias("v_enc_id"))
    no_source = charges.where(F.col("source_id").isNull()).withColumn("reason", F.lit("no_source"))
    unknown = (
        charges.where(F.col("source_id").isNotNull())
        .join(visits, F.col("source_id") == visits.v_enc_id, "left_anti")
        .withColumn("reason", F.lit("unknown_visit"))
    )
    return no_source.unionByName(unknown)


ORPHAN_CHARGES_SQL = """
SELECT DISTINCT upper(charge_id) AS charge_id, upper(source_id) AS source_id, practice_id, amt, create_timestamp,
       CASE WHEN source_id IS NULL THEN 'no_source' ELSE 'unknown_visit' END AS reason
FROM charges c
WHERE source_id IS NULL OR upper(source_id) NOT IN (SELECT upper(enc_id) FROM patient_encounter)
"""


def encounters_without_balance(db: Tables) -> DataFrame:
    """Visits with no balance row at all (a row with NULL balance still counts as a row)."""
    visits = db.patient_encounter.select(
        norm_guid("enc_id").alias("enc_id"), "practice_id", "enc_status", "create_timestamp"
    )
    bal = db.vw_enc_balance.select(norm_guid("enc_id").alias("b_enc_id"))
    return visits.join(bal, visits.enc_id == bal.b_enc_id, "left_anti")


ENCOUNTERS_WITHOUT_BALANCE_SQL = """
SELECT upper(enc_id) AS enc_id, practice_id, enc_status, create_timestamp FROM patient_encounter
WHERE upper(enc_id) NOT IN (SELECT upper(enc_id) FROM vw_enc_balance)
"""
