"""Finding guarantors and patients that bill without an account.

Three notions of "has an account" coexist on purpose:

* ``missing_guarantors`` and the employer-gap operators ask whether the id
  holds an account in any practice, of any type;
* ``missing_accounts_strict`` asks for an account of the same practice and type;
* ``settled_encounters`` lists every account number the patient holds anywhere.

Skew: one employer may be guarantor of a third of all visits.  Every operator
here de-duplicates (practice, guarantor) or pre-filters before the join on the
guarantor id, so the hot id reaches the anti join as a handful of rows instead
of millions; the joins on ``enc_id`` are on a unique key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.functions import as_of_literal, norm_guid, to_timestamp_value
from acctmend.operators.common import employer_filter, without_account, zero_balance_visits
from acctmend.sources import Tables
from acctmend.sources.layout import stored_guid


def missing_guarantors(db: Tables) -> DataFrame:
    """Distinct third-party guarantors of visits with no account anywhere.

    Self-guarantors (guar_id = person_id) and visits without a guarantor are
    left out; an account of another practice or type counts as having one.
    Columns: practice_id, guar_id, guar_type.
    """
    visits = db.patient_encounter.where(F.col("guar_id").isNotNull()).select(
        "practice_id",
        norm_guid("guar_id").alias("guar_id"),
        "guar_type",
        norm_guid("person_id").alias("person_id"),
    )
    candidates = visits.where(F.col("guar_id") != F.col("person_id")).select(
        "practice_id", "guar_id", "guar_type"
    ).distinct()
    return without_account(candidates, "guar_id", db.accounts)


MISSING_GUARANTORS_SQL = """
SELECT DISTINCT e.practice_id, upper(e.guar_id) AS guar_id, e.guar_type
FROM patient_encounter e
WHERE e.guar_id IS NOT NULL
  AND upper(e.guar_id) <> upper(e.person_id)
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(a.guar_id) = upper(e.guar_id))
"""


def patients_without_account(db: Tables, employer_ids: Iterable[str]) -> DataFrame:
    """Patients of zero-balance visits billed to the employers, holding no account anywhere.

    One row per (practice_id, patient); the patient becomes the would-be
    guarantor with type 'P'.  No status or age test.
    Columns: practice_id, guar_id, guar_type.
    """
    visits = db.patient_encounter.where(employer_filter(employer_ids)).select(
        stored_guid(db.patient_encounter, "enc_id").alias("enc_key"),
        "practice_id",
        norm_guid("person_id").alias("person_id"),
        norm_guid("guar_id").alias("guar_id"),
    )
    visits = visits.where(F.col("person_id") != F.col("guar_id"))
    zero = zero_balance_visits(db.vw_enc_balance)
    settled = visits.join(zero, visits.enc_key == zero.bal_enc_id, "left_semi")
    patients = settled.select("practice_id", F.col("person_id").alias("guar_id")).distinct()
    missing = without_account(patients, "guar_id", db.accounts)
    return missing.select("practice_id", "guar_id", F.lit("P").alias("guar_type"))


PATIENTS_WITHOUT_ACCOUNT_SQL = """
SELECT DISTINCT e.practice_id, upper(e.person_id) AS guar_id, 'P' AS guar_type
FROM patient_encounter e
WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers})
  AND upper(e.person_id) <> upper(e.guar_id)
  AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(a.guar_id) = upper(e.person_id))
"""


def missing_accounts_strict(db: Tables) -> DataFrame:
    """Visit guarantors lacking an account of the same practice and type.

    Keyed by enterprise and site as well, so one guarantor at two sites gives
    two rows.  Self-guarantors count; a visit without a guarantor never matches
    and gives a row with NULL guar_id and guar_type.
    Columns: enterprise_id, practice_id, site_id, guar_id, guar_type.
    """
    keys = ["enterprise_id", "practice_id", "site_id", "guar_id", "guar_type"]
    visits = db.patient_encounter.select(
        "enterprise_id", "practice_id", "site_id", norm_guid("guar_id").alias("guar_id"), "guar_type"
    ).distinct()
    held = (
        db.accounts.select(
            F.col("practice_id").alias("a_practice_id"),
            norm_guid("guar_id").alias("a_guar_id"),
            F.col("guar_type").alias("a_guar_type"),
        )
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    cond = (
        (visits.practice_id == held.a_practice_id)
        & (visits.guar_id == held.a_guar_id)
        & (visits.guar_type == held.a_guar_type)
    )
    # An outer join plus a NULL test keeps the de-duplication ahead of the join
    # (see ``without_account``); an anti join would be pushed below it.
    return visits.join(held, cond, "left").where(F.col("_held").isNull()).select(*keys)


MISSING_ACCOUNTS_STRICT_SQL = """
SELECT DISTINCT e.enterprise_id, e.practice_id, e.site_id, upper(e.guar_id) AS guar_id, e.guar_type
FROM patient_encounter e
WHERE NOT EXISTS (
  SELECT 1 FROM accounts a
  WHERE a.practice_id = e.practice_id AND upper(a.guar_id) = upper(e.guar_id) AND a.guar_type = e.guar_type)
"""


def settled_visit_filter(
    employer_ids: Iterable[str], practice_id: str | None, as_of: str | dt.datetime, min_age_days: int = 180
) -> Column:
    """Row test for settled-visit candidates: practice, History, employer-billed, billed before the cutoff.

    The cutoff is ``as_of`` minus ``min_age_days`` days, keeping the time of day;
    older means strictly before it.  ``None`` stands for every practice.  All tests
    but that of the employer, whose ids may differ in case, reach the Parquet scan.
    """
    cutoff = to_timestamp_value(as_of) - dt.timedelta(days=min_age_days)
    return (
        (F.lit(True) if practice_id is None else F.col("practice_id") == practice_id)
        & (F.col("enc_status") == "H")
        & (F.col("billable_timestamp") < as_of_literal(cutoff))
        & employer_filter(employer_ids)
    )


def settled_visits(
    db: Tables,
    employer_ids: Iterable[str],
    practice_id: str | None,
    as_of: str | dt.datetime,
    min_age_days: int = 180,
) -> DataFrame:
    """Old, fully paid History visits of one practice (or all) billed to the employers.

    Rows passing ``settled_visit_filter`` with a zero balance.  Columns: enc_id,
    practice_id, enc_nbr, person_id (upper case ids).
    """
    visits = db.patient_encounter.where(settled_visit_filter(employer_ids, practice_id, as_of, min_age_days)).select(
        stored_guid(db.patient_encounter, "enc_id").alias("enc_id"),
        "practice_id",
        "enc_nbr",
        norm_guid("person_id").alias("person_id"),
    )
    zero = zero_balance_visits(db.vw_enc_balance)
    return visits.join(zero, visits.enc_id == zero.bal_enc_id, "left_semi")


def settled_encounters(
    db: Tables,
    employer_ids: Iterable[str],
    practice_id: str | None = "0001",
    *,
    as_of: str | dt.datetime,
    min_age_days: int = 180,
    with_person: bool = False,
) -> DataFrame:
    """Settled employer visits with each account number their patient holds anywhere.

    One row per distinct (visit, account number); a visit whose patient holds no
    account gives one row with NULL acct_nbr.  Columns: enc_id, practice_id,
    enc_nbr, acct_nbr (and person_id when ``with_person``).
    """
    visits = settled_visits(db, employer_ids, practice_id, as_of, min_age_days)
    numbers = db.accounts.select(norm_guid("guar_id").alias("holder_id"), "acct_nbr").distinct()
    joined = visits.join(numbers, visits.person_id == numbers.holder_id, "left")
    cols = ["enc_id", "practice_id", "enc_nbr", "acct_nbr"] + (["person_id"] if with_person else [])
    return joined.select(*cols).distinct()


SETTLED_ENCOUNTERS_SQL = """
SELECT DISTINCT upper(e.enc_id) AS enc_id, e.practice_id, e.enc_nbr, a.acct_nbr
FROM patient_encounter e
LEFT JOIN accounts a ON upper(a.guar_id) = upper(e.person_id)
WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers})
  AND e.practice_id = '{practice_id}'
  AND e.enc_status = 'H'
  AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  AND e.billable_timestamp < {as_of} - INTERVAL {min_age_days} DAY
"""


def blocked_encounters(settled: DataFrame) -> DataFrame:
    """Settled visits whose patient holds no account anywhere (their row has NULL acct_nbr).

    Such a visit has exactly one settled row, so filtering equals the semi join
    of the visit ids that have a NULL row.
    """
    return settled.where(F.col("acct_nbr").isNull())


BLOCKED_ENCOUNTERS_SQL = f"""
SELECT * FROM ({SETTLED_ENCOUNTERS_SQL}) s WHERE s.acct_nbr IS NULL
"""
