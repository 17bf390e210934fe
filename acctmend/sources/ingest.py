"""Ingest of raw extracts: read with the declared schema, normalise once, quarantine bad rows.

Normalising at ingest means later jobs compare ids and codes as plain columns,
which Catalyst can push into Parquet scans.  A row is quarantined with the
first reason that applies and never reaches the output.

Repeated ids are found with a map-side-combined count per id; rows without an
id are set aside before the join back, so a flood of NULL ids cannot pile up
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.functions import is_guid
from acctmend.sources.schemas import ACCOUNT_COLUMNS, PATIENT_ENCOUNTER


def _guid_norm(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def _flag_repeats(df: DataFrame, key: Column) -> DataFrame:
    """Add ``_repeated``: True when another row carries the same (non-NULL) key."""
    keyed = df.withColumn("_key", key)
    with_key = keyed.where(F.col("_key").isNotNull())
    counts = with_key.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    flagged = with_key.join(counts, "_key", "left").withColumn("_repeated", F.col("_n").isNotNull()).drop("_n")
    no_key = keyed.where(F.col("_key").isNull()).withColumn("_repeated", F.lit(False))
    return flagged.unionByName(no_key).drop("_key")


def _first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def _absent_or_malformed(c: str) -> Column:
    return F.col(c).isNull() | ~is_guid(c)


def _malformed(c: str) -> Column:
    return F.col(c).isNotNull() & ~is_guid(c)


def mark_encounters(raw: DataFrame) -> DataFrame:
    """The raw visit rows with ``reason``: NULL for a valid row, else the first problem found."""
    df = _flag_repeats(raw, _guid_norm("enc_id"))
    reason = _first_reason(
        [
            (_absent_or_malformed("enc_id"), "bad_enc_id"),
            (_absent_or_malformed("person_id"), "bad_person_id"),
            (_malformed("location_id"), "bad_location_id"),
            (_malformed("guar_id"), "bad_guar_id"),
            (F.col("guar_id").isNull() != F.col("guar_type").isNull(), "incomplete_guarantor"),
            (F.col("_repeated"), "repeated_enc_id"),
        ]
    )
    return df.select(*raw.columns, reason.alias("reason"))


def normalized_encounters(valid: DataFrame) -> DataFrame:
    """Valid visit rows with GUIDs trimmed and upper-cased, codes right-trimmed, flags upper-cased."""
    cols = []
    for f in PATIENT_ENCOUNTER.fields:
        c = f.name
        if c in ("enc_id", "location_id", "person_id", "guar_id"):
            cols.append(_guid_norm(c).alias(c))
        elif c in ("enterprise_id", "practice_id", "site_id"):
            cols.append(F.rtrim(c).alias(c))
        elif c in ("guar_type", "enc_status", "billable_ind"):
            cols.append(F.upper(F.trim(c)).alias(c))
        else:
            cols.append(F.col(c))
    return valid.select(*cols)


def normalize_encounters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(normalised visits, quarantined visits with a reason)."""
    marked = mark_encounters(raw)
    good = marked.where(F.col("reason").isNull()).drop("reason")
    return normalized_encounters(good), marked.where(F.col("reason").isNotNull())


def mark_accounts(raw: DataFrame) -> DataFrame:
    """The raw account rows with ``reason``: NULL for a valid row, else the first problem found."""
    df = _flag_repeats(raw, _guid_norm("acct_id"))
    reason = _first_reason(
        [
            (_absent_or_malformed("acct_id"), "bad_acct_id"),
            (_absent_or_malformed("guar_id"), "bad_guar_id"),
            (F.col("practice_id").isNull(), "no_practice"),
            (F.col("guar_type").isNull(), "no_guar_type"),
            (F.col("acct_nbr").isNull(), "no_acct_nbr"),
            (F.col("_repeated"), "repeated_acct_id"),
        ]
    )
    return df.select(*raw.columns, reason.alias("reason"))


def normalized_accounts(valid: DataFrame) -> DataFrame:
    """Valid account rows in account-column order, ids and flags upper-cased, codes right-trimmed."""
    cols = []
    for c in ACCOUNT_COLUMNS:
        if c in ("acct_id", "guar_id"):
            cols.append(_guid_norm(c).alias(c))
        elif c in ("enterprise_id", "practice_id", "site_id"):
            cols.append(F.rtrim(c).alias(c))
        elif c in ("guar_type", "print_stmt_ind", "print_invoice_ind"):
            cols.append(F.upper(F.trim(c)).alias(c))
        else:
            cols.append(F.col(c))
    return valid.select(*cols)


def normalize_accounts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(normalised accounts in account-column order, quarantined accounts with a reason)."""
    marked = mark_accounts(raw)
    good = marked.where(F.col("reason").isNull()).drop("reason")
    return normalized_accounts(good), marked.where(F.col("reason").isNotNull())


_GUID_SQL = "'^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$'"

NORMALIZE_ENCOUNTERS_SQL = f"""
WITH rep AS (SELECT upper(trim(enc_id)) AS k FROM patient_encounter WHERE enc_id IS NOT NULL
             GROUP BY 1 HAVING count(*) > 1)
SELECT upper(trim(enc_id)) AS enc_id, enc_nbr, rtrim(enterprise_id) AS enterprise_id, rtrim(practice_id) AS practice_id,
  rtrim(site_id) AS site_id, upper(trim(location_id)) AS location_id, upper(trim(person_id)) AS person_id,
  upper(trim(guar_id)) AS guar_id, upper(trim(guar_type)) AS guar_type, upper(trim(enc_status)) AS enc_status,
  upper(trim(billable_ind)) AS billable_ind, billable_timestamp, create_timestamp
FROM patient_encounter
WHERE enc_id IS NOT NULL AND regexp_matches(trim(enc_id), {_GUID_SQL})
  AND person_id IS NOT NULL AND regexp_matches(trim(person_id), {_GUID_SQL})
  AND (location_id IS NULL OR regexp_matches(trim(location_id), {_GUID_SQL}))
  AND (guar_id IS NULL OR regexp_matches(trim(guar_id), {_GUID_SQL}))
  AND ((guar_id IS NULL) = (guar_type IS NULL))
  AND upper(trim(enc_id)) NOT IN (SELECT k FROM rep)
"""

NORMALIZE_ACCOUNTS_SQL = f"""
WITH rep AS (SELECT upper(trim(acct_id)) AS k FROM accounts WHERE acct_id IS NOT NULL
             GROUP BY 1 HAVING count(*) > 1)
SELECT rtrim(enterprise_id) AS enterprise_id, rtrim(practice_id) AS practice_id, rtrim(site_id) AS site_id,
  upper(trim(acct_id)) AS acct_id, acct_nbr, upper(trim(guar_id)) AS guar_id, upper(trim(guar_type)) AS guar_type,
  upper(trim(print_stmt_ind)) AS print_stmt_ind, upper(trim(print_invoice_ind)) AS print_invoice_ind,
  stmt_day_of_month, invoice_day_of_month, next_stmt_date, next_invoice_date, create_timestamp, created_by, modified_by
FROM accounts
WHERE acct_id IS NOT NULL AND regexp_matches(trim(acct_id), {_GUID_SQL})
  AND guar_id IS NOT NULL AND regexp_matches(trim(guar_id), {_GUID_SQL})
  AND practice_id IS NOT NULL AND guar_type IS NOT NULL AND acct_nbr IS NOT NULL
  AND upper(trim(acct_id)) NOT IN (SELECT k FROM rep)
"""
