"""Planning new accounts: candidates, ordered batch, per-practice numbers, defaults.

A plan row is an account row plus ``acc_counter`` (the practice's counter the
number was drawn from) and ``rn`` (its rank in the practice).  Plans are pure
DataFrames; ``acctmend.plans.store`` stages and loads them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.functions import (
    as_of_literal,
    day_of_month,
    guid_sort_key,
    guid_sort_key_sql,
    hashed_guid,
    plus_one_month_yyyymmdd,
)
from acctmend.operators import gaps
from acctmend.operators.common import counter_key
from acctmend.operators.numbering import RANGE, in_drawn_ranges, in_ranges, number_rows, take_batch
from acctmend.sources import Tables
from acctmend.sources.schemas import ACCOUNT_COLUMNS, PLAN_COLUMNS

MODES = ("missing", "employer")


def counter_lookup(counters: DataFrame) -> DataFrame:
    """One row per counter type: its value when the type occurs once, else NULL.

    Columns: counter_type, counter_rows, acc_counter.  A repeated counter must
    never number anything, so it reads as absent.
    """
    return counters.groupBy("counter_type").agg(
        F.count(F.lit(1)).alias("counter_rows"),
        F.max(F.col("last_generated").cast("decimal(12,0)")).alias("_value"),
    ).select(
        "counter_type",
        "counter_rows",
        F.when(F.col("counter_rows") == 1, F.col("_value")).alias("acc_counter"),
    )


def with_account_defaults(
    df: DataFrame, as_of: str | dt.datetime, keep_site: bool = False, random_ids: bool = False
) -> DataFrame:
    """Complete planned rows into the 18 plan columns.

    Sets enterprise 00001 and site 000 (unless ``keep_site``), both print flags
    Y, both day-of-month fields to the day of ``as_of``, both next dates to one
    month on (clamped, yyyyMMdd), creation time ``as_of``, creator and modifier
    1 (the administrator), and a hashed GUID as the account id.  With
    ``random_ids`` the id is a random upper-case UUID instead; it changes each
    time the plan is computed, so it is fixed only once the plan is staged.
    """
    ent = F.col("enterprise_id") if keep_site else F.lit("00001")
    site = F.col("site_id") if keep_site else F.lit("000")
    out = df.select(
        ent.alias("enterprise_id"),
        "practice_id",
        site.alias("site_id"),
        "guar_id",
        "guar_type",
        "acc_counter",
        "acct_nbr",
        "rn",
    )
    next_date = plus_one_month_yyyymmdd(as_of)
    dom = day_of_month(as_of)
    out = out.withColumns(
        {
            "acct_id": F.upper(F.expr("uuid()"))
            if random_ids
            else hashed_guid("practice_id", "acct_nbr", "guar_id", "guar_type", "site_id", "enterprise_id"),
            "print_stmt_ind": F.lit("Y"),
            "print_invoice_ind": F.lit("Y"),
            "stmt_day_of_month": dom,
            "invoice_day_of_month": dom,
            "next_stmt_date": next_date,
            "next_invoice_date": next_date,
            "create_timestamp": as_of_literal(as_of),
            "created_by": F.lit(1).cast("bigint"),
            "modified_by": F.lit(1).cast("bigint"),
        }
    )
    return out.select(*PLAN_COLUMNS)


def _order(keep_site: bool) -> list[Column]:
    """GUID order, then practice and type; with ``keep_site`` also site and enterprise."""
    ties = ("practice_id", "guar_type") + (("site_id", "enterprise_id") if keep_site else ())
    return [F.col("_guid_key"), *[F.col(c) for c in ties]]


def stored_candidates(candidates: DataFrame, keep_site: bool = False, path: str | None = None) -> DataFrame:
    """Candidates stored in the order in which they get numbers, with their ``_guid_key``."""
    return in_ranges(candidates.withColumn("_guid_key", guid_sort_key("guar_id")), _order(keep_site), path)


def _numbered(
    batch: DataFrame, counters: DataFrame, as_of: str | dt.datetime, keep_site: bool, random_ids: bool = False
) -> DataFrame:
    """Number the rows of a batch, dealt into ranges, per practice, and add the defaults."""
    numbered = number_rows(batch, ["practice_id"], _order(keep_site))
    ctr = counter_lookup(counters).select("counter_type", "acc_counter")
    # The counter table holds a few rows per practice; let the planner's size check pick the join.
    joined = numbered.join(ctr, counter_key("practice_id") == ctr.counter_type, "left")
    joined = joined.withColumn("acct_nbr", (F.col("acc_counter") + F.col("rn")).cast("decimal(12,0)"))
    return with_account_defaults(joined, as_of, keep_site=keep_site, random_ids=random_ids)


def number_stored(
    stored: DataFrame, counters: DataFrame, as_of: str | dt.datetime, limit: int | None, keep_site: bool = False
) -> DataFrame:
    """``number_plan`` for all or some of the rows of ``stored_candidates``."""
    return _numbered(take_batch(stored, _order(keep_site), limit), counters, as_of, keep_site)


def number_plan(
    candidates: DataFrame,
    counters: DataFrame,
    as_of: str | dt.datetime,
    *,
    limit: int | None,
    keep_site: bool = False,
    random_ids: bool = False,
) -> DataFrame:
    """Order candidates by GUID, cut the batch, number per practice, add defaults.

    The batch keeps the first ``limit`` candidates by (GUID order, practice_id,
    guar_type); ``rn`` counts from 1 per practice in the same order, with ``keep_site``
    also by site and enterprise; ``acct_nbr`` = counter + rn, NULL when the practice
    has no single counter.  Writes nothing: a limited batch is each task's first
    ``limit`` rows merged, and the whole backlog is numbered in ranges of drawn keys.
    """
    keyed = candidates.withColumn("_guid_key", guid_sort_key("guar_id"))
    if limit is None:
        batch = in_drawn_ranges(keyed, "_guid_key")
    elif limit < 0:
        raise ValueError("limit must be non-negative")
    else:
        first = keyed.orderBy(*[c.asc_nulls_first() for c in _order(keep_site)]).limit(limit)
        batch = first.withColumn(RANGE, F.lit(0))
    return _numbered(batch, counters, as_of, keep_site, random_ids)


def loadable_plan(
    candidates: DataFrame, counters: DataFrame, as_of: str | dt.datetime, *, limit: int | None, keep_site: bool = False
) -> DataFrame:
    """``number_plan`` for a load: candidates without ``guar_type`` stay unnumbered, for the rejected output.

    They take no place in the limit or the numbering.
    """
    stored = stored_candidates(candidates, keep_site)
    numbered = number_stored(stored.where(F.col("guar_type").isNotNull()), counters, as_of, limit, keep_site)
    none = {"acc_counter": F.lit(None).cast("decimal(12,0)"), "acct_nbr": F.lit(None).cast("decimal(12,0)"), "rn": F.lit(None).cast("bigint")}
    untyped = stored.where(F.col("guar_type").isNull()).withColumns(none)
    return numbered.unionByName(with_account_defaults(untyped, as_of, keep_site=keep_site))


def candidates_for(db: Tables, mode: str, employer_ids: Iterable[str] | None) -> DataFrame:
    if mode == "missing":
        return gaps.missing_guarantors(db)
    if mode == "employer":
        if employer_ids is None:
            raise ValueError("employer mode needs employer_ids")
        return gaps.patients_without_account(db, employer_ids)
    raise ValueError(f"unknown backfill mode {mode!r}; expected one of {MODES}")


def preview_backfill(
    db: Tables,
    mode: str = "missing",
    limit: int | None = 100,
    *,
    as_of: str | dt.datetime,
    employer_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Rows a backfill would create, with acc_counter and rn; writes nothing.

    ``missing`` plans third-party guarantors without any account;
    ``employer`` plans patients of zero-balance visits billed to the employers.
    ``limit=None`` plans the whole backlog.  An unknown mode raises before any
    table is read.
    """
    if mode not in MODES:
        raise ValueError(f"unknown backfill mode {mode!r}; expected one of {MODES}")
    candidates = candidates_for(db, mode, employer_ids)
    return number_plan(candidates, db.system_counters, as_of, limit=limit)


def strict_plan(db: Tables, as_of: str | dt.datetime) -> DataFrame:
    """One account per visit guarantor lacking one of the same practice and type.

    Keeps the visit's enterprise and site; numbered per practice by (GUID order,
    guar_type, site_id, enterprise_id).  A visit without a guarantor plans nothing.
    """
    candidates = gaps.missing_accounts_strict(db).where(F.col("guar_id").isNotNull())
    return loadable_plan(candidates, db.system_counters, as_of, limit=None, keep_site=True)


def account_rows(plan: DataFrame) -> DataFrame:
    """The 16 account columns of plan rows."""
    return plan.select(*ACCOUNT_COLUMNS)


# Plan rows in SQL: {candidates} is a query of (practice_id, guar_id, guar_type),
# {limit_clause} an optional LIMIT, {as_of} a timestamp expression.
PLAN_SQL = (
    """
WITH cand AS ({candidates}),
batch AS (
  SELECT *, """
    + guid_sort_key_sql("guar_id")
    + """ AS gkey FROM cand
  ORDER BY gkey NULLS FIRST, practice_id NULLS FIRST, guar_type NULLS FIRST {limit_clause}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY practice_id ORDER BY gkey NULLS FIRST, guar_type NULLS FIRST) AS rn
  FROM batch),
ctr AS (
  SELECT counter_type, CASE WHEN count(*) = 1 THEN max(CAST(last_generated AS DECIMAL(12,0))) END AS acc_counter
  FROM system_counters GROUP BY counter_type),
planned AS (
  SELECT n.practice_id, n.guar_id, n.guar_type, n.rn, c.acc_counter, {as_of} AS t,
         CAST(c.acc_counter + n.rn AS DECIMAL(12,0)) AS acct_nbr
  FROM numbered n LEFT JOIN ctr c ON c.counter_type = n.practice_id || 'account')
SELECT '00001' AS enterprise_id, p.practice_id, '000' AS site_id,
  upper(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS acct_id,
  p.acc_counter, p.acct_nbr, p.guar_id, p.guar_type, 'Y' AS print_stmt_ind, 'Y' AS print_invoice_ind,
  CAST(day(p.t) AS SMALLINT) AS stmt_day_of_month, CAST(day(p.t) AS SMALLINT) AS invoice_day_of_month,
  strftime(CAST(p.t AS DATE) + INTERVAL 1 MONTH, '%Y%m%d') AS next_stmt_date,
  strftime(CAST(p.t AS DATE) + INTERVAL 1 MONTH, '%Y%m%d') AS next_invoice_date,
  p.t AS create_timestamp, CAST(1 AS BIGINT) AS created_by, CAST(1 AS BIGINT) AS modified_by, p.rn
FROM (SELECT *, md5(concat_ws('/', practice_id, CAST(acct_nbr AS VARCHAR), guar_id, guar_type, '000', '00001')) AS h
      FROM planned) p
"""
)
