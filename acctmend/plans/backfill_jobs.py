"""Backfill jobs: preview, load, drain, rehearse, strict and downward-numbered loads."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import guid_sort_key, guid_sort_key_sql, norm_guid
from acctmend.operators import backfill as bf
from acctmend.operators import gaps
from acctmend.operators.common import counter_key
from acctmend.operators.counters import advance_counters
from acctmend.operators.numbering import in_ranges, number_rows
from acctmend.plans.defaults import default_as_of, overloaded_employers, sql_params
from acctmend.plans.store import BLOCKED_PATIENTS, BillingStore, numbers_above_counters, validate_plan
from acctmend.sources import Tables
from acctmend.sources.fs import shared_work_dir
from acctmend.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_ROW, PLAN_COLUMNS, PLAN_ROW


def _resolve(db: Tables, as_of, employer_ids, need_employers: bool):
    as_of = as_of if as_of is not None else default_as_of(db)
    if need_employers and employer_ids is None:
        employer_ids = overloaded_employers(db)
    return as_of, employer_ids


def _store(spark: SparkSession, root: str, state: str | None, label: str) -> BillingStore:
    return BillingStore(spark, root, state or shared_work_dir(spark, label))


def empty_plan(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PLAN_ROW)


def empty_accounts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ACCOUNT_ROW)


# ----- previews ---------------------------------------------------------------


def backfill_missing_preview(spark: SparkSession, root: str, limit: int | None = 100, as_of=None) -> DataFrame:
    """Accounts a missing-guarantor backfill of ``limit`` rows would create; writes nothing."""
    db = Tables.load(spark, root)
    as_of, _ = _resolve(db, as_of, None, False)
    return bf.preview_backfill(db, "missing", limit, as_of=as_of)


def backfill_missing_unlimited_preview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The whole missing-guarantor backlog as plan rows; writes nothing."""
    return backfill_missing_preview(spark, root, limit=None, as_of=as_of)


def backfill_employer_preview(
    spark: SparkSession, root: str, limit: int | None = 100, as_of=None, employer_ids: Iterable[str] | None = None
) -> DataFrame:
    """Patient accounts an employer-mode backfill of ``limit`` rows would create; writes nothing."""
    db = Tables.load(spark, root)
    as_of, employer_ids = _resolve(db, as_of, employer_ids, True)
    return bf.preview_backfill(db, "employer", limit, as_of=as_of, employer_ids=employer_ids)


def _limit_clause(limit: int | None) -> str:
    return "" if limit is None else f"LIMIT {int(limit)}"


def _plan_sql(candidates_sql: str, limit: int | None) -> str:
    return bf.PLAN_SQL.format(candidates=candidates_sql, limit_clause=_limit_clause(limit), as_of="{as_of}")


MISSING_PLAN_SQL = _plan_sql(gaps.MISSING_GUARANTORS_SQL, 100)
MISSING_UNLIMITED_PLAN_SQL = _plan_sql(gaps.MISSING_GUARANTORS_SQL, None)
EMPLOYER_PLAN_SQL = _plan_sql(gaps.PATIENTS_WITHOUT_ACCOUNT_SQL, 100)
EMPLOYER_UNLIMITED_PLAN_SQL = _plan_sql(gaps.PATIENTS_WITHOUT_ACCOUNT_SQL, None)


def default_sql(text: str, **extra: object) -> str:
    """Fill a SQL text's placeholders with the default run parameters."""
    return text.format(**sql_params(**extra))


# ----- loads ------------------------------------------------------------------


def _load(store: BillingStore, build, kind: str) -> DataFrame:
    """Run one load on the store; the accepted plan rows, or a typed empty frame."""
    accepted = store.load(build, kind=kind)
    return accepted if accepted is not None else empty_plan(store.spark)


def load_backfill(
    store: BillingStore,
    mode: str = "missing",
    limit: int | None = 100,
    *,
    as_of=None,
    employer_ids: Iterable[str] | None = None,
    exclude_practices: Iterable[str] = (),
    kind: str | None = None,
) -> DataFrame:
    """Plan on the store's current tables, stage, validate, append and advance counters.

    Returns the accepted plan rows (18 columns).  A restart finishes and returns
    the plan that the same job (``kind``, by default the mode) staged before it stopped.
    """
    if mode not in bf.MODES:
        raise ValueError(f"unknown backfill mode {mode!r}; expected one of {bf.MODES}")
    excluded = sorted(set(exclude_practices))

    def build(db: Tables) -> DataFrame:
        when, ids = _resolve(db, as_of, employer_ids, mode == "employer")
        candidates = bf.candidates_for(db, mode, ids)
        if excluded:
            candidates = candidates.where(~F.col("practice_id").isin(excluded))
        return bf.loadable_plan(candidates, db.system_counters, when, limit=limit)

    return _load(store, build, kind or mode)


def backfill_missing_load(
    spark: SparkSession, root: str, limit: int | None = 100, as_of=None, state: str | None = None
) -> DataFrame:
    """Create accounts for third-party guarantors without any account; returns the appended rows."""
    store = _store(spark, root, state, "missing-load")
    return bf.account_rows(load_backfill(store, "missing", limit, as_of=as_of))


def backfill_employer_load(
    spark: SparkSession,
    root: str,
    limit: int | None = 100,
    as_of=None,
    employer_ids: Iterable[str] | None = None,
    state: str | None = None,
) -> DataFrame:
    """Create patient accounts for zero-balance visits billed to overloaded employers."""
    store = _store(spark, root, state, "employer-load")
    return bf.account_rows(load_backfill(store, "employer", limit, as_of=as_of, employer_ids=employer_ids))


def run_backfill(
    spark: SparkSession,
    root: str,
    mode: str = "missing",
    load: bool = False,
    limit: int | None = 100,
    as_of=None,
    employer_ids: Iterable[str] | None = None,
    state: str | None = None,
) -> DataFrame:
    """The backfill procedure's single entry point: mode, preview or load, row limit.

    An unknown mode fails before anything is read or written.  A preview writes
    nothing; a load returns the 18-column plan rows it appended.
    """
    if mode not in bf.MODES:
        raise ValueError(f"unknown backfill mode {mode!r}; expected one of {bf.MODES}")
    if not load:
        db = Tables.load(spark, root)
        when, ids = _resolve(db, as_of, employer_ids, mode == "employer")
        return bf.preview_backfill(db, mode, limit, as_of=when, employer_ids=ids)
    store = _store(spark, root, state, f"{mode}-run")
    return load_backfill(store, mode, limit, as_of=as_of, employer_ids=employer_ids)


def backfill_strict_load(spark: SparkSession, root: str, as_of=None, state: str | None = None) -> DataFrame:
    """One account per visit guarantor lacking one of the same practice and type, keeping enterprise and site."""
    store = _store(spark, root, state, "strict-load")

    def build(db: Tables) -> DataFrame:
        when = as_of if as_of is not None else default_as_of(db)
        return bf.strict_plan(db, when)

    return bf.account_rows(_load(store, build, "strict"))


def rejected_practices(db: Tables, plan: DataFrame) -> list[str]:
    """Practices that a load of the plan on these tables would reject (a practice-sized list)."""
    _, rejected = validate_plan(plan, db.accounts, db.system_counters)
    return sorted(r.practice_id for r in rejected.where("practice_id IS NOT NULL").select("practice_id").distinct().collect())


def drain_backfill_batches(
    spark: SparkSession,
    root: str,
    mode: str = "missing",
    k: int = 100,
    as_of=None,
    employer_ids: Iterable[str] | None = None,
    state: str | None = None,
) -> DataFrame:
    """Load batches of k until no candidate is left; return every account appended.

    Candidates are looked for once, in GUID order, without the practices that a
    whole-backlog load would reject.  Each round takes the next k after the last
    guarantor loaded, who has an account from then on.  A restarted drain finishes the
    interrupted round and carries on with its own parameters.
    """
    if mode not in bf.MODES:
        raise ValueError(f"unknown backfill mode {mode!r}; expected one of {bf.MODES}")
    store = _store(spark, root, state, f"{mode}-drain")
    kind = f"{mode}-drain"

    def settings() -> dict:
        db = store.tables()
        when, ids = _resolve(db, as_of, employer_ids, mode == "employer")
        path = store.note(f"work/{kind}-{uuid.uuid4().hex[:12]}")
        found = bf.candidates_for(db, mode, ids).where(F.col("guar_type").isNotNull())
        plan = bf.number_stored(bf.stored_candidates(found, path=path), db.system_counters, when, None)
        return {
            "as_of": dt.datetime.fromisoformat(str(when)).isoformat(sep=" "),
            "candidates": path,
            "excluded": rejected_practices(db, plan),
        }

    saved = store.job_settings(kind, settings)
    when = dt.datetime.fromisoformat(saved["as_of"])
    candidates = spark.read.parquet(saved["candidates"])
    candidates = candidates.where(F.col("practice_id").isNotNull() & ~F.col("practice_id").isin(saved["excluded"]))

    def next_batch(db: Tables) -> DataFrame:
        left, last_round = candidates, store.latest(kind)
        if last_round > saved["after"]:
            last = store.staged_plan(last_round).agg(F.max(guid_sort_key("guar_id"))).first()[0]
            left = candidates.where(F.col("_guid_key") > last)
        return bf.number_stored(left, db.system_counters, when, k)

    while store.load(next_batch, kind=kind) is not None:
        pass
    store.end_job(kind)  # the next drain on this state takes its own parameters
    appended = store.appended_accounts()
    return appended if appended is not None else empty_accounts(spark)


def rehearse_backfill(
    spark: SparkSession,
    root: str,
    limit: int | None = 100,
    as_of=None,
    state: str | None = None,
    mode: str = "missing",
    employer_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Apply the previewed plan to copies of accounts and counters; show touched counters.

    The copies are written under the state folder; the real tables are never
    touched.  One row per account counter the plan touches; a repeated counter
    cannot be planned from and gives none.
    """
    db = Tables.load(spark, root)
    when, ids = _resolve(db, as_of, employer_ids, mode == "employer")
    plan = bf.preview_backfill(db, mode, limit, as_of=when, employer_ids=ids)
    folder = (state or shared_work_dir(spark, "rehearsal")).rstrip("/")
    plan.write.mode("overwrite").parquet(f"{folder}/plan")
    staged = spark.read.parquet(f"{folder}/plan")
    db.accounts.select(*ACCOUNT_COLUMNS).unionByName(bf.account_rows(staged)).write.mode("overwrite").parquet(
        f"{folder}/accounts"
    )
    advance_counters(db.system_counters, staged).write.mode("overwrite").parquet(f"{folder}/system_counters")
    after = spark.read.parquet(f"{folder}/system_counters")
    touched = staged.groupBy(counter_key("practice_id").alias("counter_type")).agg(F.max("rn").alias("max_rn"))
    single = bf.counter_lookup(db.system_counters).where(F.col("acc_counter").isNotNull())
    before = single.select("counter_type", F.col("acc_counter").alias("before"))
    out = before.join(touched, "counter_type").join(
        after.select("counter_type", F.col("last_generated").alias("after")), "counter_type"
    )
    return out.select("counter_type", "before", "after", F.col("max_rn").cast("bigint").alias("max_rn"))


def rehearse_employer_backfill(
    spark: SparkSession, root: str, employer_ids: Iterable[str] | None = None, as_of=None, state: str | None = None
) -> DataFrame:
    """``rehearse_backfill`` of the whole employer-mode plan."""
    return rehearse_backfill(spark, root, None, as_of, state, mode="employer", employer_ids=employer_ids)


def advanced_counters(
    spark: SparkSession, root: str, limit: int | None = 100, as_of=None, state: str | None = None
) -> DataFrame:
    """The counter table after a missing-guarantor load."""
    store = _store(spark, root, state, "advanced-counters")
    load_backfill(store, "missing", limit, as_of=as_of)
    return store.tables().system_counters


def plan_number_conflicts(
    spark: SparkSession, root: str, mode: str = "missing", employer_ids: Iterable[str] | None = None, as_of=None
) -> DataFrame:
    """Plan rows that must not be loaded: no counter, or a number already held in the practice."""
    db = Tables.load(spark, root)
    when, ids = _resolve(db, as_of, employer_ids, mode == "employer")
    plan = bf.preview_backfill(db, mode, None, as_of=when, employer_ids=ids)
    # Planned numbers lie above their counter, so only accounts numbered above it can collide.
    used = numbers_above_counters(db.accounts, db.system_counters).select(
        F.col("practice_id").alias("u_practice_id"), F.col("acct_nbr").alias("u_acct_nbr")
    )
    j = plan.join(used, (plan.practice_id == used.u_practice_id) & (plan.acct_nbr == used.u_acct_nbr), "left")
    reason = F.when(F.col("acc_counter").isNull(), "no_counter").when(F.col("u_practice_id").isNotNull(), "number_in_use")
    return j.select("practice_id", "guar_id", "guar_type", "acct_nbr", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def numbering_sample(
    spark: SparkSession, root: str, practice_below: str = "0009", per_practice: int = 10, k: int = 100, as_of=None
) -> DataFrame:
    """First allocated numbers of low-numbered practices in the whole missing-guarantor plan."""
    return _first_numbers(backfill_missing_unlimited_preview(spark, root, as_of=as_of), practice_below, per_practice, k)


def employer_numbering_sample(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    practice_below: str = "0009",
    per_practice: int = 10,
    k: int = 100,
    as_of=None,
) -> DataFrame:
    """First allocated numbers of low-numbered practices in the whole employer-mode plan."""
    plan = backfill_employer_preview(spark, root, limit=None, as_of=as_of, employer_ids=employer_ids)
    return _first_numbers(plan, practice_below, per_practice, k)


def _first_numbers(plan: DataFrame, practice_below: str, per_practice: int, k: int) -> DataFrame:
    sample = plan.where((F.col("practice_id") < practice_below) & (F.col("rn") <= per_practice))
    order = [F.col("acct_nbr").asc_nulls_first(), F.col("practice_id").asc(), F.col("rn").asc()]
    return sample.orderBy(*order).limit(k).select(
        "practice_id", "acc_counter", "acct_nbr", "rn"
    )


def backfill_blocked_patients(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    practice_id: str = "0001",
    as_of=None,
    min_age_days: int = 180,
    state: str | None = None,
) -> DataFrame:
    """Create a 'P' account for each blocked patient, numbered downwards, and write an audit log.

    With n patients and counter c, the patient ranked rn (GUID order) gets
    c + n - rn + 1 and the counter ends at c + n.  A missing counter or a number
    already used in the practice fails the job before any account is written.
    """
    store = _store(spark, root, state, "blocked-load")

    def build(db: Tables) -> DataFrame:
        when, ids = _resolve(db, as_of, employer_ids, True)
        settled = gaps.settled_encounters(
            db, ids, practice_id, as_of=when, min_age_days=min_age_days, with_person=True
        )
        patients = gaps.blocked_encounters(settled).select("person_id").distinct()
        order = [F.col("_pkey")]
        stored = in_ranges(patients.withColumn("_pkey", guid_sort_key("person_id")), order)
        total = stored.agg(F.count(F.lit(1))).scalar()
        both = number_rows(stored, [], order).withColumn("down", total - F.col("rn") + 1)
        ctr_ = bf.counter_lookup(db.system_counters).where(F.col("counter_type") == f"{practice_id}account")
        rows = both.select(
            F.lit(practice_id).alias("practice_id"),
            F.col("person_id").alias("guar_id"),
            F.lit("P").alias("guar_type"),
            "rn",
            "down",
        )
        # The practice's single counter value, as a scalar subquery (NULL when absent or repeated).
        joined = rows.withColumn("acc_counter", ctr_.select("acc_counter").scalar())
        joined = joined.withColumn("acct_nbr", (F.col("acc_counter") + F.col("down")).cast("decimal(12,0)"))
        return bf.with_account_defaults(joined, when)

    accepted = store.load(build, kind=BLOCKED_PATIENTS)
    if accepted is None:
        return spark.createDataFrame([], "iteration int, person_id string, new_acct string, new_acct_nbr decimal(12,0)")
    return store.side_table(store.latest(BLOCKED_PATIENTS), "audit_log")


# ----- reference SQL of the load jobs -----------------------------------------
# A load appends the plan rows of every practice that passes validation: a
# single counter row, and no new number already held by one of its accounts.


def _accepted_sql(plan_sql: str) -> str:
    return f"""
WITH plan AS ({plan_sql}),
bad AS (
  SELECT DISTINCT p.practice_id FROM plan p
  WHERE p.acc_counter IS NULL
     OR EXISTS (SELECT 1 FROM accounts a WHERE a.practice_id = p.practice_id AND a.acct_nbr = p.acct_nbr))
SELECT * FROM plan p WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.practice_id = p.practice_id)
"""


def _appended_sql(plan_sql: str) -> str:
    cols = ", ".join(ACCOUNT_COLUMNS)
    return f"SELECT {cols} FROM ({_accepted_sql(plan_sql)}) loaded"


# A load numbers only candidates with a guar_type.
_TYPED_SQL = f"SELECT * FROM ({gaps.MISSING_GUARANTORS_SQL}) c WHERE guar_type IS NOT NULL"
_TYPED_PLAN_SQL = _plan_sql(_TYPED_SQL, 100)

MISSING_LOAD_SQL = _appended_sql(_TYPED_PLAN_SQL)
EMPLOYER_LOAD_SQL = _appended_sql(EMPLOYER_PLAN_SQL)
MISSING_UNLIMITED_LOAD_SQL = _appended_sql(_plan_sql(_TYPED_SQL, None))
MISSING_RUN_LOAD_SQL = _accepted_sql(_TYPED_PLAN_SQL)

ADVANCED_COUNTERS_SQL = f"""
WITH loaded AS ({_accepted_sql(_TYPED_PLAN_SQL)}),
top AS (SELECT practice_id || 'account' AS counter_type, max(acct_nbr) AS m FROM loaded GROUP BY 1)
SELECT s.counter_type, CAST(coalesce(t.m, s.last_generated) AS DECIMAL(12,0)) AS last_generated
FROM system_counters s LEFT JOIN top t ON t.counter_type = s.counter_type
"""

_REHEARSAL_SQL = """
WITH plan AS ({plan}),
touched AS (SELECT practice_id || 'account' AS counter_type, max(acct_nbr) AS m, max(rn) AS max_rn
            FROM plan GROUP BY 1)
SELECT s.counter_type, CAST(s.last_generated AS DECIMAL(12,0)) AS before,
       CAST(coalesce(t.m, s.last_generated) AS DECIMAL(12,0)) AS after, CAST(t.max_rn AS BIGINT) AS max_rn
FROM system_counters s JOIN touched t ON t.counter_type = s.counter_type
WHERE t.m IS NOT NULL
"""
REHEARSE_BACKFILL_SQL = _REHEARSAL_SQL.replace("{plan}", MISSING_PLAN_SQL)
REHEARSE_EMPLOYER_BACKFILL_SQL = _REHEARSAL_SQL.replace("{plan}", EMPLOYER_UNLIMITED_PLAN_SQL)

STRICT_PLAN_SQL = (
    """
WITH cand AS (SELECT * FROM ("""
    + gaps.MISSING_ACCOUNTS_STRICT_SQL
    + """) c WHERE guar_id IS NOT NULL AND guar_type IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY practice_id ORDER BY """
    + guid_sort_key_sql("guar_id")
    + """ NULLS FIRST, guar_type NULLS FIRST, site_id NULLS FIRST, enterprise_id NULLS FIRST) AS rn
  FROM cand),
ctr AS (
  SELECT counter_type, CASE WHEN count(*) = 1 THEN max(CAST(last_generated AS DECIMAL(12,0))) END AS acc_counter
  FROM system_counters GROUP BY counter_type),
planned AS (
  SELECT n.enterprise_id, n.practice_id, n.site_id, n.guar_id, n.guar_type, n.rn, c.acc_counter, {as_of} AS t,
         CAST(c.acc_counter + n.rn AS DECIMAL(12,0)) AS acct_nbr
  FROM numbered n LEFT JOIN ctr c ON c.counter_type = n.practice_id || 'account')
SELECT p.enterprise_id, p.practice_id, p.site_id,
  upper(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS acct_id,
  p.acc_counter, p.acct_nbr, p.guar_id, p.guar_type, 'Y' AS print_stmt_ind, 'Y' AS print_invoice_ind,
  CAST(day(p.t) AS SMALLINT) AS stmt_day_of_month, CAST(day(p.t) AS SMALLINT) AS invoice_day_of_month,
  strftime(CAST(p.t AS DATE) + INTERVAL 1 MONTH, '%Y%m%d') AS next_stmt_date,
  strftime(CAST(p.t AS DATE) + INTERVAL 1 MONTH, '%Y%m%d') AS next_invoice_date,
  p.t AS create_timestamp, CAST(1 AS BIGINT) AS created_by, CAST(1 AS BIGINT) AS modified_by, p.rn
FROM (SELECT *, md5(concat_ws('/', practice_id, CAST(acct_nbr AS VARCHAR), guar_id, guar_type, site_id, enterprise_id)) AS h
      FROM planned) p
"""
)

STRICT_LOAD_SQL = _appended_sql(STRICT_PLAN_SQL)

def _plan_conflicts_sql(plan_sql: str) -> str:
    return f"""
WITH plan AS ({plan_sql})
SELECT p.practice_id, p.guar_id, p.guar_type, p.acct_nbr,
       CASE WHEN p.acc_counter IS NULL THEN 'no_counter' ELSE 'number_in_use' END AS reason
FROM plan p
WHERE p.acc_counter IS NULL
   OR EXISTS (SELECT 1 FROM accounts a WHERE a.practice_id = p.practice_id AND a.acct_nbr = p.acct_nbr)
"""


EMPLOYER_PLAN_NUMBER_CONFLICTS_SQL = _plan_conflicts_sql(EMPLOYER_UNLIMITED_PLAN_SQL)

PLAN_NUMBER_CONFLICTS_SQL = f"""
WITH plan AS ({MISSING_UNLIMITED_PLAN_SQL})
SELECT p.practice_id, p.guar_id, p.guar_type, p.acct_nbr,
       CASE WHEN p.acc_counter IS NULL THEN 'no_counter' ELSE 'number_in_use' END AS reason
FROM plan p
WHERE p.acc_counter IS NULL
   OR EXISTS (SELECT 1 FROM accounts a WHERE a.practice_id = p.practice_id AND a.acct_nbr = p.acct_nbr)
"""

# Blocked patients of one practice, numbered downwards from its counter: with
# n patients, the one ranked rn in GUID order gets counter + n - rn + 1.
BLOCKED_AUDIT_SQL = (
    """
WITH settled AS ("""
    + gaps.SETTLED_ENCOUNTERS_SQL.replace(
        "SELECT DISTINCT upper(e.enc_id) AS enc_id,", "SELECT DISTINCT upper(e.person_id) AS person_id, upper(e.enc_id) AS enc_id,"
    )
    + """),
patients AS (SELECT DISTINCT person_id FROM settled WHERE acct_nbr IS NULL),
ranked AS (SELECT person_id, row_number() OVER (ORDER BY """
    + guid_sort_key_sql("person_id")
    + """) AS rn, count(*) OVER () AS n FROM patients),
ctr AS (SELECT CAST(last_generated AS DECIMAL(12,0)) AS c FROM system_counters
        WHERE counter_type = '{practice_id}' || 'account'),
numbered AS (SELECT r.person_id, r.rn, CAST(ctr.c + r.n - r.rn + 1 AS DECIMAL(12,0)) AS acct_nbr FROM ranked r, ctr)
SELECT CAST(rn AS INTEGER) AS iteration, person_id,
  upper(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS new_acct,
  acct_nbr AS new_acct_nbr
FROM (SELECT *, md5(concat_ws('/', '{practice_id}', CAST(acct_nbr AS VARCHAR), person_id, 'P', '000', '00001')) AS h
      FROM numbered) x
"""
)

NUMBERING_SAMPLE_SQL = f"""
SELECT practice_id, acc_counter, acct_nbr, rn FROM ({MISSING_UNLIMITED_PLAN_SQL}) p
WHERE practice_id < '{{practice_below}}' AND rn <= {{per_practice}}
ORDER BY acct_nbr NULLS FIRST, practice_id, rn
LIMIT {{k}}
"""
