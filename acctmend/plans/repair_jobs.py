"""Jobs that write next states: counter repairs and guarantor reassignment.

They keep their output in a ``BillingStore`` (see ``plans.store``): each run
opens a journal entry, writes every output into folders named by it, and marks
it done last, which is when the tables change.  A rerun of an unfinished entry
does all of it again, so an interrupted run leaves no half state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.operators import counters as ctr
from acctmend.operators import gaps, reassign
from acctmend.plans.backfill_jobs import EMPLOYER_UNLIMITED_PLAN_SQL, _accepted_sql, _resolve, _store, load_backfill
from acctmend.plans.store import BillingStore
from acctmend.sources import Tables


REASSIGNMENT = "reassign"


def latest_visit(db: Tables) -> dt.datetime | None:
    """When the latest visit was created: the clock of jobs that look at visits alone."""
    return db.patient_encounter.agg(F.max("create_timestamp")).first()[0]


def repair_counters_by_day(spark: SparkSession, root: str, as_of=None, state: str | None = None) -> DataFrame:
    """Write counters where each practice's counter is its highest number created on the as_of date."""
    store = _store(spark, root, state, "repair-counters")

    def work(seq: int, chosen: dict) -> None:
        db = store.tables()
        store.write_counters(seq, ctr.repair_counters_by_day(db.accounts, db.system_counters, chosen["as_of"]))

    store.run("repair_counters", lambda: {"as_of": str(_resolve(store.tables(), as_of, None, False)[0])}, work)
    return store.tables().system_counters


def resync_practice_counter(
    spark: SparkSession, root: str, practice_id: str = "0001", state: str | None = None
) -> DataFrame:
    """Write counters where one practice's counter equals its highest existing account number."""
    store = _store(spark, root, state, "resync-counter")

    def work(seq: int, chosen: dict) -> None:
        db = store.tables()
        store.write_counters(seq, ctr.resync_counter(db.accounts, db.system_counters, chosen["practice_id"]))

    store.run("resync_counter", lambda: {"practice_id": practice_id}, work)
    return store.tables().system_counters


def reassign_on_store(
    store: BillingStore,
    employer_ids: Iterable[str] | None,
    practice_id: str | None,
    as_of,
    min_age_days: int,
) -> int:
    """Back up the visits to move, put the moved ones in their place, list the blocked visits.

    Only the moved visits are written.  ``practice_id=None`` moves visits of every practice.
    Returns the journal entry, whose side tables are ``backup``, the changed visits as they
    were, and ``blocked``, the blocked visits from the state before the change.
    """

    def settings() -> dict:
        when, ids = _resolve(store.tables(), as_of, employer_ids, True)
        return {"employer_ids": list(ids), "practice_id": practice_id, "as_of": str(when), "min_age_days": min_age_days}

    def work(seq: int, chosen: dict) -> None:
        db = store.tables()
        settled = store.write_side_table(seq, "settled", gaps.settled_encounters(db, **chosen))
        # Only rows passing the settled-visit test can move; the rest of the table is never shuffled.
        movable = settled.where(F.col("acct_nbr").isNotNull()).select(F.col("enc_id").alias("_id")).distinct()
        candidates = db.patient_encounter.where(gaps.settled_visit_filter(**chosen))
        backup = store.write_side_table(
            seq, "backup", candidates.join(movable, norm_guid("enc_id") == movable._id, "left_semi")
        )
        store.write_side_table(seq, "blocked", gaps.blocked_encounters(settled))
        if not backup.isEmpty():
            store.change_rows(seq, "patient_encounter", reassign.billed_to_patient(backup))

    return store.run(REASSIGNMENT, settings, work)


def reassign_settled_encounters(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    practice_id: str | None = "0001",
    as_of=None,
    min_age_days: int = 180,
    state: str | None = None,
) -> DataFrame:
    """Move settled employer visits to patients who hold an account; return those left blocked."""
    store = _store(spark, root, state, "reassign")
    seq = reassign_on_store(store, employer_ids, practice_id, as_of, min_age_days)
    return store.side_table(seq, "blocked").select("enc_id", "practice_id", "enc_nbr", "acct_nbr")


def backfill_then_reassign(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    practice_id: str = "0001",
    as_of=None,
    min_age_days: int = 180,
    state: str | None = None,
) -> DataFrame:
    """Create the missing patient accounts, then move settled visits; return the visits that moved.

    Unless the practice's load was rejected, nothing is left blocked.
    """
    store = _store(spark, root, state, "backfill-reassign")
    when, ids = _resolve(store.tables(), as_of, employer_ids, True)
    load_backfill(store, "employer", None, as_of=when, employer_ids=ids, kind="employer-before-reassignment")
    seq = reassign_on_store(store, ids, practice_id, when, min_age_days)
    return store.side_table(seq, "backup").select(
        norm_guid("enc_id").alias("enc_id"), "practice_id", "enc_nbr", norm_guid("person_id").alias("person_id")
    )


REASSIGN_BLOCKED_SQL = gaps.BLOCKED_ENCOUNTERS_SQL

# Visits that move after the employer backfill: settled visits whose patient
# holds an account once the accepted plan rows are appended.
BACKFILL_THEN_REASSIGN_SQL = f"""
WITH loaded AS ({_accepted_sql(EMPLOYER_UNLIMITED_PLAN_SQL)}),
holders AS (SELECT upper(guar_id) AS g FROM accounts UNION SELECT upper(guar_id) FROM loaded)
SELECT DISTINCT upper(e.enc_id) AS enc_id, e.practice_id, e.enc_nbr, upper(e.person_id) AS person_id
FROM patient_encounter e
WHERE upper(e.guar_id) IN (SELECT employer_id FROM {{employers}})
  AND e.practice_id = '{{practice_id}}'
  AND e.enc_status = 'H'
  AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  AND e.billable_timestamp < {{as_of}} - INTERVAL {{min_age_days}} DAY
  AND upper(e.person_id) IN (SELECT g FROM holders)
"""
