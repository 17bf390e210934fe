"""Undoing what earlier jobs did: a load of accounts, a reassignment of visits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.operators.backfill import counter_lookup
from acctmend.operators.common import counter_key
from acctmend.operators.counters import highest_numbers, set_counters
from acctmend.plans.backfill_jobs import _store
from acctmend.plans.repair_jobs import REASSIGNMENT, latest_visit, reassign_on_store

ADMINISTRATOR = 1


def roll_back_account_load(
    spark: SparkSession, root: str, load_date: dt.date | str | None = None, state: str | None = None
) -> DataFrame:
    """Remove the accounts that the administrator created on ``load_date``, and set their practices' counters back.

    ``load_date`` defaults to the latest day with such accounts.  Each counter becomes the
    highest number left in its practice, even if that is higher than before; it stays where
    no account is left.  The removed accounts are saved first.  Returns, per practice that
    lost accounts, how many it lost and its counter before and after; no rows, and nothing
    written, if there are no such accounts.
    """
    store = _store(spark, root, state, "roll-back-load")
    created = F.to_date("create_timestamp")

    def settings() -> dict | None:
        loads = store.tables().accounts.where(F.col("created_by") == ADMINISTRATOR)
        if load_date is not None:
            loads = loads.where(created == F.lit(str(load_date)[:10]).cast("date"))
        day = loads.agg(F.max(created)).first()[0]
        return None if day is None else {"load_date": day.isoformat()}

    def work(seq: int, chosen: dict) -> None:
        db = store.tables()
        loaded = (F.col("created_by") == ADMINISTRATOR) & (created == F.lit(chosen["load_date"]).cast("date"))
        removed = store.write_side_table(seq, "removed", db.accounts.where(loaded))
        store.remove_rows(seq, "accounts", removed)
        lost = removed.groupBy("practice_id").agg(F.count(F.lit(1)).alias("removed"))
        left = db.accounts.where(~F.coalesce(loaded, F.lit(False))).join(lost, "practice_id", "left_semi")
        counters = store.write_counters(seq, set_counters(db.system_counters, highest_numbers(left)))
        values = lambda table, name: counter_lookup(table).select(F.col("counter_type").alias(f"{name}_type"), F.col("acc_counter").alias(name))
        report = lost.join(values(db.system_counters, "before"), counter_key("practice_id") == F.col("before_type"), "left")
        report = report.join(values(counters, "after"), counter_key("practice_id") == F.col("after_type"), "left")
        store.write_side_table(seq, "report", report.select("practice_id", "removed", "before", "after"))

    seq = store.run("roll_back_load", settings, work)
    if seq is None:
        return spark.createDataFrame([], "practice_id string, removed bigint, before decimal(12,0), after decimal(12,0)")
    return store.side_table(seq, "report")


ROLL_BACK_ACCOUNT_LOAD_SQL = """
WITH loads AS (SELECT *, created_by = 1 AND CAST(create_timestamp AS DATE) =
    (SELECT max(CAST(create_timestamp AS DATE)) FROM accounts WHERE created_by = 1) AS loaded FROM accounts),
left_over AS (SELECT practice_id, max(acct_nbr) AS top FROM loads WHERE loaded IS NOT TRUE GROUP BY 1)
SELECT l.practice_id, l.removed, c.last_generated AS before, CASE WHEN c.counter_type IS NOT NULL
    THEN coalesce(o.top, c.last_generated) END AS after
FROM (SELECT practice_id, count(*) AS removed FROM loads WHERE loaded GROUP BY 1) l
LEFT JOIN system_counters c ON c.counter_type = l.practice_id || 'account'
LEFT JOIN left_over o ON o.practice_id = l.practice_id
"""


def undo_reassignment(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    employer_ids: Iterable[str] | None = None,
    as_of=None,
    min_age_days: int = 180,
) -> DataFrame:
    """Give the visits that the latest reassignment in ``state`` moved back to their former guarantors.

    A visit whose guarantor was changed again since stays as it is; the others get their
    guarantor exactly as it was stored.  Without ``state``, settled visits of every practice
    are first reassigned in a fresh one.  Returns one row per moved visit, with its guarantor
    after the undo and whether the undo gave it back.
    """
    store = _store(spark, root, state, "undo-reassignment")
    if state is None:
        reassign_on_store(store, employer_ids, None, as_of or latest_visit(store.tables()), min_age_days)

    def settings() -> dict | None:
        undone = store.latest(REASSIGNMENT)
        return {"undone": undone} if undone else None

    def work(seq: int, chosen: dict) -> None:
        backup = store.side_table(chosen["undone"], "backup")
        former = backup.select(norm_guid("enc_id").alias("_id"), F.col("guar_id").alias("_guar_id"), F.col("guar_type").alias("_guar_type"))
        visits = store.tables().patient_encounter
        untouched = F.coalesce((norm_guid("guar_id") == norm_guid("person_id")) & (F.col("guar_type") == "P"), F.lit(False))
        moved = visits.join(former, norm_guid("enc_id") == former._id).withColumn("restored", untouched)
        given_back = {c: F.when(F.col("restored"), F.col(f"_{c}")).otherwise(F.col(c)) for c in ("guar_id", "guar_type")}
        report = store.write_side_table(seq, "report", moved.withColumns(given_back).select(*visits.columns, "restored"))
        restored = report.where("restored").drop("restored")
        if not restored.isEmpty():
            store.change_rows(seq, "patient_encounter", restored)

    seq = store.run("undo_reassignment", settings, work)
    columns = ("enc_id", "practice_id", "guar_id", "guar_type")
    if seq is None:
        return store.tables().patient_encounter.select(*columns, F.lit(True).alias("restored")).limit(0)
    return store.side_table(seq, "report").select(*columns, "restored")


UNDO_REASSIGNMENT_SQL = """
SELECT e.enc_id, e.practice_id, e.guar_id, e.guar_type, true AS restored FROM patient_encounter e
WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers}) AND e.enc_status = 'H'
  AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  AND e.billable_timestamp < (SELECT max(create_timestamp) FROM patient_encounter) - INTERVAL {min_age_days} DAY
  AND upper(e.person_id) IN (SELECT upper(guar_id) FROM accounts)
"""
