"""The whole repair over every practice, and the list of what it would change."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.plans.backfill_jobs import EMPLOYER_UNLIMITED_PLAN_SQL, _appended_sql, _resolve, _store, load_backfill
from acctmend.plans.repair_jobs import REASSIGNMENT, latest_visit, reassign_on_store
from acctmend.plans.store import BillingStore
from acctmend.sources.schemas import ACCOUNT_COLUMNS

JOB = "whole-repair"
#: The steps that create accounts, with the mode of each and the name of its count.
LOADS = {f"{JOB}-guarantors": ("missing", "guarantor_accounts"), f"{JOB}-patients": ("employer", "patient_accounts")}
COUNTS = ("guarantor_accounts", "patient_accounts", "rejected", "moved", "blocked")


def _repair(store: BillingStore, employer_ids: Iterable[str] | None, as_of, min_age_days: int) -> dict[str, int]:
    """Run the steps that are not done yet; the journal entry of each, 0 where it had nothing to do."""

    def settings() -> dict:
        when, ids = _resolve(store.tables(), as_of, employer_ids, True)
        return {"employer_ids": list(ids), "as_of": dt.datetime.fromisoformat(str(when)).isoformat(sep=" "), "min_age_days": min_age_days}

    chosen = store.job_settings(JOB, settings)
    entry = lambda step: seq if (seq := store.latest(step)) > chosen["after"] else 0
    for step, (mode, _) in LOADS.items():
        if not entry(step):
            load_backfill(store, mode, None, as_of=dt.datetime.fromisoformat(chosen["as_of"]), employer_ids=chosen["employer_ids"], kind=step)
    if not entry(REASSIGNMENT):
        reassign_on_store(store, chosen["employer_ids"], None, chosen["as_of"], chosen["min_age_days"])
    entries = {step: entry(step) for step in (*LOADS, REASSIGNMENT)}
    store.end_job(JOB)
    return entries


def full_account_repair(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    as_of=None,
    min_age_days: int = 180,
    state: str | None = None,
) -> DataFrame:
    """Create all missing guarantor and patient accounts, then move settled employer visits to their patients.

    The employers and the clock are settled once, before the first step.  Started again on the
    same ``state``, a run that stopped goes on at the step it had reached.  Returns one row per
    practice with visits: accounts created by either load, rows that both rejected, visits that
    moved, and settled visits that stay blocked because the patient has no account.
    """
    store = _store(spark, root, state, JOB)
    entries = _repair(store, employer_ids, as_of, min_age_days)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("practice_id").agg(F.count(F.lit(1)).alias("n")).select("practice_id", F.lit(name).alias("what"), "n")

    parts = [store.tables().patient_encounter.select("practice_id", F.lit("visits").alias("what"), F.lit(0).cast("long").alias("n")).distinct()]
    for step, (_, name) in LOADS.items():
        if entries[step]:
            parts += [counted(store.accepted(entries[step]), name), counted(store.rejected(entries[step]), "rejected")]
    parts += [counted(store.side_table(entries[REASSIGNMENT], table), name) for table, name in (("backup", "moved"), ("blocked", "blocked"))]
    sums = [F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in COUNTS]
    return reduce(DataFrame.unionByName, parts).groupBy("practice_id").agg(*sums)


def repair_change_set(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    as_of=None,
    min_age_days: int = 180,
    state: str | None = None,
) -> DataFrame:
    """Every change that ``full_account_repair`` would make, with old and new value; the tables stay as they are.

    The repair runs in a state folder of its own.  Its ``changes/`` then holds what a
    database team applies: new accounts with all their columns, changed counters, moved visits.
    """
    store = _store(spark, root, state, "change-set")
    before = store.tables()
    entries = _repair(store, employer_ids, as_of or latest_visit(before), min_age_days)
    after = store.tables()

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(store.note(f"changes/{name}"))
        return spark.read.parquet(store.note(f"changes/{name}"))

    old = before.system_counters.select("counter_type", F.col("last_generated").alias("old_value"))
    counters = after.system_counters.join(old, "counter_type").where(~F.col("last_generated").eqNullSafe(F.col("old_value")))
    counters = kept("system_counters", counters)
    accounts = [store.accepted(entries[step]) for step in LOADS if entries[step]]
    accounts = reduce(DataFrame.unionByName, accounts) if accounts else before.accounts.limit(0)
    accounts = kept("accounts", accounts.select(*ACCOUNT_COLUMNS))
    backup = store.side_table(entries[REASSIGNMENT], "backup")
    visits = kept("patient_encounter", backup.withColumns({"old_guar_id": F.col("guar_id"), "guar_id": F.col("person_id"), "guar_type": F.lit("P")}))

    row = lambda table, key, old, new: (F.lit(table).alias("table_name"), key.alias("row_key"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    created = accounts.select(*row("accounts", F.concat_ws("/", "practice_id", F.col("acct_nbr").cast("string")), F.lit(None), norm_guid("guar_id")))
    changed = counters.select(*row("system_counters", F.col("counter_type"), F.col("old_value"), F.col("last_generated")))
    moved = visits.select(*row("patient_encounter", norm_guid("enc_id"), norm_guid("old_guar_id"), norm_guid("guar_id")))
    return created.unionByName(changed).unionByName(moved)


# The accounts that the second step adds, over the tables that the first one wrote.
PATIENT_LOAD_SQL = _appended_sql(EMPLOYER_UNLIMITED_PLAN_SQL)
