"""What loads did or would do: the journal of staged plans, rejected rows, the backlog per practice.

A load's state folder holds every plan it staged (see ``plans.store``).  Given no
``state``, the journal jobs first run both whole loads in a fresh folder, the
missing-guarantor load and then the employer load, and report on those.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.operators import backfill as bf
from acctmend.plans.backfill_jobs import load_backfill
from acctmend.plans.defaults import default_as_of, overloaded_employers
from acctmend.plans.store import BillingStore, mark_plan
from acctmend.sources import Tables
from acctmend.sources.fs import shared_work_dir

REJECTED_DDL = "practice_id string, guar_id string, guar_type string, acc_counter decimal(12,0), acct_nbr decimal(12,0), reason string"


def _loaded(spark: SparkSession, root: str, state: str | None, as_of, employer_ids: Iterable[str] | None) -> BillingStore:
    store = BillingStore(spark, root, state or shared_work_dir(spark, "load-journal"))
    if state is None:
        load_backfill(store, "missing", None, as_of=as_of)
        load_backfill(store, "employer", None, as_of=as_of, employer_ids=employer_ids)
    return store


def load_journal(
    spark: SparkSession, root: str, state: str | None = None, employer_ids: Iterable[str] | None = None, as_of=None
) -> DataFrame:
    """One row per plan ever staged in ``state``: its job, its rows by outcome, and whether it is done.

    A pending plan has no outcome yet: ``accepted`` and ``rejected`` are NULL.
    """
    store = _loaded(spark, root, state, as_of, employer_ids)
    seqs = store.staged_seqs()
    plans = [(i, seq, store.plan_kind(seq), "done" if store.is_done(seq) else "pending") for i, seq in enumerate(seqs, 1)]
    listed = spark.createDataFrame(plans, "plan_nbr long, seq int, kind string, status string")
    if not plans:
        return listed.selectExpr("plan_nbr", "kind", "0L AS staged", "0L AS accepted", "0L AS rejected", "status")
    staged = store.rows_by_plan(seqs, "plan").groupBy("seq").agg(F.count(F.lit(1)).alias("staged"))
    journal = listed.join(staged, "seq", "left")
    done = [seq for _, seq, _, status in plans if status == "done"]
    if done:
        outcome = store.rows_by_plan(done, "checked").groupBy("seq")
        journal = journal.join(outcome.agg(F.count_if(F.col("reason").isNull()).alias("accepted"), F.count("reason").alias("rejected")), "seq", "left")
    else:
        journal = journal.withColumns({"accepted": F.lit(None).cast("long"), "rejected": F.lit(None).cast("long")})
    return journal.select("plan_nbr", "kind", "staged", "accepted", "rejected", "status")


def rejected_plan_rows(
    spark: SparkSession, root: str, state: str | None = None, employer_ids: Iterable[str] | None = None, as_of=None
) -> DataFrame:
    """The rows that the latest finished load in ``state`` rejected, with the reason to mend before the next run."""
    store = _loaded(spark, root, state, as_of, employer_ids)
    done = [seq for seq in store.staged_seqs() if store.is_done(seq)]
    if not done:
        return spark.createDataFrame([], REJECTED_DDL)
    return store.rejected(done[-1]).select("practice_id", "guar_id", "guar_type", "acc_counter", "acct_nbr", "reason")


def gap_backlog_by_practice(spark: SparkSession, root: str, employer_ids: Iterable[str] | None = None) -> DataFrame:
    """Accounts that each whole load would create and reject per practice; writes neither accounts nor counters.

    Both loads are judged on the tables as they stand.
    """
    db = Tables.load(spark, root)
    when = default_as_of(db)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    rows = db.practice.select("practice_id", F.lit(None).cast("string").alias("outcome"))
    for mode in bf.MODES:
        plan = bf.loadable_plan(bf.candidates_for(db, mode, ids), db.system_counters, when, limit=None)
        outcome = F.when(F.col("reason").isNull(), f"{mode}_created").otherwise(f"{mode}_rejected")
        rows = rows.unionByName(mark_plan(plan, db.accounts, db.system_counters).select("practice_id", outcome.alias("outcome")))
    outcomes = [f"{mode}_{end}" for mode in bf.MODES for end in ("created", "rejected")]
    return rows.groupBy("practice_id").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
