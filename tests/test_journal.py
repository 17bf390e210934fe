"""The journal of loads, the rows they reject, and the backlog that loads would meet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctmend.operators import backfill as bf
from acctmend.operators import gaps
from acctmend.plans import backfill_jobs as bj
from acctmend.plans import journal_jobs as jj
from acctmend.plans import report_jobs as rj
from acctmend.plans.defaults import default_as_of, overloaded_employers
from acctmend.plans.store import BillingStore, mark_plan
from acctmend.sources import Tables
from acctmend.streaming import jobs as sj


def test_a_restart_turns_its_plan_from_pending_to_done(spark, medium, tmp_path):
    state = str(tmp_path)
    assert jj.load_journal(spark, medium, state=state).count() == 0
    assert jj.rejected_plan_rows(spark, medium, state=state).count() == 0
    store = BillingStore(spark, medium, state)
    db = store.tables()
    store.stage(bf.preview_backfill(db, "missing", 5, as_of=default_as_of(db)), "missing")
    assert [tuple(r) for r in jj.load_journal(spark, medium, state=state).collect()] == [(1, "missing", 5, None, None, "pending")]
    bj.backfill_missing_load(spark, medium, state=state)
    (row,) = jj.load_journal(spark, medium, state=state).collect()
    assert row.status == "done" and row.staged == 5 == row.accepted + row.rejected


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_backlog_foretells_what_the_whole_loads_append_and_reject(spark, request, tables):
    root = request.getfixturevalue(tables)
    sums = jj.gap_backlog_by_practice(spark, root).groupBy().sum().first()
    found = {"missing": rj.missing_guarantors(spark, root).count(), "employer": rj.patients_without_account(spark, root).count()}
    assert sums["sum(missing_created)"] + sums["sum(missing_rejected)"] == found["missing"] > 0
    assert sums["sum(employer_created)"] + sums["sum(employer_rejected)"] == found["employer"]
    first = jj.load_journal(spark, root).orderBy("plan_nbr").first()
    assert (first.kind, first.accepted, first.rejected) == ("missing", sums["sum(missing_created)"], sums["sum(missing_rejected)"])


def test_rejected_rows_name_the_state_of_the_counter(spark, medium):
    db = Tables.load(spark, medium)
    plan = bf.preview_backfill(db, "missing", None, as_of=default_as_of(db))
    a, b = [r.practice_id for r in plan.select("practice_id").distinct().orderBy("practice_id").limit(2).collect()]
    counters = db.system_counters
    changed = counters.where(F.col("counter_type") != f"{b}account").union(counters.where(F.col("counter_type") == f"{a}account"))
    marked = mark_plan(plan, db.accounts, changed).where(F.col("practice_id").isin(a, b))
    assert {tuple(r) for r in marked.select("practice_id", "reason").collect()} == {(a, "repeated_counter"), (b, "no_counter")}


def test_employer_stream_gives_each_patient_an_account_and_a_restart_adds_none(spark, medium, tmp_path):
    state = str(tmp_path)
    added = sj.stream_employer_backfill(spark, medium, state=state)
    db = Tables.load(spark, medium)
    wanted = gaps.patients_without_account(db, overloaded_employers(db))
    rejected = {r.practice_id for r in wanted.select("practice_id").distinct().collect()} - {r.practice_id for r in added.collect()}
    due = {r.guar_id for r in wanted.collect() if r.practice_id not in rejected}
    assert due and {r.guar_id for r in added.collect()} == due
    assert sj.stream_employer_backfill(spark, medium, state=state).count() == added.count()
