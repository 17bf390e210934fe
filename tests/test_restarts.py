"""Jobs that find another job's unfinished plan, stop before they are done, or meet missing keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctmend.operators import backfill as bf
from acctmend.operators import quality, reports
from acctmend.plans import backfill_jobs as bj
from acctmend.plans import repair_jobs as pj
from acctmend.plans.defaults import default_as_of, overloaded_employers
from acctmend.plans.store import BillingStore, mark_plan
from acctmend.sources import Tables
from acctmend.streaming import jobs as sj


def _stage_one_row(spark, root, state):
    """Another job's staged plan of one account, as it looks when that job stopped."""
    store = BillingStore(spark, root, str(state))
    db = store.tables()
    store.stage(bf.preview_backfill(db, "missing", 1, as_of=default_as_of(db)), "another-job")
    return store


@pytest.mark.parametrize("job", [sj.stream_missing_account_backfill, bj.backfill_blocked_patients, pj.backfill_then_reassign])
def test_another_jobs_plan_is_finished_and_does_not_stand_in_for_ones_own(spark, medium, tmp_path, job):
    def holders(state):
        found = job(spark, medium, state=str(state))
        return {r[0] for r in found.select("guar_id" if "guar_id" in found.columns else "person_id").collect()}

    alone = holders(tmp_path / "alone")
    store = _stage_one_row(spark, medium, tmp_path / "shared")
    assert len(alone) > 1 and holders(store.state) == alone
    assert store.pending_plan() is None


def test_audit_log_survives_a_stop_before_done(spark, medium, tmp_path, monkeypatch):
    expected = bj.backfill_blocked_patients(spark, medium, state=str(tmp_path / "whole")).count()
    store = BillingStore(spark, medium, str(tmp_path / "stopped"))
    write = store.fs.__class__.write_text

    def stop_at_done(self, path, text):
        if path.endswith("/DONE"):
            raise KeyboardInterrupt("stopped before DONE")
        write(self, path, text)

    monkeypatch.setattr(store.fs.__class__, "write_text", stop_at_done)
    with pytest.raises(KeyboardInterrupt):
        bj.backfill_blocked_patients(spark, medium, state=store.state)
    monkeypatch.setattr(store.fs.__class__, "write_text", write)
    assert bj.backfill_blocked_patients(spark, medium, state=store.state).count() == expected
    assert store.appended_accounts().count() == expected


def test_strict_load_rejects_rows_without_type_and_adds_nothing_twice(spark, odd, tmp_path):
    first = bj.backfill_strict_load(spark, odd, state=str(tmp_path))
    assert first.count() > 0 and first.where("guar_type is null").count() == 0
    store = BillingStore(spark, odd, str(tmp_path))
    rejected = store.rejected(store.plan_seqs()[-1]).where("reason = 'no_guar_type'")
    assert rejected.count() > 0 and rejected.where("acct_nbr is not null").count() == 0
    assert bj.backfill_strict_load(spark, odd, state=str(tmp_path)).count() == 0


def test_a_plan_without_practice_is_rejected(spark, small):
    db = Tables.load(spark, small)
    plan = bf.preview_backfill(db, "employer", 5, as_of=default_as_of(db), employer_ids=overloaded_employers(db))
    lost = plan.withColumns({"practice_id": F.lit(None).cast("string"), "acc_counter": F.lit(None).cast("decimal(12,0)")})
    assert {r.reason for r in mark_plan(lost, db.accounts, db.system_counters).collect()} == {"no_counter"}


def test_daily_gaps_count_a_visit_under_two_guarantors_once(spark, small):
    db = Tables.load(spark, small)
    visit = db.patient_encounter.where("guar_id is not null").limit(1)
    twice = visit.withColumn("guar_id", F.lit("A" * 36)).union(visit.withColumn("guar_id", F.lit("B" * 36)))
    assert [r.encs for r in reports.daily_guarantor_gaps(db.replace(patient_encounter=twice)).collect()] == [1]


def test_repeated_accounts_without_type_are_found(spark, small):
    accounts = Tables.load(spark, small).accounts.limit(1).withColumn("guar_type", F.lit(None).cast("string"))
    assert [r.n_accounts for r in quality.duplicate_accounts(accounts.union(accounts)).collect()] == [2]


def test_a_repeated_counter_gives_no_rehearsal_row(spark, medium, tmp_path):
    # A copy of the tables in which every account counter of one practice stands twice.
    db = Tables.load(spark, medium)
    all_rows = {r.counter_type for r in bj.rehearse_backfill(spark, medium, None, state=str(tmp_path / "a")).collect()}
    doubled = sorted(all_rows)[0]
    root = tmp_path / "tables"
    for name in ("accounts", "patient_encounter"):
        getattr(db, name).write.parquet(str(root / f"{name}.parquet"))
    counters = db.system_counters
    counters.union(counters.where(F.col("counter_type") == doubled)).write.parquet(str(root / "system_counters.parquet"))
    for name in ("vw_enc_balance", "charges", "person", "practice", "enterprise", "location_mstr", "employer_mstr", "user_mstr"):
        getattr(db, name).limit(0).write.parquet(str(root / f"{name}.parquet"))
    rows = bj.rehearse_backfill(spark, str(root), None, state=str(tmp_path / "b")).collect()
    assert {r.counter_type for r in rows} == all_rows - {doubled}
    assert all(r.after - r.before == r.max_rn for r in rows)


def test_employer_rehearsal_and_sample(spark, medium):
    rows = bj.rehearse_employer_backfill(spark, medium).collect()
    assert rows and all(r.after - r.before == r.max_rn for r in rows)
    sample = bj.employer_numbering_sample(spark, medium).collect()
    assert sample and all(r.practice_id < "0009" and r.acct_nbr == r.acc_counter + r.rn and r.rn <= 10 for r in sample)
