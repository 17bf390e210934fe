"""Laws of the load jobs: staging, validation, gap-free numbers, restart, draining."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from acctmend.operators import backfill as bf
from acctmend.operators import gaps
from acctmend.plans import backfill_jobs as bj
from acctmend.plans import repair_jobs as pj
from acctmend.plans.defaults import default_as_of, overloaded_employers
from acctmend.plans.store import BillingStore
from acctmend.sources import Tables
from acctmend.sources.schemas import ACCOUNT_COLUMNS


def _counter_map(df) -> dict:
    return {r.counter_type: r.last_generated for r in df.collect()}


def _rows(df, cols=ACCOUNT_COLUMNS) -> list:
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_load_appends_the_previewed_rows_of_accepted_practices(spark, medium, tmp_path):
    preview = bj.backfill_missing_unlimited_preview(spark, medium)
    loaded = bj.backfill_missing_load(spark, medium, limit=None, state=str(tmp_path))
    store = BillingStore(spark, medium, str(tmp_path))
    seq = store.plan_seqs()[-1]
    rejected = store.rejected(seq)
    bad = {r.practice_id for r in rejected.select("practice_id").distinct().collect()}
    assert _rows(loaded) == _rows(preview.where(~F.col("practice_id").isin(sorted(bad)) if bad else F.lit(True)))
    assert rejected.count() + loaded.count() == preview.count()
    # Rejected rows carry a reason and their practices load nothing.
    assert {r.reason for r in rejected.collect()} <= {"no_counter", "number_in_use", "counter_changed"}
    assert loaded.where(F.col("practice_id").isin(sorted(bad) or [""])).count() == 0


def test_numbers_are_counter_plus_one_to_n_and_other_counters_stay(spark, medium, tmp_path):
    db = Tables.load(spark, medium)
    before = _counter_map(db.system_counters)
    loaded = bj.backfill_missing_load(spark, medium, limit=None, state=str(tmp_path))
    after = _counter_map(BillingStore(spark, medium, str(tmp_path)).tables().system_counters)
    per_practice: dict[str, list] = {}
    for r in loaded.select("practice_id", "acct_nbr").collect():
        per_practice.setdefault(r.practice_id, []).append(r.acct_nbr)
    assert per_practice
    for practice, numbers in per_practice.items():
        c = before[f"{practice}account"]
        assert sorted(numbers) == [c + i for i in range(1, len(numbers) + 1)]
        assert after[f"{practice}account"] == c + len(numbers)
    touched = {f"{p}account" for p in per_practice}
    assert {k: v for k, v in after.items() if k not in touched} == {k: v for k, v in before.items() if k not in touched}
    assert len(after) == db.system_counters.count()


def test_second_unlimited_load_adds_nothing(spark, medium, tmp_path):
    store = BillingStore(spark, medium, str(tmp_path))
    first = bj.load_backfill(store, "missing", None)
    assert first.count() > 0
    seqs = store.plan_seqs()
    counters = _counter_map(store.tables().system_counters)
    second = bj.load_backfill(store, "missing", None)
    assert second.count() == 0
    # Nothing was planned, staged or written by the second run.
    assert store.plan_seqs() == seqs
    assert _counter_map(store.tables().system_counters) == counters


def test_restart_replays_the_staged_plan(spark, medium, tmp_path):
    store = BillingStore(spark, medium, str(tmp_path))
    db = store.tables()
    as_of = default_as_of(db)
    plan = bf.preview_backfill(db, "missing", 10, as_of=as_of)
    seq = store.stage(plan, "missing")
    staged = _rows(store.staged_plan(seq), ("practice_id", "guar_id", "guar_type", "acct_nbr"))
    # A stop after staging: the next run must load this plan, not a new one of 100.
    out = bj.load_backfill(store, "missing", 100, as_of=as_of)
    assert store.plan_seqs() == [seq]
    got = _rows(out, ("practice_id", "guar_id", "guar_type", "acct_nbr"))
    rejected = _rows(store.rejected(seq), ("practice_id", "guar_id", "guar_type", "acct_nbr"))
    assert sorted(got + rejected) == staged


def test_restart_after_partial_write_appends_once(spark, medium, tmp_path):
    store = BillingStore(spark, medium, str(tmp_path))
    db = store.tables()
    plan = bf.preview_backfill(db, "missing", None, as_of=default_as_of(db))
    seq = store.stage(plan, "missing")
    store.apply(seq)
    # Simulate a stop before the DONE marker: the whole apply runs again.
    os.remove(f"{store.state}/plans/{seq:06d}/DONE")
    assert store.pending_plan() == seq
    again = bj.load_backfill(store, "missing", None)
    appended = store.appended_accounts()
    assert appended.count() == again.count()
    assert appended.select("practice_id", "acct_nbr").distinct().count() == appended.count()


def test_unknown_mode_fails_before_reading(spark, tmp_path):
    missing_root = str(tmp_path / "no-such-folder")
    with pytest.raises(ValueError):
        bj.run_backfill(spark, missing_root, mode="everything")
    with pytest.raises(ValueError):
        bj.run_backfill(spark, missing_root, mode="everything", load=True, state=str(tmp_path / "s"))
    assert not (tmp_path / "s").exists()


@pytest.mark.parametrize("mode, k", [("missing", 3), ("employer", 9)])
def test_drain_laws(spark, medium, tmp_path, mode, k):
    db = Tables.load(spark, medium)
    before = _counter_map(db.system_counters)
    drained = bj.drain_backfill_batches(spark, medium, mode, k=k, state=str(tmp_path))
    store = BillingStore(spark, medium, str(tmp_path))
    assert len(store.plan_seqs()) > 2
    per_practice: dict[str, list] = {}
    for r in drained.select("practice_id", "acct_nbr").collect():
        per_practice.setdefault(r.practice_id, []).append(r.acct_nbr)
    for practice, numbers in per_practice.items():
        c = before[f"{practice}account"]
        assert sorted(numbers) == [c + i for i in range(1, len(numbers) + 1)]
    # One more round adds nothing, and no candidate remains outside excluded practices.
    seqs = store.plan_seqs()
    again = bj.drain_backfill_batches(spark, medium, mode, k=k, state=str(tmp_path))
    assert store.plan_seqs() == seqs
    assert again.count() == drained.count()
    as_of = default_as_of(db)
    ids = overloaded_employers(db) if mode == "employer" else None
    excluded = bj.rejected_practices(db, bf.preview_backfill(db, mode, None, as_of=as_of, employer_ids=ids))
    left = bf.candidates_for(store.tables(), mode, ids).where(~F.col("practice_id").isin(excluded or [""]))
    assert left.count() == 0


def test_blocked_patients_are_numbered_downwards(spark, medium, tmp_path):
    db = Tables.load(spark, medium)
    c = _counter_map(db.system_counters)["0001account"]
    audit = bj.backfill_blocked_patients(spark, medium, state=str(tmp_path)).collect()
    n = len(audit)
    assert n > 0
    for r in audit:
        assert r.new_acct_nbr == c + n - r.iteration + 1
    after = _counter_map(BillingStore(spark, medium, str(tmp_path)).tables().system_counters)
    assert after["0001account"] == c + n


def test_blocked_patients_fail_without_counter(spark, medium, tmp_path):
    # Practice 0017 has no account counter in the test tables.
    db = Tables.load(spark, medium)
    assert "0017account" not in _counter_map(db.system_counters)
    ids = overloaded_employers(db)
    settled = gaps.settled_encounters(db, ids, "0017", as_of=default_as_of(db), min_age_days=180)
    if gaps.blocked_encounters(settled).isEmpty():
        pytest.skip("no blocked visit in practice 0017 at this scale")
    with pytest.raises(RuntimeError):
        bj.backfill_blocked_patients(spark, medium, practice_id="0017", state=str(tmp_path))
    assert BillingStore(spark, medium, str(tmp_path)).appended_accounts() is None


def test_backfill_then_reassign_leaves_nothing_blocked(spark, medium, tmp_path):
    moved = pj.backfill_then_reassign(spark, medium, state=str(tmp_path))
    assert moved.count() > 0
    store = BillingStore(spark, medium, str(tmp_path))
    db = store.tables()
    ids = overloaded_employers(Tables.load(spark, medium))
    settled = gaps.settled_encounters(db, ids, "0001", as_of=default_as_of(db), min_age_days=180)
    assert gaps.blocked_encounters(settled).count() == 0


def test_reassignment_changes_two_columns_and_is_idempotent(spark, medium, tmp_path):
    source = Tables.load(spark, medium).patient_encounter
    blocked = pj.reassign_settled_encounters(spark, medium, state=str(tmp_path))
    store = BillingStore(spark, medium, str(tmp_path))
    after = store.tables().patient_encounter
    assert after.count() == source.count()
    keep = [c for c in source.columns if c not in ("guar_id", "guar_type")]
    assert sorted(map(tuple, after.select(*keep).collect())) == sorted(map(tuple, source.select(*keep).collect()))
    changed = after.join(source.select("enc_id", F.col("guar_id").alias("old")), "enc_id").where(
        F.col("guar_id") != F.col("old")
    )
    assert changed.where((F.col("guar_id") != F.col("person_id")) | (F.col("guar_type") != "P")).count() == 0
    assert changed.count() > 0
    # A second run moves nothing more and reports the same blocked visits.
    blocked_again = pj.reassign_settled_encounters(spark, medium, state=str(tmp_path))
    again = store.tables().patient_encounter
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))
    assert sorted(map(tuple, blocked_again.collect())) == sorted(map(tuple, blocked.collect()))


def test_damaged_counter_is_repaired_by_resync(spark, medium, tmp_path):
    db = Tables.load(spark, medium)
    highest = db.accounts.where(F.col("practice_id") == "0002").agg(F.max("acct_nbr")).first()[0]
    damaged = db.system_counters.withColumn(
        "last_generated",
        F.when(F.col("counter_type") == "0002account", F.lit(1).cast("decimal(12,0)")).otherwise(
            F.col("last_generated")
        ),
    )
    store = BillingStore(spark, medium, str(tmp_path))
    store.write_counters(store.begin("damage"), damaged)
    store.mark_done(store.plan_seqs()[-1])
    out = _counter_map(pj.resync_practice_counter(spark, medium, practice_id="0002", state=str(tmp_path)))
    assert out["0002account"] == highest
    base = _counter_map(db.system_counters)
    assert {k: v for k, v in out.items() if k != "0002account"} == {
        k: v for k, v in base.items() if k != "0002account"
    }


def test_drain_stopped_mid_round_resumes_to_the_same_result(spark, medium, tmp_path, monkeypatch):
    whole = bj.drain_backfill_batches(spark, medium, "missing", k=3, state=str(tmp_path / "a"))
    expected = _rows(whole)

    real_apply = BillingStore.apply
    calls = {"n": 0}

    def stop_on_third(self, seq):
        calls["n"] += 1
        if calls["n"] == 3:
            raise KeyboardInterrupt("stopped after staging")
        return real_apply(self, seq)

    monkeypatch.setattr(BillingStore, "apply", stop_on_third)
    with pytest.raises(KeyboardInterrupt):
        bj.drain_backfill_batches(spark, medium, "missing", k=3, state=str(tmp_path / "b"))
    monkeypatch.setattr(BillingStore, "apply", real_apply)
    store = BillingStore(spark, medium, str(tmp_path / "b"))
    assert store.pending_plan() == 3

    resumed = bj.drain_backfill_batches(spark, medium, "missing", k=3, state=str(tmp_path / "b"))
    assert _rows(resumed) == expected
    assert store.pending_plan() is None
