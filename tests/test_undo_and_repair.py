"""Whole repairs, undoing them, and clean-ups: their laws, and what a stop in the middle leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctmend.plans import backfill_jobs as bj
from acctmend.plans import cleanup_jobs as cj
from acctmend.plans import repair_jobs as pj
from acctmend.plans import report_jobs as rj
from acctmend.plans import undo_jobs as uj
from acctmend.plans import whole_repair as wr
from acctmend.plans.defaults import sql_params
from acctmend.plans.manifest import Manifest, with_folder
from acctmend.plans.store import BillingStore
from acctmend.sources import Tables
from acctmend.sources.fs import Fs
from tests.oracle import bag, connect


def _content(store: BillingStore) -> tuple:
    db = store.tables()
    return tuple(bag(t.collect()) for t in (db.accounts, db.system_counters, db.patient_encounter))


class Stopped(BaseException):
    """Stands for a lost driver."""


def _stop_at_write(monkeypatch, n: int) -> None:
    """The ``n``-th manifest of the run is never written."""
    write, calls = Manifest.write, []

    def stopping(self, content):
        calls.append(1)
        if len(calls) == n:
            raise Stopped
        write(self, content)

    monkeypatch.setattr(Manifest, "write", stopping)


@pytest.mark.parametrize("stop", [2, 3, 4, 5])
def test_a_whole_repair_goes_on_where_it_stopped(spark, small, tmp_path, monkeypatch, stop):
    whole = bag(wr.full_account_repair(spark, small, state=str(tmp_path / "whole")).collect())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at_write(patch, stop)
        wr.full_account_repair(spark, small, state=str(tmp_path / "stopped"))
    assert bag(wr.full_account_repair(spark, small, state=str(tmp_path / "stopped")).collect()) == whole
    stores = [BillingStore(spark, small, str(tmp_path / name)) for name in ("whole", "stopped")]
    assert _content(stores[0]) == _content(stores[1])


def test_a_whole_repair_counts_what_the_single_jobs_do(spark, medium, tmp_path):
    store = BillingStore(spark, medium, str(tmp_path))
    rows = {r.practice_id: r for r in wr.full_account_repair(spark, medium, state=store.state).collect()}
    sql = lambda text: text.format(**sql_params())
    con = connect(medium)
    for name, load in (("guarantor_accounts", bj.MISSING_UNLIMITED_LOAD_SQL), ("patient_accounts", wr.PATIENT_LOAD_SQL)):
        con.execute(f"CREATE TABLE new_{name} AS {sql(load)}")
        want = dict(con.execute(f"SELECT practice_id, count(*) FROM new_{name} GROUP BY 1").fetchall())
        assert {p: r[name] for p, r in rows.items() if r[name]} == want
        con.execute(f"CREATE TABLE a_{name} AS SELECT * FROM accounts UNION ALL BY NAME SELECT * FROM new_{name}")
        con.execute(f"""CREATE TABLE c_{name} AS SELECT counter_type, greatest(last_generated, coalesce(
            (SELECT max(acct_nbr) FROM new_{name} WHERE practice_id || 'account' = counter_type), 0)) AS last_generated FROM system_counters""")
        con.execute(f"CREATE OR REPLACE VIEW accounts AS SELECT * FROM a_{name}")
        con.execute(f"CREATE OR REPLACE VIEW system_counters AS SELECT * FROM c_{name}")
    for practice, row in rows.items():
        settled = con.execute(rj.REASSIGNED_BY_PRACTICE_SQL.format(**sql_params(practice_id=practice))).fetchone()
        assert (row.moved, row.blocked) == settled
    assert all(r.blocked == 0 for r in rows.values() if r.rejected == 0)
    before = _content(store)
    wr.full_account_repair(spark, medium, state=store.state)
    assert _content(store) == before


def test_the_change_set_turns_the_tables_into_the_repaired_ones(spark, small, tmp_path):
    changes = wr.repair_change_set(spark, small, state=str(tmp_path / "set"))
    repaired = BillingStore(spark, small, str(tmp_path / "set")).tables()
    source = Tables.load(spark, small)
    listed = {name: {r.row_key: r for r in changes.where(F.col("table_name") == name).collect()} for name in ("accounts", "system_counters", "patient_encounter")}
    new = spark.read.parquet(str(tmp_path / "set/changes/accounts"))
    assert bag(source.accounts.select(*new.columns).union(new).collect()) == bag(repaired.accounts.select(*new.columns).collect())
    assert len(listed["accounts"]) == new.count() == sum(int(r.new_value) - int(r.old_value) for r in listed["system_counters"].values())
    now = {r.enc_id.upper(): r.guar_id for r in source.patient_encounter.collect()}
    now |= {key: r.new_value for key, r in listed["patient_encounter"].items()}
    assert {k: (v or "").upper() for k, v in now.items()} == {r.enc_id.upper(): (r.guar_id or "").upper() for r in repaired.patient_encounter.collect()}


def test_a_load_can_be_rolled_back_once_and_loaded_again(spark, medium, tmp_path, monkeypatch):
    state = str(tmp_path)
    store = BillingStore(spark, medium, state)
    loaded = bj.backfill_missing_load(spark, medium, limit=20, state=state)
    added = bag(loaded.collect())
    day = loaded.first().create_timestamp.date()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at_write(patch, 1)
        uj.roll_back_account_load(spark, medium, state=state)
    assert store.appended_accounts().count() == len(added)
    removed = uj.roll_back_account_load(spark, medium, state=state)
    assert removed.agg(F.sum("removed")).first()[0] >= len(added)
    of_the_day = (F.col("created_by") == 1) & (F.to_date("create_timestamp") == F.lit(day))
    assert store.appended_accounts().count() == 0 and store.tables().accounts.where(of_the_day).count() == 0
    before = store.plan_seqs()
    assert uj.roll_back_account_load(spark, medium, load_date=day, state=state).count() == 0
    assert store.plan_seqs() == before
    # The same account ids may come back, and are then there.
    again = bj.backfill_missing_load(spark, medium, limit=20, as_of=f"{day} 10:00:00", state=state)
    assert store.appended_accounts().count() == again.count() > 0


def test_undo_gives_visits_back_but_leaves_later_corrections(spark, medium, tmp_path):
    state = str(tmp_path)
    store = BillingStore(spark, medium, state)
    before = bag(store.tables().patient_encounter.collect())
    pj.reassign_settled_encounters(spark, medium, state=state)
    moved = store.side_table(store.latest(pj.REASSIGNMENT), "backup")
    one = moved.orderBy("enc_id").limit(1)
    correction = one.withColumns({"guar_id": F.lit("C" * 36), "guar_type": F.lit("E")}).collect()
    seq = store.begin("correction")
    store.change_rows(seq, "patient_encounter", spark.createDataFrame(correction, moved.schema))
    store.mark_done(seq)
    report = uj.undo_reassignment(spark, medium, state=state)
    assert report.count() == moved.count() > 1
    assert [(r.enc_id, r.guar_id) for r in report.where("not restored").collect()] == [(correction[0].enc_id, "C" * 36)]
    after = bag(store.tables().patient_encounter.collect())
    assert len(after) == len(before) and len(set(after) - set(before)) == 1
    assert uj.undo_reassignment(spark, medium, state=state).where("restored").count() == 0
    assert bag(store.tables().patient_encounter.collect()) == after


def test_a_clean_account_table_has_neither_duplicates_nor_shared_numbers(spark, odd, tmp_path):
    assert cj.clean_up_accounts(spark, odd, state=str(tmp_path)).count() > 0
    store = BillingStore(spark, odd, str(tmp_path))
    from acctmend.operators import quality

    assert quality.duplicate_accounts(store.tables().accounts).count() == 0
    assert quality.account_number_collisions(store.tables().accounts).count() == 0
    assert cj.clean_up_accounts(spark, odd, state=str(tmp_path)).count() == 0


def test_folders_are_merged_so_that_few_are_live():
    folders, copied = [], []
    for i in range(2000):
        folders = with_folder(folders, f"f{i}", lambda paths, n: copied.append(n) or f"merged{n}")
    assert len(folders) < 30 and sum(n for _, n in folders) == 2000 and sum(copied) < 4 * 2000


def test_previews_write_nothing(spark, small, tmp_path):
    folder = Fs(spark).list_dirs(spark.sparkContext.getCheckpointDir())
    for job in (bj.backfill_missing_preview, bj.backfill_missing_unlimited_preview, bj.backfill_employer_preview, bj.run_backfill, rj.lookup_people):
        job(spark, small).collect()
    assert Fs(spark).list_dirs(spark.sparkContext.getCheckpointDir()) == folder
