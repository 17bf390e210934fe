"""Streaming jobs equal their batch reports after the whole stream, across restarts.

The visit (or charge) table is split into several part files that arrive in
two runs on the same state folder; some rows are delivered twice.  Other
tables are linked unchanged from the small table set.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from acctmend.operators import backfill as bf
from acctmend.plans import backfill_jobs as bj
from acctmend.plans import report_jobs as rj
from acctmend.plans.defaults import default_as_of
from acctmend.plans.store import BillingStore
from acctmend.sources import Tables
from acctmend.streaming import jobs as sj
from tests.oracle import BILLING_TABLES


def _split_table(src_root: str, dst_root: str, name: str, parts: int) -> list[pa.Table]:
    """Link every table but ``name``; return ``name`` cut into ``parts`` chunks in file order."""
    os.makedirs(dst_root, exist_ok=True)
    for t in BILLING_TABLES:
        if t != name:
            os.symlink(f"{src_root}/{t}.parquet", f"{dst_root}/{t}.parquet")
    table = pq.read_table(f"{src_root}/{name}.parquet")
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    # The last chunk also re-delivers the first rows of the first one.
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 25)])
    return chunks


def _deliver(dst_root: str, name: str, chunks: list[pa.Table], start: int) -> None:
    folder = f"{dst_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{start + i:05d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_gap_streams_resume_and_equal_batch(spark, small, tmp_path):
    root = str(tmp_path / "tables")
    chunks = _split_table(small, root, "patient_encounter", 4)
    state_g, state_e = str(tmp_path / "g"), str(tmp_path / "e")
    _deliver(root, "patient_encounter", chunks[:2], 0)
    sj.stream_daily_guarantor_gaps(spark, root, state=state_g, max_files_per_trigger=1)
    sj.stream_daily_employer_gaps(spark, root, state=state_e, max_files_per_trigger=1)
    # The job stops; more files arrive; it is started again on the same state.
    _deliver(root, "patient_encounter", chunks[2:], 2)
    got_g = sj.stream_daily_guarantor_gaps(spark, root, state=state_g, max_files_per_trigger=1)
    got_e = sj.stream_daily_employer_gaps(spark, root, state=state_e, max_files_per_trigger=1)
    assert _rows(got_g) == _rows(rj.daily_guarantor_gaps(spark, small))
    assert _rows(got_e) == _rows(rj.daily_employer_gaps(spark, small))


def test_employer_load_stream_counts_repeated_charges_once(spark, small, tmp_path):
    root = str(tmp_path / "tables")
    chunks = _split_table(small, root, "charges", 3)
    state = str(tmp_path / "s")
    _deliver(root, "charges", chunks[:1], 0)
    sj.stream_employer_load(spark, root, state=state, max_files_per_trigger=1)
    _deliver(root, "charges", chunks[1:], 1)
    got = sj.stream_employer_load(spark, root, state=state, max_files_per_trigger=1)
    assert _rows(got) == _rows(rj.employer_load_distinct(spark, small))


def test_backfill_stream_laws_across_a_restart(spark, medium, tmp_path):
    root = str(tmp_path / "tables")
    chunks = _split_table(medium, root, "patient_encounter", 4)
    state = str(tmp_path / "s")
    db = Tables.load(spark, medium)
    as_of = default_as_of(db)
    _deliver(root, "patient_encounter", chunks[:2], 0)
    sj.stream_missing_account_backfill(spark, root, as_of=as_of, state=state, max_files_per_trigger=1)
    _deliver(root, "patient_encounter", chunks[2:], 2)
    out = sj.stream_missing_account_backfill(spark, root, as_of=as_of, state=state, max_files_per_trigger=1)

    keys = out.select("practice_id", "guar_id", "guar_type")
    assert keys.distinct().count() == out.count() > 0
    counters = {r.counter_type: r.last_generated for r in db.system_counters.collect()}
    per_practice: dict[str, list] = {}
    for r in out.select("practice_id", "acct_nbr").collect():
        per_practice.setdefault(r.practice_id, []).append(r.acct_nbr)
    for practice, numbers in per_practice.items():
        c = counters[f"{practice}account"]
        assert sorted(numbers) == [c + i for i in range(1, len(numbers) + 1)]

    # Every missing guarantor of the whole table got an account unless its practice was rejected.
    rejected = bj.rejected_practices(db, bf.preview_backfill(db, "missing", None, as_of=as_of))
    whole = bj.backfill_missing_unlimited_preview(spark, medium, as_of=as_of)
    wanted = {r.guar_id for r in whole.where(~F.col("practice_id").isin(rejected or [""])).collect()}
    served = {r.guar_id for r in out.select("guar_id").collect()}
    assert wanted <= served
    assert BillingStore(spark, root, state).pending_plan() is None


def test_continuous_run_is_named_and_stoppable(spark, small, tmp_path):
    state = str(tmp_path / "s")
    sj.stream_daily_guarantor_gaps(spark, small, state=state, continuous=True, interval="1 second")
    running = [q for q in spark.streams.active if q.name == "daily_guarantor_gaps"]
    assert len(running) == 1
    running[0].processAllAvailable()
    running[0].stop()
    # Started again on the same state, it finds nothing new and returns the table as kept.
    got = sj.stream_daily_guarantor_gaps(spark, small, state=state)
    assert _rows(got) == _rows(rj.daily_guarantor_gaps(spark, small))
