"""Guarantor history, rolling guarantor estimates, and gaps that open and close as rows arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctmend.plans import guarantor_jobs as gj
from acctmend.plans import history_jobs as hj
from acctmend.sources import Tables
from acctmend.streaming.closure import GAP_CLOSURE_SQL, GapLog, stream_gap_closure
from tests.oracle import bag, connect, sql_rows


def test_any_past_moment_has_its_own_visit_table(spark, medium, tmp_path):
    periods = hj.guarantor_history(spark, medium, state=str(tmp_path))
    visits = Tables.load(spark, medium).patient_encounter
    moves = sorted({r.valid_to for r in periods.where("valid_to is not null").select("valid_to").distinct().collect()})
    assert moves
    moved = spark.read.parquet(f"{tmp_path}/moved")
    for moment in (moves[len(moves) // 2] - dt.timedelta(microseconds=1), moves[len(moves) // 2], moves[-1]):
        then = hj.visits_at(visits, periods, moment)
        assert then.count() == visits.where(F.col("create_timestamp") <= F.lit(moment)).count()
        gone = {r.enc_id.upper() for r in moved.where(F.col("changed_at") <= F.lit(moment)).collect()}
        changed = then.join(visits.select("enc_id", F.upper("guar_id").alias("stored")), "enc_id").where(~F.upper("guar_id").eqNullSafe(F.col("stored")))
        assert {r.enc_id.upper() for r in changed.collect()} == gone


def test_estimates_do_not_depend_on_how_visits_arrive(spark, medium, tmp_path):
    visits = Tables.load(spark, medium).patient_encounter
    for part in range(4):  # out of order, and one part twice
        gj.add_visits(str(tmp_path / "parts"), visits.where(F.pmod(F.xxhash64("enc_id"), F.lit(4)) == part))
    gj.add_visits(str(tmp_path / "parts"), visits.where(F.pmod(F.xxhash64("enc_id"), F.lit(4)) == 2))
    summaries = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "parts"))
    got = {(r.practice_id, r.month): r.approx_guarantors for r in gj.active_guarantors(summaries).collect()}
    want = {(p, m): n for p, m, n in connect(medium).execute(gj.ACTIVE_GUARANTORS_SQL).fetchall()}
    assert got.keys() == want.keys() and all(abs(got[k] / n - 1) < 0.05 for k, n in want.items())
    (total,) = gj.distinct_guarantors(summaries).collect()
    exact = visits.select(F.upper("guar_id")).distinct().count()
    assert abs(total.approx_guarantors / exact - 1) < 0.05


def _arriving(spark, root):
    db = Tables.load(spark, root)
    row = lambda t, enc, practice: t.select(enc.alias("enc_id"), practice.alias("practice_id"), F.col("create_timestamp").alias("at"), F.upper("guar_id").alias("holder"))
    none = F.lit(None).cast("string")
    return row(db.patient_encounter, F.upper("enc_id"), F.col("practice_id")).union(row(db.accounts, none, none))


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_gaps_open_and_close_in_any_order_of_arrival(spark, request, table_set, tmp_path):
    root = request.getfixturevalue(table_set)
    want = sql_rows(root, GAP_CLOSURE_SQL)
    rows = _arriving(spark, root)
    part = F.pmod(F.xxhash64("enc_id", "holder", "at"), F.lit(5))
    log = GapLog(spark, str(tmp_path / "parts"))
    for batch_id, parts in enumerate([(3,), (0, 1), (1, 4), (2, 3), (), (0,), (1,), (2,), (4,)]):  # some rows come again
        log.add(rows.where(part.isin(*parts)) if parts else rows.limit(0), batch_id)
    assert bag(log.counts().collect()) == want
    log.add(rows, 3)  # a replayed batch
    assert bag(log.counts().collect()) == want
    assert bag(stream_gap_closure(spark, root, state=str(tmp_path / "stream")).collect()) == want
    assert bag(stream_gap_closure(spark, root, state=str(tmp_path / "stream")).collect()) == want
