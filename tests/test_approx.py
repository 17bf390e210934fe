"""The approximate daily gap report stays within the sketch's error of the exact one."""

from __future__ import annotations

from acctmend.plans import report_jobs as rj


def test_approx_daily_guarantor_gaps_is_close_to_exact(spark, medium):
    exact = {(r.practice_id, r.dos): r.encs for r in rj.daily_guarantor_gaps(spark, medium).collect()}
    approx = {(r.practice_id, r.dos): r.approx_encs for r in rj.approx_daily_guarantor_gaps(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n), key
