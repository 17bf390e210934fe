"""Tables stored by visit: the same results, and joins on the visit id without a shuffle."""

from __future__ import annotations

import contextlib
import io
import re
import uuid

import pytest

from acctmend.operators import gaps, reports
from acctmend.plans import report_jobs as rj
from acctmend.plans.defaults import overloaded_employers
from acctmend.plans.ingest_jobs import store_by_visit
from acctmend.sources import Tables
from acctmend.sources.layout import VISIT_KEYS


@pytest.fixture(params=["small", "odd"])
def stored(spark, request):
    root = request.getfixturevalue(request.param)
    database = f"layout_{uuid.uuid4().hex[:8]}"
    report = store_by_visit(spark, root, database, buckets=4).collect()
    yield root, database, report
    spark.sql(f"DROP DATABASE {database} CASCADE")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def plan(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain()
    return out.getvalue()


def test_results_stay_and_visit_joins_need_no_exchange(spark, stored):
    root, database, report = stored
    files, db = Tables.load(spark, root), Tables.load(spark, f"catalog:{database}")
    assert {r.table_name: r.n_rows for r in report} == {r.table_name: getattr(files, r.table_name).count() for r in report}
    assert {r.table_name for r in report if r.buckets == 4} == set(VISIT_KEYS)
    for job in (rj.patients_without_account, rj.settled_encounters, rj.employer_load_distinct):
        assert rows(job(spark, f"catalog:{database}")) == rows(job(spark, root))

    employers = overloaded_employers(files)
    jobs = {
        "patients": lambda t: gaps.patients_without_account(t, employers),
        "settled": lambda t: gaps.settled_visits(t, employers, None, "2030-01-01"),
        "load": reports.employer_load,
    }
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in jobs.values():
            by_visit = r"Exchange hashpartitioning\((enc_id|enc_key|bal_enc_id|source_id)#\d+, \d+\)"
            assert re.search(by_visit, plan(job(files)))
            assert not re.search(by_visit, plan(job(db)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
