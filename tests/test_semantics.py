"""Hand-written cases for the rules that are easy to get wrong.

All ids, people and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from acctmend.operators import backfill as bf
from acctmend.operators import counters as ctr
from acctmend.operators import gaps, reports
from acctmend.plans.store import validate_plan
from acctmend.sources import schemas
from acctmend.sources.tables import Tables


def gid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


AS_OF = dt.datetime(2026, 12, 15, 12, 0, 0)
T0 = dt.datetime(2026, 1, 10, 8, 0, 0)


def visit(n, person, guar, gtype, practice="0001", status="H", billable=T0, created=T0):
    return (gid(n), n, "00001", practice, "000", None, person, guar, gtype, status, "Y", billable, created)


def account(n, guar, gtype, practice="0001", nbr=1):
    return ("00001", practice, "000", gid(9000 + n), Decimal(nbr), guar, gtype, "Y", "Y", 1, 1, None, None, T0, 1, 1)


def tables(spark, **rows) -> Tables:
    frames = {}
    for name, schema in schemas.TABLE_SCHEMAS.items():
        if name == "accounts":
            schema = schemas.ACCOUNT_ROW
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables(**frames)


def _set(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_three_meanings_of_having_an_account(spark):
    emp, a, b, c, d = gid(1), gid(2), gid(3), gid(4), gid(5)
    db = tables(
        spark,
        patient_encounter=[
            visit(10, a, emp, "E"),  # employer holds an account, but in another practice
            visit(11, b, b, "P"),  # self-guarantor without an account
            visit(12, c, None, None),  # no guarantor at all
            visit(13, d, gid(6).lower(), "E"),  # lower-case guarantor holding an account
        ],
        accounts=[account(1, emp, "E", practice="0002"), account(2, gid(6), "E")],
    )
    assert gaps.missing_guarantors(db).count() == 0
    strict = _set(gaps.missing_accounts_strict(db), "practice_id", "guar_id", "guar_type")
    assert strict == sorted([("0001", emp, "E"), ("0001", b, "P"), ("0001", None, None)], key=repr)
    daily = reports.daily_guarantor_gaps(db).collect()
    assert [(r.practice_id, r.encs) for r in daily] == [("0001", 2)]


def test_preview_without_counter_shows_null_and_load_rejects(spark):
    g1, g2 = gid(21), gid(22)
    db = tables(
        spark,
        patient_encounter=[visit(30, gid(2), g1, "E", practice="0001"), visit(31, gid(3), g2, "E", practice="0002")],
        system_counters=[("0001account", Decimal(100)), ("0002account", Decimal(7)), ("0002account", Decimal(9))],
    )
    plan = bf.preview_backfill(db, "missing", None, as_of=AS_OF)
    got = {r.practice_id: (r.acc_counter, r.acct_nbr, r.rn) for r in plan.collect()}
    # A repeated counter numbers nothing, like an absent one.
    assert got == {"0001": (Decimal(100), Decimal(101), 1), "0002": (None, None, 1)}
    accepted, rejected = validate_plan(plan, db.accounts, db.system_counters)
    assert _set(accepted, "practice_id") == [("0001",)]
    assert _set(rejected, "practice_id", "reason") == [("0002", "repeated_counter")]


def test_collision_rejects_only_its_own_practice(spark):
    g1, g2 = gid(41), gid(42)
    db = tables(
        spark,
        patient_encounter=[visit(40, gid(2), g1, "E", practice="0001"), visit(41, gid(3), g2, "E", practice="0002")],
        accounts=[account(5, gid(99), "E", practice="0001", nbr=11), account(6, gid(98), "E", practice="0003", nbr=21)],
        system_counters=[("0001account", Decimal(10)), ("0002account", Decimal(20))],
    )
    plan = bf.preview_backfill(db, "missing", None, as_of=AS_OF)
    accepted, rejected = validate_plan(plan, db.accounts, db.system_counters)
    # Number 21 is held in practice 0003 only, so 0002 loads; 11 is held in 0001.
    assert _set(accepted, "practice_id", "acct_nbr") == [("0002", Decimal(21))]
    assert _set(rejected, "practice_id", "reason") == [("0001", "number_in_use")]


def test_employer_load_counts_pairs_and_distinct_counts_visits(spark):
    emp, loc = gid(1), gid(7)
    v1 = (gid(50), 50, "00001", "0001", "000", loc, gid(2), emp, "E", "H", "Y", T0, T0)
    v2 = (gid(51), 51, "00001", "0001", "000", loc, gid(3), emp, "E", "H", "Y", T0, T0)
    def charge(n, src):
        return (gid(n), src, "0001", "SVC", Decimal("10.00"), T0)

    db = tables(
        spark,
        patient_encounter=[v1, v2],
        charges=[charge(60, gid(50)), charge(61, gid(50)), charge(61, gid(50)), charge(62, None)],
    )
    loose = reports.employer_load(db).collect()
    assert [(r.encs, r.chgs) for r in loose] == [(2, 2)]
    exact = reports.employer_load(db, distinct_encounters=True).collect()
    assert [(r.encs, r.chgs) for r in exact] == [(1, 2)]


def test_average_truncates_and_is_null_without_days(spark):
    totals = spark.createDataFrame([(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 2), 2)], "dos date, encs bigint")
    assert reports.average_daily_gaps(totals).first().encs == 1
    assert reports.average_daily_gaps(totals.limit(0)).first().encs is None


def test_settled_visits_boundaries_and_balances(spark):
    emp, cutoff = gid(1), AS_OF - dt.timedelta(days=180)
    rows = [
        visit(70, gid(2), emp, "E", billable=cutoff),  # exactly 180 days: not older
        visit(71, gid(3), emp, "E", billable=cutoff - dt.timedelta(seconds=1)),
        visit(72, gid(4), emp, "E", billable=T0 - dt.timedelta(days=400)),  # credit balance
        visit(73, gid(5), emp, "E", billable=T0 - dt.timedelta(days=400)),  # NULL balance
        visit(74, gid(6), emp, "E", billable=T0 - dt.timedelta(days=400)),  # no balance row
        visit(75, gid(8), emp, "E", billable=T0 - dt.timedelta(days=400), status="C"),
        visit(76, gid(9), emp, "E", billable=T0 - dt.timedelta(days=400)),  # two identical zero rows
    ]
    balances = [
        (gid(70), Decimal(0)),
        (gid(71), Decimal(0)),
        (gid(72), Decimal("-0.01")),
        (gid(73), None),
        (gid(75), Decimal(0)),
        (gid(76), Decimal(0)),
        (gid(76), Decimal(0)),
    ]
    db = tables(spark, patient_encounter=rows, vw_enc_balance=balances, accounts=[account(1, gid(9), "P", nbr=5)])
    settled = gaps.settled_encounters(db, [emp.lower()], "0001", as_of=AS_OF, min_age_days=180)
    assert _set(settled, "enc_id", "acct_nbr") == sorted([(gid(71), None), (gid(76), Decimal(5))], key=repr)
    assert _set(gaps.blocked_encounters(settled), "enc_id") == [(gid(71),)]


def test_resync_may_lower_a_counter_and_keeps_it_without_accounts(spark):
    counters = spark.createDataFrame(
        [("0001account", Decimal(50)), ("0002account", Decimal(8)), ("0001person", Decimal(3))],
        "counter_type string, last_generated decimal(12,0)",
    )
    accounts = tables(spark, accounts=[account(1, gid(2), "P", nbr=12)]).accounts
    got = {r.counter_type: r.last_generated for r in ctr.resync_counter(accounts, counters, "0001").collect()}
    assert got == {"0001account": Decimal(12), "0002account": Decimal(8), "0001person": Decimal(3)}
    same = {r.counter_type: r.last_generated for r in ctr.resync_counter(accounts, counters, "0002").collect()}
    assert same["0002account"] == Decimal(8)


def test_minors_are_born_strictly_after_the_date_eighteen_years_ago(spark):
    people = [(gid(80), "1", "20081215"), (gid(81), "2", "20081216"), (gid(82), "3", "19000101"), (gid(83), "4", "")]
    db = tables(spark, person=people)
    planned = spark.createDataFrame(
        [("0001", gid(n), "P") for n in (80, 81, 82, 83)], "practice_id string, guar_id string, guar_type string"
    )
    minors = reports.minor_holders(db, planned, AS_OF)
    assert _set(minors, "guar_id") == [(gid(81),)]
    assert reports.count_minors(db, planned, AS_OF).first().minors == 1


def test_random_ids_on_request(spark):
    db = tables(
        spark,
        patient_encounter=[visit(90, gid(2), gid(91), "E"), visit(92, gid(3), gid(93), "E")],
        system_counters=[("0001account", Decimal(1))],
    )
    cands = gaps.missing_guarantors(db)
    hashed = bf.number_plan(cands, db.system_counters, AS_OF, limit=None)
    rand = bf.number_plan(cands, db.system_counters, AS_OF, limit=None, random_ids=True)
    a = _set(hashed, "acct_id")
    b = _set(rand, "acct_id")
    assert a == _set(bf.number_plan(cands, db.system_counters, AS_OF, limit=None), "acct_id")
    assert len(b) == 2 and set(b).isdisjoint(a)
    assert all(x[0] == x[0].upper() and len(x[0]) == 36 for x in b)
