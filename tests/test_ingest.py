"""Ingest normalisation and quarantine on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from acctmend.sources.ingest import normalize_accounts, normalize_encounters
from acctmend.sources.schemas import ACCOUNT_ROW, PATIENT_ENCOUNTER

# Made-up ids for the test.
G1 = "11111111-2222-3333-4444-555555555555"
G2 = "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee"
G3 = "99999999-8888-7777-6666-555555555555"
T = dt.datetime(2026, 1, 2, 3, 4, 5)


def _visit(enc_id, person_id=G1, location_id=None, guar_id=None, guar_type=None, practice="0001  ", status=" h"):
    return (enc_id, 7, "00001", practice, "000 ", location_id, person_id, guar_id, guar_type, status, "y", None, T)


def test_encounters_are_normalised_and_bad_rows_quarantined(spark):
    rows = [
        _visit(f" {G2} ", person_id=G3.lower(), guar_id=G1.lower(), guar_type=" e"),
        _visit("not-a-guid"),
        _visit(G1, person_id=None),
        _visit(G3, location_id="bad"),
        _visit("22222222-2222-2222-2222-222222222222", guar_id=G1, guar_type=None),
        _visit("33333333-3333-3333-3333-333333333333", guar_id="xyz", guar_type="P"),
        _visit("44444444-4444-4444-4444-444444444444"),
        _visit("44444444-4444-4444-4444-444444444444".lower()),
        _visit(None),
    ]
    raw = spark.createDataFrame(rows, PATIENT_ENCOUNTER)
    good, bad = normalize_encounters(raw)
    out = good.collect()
    assert len(out) == 1
    r = out[0]
    assert (r.enc_id, r.person_id, r.guar_id, r.guar_type) == (G2.upper(), G3, G1, "E")
    assert (r.practice_id, r.site_id, r.enc_status, r.billable_ind) == ("0001", "000", "H", "Y")
    reasons = sorted(x.reason for x in bad.collect())
    assert reasons == sorted(
        [
            "bad_enc_id",
            "bad_enc_id",
            "bad_person_id",
            "bad_location_id",
            "incomplete_guarantor",
            "bad_guar_id",
            "repeated_enc_id",
            "repeated_enc_id",
        ]
    )
    assert good.columns == [f.name for f in PATIENT_ENCOUNTER.fields]


def _account(acct_id, guar_id=G1, practice="0002 ", guar_type="p", nbr=5):
    return ("00001", practice, "000", acct_id, nbr, guar_id, guar_type, " y", "n ", 3, 3, "20260101", None, T, 1, 1)


def test_accounts_keep_repeated_guarantors_but_not_repeated_ids(spark):
    from decimal import Decimal

    rows = [
        _account(G1.lower(), nbr=Decimal(5)),
        _account(G2, nbr=Decimal(5)),
        _account(G3, guar_id=None, nbr=Decimal(6)),
        _account("55555555-5555-5555-5555-555555555555", practice=None, nbr=Decimal(7)),
        _account("66666666-6666-6666-6666-666666666666", guar_type=None, nbr=Decimal(8)),
        _account("77777777-7777-7777-7777-777777777777", nbr=None),
        _account("88888888-8888-8888-8888-888888888888", nbr=Decimal(9)),
        _account("88888888-8888-8888-8888-888888888888", nbr=Decimal(10)),
    ]
    raw = spark.createDataFrame(rows, ACCOUNT_ROW)
    good, bad = normalize_accounts(raw)
    out = good.orderBy("acct_id").collect()
    # The same guarantor twice and the same number twice both stay.
    assert [r.acct_id for r in out] == [G1, G2.upper()]
    assert {r.guar_id for r in out} == {G1}
    assert [(r.practice_id, r.guar_type, r.print_stmt_ind, r.print_invoice_ind) for r in out][0] == (
        "0002",
        "P",
        "Y",
        "N",
    )
    reasons = sorted(x.reason for x in bad.collect())
    assert reasons == sorted(
        ["bad_guar_id", "no_practice", "no_guar_type", "no_acct_nbr", "repeated_acct_id", "repeated_acct_id"]
    )
    assert good.where(F.col("acct_nbr").isNull()).count() == 0
