"""Every job with reference SQL returns exactly the rows of that SQL.

Runs on the smallest table set and on the set of odd rows (NULLs, repeated
rows and keys, lower-case ids, padded codes).  Jobs that write keep their
state in a fresh folder per run, so each starts from the source tables.
"""

from __future__ import annotations

import pytest

from acctmend.operators import counters as ctr
from acctmend.operators import gaps, lookups, quality, reports
from acctmend.plans import backfill_jobs as bj
from acctmend.plans import cleanup_jobs as cj
from acctmend.plans import guarantor_jobs as gj
from acctmend.plans import history_jobs as hj
from acctmend.plans import ingest_jobs as ij
from acctmend.plans import repair_jobs as pj
from acctmend.plans import report_jobs as rj
from acctmend.plans import undo_jobs as uj
from acctmend.plans.defaults import sql_params
from acctmend.streaming import jobs as sj
from tests.oracle import bag, sql_rows


def _sql(text: str, **extra: object) -> str:
    return text.format(**sql_params(**extra))


CASES = {
    "roll_back_account_load": (uj.roll_back_account_load, uj.ROLL_BACK_ACCOUNT_LOAD_SQL),
    "undo_reassignment": (uj.undo_reassignment, _sql(uj.UNDO_REASSIGNMENT_SQL)),
    "clean_up_accounts": (cj.clean_up_accounts, cj.CLEAN_UP_ACCOUNTS_SQL),
    "guarantor_history": (hj.guarantor_history, _sql(hj.GUARANTOR_HISTORY_SQL)),
    "guarantor_balances": (gj.guarantor_balances, gj.GUARANTOR_BALANCES_SQL),
    "hidden_visits_by_patient": (
        gj.hidden_visits_by_patient,
        gj.HIDDEN_VISITS_BY_PATIENT_SQL.format(loaded=_sql(bj.MISSING_UNLIMITED_LOAD_SQL)),
    ),
    "employer_relief_forecast": (rj.employer_relief_forecast, _sql(reports.EMPLOYER_RELIEF_FORECAST_SQL, threshold=100000)),
    "backfill_missing_preview": (bj.backfill_missing_preview, _sql(bj.MISSING_PLAN_SQL)),
    "backfill_missing_unlimited_preview": (bj.backfill_missing_unlimited_preview, _sql(bj.MISSING_UNLIMITED_PLAN_SQL)),
    "backfill_employer_preview": (bj.backfill_employer_preview, _sql(bj.EMPLOYER_PLAN_SQL)),
    "backfill_missing_load": (bj.backfill_missing_load, _sql(bj.MISSING_LOAD_SQL)),
    "backfill_employer_load": (bj.backfill_employer_load, _sql(bj.EMPLOYER_LOAD_SQL)),
    "backfill_strict_load": (bj.backfill_strict_load, _sql(bj.STRICT_LOAD_SQL)),
    "backfill_blocked_patients": (bj.backfill_blocked_patients, _sql(bj.BLOCKED_AUDIT_SQL)),
    "rehearse_backfill": (bj.rehearse_backfill, _sql(bj.REHEARSE_BACKFILL_SQL)),
    "rehearse_employer_backfill": (bj.rehearse_employer_backfill, _sql(bj.REHEARSE_EMPLOYER_BACKFILL_SQL)),
    "advanced_counters": (bj.advanced_counters, _sql(bj.ADVANCED_COUNTERS_SQL)),
    "run_backfill": (bj.run_backfill, _sql(bj.MISSING_PLAN_SQL)),
    "plan_number_conflicts": (bj.plan_number_conflicts, _sql(bj.PLAN_NUMBER_CONFLICTS_SQL)),
    "numbering_sample": (
        bj.numbering_sample,
        _sql(bj.NUMBERING_SAMPLE_SQL, practice_below="0009", per_practice=10, k=100),
    ),
    "reassign_settled_encounters": (pj.reassign_settled_encounters, _sql(pj.REASSIGN_BLOCKED_SQL)),
    "backfill_then_reassign": (pj.backfill_then_reassign, _sql(pj.BACKFILL_THEN_REASSIGN_SQL)),
    "repair_counters_by_day": (pj.repair_counters_by_day, _sql(ctr.REPAIR_COUNTERS_BY_DAY_SQL)),
    "resync_practice_counter": (pj.resync_practice_counter, _sql(ctr.RESYNC_PRACTICE_COUNTER_SQL)),
    "normalize_encounters": (ij.normalize_encounters, ij.NORMALIZE_ENCOUNTERS_SQL),
    "normalize_accounts": (ij.normalize_accounts, ij.NORMALIZE_ACCOUNTS_SQL),
    "stream_daily_guarantor_gaps": (sj.stream_daily_guarantor_gaps, _sql(reports.DAILY_GUARANTOR_GAPS_SQL)),
    "stream_daily_employer_gaps": (sj.stream_daily_employer_gaps, _sql(reports.DAILY_EMPLOYER_GAPS_SQL)),
    "stream_employer_load": (sj.stream_employer_load, _sql(reports.EMPLOYER_LOAD_DISTINCT_SQL)),
    # A table stored as one file arrives as one micro-batch: the stream then loads like one unlimited load.
    "stream_missing_account_backfill": (sj.stream_missing_account_backfill, _sql(bj.MISSING_UNLIMITED_LOAD_SQL)),
    "missing_guarantors": (rj.missing_guarantors, _sql(gaps.MISSING_GUARANTORS_SQL)),
    "patients_without_account": (rj.patients_without_account, _sql(gaps.PATIENTS_WITHOUT_ACCOUNT_SQL)),
    "missing_accounts_strict": (rj.missing_accounts_strict, _sql(gaps.MISSING_ACCOUNTS_STRICT_SQL)),
    "multi_practice_gap_patients": (rj.multi_practice_gap_patients, _sql(reports.MULTI_PRACTICE_GAP_PATIENTS_SQL)),
    "settled_encounters": (rj.settled_encounters, _sql(gaps.SETTLED_ENCOUNTERS_SQL)),
    "blocked_encounters": (rj.blocked_encounters, _sql(gaps.BLOCKED_ENCOUNTERS_SQL)),
    "blocked_patients": (rj.blocked_patients, _sql(rj.BLOCKED_PATIENTS_SQL)),
    "blocked_patients_per_encounter": (rj.blocked_patients_per_encounter, _sql(rj.BLOCKED_PATIENTS_PER_ENCOUNTER_SQL)),
    "reassigned_encounters": (rj.reassigned_encounters, _sql(rj.REASSIGNED_ENCOUNTERS_SQL)),
    "daily_guarantor_gaps": (rj.daily_guarantor_gaps, _sql(reports.DAILY_GUARANTOR_GAPS_SQL)),
    "daily_employer_gaps": (rj.daily_employer_gaps, _sql(reports.DAILY_EMPLOYER_GAPS_SQL)),
    "recent_daily_employer_totals": (
        rj.recent_daily_employer_totals,
        _sql(reports.RECENT_DAILY_EMPLOYER_TOTALS_SQL, k=100),
    ),
    "recent_daily_guarantor_totals": (
        rj.recent_daily_guarantor_totals,
        _sql(reports.RECENT_DAILY_GUARANTOR_TOTALS_SQL, k=100),
    ),
    "average_daily_employer_gaps": (rj.average_daily_employer_gaps, _sql(reports.AVERAGE_DAILY_EMPLOYER_GAPS_SQL, k=100)),
    "average_daily_guarantor_gaps": (
        rj.average_daily_guarantor_gaps,
        _sql(reports.AVERAGE_DAILY_GUARANTOR_GAPS_SQL, k=100),
    ),
    "peak_employer_gap_days": (rj.peak_employer_gap_days, _sql(reports.PEAK_EMPLOYER_GAP_DAYS_SQL, k=10)),
    "peak_guarantor_gap_days": (rj.peak_guarantor_gap_days, _sql(reports.PEAK_GUARANTOR_GAP_DAYS_SQL, k=10)),
    "combined_daily_gaps": (rj.combined_daily_gaps, _sql(reports.COMBINED_DAILY_GAPS_SQL, k=10)),
    "minor_candidates": (rj.minor_candidates, _sql(reports.MINOR_CANDIDATES_SQL)),
    "count_minors": (rj.count_minors, _sql(reports.COUNT_MINORS_SQL)),
    "gap_summary": (rj.gap_summary, _sql(rj.GAP_SUMMARY_SQL, k=100)),
    "employer_load": (rj.employer_load, _sql(reports.EMPLOYER_LOAD_SQL)),
    "employer_load_distinct": (rj.employer_load_distinct, _sql(reports.EMPLOYER_LOAD_DISTINCT_SQL)),
    "top_employers_by_location": (rj.top_employers_by_location, _sql(reports.TOP_EMPLOYERS_BY_LOCATION_SQL, k=100)),
    "top_employers_by_practice": (rj.top_employers_by_practice, _sql(reports.TOP_EMPLOYERS_BY_PRACTICE_SQL, k=100)),
    "top_employers": (rj.top_employers, _sql(reports.TOP_EMPLOYERS_SQL, k=100)),
    "employer_yearly_load": (rj.employer_yearly_load, _sql(reports.EMPLOYER_YEARLY_LOAD_SQL)),
    "employers_nearing_threshold": (
        lambda spark, root: rj.employers_nearing_threshold(spark, root, threshold=4),  # low, so that rows qualify
        _sql(reports.EMPLOYERS_NEARING_THRESHOLD_SQL, threshold=4, ratio=0.5),
    ),
    "approx_top_employers": (rj.approx_top_employers, _sql(rj.APPROX_TOP_EMPLOYERS_SQL, s=0.01)),
    "account_counters": (rj.account_counters, _sql(ctr.ACCOUNT_COUNTERS_SQL)),
    "practice_account_counter": (rj.practice_account_counter, _sql(ctr.PRACTICE_ACCOUNT_COUNTER_SQL)),
    "highest_counters": (rj.highest_counters, _sql(ctr.HIGHEST_COUNTERS_SQL)),
    "counter_drift_check": (rj.counter_drift_check, _sql(ctr.COUNTER_DRIFT_SQL)),
    "duplicate_accounts": (rj.duplicate_accounts, _sql(quality.DUPLICATE_ACCOUNTS_SQL)),
    "account_number_collisions": (rj.account_number_collisions, _sql(quality.ACCOUNT_NUMBER_COLLISIONS_SQL)),
    "guarantor_type_mismatches": (rj.guarantor_type_mismatches, _sql(quality.GUARANTOR_TYPE_MISMATCHES_SQL)),
    "orphan_charges": (rj.orphan_charges, _sql(quality.ORPHAN_CHARGES_SQL)),
    "encounters_without_balance": (rj.encounters_without_balance, _sql(quality.ENCOUNTERS_WITHOUT_BALANCE_SQL)),
    "lookup_people": (rj.lookup_people, _sql(rj.LOOKUP_PEOPLE_SQL)),
    "encounters_for_people": (rj.encounters_for_people, _sql(rj.ENCOUNTERS_FOR_PEOPLE_SQL)),
    "accounts_for_guarantors": (rj.accounts_for_guarantors, _sql(rj.ACCOUNTS_FOR_GUARANTORS_SQL)),
    "system_users": (rj.system_users, _sql(lookups.SYSTEM_USERS_SQL)),
    "distinct_encounter_sites": (rj.distinct_encounter_sites, _sql(rj.DISTINCT_ENCOUNTER_SITES_SQL)),
    "distinct_account_sites": (rj.distinct_account_sites, _sql(rj.DISTINCT_ACCOUNT_SITES_SQL)),
    "distinct_account_guar_types": (rj.distinct_account_guar_types, _sql(rj.DISTINCT_ACCOUNT_GUAR_TYPES_SQL)),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_employer_mode_conflicts_match_sql(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    got = bag(bj.plan_number_conflicts(spark, root, mode="employer").collect())
    assert got == sql_rows(root, _sql(bj.EMPLOYER_PLAN_NUMBER_CONFLICTS_SQL))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, table_set, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{table_set}"
    got = bag(job(spark, root).collect())
    assert got == sql_rows(root, sql)
