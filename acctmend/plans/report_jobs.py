"""Read-only jobs: gap lists, daily gap series, employer load, counters, checks, lookups.

Each job reads the billing tables under ``root`` and returns a lazy DataFrame;
nothing is written.  Parameters default as described in ``plans.defaults``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import guid_sort_key_sql
from acctmend.operators import counters as ctr
from acctmend.operators import gaps, lookups, quality, reassign, reports
from acctmend.plans.defaults import default_as_of, overloaded_employers
from acctmend.sources import Tables
from acctmend.sources.schemas import ACCOUNT_COLUMNS

# ----- gap lists -----------------------------------------------------------------


def missing_guarantors(spark: SparkSession, root: str) -> DataFrame:
    """Third-party guarantors of visits with no account in any practice."""
    return gaps.missing_guarantors(Tables.load(spark, root))


def patients_without_account(spark: SparkSession, root: str, employer_ids: Iterable[str] | None = None) -> DataFrame:
    """Patients of zero-balance visits billed to overloaded employers, holding no account."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    return gaps.patients_without_account(db, ids)


def missing_accounts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Visit guarantors lacking an account of the same practice and type, by enterprise and site."""
    return gaps.missing_accounts_strict(Tables.load(spark, root))


def multi_practice_gap_patients(spark: SparkSession, root: str, employer_ids: Iterable[str] | None = None) -> DataFrame:
    """Employer-gap patients who would get accounts in more than one practice."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    return reports.multi_practice_gap_patients(db, ids)


def _settled(db: Tables, employer_ids, practice_id, as_of, min_age_days, with_person=False) -> DataFrame:
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    when = as_of if as_of is not None else default_as_of(db)
    return gaps.settled_encounters(
        db, ids, practice_id, as_of=when, min_age_days=min_age_days, with_person=with_person
    )


def settled_encounters(
    spark: SparkSession, root: str, employer_ids=None, practice_id: str = "0001", as_of=None, min_age_days: int = 180
) -> DataFrame:
    """Old, fully paid History employer visits of one practice, with each account number of the patient."""
    return _settled(Tables.load(spark, root), employer_ids, practice_id, as_of, min_age_days)


def blocked_encounters(
    spark: SparkSession, root: str, employer_ids=None, practice_id: str = "0001", as_of=None, min_age_days: int = 180
) -> DataFrame:
    """Settled employer visits that cannot move because the patient holds no account."""
    return gaps.blocked_encounters(_settled(Tables.load(spark, root), employer_ids, practice_id, as_of, min_age_days))


def _blocked_with_person(db: Tables, employer_ids, practice_id, as_of, min_age_days) -> DataFrame:
    return gaps.blocked_encounters(_settled(db, employer_ids, practice_id, as_of, min_age_days, with_person=True))


def blocked_patients(
    spark: SparkSession, root: str, employer_ids=None, practice_id: str = "0001", as_of=None, min_age_days: int = 180
) -> DataFrame:
    """Distinct patients of blocked visits, ranked in GUID order."""
    db = Tables.load(spark, root)
    return reassign.blocked_patients(_blocked_with_person(db, employer_ids, practice_id, as_of, min_age_days))


def blocked_patients_per_encounter(
    spark: SparkSession, root: str, employer_ids=None, practice_id: str = "0001", as_of=None, min_age_days: int = 180
) -> DataFrame:
    """One ranked row per blocked visit, so a patient repeats once per visit."""
    db = Tables.load(spark, root)
    rows = _blocked_with_person(db, employer_ids, practice_id, as_of, min_age_days)
    return reassign.blocked_patients(rows, per_encounter=True)


def reassigned_encounters(
    spark: SparkSession, root: str, employer_ids=None, practice_id: str = "0001", as_of=None, min_age_days: int = 180
) -> DataFrame:
    """Next state of the visit table after moving settled visits to patients who hold an account."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    when = as_of if as_of is not None else default_as_of(db)
    settled = gaps.settled_encounters(db, ids, practice_id, as_of=when, min_age_days=min_age_days)
    # Only visits passing the settled-visit test can move; the join is limited to them.
    slice_ = gaps.settled_visit_filter(ids, practice_id, when, min_age_days)
    return reassign.reassigned_encounters(db.patient_encounter, settled, candidates=slice_)


# ----- daily gap series --------------------------------------------------------------


def daily_guarantor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per practice and creation day, visits whose guarantor holds no account anywhere."""
    return reports.daily_guarantor_gaps(Tables.load(spark, root))


def daily_employer_gaps(spark: SparkSession, root: str, employer_ids=None) -> DataFrame:
    """Per practice and creation day, settled employer visits whose patient holds no account."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    return reports.daily_employer_gaps(db, ids)


def approx_daily_guarantor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daily guarantor gap counts with sketch-based distinct counting."""
    return reports.approx_daily_guarantor_gaps(Tables.load(spark, root))


def recent_daily_employer_totals(spark: SparkSession, root: str, employer_ids=None, k: int = 100) -> DataFrame:
    """Employer gap totals over all practices for the latest k days that have any."""
    return reports.recent_daily_totals(daily_employer_gaps(spark, root, employer_ids), "employer", k)


def recent_daily_guarantor_totals(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Guarantor gap totals over all practices for the latest k days that have any."""
    return reports.recent_daily_totals(daily_guarantor_gaps(spark, root), "missing", k)


def average_daily_employer_gaps(spark: SparkSession, root: str, employer_ids=None, k: int = 100) -> DataFrame:
    """Integer mean of employer gap visits per day over the latest k days that have any."""
    return reports.average_daily_gaps(recent_daily_employer_totals(spark, root, employer_ids, k))


def average_daily_guarantor_gaps(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Integer mean of guarantor gap visits per day over the latest k days that have any."""
    return reports.average_daily_gaps(recent_daily_guarantor_totals(spark, root, k))


def peak_employer_gap_days(spark: SparkSession, root: str, employer_ids=None, k: int = 10) -> DataFrame:
    """The k busiest days for employer gap visits."""
    return reports.peak_gap_days(daily_employer_gaps(spark, root, employer_ids), "employer", k)


def peak_guarantor_gap_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest days for guarantor gap visits."""
    return reports.peak_gap_days(daily_guarantor_gaps(spark, root), "missing", k)


def combined_daily_gaps(spark: SparkSession, root: str, employer_ids=None, k: int = 10) -> DataFrame:
    """The latest k practice-days of both gap series in one labelled list."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    return reports.combined_daily_gaps(reports.daily_employer_gaps(db, ids), reports.daily_guarantor_gaps(db), k)


# ----- minors and the summary ------------------------------------------------------


def minor_candidates(spark: SparkSession, root: str, employer_ids=None, as_of=None) -> DataFrame:
    """Planned employer-gap accounts whose holder is a minor on the run date."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    when = as_of if as_of is not None else default_as_of(db)
    return reports.minor_holders(db, gaps.patients_without_account(db, ids), when)


def count_minors(spark: SparkSession, root: str, employer_ids=None, as_of=None) -> DataFrame:
    """How many planned employer-gap accounts minors would hold."""
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    when = as_of if as_of is not None else default_as_of(db)
    return reports.count_minors(db, gaps.patients_without_account(db, ids), when)


def gap_summary(spark: SparkSession, root: str, employer_ids=None, as_of=None, k: int = 100) -> DataFrame:
    """Account total, both gap backlogs, minors among employer gaps and the two daily averages.

    All six figures come from one Spark job: a union of one-row aggregates.
    """
    db = Tables.load(spark, root)
    ids = employer_ids if employer_ids is not None else overloaded_employers(db)
    when = as_of if as_of is not None else default_as_of(db)
    planned = gaps.patients_without_account(db, ids)

    def metric(name: str, df: DataFrame, col: str | None = None) -> DataFrame:
        value = F.col(col) if col else F.count(F.lit(1))
        agg = df.select(value.cast("bigint").alias("value")) if col else df.agg(value.cast("bigint").alias("value"))
        return agg.select(F.lit(name).alias("metric"), "value")

    emp_avg = reports.average_daily_gaps(
        reports.recent_daily_totals(reports.daily_employer_gaps(db, ids), "employer", k)
    )
    gua_avg = reports.average_daily_gaps(reports.recent_daily_totals(reports.daily_guarantor_gaps(db), "missing", k))
    # Employer gaps and their minors come from one pass over the employer-gap candidates.
    with_minors = reports.employer_gaps_and_minors(db, planned, when).select(
        F.expr("stack(2, 'employer_gaps', gaps, 'employer_gap_minors', minors) AS (metric, value)")
    )
    parts = [
        metric("total_accounts", db.accounts),
        metric("missing_guarantors", gaps.missing_guarantors(db)),
        with_minors,
        metric("avg_daily_employer_gaps", emp_avg, "encs"),
        metric("avg_daily_guarantor_gaps", gua_avg, "encs"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GAP_SUMMARY_SQL = f"""
SELECT 'total_accounts' AS metric, CAST(count(*) AS BIGINT) AS value FROM accounts
UNION ALL SELECT 'missing_guarantors', count(*) FROM ({gaps.MISSING_GUARANTORS_SQL}) a
UNION ALL SELECT 'employer_gaps', count(*) FROM ({gaps.PATIENTS_WITHOUT_ACCOUNT_SQL}) b
UNION ALL SELECT 'employer_gap_minors', minors FROM ({reports.COUNT_MINORS_SQL}) c
UNION ALL SELECT 'avg_daily_employer_gaps', encs FROM ({reports.AVERAGE_DAILY_EMPLOYER_GAPS_SQL}) d
UNION ALL SELECT 'avg_daily_guarantor_gaps', encs FROM ({reports.AVERAGE_DAILY_GUARANTOR_GAPS_SQL}) e
"""


# ----- employer load -------------------------------------------------------------------


def employer_load(spark: SparkSession, root: str) -> DataFrame:
    """Visit and charge load per practice, location and employer guarantor (encs equals chgs)."""
    return reports.employer_load(Tables.load(spark, root))


def employer_load_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Employer load counting each visit and each charge once."""
    return reports.employer_load(Tables.load(spark, root), distinct_encounters=True)


def top_employers_by_location(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k heaviest practice-location-employer rows, named, with the account number."""
    return reports.top_employers_by_location(Tables.load(spark, root), k)


def top_employers_by_practice(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k heaviest practice-employer pairs, named."""
    return reports.top_employers_by_practice(Tables.load(spark, root), k)


def top_employers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k heaviest employer guarantors across all practices, named."""
    return reports.top_employers(Tables.load(spark, root), k)


def employer_relief_forecast(
    spark: SparkSession, root: str, as_of=None, min_age_days: int = 180, threshold: int = 100_000
) -> DataFrame:
    """How far a full backfill and reassignment would relieve each employer, against the overload threshold."""
    db = Tables.load(spark, root)
    return reports.employer_relief_forecast(db, as_of if as_of is not None else default_as_of(db), min_age_days, threshold)


def employer_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Visits per employer guarantor and calendar year."""
    return reports.employer_yearly_load(Tables.load(spark, root))


def employers_nearing_threshold(
    spark: SparkSession, root: str, threshold: int = 100_000, ratio: float = 0.5
) -> DataFrame:
    """Employer guarantors whose visit count reaches a share of the overload threshold."""
    return reports.employers_nearing_threshold(Tables.load(spark, root), threshold, ratio)


def approx_top_employers(spark: SparkSession, root: str, s: float = 0.01) -> DataFrame:
    """Heavy-hitter employer guarantors: at least a share s of employer-billed visits."""
    return reports.heavy_employers(Tables.load(spark, root), s)


APPROX_TOP_EMPLOYERS_SQL = """
WITH per AS (SELECT upper(guar_id) AS guar_id, count(*) AS n FROM patient_encounter
             WHERE guar_type = 'E' AND guar_id IS NOT NULL GROUP BY 1)
SELECT guar_id, CAST(n AS DOUBLE) AS approx_encs FROM per WHERE n >= {s} * (SELECT sum(n) FROM per)
"""


# ----- counters ------------------------------------------------------------------------


def account_counters(spark: SparkSession, root: str) -> DataFrame:
    """Every account-number counter with its last issued value."""
    return ctr.account_counters(Tables.load(spark, root).system_counters)


def practice_account_counter(spark: SparkSession, root: str, practice_id: str = "0001") -> DataFrame:
    """One practice's account counter row (none when the practice has no counter)."""
    return ctr.practice_account_counter(Tables.load(spark, root).system_counters, practice_id)


def highest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counter rows tied at the highest value of any kind."""
    return ctr.highest_counters(Tables.load(spark, root).system_counters)


def counter_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Each practice's account counter against its highest account number, with a status."""
    db = Tables.load(spark, root)
    return ctr.counter_drift(db.practice, db.accounts, db.system_counters)


# ----- checks ---------------------------------------------------------------------------


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Guarantors holding several accounts of one practice and type."""
    return quality.duplicate_accounts(Tables.load(spark, root).accounts)


def account_number_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Account numbers used by more than one account within a practice."""
    return quality.account_number_collisions(Tables.load(spark, root).accounts)


def guarantor_type_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose guarantor type contradicts who the guarantor is."""
    return quality.guarantor_type_mismatches(Tables.load(spark, root))


def orphan_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charge lines that belong to no visit."""
    return quality.orphan_charges(Tables.load(spark, root))


def encounters_without_balance(spark: SparkSession, root: str) -> DataFrame:
    """Visits with no balance row."""
    return quality.encounters_without_balance(Tables.load(spark, root))


# ----- lookups and profiles -----------------------------------------------------------------


def _default_people(db: Tables) -> DataFrame:
    """Patients of blocked settled visits: whom an operator inspects before a repair."""
    return _blocked_with_person(db, None, "0001", None, 180).select("person_id")


def lookup_people(spark: SparkSession, root: str, ids: lookups.Ids | None = None) -> DataFrame:
    """Person rows for a list of ids (by default the blocked patients), led by the trimmed number."""
    db = Tables.load(spark, root)
    return lookups.lookup_people(db.person, ids if ids is not None else _default_people(db))


def encounters_for_people(spark: SparkSession, root: str, person_ids: lookups.Ids | None = None) -> DataFrame:
    """All visits of given patients (by default the blocked patients), as stored."""
    db = Tables.load(spark, root)
    return lookups.encounters_for(db.patient_encounter, person_ids if person_ids is not None else _default_people(db))


def accounts_for_guarantors(spark: SparkSession, root: str, guar_ids: lookups.Ids | None = None) -> DataFrame:
    """All accounts of given guarantors (by default the patients of settled visits), as stored."""
    db = Tables.load(spark, root)
    if guar_ids is None:
        guar_ids = _settled(db, None, "0001", None, 180, with_person=True).select("person_id")
    return lookups.accounts_for(db.accounts, guar_ids).select(*ACCOUNT_COLUMNS)


def system_users(spark: SparkSession, root: str) -> DataFrame:
    """System users: ids of zero or less."""
    return lookups.system_users(Tables.load(spark, root).user_mstr)


def distinct_encounter_sites(spark: SparkSession, root: str) -> DataFrame:
    """Site codes used by visits."""
    return lookups.distinct_values(Tables.load(spark, root).patient_encounter, "site_id")


def distinct_account_sites(spark: SparkSession, root: str) -> DataFrame:
    """Site codes used by accounts."""
    return lookups.distinct_values(Tables.load(spark, root).accounts, "site_id")


def distinct_account_guar_types(spark: SparkSession, root: str) -> DataFrame:
    """Guarantor types used by accounts."""
    return lookups.distinct_values(Tables.load(spark, root).accounts, "guar_type")


# ----- SQL texts for the lookups and rankings ----------------------------------------------

_GKEY_PERSON = guid_sort_key_sql("person_id")

BLOCKED_VISITS_SQL = """
SELECT upper(e.enc_id) AS enc_id, upper(e.person_id) AS person_id FROM patient_encounter e
WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers})
  AND e.practice_id = '{practice_id}' AND e.enc_status = 'H'
  AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  AND e.billable_timestamp < {as_of} - INTERVAL {min_age_days} DAY
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(a.guar_id) = upper(e.person_id))
"""

BLOCKED_PATIENTS_SQL = f"""
SELECT person_id, row_number() OVER (ORDER BY {_GKEY_PERSON}) AS rn
FROM (SELECT DISTINCT person_id FROM ({BLOCKED_VISITS_SQL}) v) b
"""

BLOCKED_PATIENTS_PER_ENCOUNTER_SQL = f"""
SELECT person_id, row_number() OVER (ORDER BY {_GKEY_PERSON}, enc_id) AS rn FROM ({BLOCKED_VISITS_SQL}) v
"""

LOOKUP_PEOPLE_SQL = f"""
SELECT ltrim(person_nbr) AS person_nbr_trimmed, person_id, person_nbr, date_of_birth FROM person
WHERE upper(person_id) IN (SELECT person_id FROM ({BLOCKED_VISITS_SQL}) v)
"""

ENCOUNTERS_FOR_PEOPLE_SQL = f"""
SELECT * FROM patient_encounter WHERE upper(person_id) IN (SELECT person_id FROM ({BLOCKED_VISITS_SQL}) v)
"""

ACCOUNTS_FOR_GUARANTORS_SQL = """
SELECT enterprise_id, practice_id, site_id, acct_id, acct_nbr, guar_id, guar_type, print_stmt_ind, print_invoice_ind,
  stmt_day_of_month, invoice_day_of_month, next_stmt_date, next_invoice_date, create_timestamp, created_by, modified_by
FROM accounts WHERE upper(guar_id) IN (
  SELECT upper(e.person_id) FROM patient_encounter e
  WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers})
    AND e.practice_id = '{practice_id}' AND e.enc_status = 'H'
    AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
    AND e.billable_timestamp < {as_of} - INTERVAL {min_age_days} DAY)
"""

REASSIGNED_ENCOUNTERS_SQL = reassign.REASSIGNED_ENCOUNTERS_SQL_TEMPLATE.replace(
    "{settled}", gaps.SETTLED_ENCOUNTERS_SQL
)

# Settled visits of a practice that move to their patient, and those that stay blocked.
REASSIGNED_BY_PRACTICE_SQL = f"""
SELECT count(DISTINCT enc_id) FILTER (WHERE acct_nbr IS NOT NULL), count(*) FILTER (WHERE acct_nbr IS NULL)
FROM ({gaps.SETTLED_ENCOUNTERS_SQL}) s
"""

DISTINCT_ENCOUNTER_SITES_SQL = "SELECT DISTINCT site_id FROM patient_encounter"
DISTINCT_ACCOUNT_SITES_SQL = "SELECT DISTINCT site_id FROM accounts"
DISTINCT_ACCOUNT_GUAR_TYPES_SQL = "SELECT DISTINCT guar_type FROM accounts"
