"""Reports on employer load and on the daily volume of account-less visits.

Shuffle design, for a visit table where one employer bills a third of all rows:

* employer load joins visits to charges on the visit id (a unique key), and
  counts distinct charge ids per group; Spark's distinct aggregation first
  de-duplicates on (group, charge id), which spreads the hot employer over many
  tasks, then merges small partial counts;
* the daily gap reports pre-aggregate visits per (guarantor, practice, day)
  before the anti join on the guarantor, so the hot id reaches the join as one
  row per practice and day instead of one per visit;
* top-k and "latest k days" use ``orderBy().limit()``, which Spark runs as a
  per-task top-k and a merge of k rows (``TakeOrderedAndProject``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.functions import as_of_date, minus_years, norm_guid, parse_yyyymmdd
from acctmend.functions.dates import as_of_literal, to_timestamp_value
from acctmend.operators import gaps
from acctmend.operators.common import account_holders, employer_filter, without_account, zero_balance_visits
from acctmend.sources import Tables
from acctmend.sources.layout import stored_guid

# ----- employer load ------------------------------------------------------------


def _employer_pairs(db: Tables) -> DataFrame:
    """(visit, charge) pairs of billable, employer-billed visits; charge ids upper case."""
    visits = db.patient_encounter.where((F.col("guar_type") == "E") & (F.col("billable_ind") == "Y")).select(
        stored_guid(db.patient_encounter, "enc_id").alias("enc_id"),
        "practice_id",
        norm_guid("location_id").alias("location_id"),
        norm_guid("guar_id").alias("guar_id"),
    )
    charges = db.charges.where(F.col("source_id").isNotNull()).select(
        norm_guid("charge_id").alias("charge_id"), stored_guid(db.charges, "source_id").alias("source_id")
    )
    return visits.join(charges, visits.enc_id == charges.source_id, "inner")


def employer_load(db: Tables, distinct_encounters: bool = False) -> DataFrame:
    """Visit and charge load per (practice_id, location_id, guar_id) of employer guarantors.

    Identical repeated charge rows count once.  By default ``encs`` counts the
    (visit, charge) pairs exactly like ``chgs``, as the original report did; with
    ``distinct_encounters`` it counts each visit once.
    """
    pairs = _employer_pairs(db)
    keys = ["practice_id", "location_id", "guar_id"]
    chgs = F.count_distinct("charge_id")
    encs = F.count_distinct("enc_id") if distinct_encounters else F.count_distinct("charge_id")
    return pairs.groupBy(*keys).agg(encs.cast("bigint").alias("encs"), chgs.cast("bigint").alias("chgs"))


_PAIRS_SQL = """
  SELECT DISTINCT e.practice_id, upper(e.location_id) AS location_id, upper(e.guar_id) AS guar_id,
         upper(e.enc_id) AS enc_id, upper(c.charge_id) AS charge_id
  FROM patient_encounter e JOIN charges c ON upper(c.source_id) = upper(e.enc_id)
  WHERE e.guar_type = 'E' AND e.billable_ind = 'Y'
"""

EMPLOYER_LOAD_SQL = f"""
SELECT practice_id, location_id, guar_id, count(DISTINCT charge_id) AS encs, count(DISTINCT charge_id) AS chgs
FROM ({_PAIRS_SQL}) p GROUP BY practice_id, location_id, guar_id
"""

EMPLOYER_LOAD_DISTINCT_SQL = f"""
SELECT practice_id, location_id, guar_id, count(DISTINCT enc_id) AS encs, count(DISTINCT charge_id) AS chgs
FROM ({_PAIRS_SQL}) p GROUP BY practice_id, location_id, guar_id
"""


def _employer_names(db: Tables) -> DataFrame:
    return db.employer_mstr.select(norm_guid("employer_id").alias("n_employer_id"), F.col("name").alias("employer"))


def _practice_names(db: Tables) -> DataFrame:
    return db.practice.select(F.col("practice_id").alias("n_practice_id"), F.col("practice_name").alias("practice"))


def _top(df: DataFrame, k: int, ties: list[str]) -> DataFrame:
    order = [F.col("encs").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in ties]
    return df.distinct().orderBy(*order).limit(k)


def top_employers_by_location(db: Tables, k: int = 100) -> DataFrame:
    """The k heaviest practice-location-employer rows, named, with the employer's account number.

    acct_nbr is the smallest number of an account of that guarantor in the same
    practice.  Rows that differ only in ids collapse once named.
    """
    load = employer_load(db)
    locations = db.location_mstr.select(norm_guid("location_id").alias("n_location_id"), F.col("location_name").alias("center"))
    # Only employers' accounts are grouped: a few of all accounts.
    employers = db.patient_encounter.where(F.col("guar_type") == "E").select(norm_guid("guar_id").alias("_employer")).distinct()
    theirs = db.accounts.join(employers, norm_guid("guar_id") == employers._employer, "left_semi")
    numbers = theirs.groupBy(
        F.col("practice_id").alias("a_practice_id"), norm_guid("guar_id").alias("a_guar_id")
    ).agg(F.min("acct_nbr").alias("acct_nbr"))
    named = (
        load.join(_practice_names(db), load.practice_id == F.col("n_practice_id"), "left")
        .join(locations, load.location_id == F.col("n_location_id"), "left")
        .join(_employer_names(db), load.guar_id == F.col("n_employer_id"), "left")
        .join(numbers, (load.practice_id == F.col("a_practice_id")) & (load.guar_id == F.col("a_guar_id")), "left")
    )
    out = named.select("practice", "center", "employer", "encs", "chgs", "acct_nbr")
    return _top(out, k, ["practice", "center", "employer", "chgs", "acct_nbr"])


TOP_EMPLOYERS_BY_LOCATION_SQL = f"""
WITH load AS ({EMPLOYER_LOAD_SQL}),
nums AS (SELECT practice_id, upper(guar_id) AS guar_id, min(acct_nbr) AS acct_nbr FROM accounts GROUP BY 1, 2),
named AS (
  SELECT DISTINCT p.practice_name AS practice, l.location_name AS center, m.name AS employer, load.encs, load.chgs, n.acct_nbr
  FROM load
  LEFT JOIN practice p ON p.practice_id = load.practice_id
  LEFT JOIN location_mstr l ON upper(l.location_id) = load.location_id
  LEFT JOIN employer_mstr m ON upper(m.employer_id) = load.guar_id
  LEFT JOIN nums n ON n.practice_id = load.practice_id AND n.guar_id = load.guar_id)
SELECT * FROM named
ORDER BY encs DESC, practice NULLS FIRST, center NULLS FIRST, employer NULLS FIRST, chgs NULLS FIRST, acct_nbr NULLS FIRST
LIMIT {{k}}
"""


def top_employers_by_practice(db: Tables, k: int = 100) -> DataFrame:
    """The k heaviest practice-employer pairs by visit load, named."""
    load = employer_load(db).groupBy("practice_id", "guar_id").agg(
        F.sum("encs").cast("bigint").alias("encs"), F.sum("chgs").cast("bigint").alias("chgs")
    )
    named = load.join(_practice_names(db), load.practice_id == F.col("n_practice_id"), "left").join(
        _employer_names(db), load.guar_id == F.col("n_employer_id"), "left"
    )
    return _top(named.select("practice", "employer", "encs", "chgs"), k, ["practice", "employer", "chgs"])


TOP_EMPLOYERS_BY_PRACTICE_SQL = f"""
WITH load AS ({EMPLOYER_LOAD_SQL}),
agg AS (SELECT practice_id, guar_id, CAST(sum(encs) AS BIGINT) AS encs, CAST(sum(chgs) AS BIGINT) AS chgs
        FROM load GROUP BY 1, 2),
named AS (
  SELECT DISTINCT p.practice_name AS practice, m.name AS employer, agg.encs, agg.chgs
  FROM agg LEFT JOIN practice p ON p.practice_id = agg.practice_id
  LEFT JOIN employer_mstr m ON upper(m.employer_id) = agg.guar_id)
SELECT * FROM named ORDER BY encs DESC, practice NULLS FIRST, employer NULLS FIRST, chgs NULLS FIRST LIMIT {{k}}
"""


def top_employers(db: Tables, k: int = 100) -> DataFrame:
    """The k heaviest employer guarantors across all practices, named."""
    load = employer_load(db).groupBy("guar_id").agg(
        F.sum("encs").cast("bigint").alias("encs"), F.sum("chgs").cast("bigint").alias("chgs")
    )
    named = load.join(_employer_names(db), load.guar_id == F.col("n_employer_id"), "left")
    return _top(named.select("employer", "encs", "chgs"), k, ["employer", "chgs"])


TOP_EMPLOYERS_SQL = f"""
WITH load AS ({EMPLOYER_LOAD_SQL}),
agg AS (SELECT guar_id, CAST(sum(encs) AS BIGINT) AS encs, CAST(sum(chgs) AS BIGINT) AS chgs FROM load GROUP BY 1),
named AS (SELECT DISTINCT m.name AS employer, agg.encs, agg.chgs
          FROM agg LEFT JOIN employer_mstr m ON upper(m.employer_id) = agg.guar_id)
SELECT * FROM named ORDER BY encs DESC, employer NULLS FIRST, chgs NULLS FIRST LIMIT {{k}}
"""


def _employer_visits(db: Tables) -> DataFrame:
    return db.patient_encounter.where((F.col("guar_type") == "E") & F.col("guar_id").isNotNull())


def employer_yearly_load(db: Tables) -> DataFrame:
    """Distinct visits per employer guarantor and calendar year of creation, any status."""
    per_year = _employer_visits(db).groupBy(
        norm_guid("guar_id").alias("guar_id"), F.year("create_timestamp").cast("int").alias("yr")
    ).agg(F.count_distinct(norm_guid("enc_id")).cast("bigint").alias("encs"))
    named = per_year.join(_employer_names(db), per_year.guar_id == F.col("n_employer_id"), "left")
    return named.select("guar_id", "employer", "yr", "encs")


EMPLOYER_YEARLY_LOAD_SQL = """
WITH y AS (
  SELECT upper(guar_id) AS guar_id, CAST(year(create_timestamp) AS INTEGER) AS yr, count(DISTINCT upper(enc_id)) AS encs
  FROM patient_encounter WHERE guar_type = 'E' AND guar_id IS NOT NULL GROUP BY 1, 2)
SELECT y.guar_id, m.name AS employer, y.yr, y.encs FROM y LEFT JOIN employer_mstr m ON upper(m.employer_id) = y.guar_id
"""


def employers_nearing_threshold(db: Tables, threshold: int = 100_000, ratio: float = 0.5) -> DataFrame:
    """Employer guarantors whose visit count reaches ``ratio`` of the overload ``threshold``."""
    per = _employer_visits(db).groupBy(norm_guid("guar_id").alias("guar_id")).agg(
        F.count_distinct(norm_guid("enc_id")).cast("bigint").alias("encs")
    )
    near = per.where(F.col("encs") >= F.lit(ratio) * F.lit(threshold))
    named = near.join(_employer_names(db), near.guar_id == F.col("n_employer_id"), "left")
    return named.select(
        "guar_id",
        "employer",
        "encs",
        (F.col("encs") / F.lit(float(threshold))).alias("share"),
        (F.col("encs") > F.lit(threshold)).alias("over"),
    )


EMPLOYERS_NEARING_THRESHOLD_SQL = """
WITH per AS (
  SELECT upper(guar_id) AS guar_id, count(DISTINCT upper(enc_id)) AS encs
  FROM patient_encounter WHERE guar_type = 'E' AND guar_id IS NOT NULL GROUP BY 1)
SELECT per.guar_id, m.name AS employer, per.encs, per.encs / {threshold}.0 AS share, per.encs > {threshold} AS over
FROM per LEFT JOIN employer_mstr m ON upper(m.employer_id) = per.guar_id
WHERE per.encs >= {ratio} * {threshold}
"""


def heavy_employers(db: Tables, s: float = 0.01) -> DataFrame:
    """Employer guarantors holding at least a share ``s`` of employer-billed visits.

    The aggregate is combined map-side, so its shuffle carries one partial count
    per employer and task however large the visit table is; the counts are then
    exact, which satisfies any heavy-hitter error bound.  The share total is a
    scalar subquery over that per-employer table, so no step gathers the table
    into one task.
    """
    per = _employer_visits(db).groupBy(norm_guid("guar_id").alias("guar_id")).agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).scalar()
    return per.where(F.col("n") >= F.lit(s) * total).select("guar_id", F.col("n").cast("double").alias("approx_encs"))


# ----- daily gap series -----------------------------------------------------------


def _gap_rows(rows: DataFrame, holder_col: str, accounts: DataFrame) -> DataFrame:
    """Rows whose holder has no account: holders are tested once each, then their rows are kept."""
    lacking = without_account(rows.select(F.col(holder_col).alias("_lacking")).distinct(), "_lacking", accounts)
    return rows.join(lacking, rows[holder_col].eqNullSafe(lacking["_lacking"]), "left_semi")


def _daily(rows: DataFrame, holder_col: str, accounts: DataFrame) -> DataFrame:
    """Count distinct visits per (practice_id, dos) among rows whose holder has no account."""
    out = _gap_rows(rows, holder_col, accounts).groupBy("practice_id", "dos").agg(F.count_distinct("enc_id").alias("encs"))
    return out.select("practice_id", F.lit(None).cast("string").alias("acct_id"), "dos", "encs")


def daily_guarantor_gaps(db: Tables) -> DataFrame:
    """Per practice and creation day, distinct visits whose guarantor holds no account anywhere.

    Self-guarantors included; a visit without a guarantor never matches an
    account, so it counts.  No status or balance test.
    """
    rows = db.patient_encounter.select(
        norm_guid("enc_id").alias("enc_id"),
        "practice_id",
        F.to_date("create_timestamp").alias("dos"),
        norm_guid("guar_id").alias("guar_id"),
    )
    return _daily(rows, "guar_id", db.accounts)


DAILY_GUARANTOR_GAPS_SQL = """
SELECT e.practice_id, CAST(NULL AS VARCHAR) AS acct_id, CAST(e.create_timestamp AS DATE) AS dos,
       count(DISTINCT upper(e.enc_id)) AS encs
FROM patient_encounter e
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(a.guar_id) = upper(e.guar_id))
GROUP BY e.practice_id, CAST(e.create_timestamp AS DATE)
"""


def employer_gap_visits(db: Tables, employer_ids: Iterable[str]) -> DataFrame:
    """History, zero-balance visits billed to the employers (enc_id, practice_id, dos, person_id)."""
    visits = db.patient_encounter.where((F.col("enc_status") == "H") & employer_filter(employer_ids)).select(
        norm_guid("enc_id").alias("enc_id"),
        "practice_id",
        F.to_date("create_timestamp").alias("dos"),
        norm_guid("person_id").alias("person_id"),
    )
    zero = zero_balance_visits(db.vw_enc_balance)
    return visits.join(zero, visits.enc_id == zero.bal_enc_id, "left_semi")


def daily_employer_gaps(db: Tables, employer_ids: Iterable[str]) -> DataFrame:
    """Per practice and creation day, settled History employer visits whose patient has no account."""
    return _daily(employer_gap_visits(db, employer_ids), "person_id", db.accounts)


DAILY_EMPLOYER_GAPS_SQL = """
SELECT e.practice_id, CAST(NULL AS VARCHAR) AS acct_id, CAST(e.create_timestamp AS DATE) AS dos,
       count(DISTINCT upper(e.enc_id)) AS encs
FROM patient_encounter e
WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers})
  AND e.enc_status = 'H'
  AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(a.guar_id) = upper(e.person_id))
GROUP BY e.practice_id, CAST(e.create_timestamp AS DATE)
"""


def approx_daily_guarantor_gaps(db: Tables, lg_config_k: int = 14) -> DataFrame:
    """``daily_guarantor_gaps`` with HyperLogLog distinct counting.

    Guarantors without an account are found first; their visits are then folded
    into one sketch per practice and day.  ``lg_config_k`` = 14 gives a relative
    standard error near 0.8 %; small groups are counted exactly.
    """
    rows = db.patient_encounter.select(
        norm_guid("enc_id").alias("enc_id"),
        "practice_id",
        F.to_date("create_timestamp").alias("dos"),
        norm_guid("guar_id").alias("guar_id"),
    )
    sketched = F.hll_sketch_estimate(F.hll_sketch_agg("enc_id", lg_config_k)).cast("double")
    gap_rows = _gap_rows(rows, "guar_id", db.accounts)
    out = gap_rows.groupBy("practice_id", "dos").agg(sketched.alias("approx_encs"))
    return out.select("practice_id", F.lit(None).cast("string").alias("acct_id"), "dos", "approx_encs")


def daily_totals(gaps_: DataFrame, label: str) -> DataFrame:
    return gaps_.groupBy("dos").agg(F.sum("encs").cast("bigint").alias("encs")).withColumn("enc_type", F.lit(label))


def recent_daily_totals(gaps_: DataFrame, label: str, k: int = 100) -> DataFrame:
    """Daily totals over all practices for the latest k days that have gaps (no zero-filling)."""
    return daily_totals(gaps_, label).orderBy(F.col("dos").desc()).limit(k)


def peak_gap_days(gaps_: DataFrame, label: str, k: int = 10) -> DataFrame:
    """The k days with the largest totals, ties broken by the later day."""
    return daily_totals(gaps_, label).orderBy(F.col("encs").desc(), F.col("dos").desc()).limit(k)


def average_daily_gaps(totals: DataFrame) -> DataFrame:
    """Integer mean of the daily totals (truncated); NULL when there are no days."""
    return totals.agg(
        F.when(F.count("encs") > 0, F.expr("sum(encs) div count(encs)")).cast("bigint").alias("encs")
    )


def combined_daily_gaps(employer_gaps: DataFrame, guarantor_gaps: DataFrame, k: int = 10) -> DataFrame:
    """The latest k practice-days of each series, labelled, united without repeats."""

    def latest(df: DataFrame, label: str) -> DataFrame:
        top = df.orderBy(F.col("dos").desc(), F.col("encs").desc(), F.col("practice_id").asc()).limit(k)
        return top.select("dos", "encs", "practice_id", F.lit(label).alias("enc_type"))

    return latest(employer_gaps, "employer").unionByName(latest(guarantor_gaps, "missing")).distinct()


def _totals_sql(gaps_sql: str, label: str) -> str:
    return f"SELECT dos, CAST(sum(encs) AS BIGINT) AS encs, '{label}' AS enc_type FROM ({gaps_sql}) g GROUP BY dos"


RECENT_DAILY_EMPLOYER_TOTALS_SQL = (
    f"SELECT * FROM ({_totals_sql(DAILY_EMPLOYER_GAPS_SQL, 'employer')}) t ORDER BY dos DESC LIMIT {{k}}"
)
RECENT_DAILY_GUARANTOR_TOTALS_SQL = (
    f"SELECT * FROM ({_totals_sql(DAILY_GUARANTOR_GAPS_SQL, 'missing')}) t ORDER BY dos DESC LIMIT {{k}}"
)
PEAK_EMPLOYER_GAP_DAYS_SQL = (
    f"SELECT * FROM ({_totals_sql(DAILY_EMPLOYER_GAPS_SQL, 'employer')}) t ORDER BY encs DESC, dos DESC LIMIT {{k}}"
)
PEAK_GUARANTOR_GAP_DAYS_SQL = (
    f"SELECT * FROM ({_totals_sql(DAILY_GUARANTOR_GAPS_SQL, 'missing')}) t ORDER BY encs DESC, dos DESC LIMIT {{k}}"
)
AVERAGE_DAILY_EMPLOYER_GAPS_SQL = (
    f"SELECT CAST(sum(encs) // count(encs) AS BIGINT) AS encs FROM ({RECENT_DAILY_EMPLOYER_TOTALS_SQL}) r"
)
AVERAGE_DAILY_GUARANTOR_GAPS_SQL = (
    f"SELECT CAST(sum(encs) // count(encs) AS BIGINT) AS encs FROM ({RECENT_DAILY_GUARANTOR_TOTALS_SQL}) r"
)
COMBINED_DAILY_GAPS_SQL = f"""
SELECT * FROM (
  SELECT dos, encs, practice_id, 'employer' AS enc_type FROM ({DAILY_EMPLOYER_GAPS_SQL}) e
  ORDER BY dos DESC, encs DESC, practice_id ASC LIMIT {{k}}) a
UNION
SELECT * FROM (
  SELECT dos, encs, practice_id, 'missing' AS enc_type FROM ({DAILY_GUARANTOR_GAPS_SQL}) g
  ORDER BY dos DESC, encs DESC, practice_id ASC LIMIT {{k}}) b
"""


# ----- minors and multi-practice patients -------------------------------------------


def minor_holders(db: Tables, planned: DataFrame, as_of: str | dt.datetime, age: int = 18) -> DataFrame:
    """Planned accounts whose holder was born strictly after the as_of date minus ``age`` years.

    NULL, empty or impossible birth dates and missing person rows are never minors.
    Columns: practice_id, guar_id, date_of_birth (date).
    """
    people = db.person.select(
        norm_guid("person_id").alias("p_person_id"), parse_yyyymmdd("date_of_birth").alias("dob")
    )
    cutoff = minus_years(as_of_date(as_of), age)
    joined = planned.join(people, planned.guar_id == people.p_person_id, "inner")
    return joined.where(F.col("dob") > cutoff).select("practice_id", "guar_id", F.col("dob").alias("date_of_birth"))


def employer_gaps_and_minors(db: Tables, planned: DataFrame, as_of: str | dt.datetime, age: int = 18) -> DataFrame:
    """One row: ``gaps`` = planned accounts, ``minors`` = those held by minors, in one pass.

    ``planned`` holds distinct (practice_id, guar_id) rows; minors are counted
    as ``count_minors`` counts them.
    """
    people = db.person.select(
        norm_guid("person_id").alias("p_person_id"), parse_yyyymmdd("date_of_birth").alias("dob")
    )
    cutoff = minus_years(as_of_date(as_of), age)
    joined = planned.join(people, planned.guar_id == people.p_person_id, "left")
    return joined.agg(
        F.count_distinct("practice_id", "guar_id").cast("bigint").alias("gaps"),
        F.count(F.when(F.col("dob") > cutoff, F.lit(1))).cast("bigint").alias("minors"),
    )


def count_minors(db: Tables, planned: DataFrame, as_of: str | dt.datetime, age: int = 18) -> DataFrame:
    """One row: the number of planned accounts held by minors (0 when none)."""
    return minor_holders(db, planned, as_of, age).agg(F.count(F.lit(1)).cast("bigint").alias("minors"))


MINOR_CANDIDATES_SQL = f"""
SELECT w.practice_id, w.guar_id, TRY_CAST(try_strptime(p.date_of_birth, '%Y%m%d') AS DATE) AS date_of_birth
FROM ({gaps.PATIENTS_WITHOUT_ACCOUNT_SQL}) w
JOIN person p ON upper(p.person_id) = w.guar_id
WHERE length(p.date_of_birth) = 8
  AND TRY_CAST(try_strptime(p.date_of_birth, '%Y%m%d') AS DATE) > CAST({{as_of}} AS DATE) - INTERVAL 18 YEAR
"""

COUNT_MINORS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS minors FROM ({MINOR_CANDIDATES_SQL}) m"


def multi_practice_gap_patients(db: Tables, employer_ids: Iterable[str]) -> DataFrame:
    """Employer-gap patients who would get accounts in more than one practice.

    ``practices`` gathers one patient's practice ids: at most the number of
    practices, however many visits the patient has.
    """
    pw = gaps.patients_without_account(db, employer_ids)
    per = pw.groupBy("guar_id").agg(
        F.count_distinct("practice_id").cast("bigint").alias("n_practices"),
        F.sort_array(F.collect_set("practice_id")).alias("practices"),
    )
    return per.where(F.col("n_practices") > 1)


MULTI_PRACTICE_GAP_PATIENTS_SQL = f"""
SELECT guar_id, count(DISTINCT practice_id) AS n_practices, list_sort(list(DISTINCT practice_id)) AS practices
FROM ({gaps.PATIENTS_WITHOUT_ACCOUNT_SQL}) w GROUP BY guar_id HAVING count(DISTINCT practice_id) > 1
"""


# ----- relief of overloaded employers ---------------------------------------------------


def employer_relief_forecast(db: Tables, as_of: str | dt.datetime, min_age_days: int = 180, threshold: int = 100_000) -> DataFrame:
    """Visits that a full backfill and reassignment would take off each employer, in all practices.

    ``movable`` visits are settled and their patient holds an account; ``blocked`` ones are
    settled but wait for that account; ``remaining`` ones stay.  Repeated visit rows count once.
    """
    cutoff = as_of_literal(to_timestamp_value(as_of) - dt.timedelta(days=min_age_days))
    old = F.coalesce((F.col("enc_status") == "H") & (F.col("billable_timestamp") < cutoff), F.lit(False))
    billed = db.patient_encounter.where((F.col("guar_type") == "E") & F.col("guar_id").isNotNull())
    ids = [norm_guid(c).alias(c) for c in ("enc_id", "guar_id", "person_id")]
    visits = billed.select(*ids, old.alias("old")).distinct()
    zero = zero_balance_visits(db.vw_enc_balance).distinct()
    held = account_holders(db.accounts).distinct()
    known = visits.join(zero, F.col("old") & (visits.enc_id == zero.bal_enc_id), "left").join(held, visits.person_id == held.held_id, "left")
    settled, has_account = F.col("bal_enc_id").isNotNull(), F.col("held_id").isNotNull()
    counts = known.groupBy("guar_id").agg(
        F.count(F.lit(1)).alias("encs"),
        F.count_if(settled & has_account).alias("movable"),
        F.count_if(settled & ~has_account).alias("blocked"),
        F.count_if(~settled).alias("remaining"),
    )
    names = db.employer_mstr.groupBy(norm_guid("employer_id").alias("guar_id")).agg(F.min("name").alias("employer"))
    return counts.join(names, "guar_id", "left").select(
        "guar_id",
        "employer",
        "encs",
        "movable",
        "blocked",
        "remaining",
        (F.col("encs") > threshold).alias("over_before"),
        (F.col("remaining") > threshold).alias("over_after"),
    )


EMPLOYER_RELIEF_FORECAST_SQL = """
WITH visits AS (
  SELECT DISTINCT upper(enc_id) AS enc_id, upper(guar_id) AS guar_id, upper(person_id) AS person_id,
         coalesce(enc_status = 'H' AND billable_timestamp < {as_of} - INTERVAL {min_age_days} DAY, false) AS old
  FROM patient_encounter WHERE guar_type = 'E' AND guar_id IS NOT NULL),
judged AS (
  SELECT guar_id,
         old AND enc_id IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0 AND enc_id IS NOT NULL) AS settled,
         EXISTS (SELECT 1 FROM accounts a WHERE upper(a.guar_id) = v.person_id) AS has_account
  FROM visits v),
counts AS (
  SELECT guar_id, count(*) AS encs, count(*) FILTER (settled AND has_account) AS movable,
         count(*) FILTER (settled AND NOT has_account) AS blocked,
         count(*) FILTER (settled IS NOT TRUE) AS remaining
  FROM judged GROUP BY guar_id)
SELECT guar_id, (SELECT min(name) FROM employer_mstr m WHERE upper(m.employer_id) = c.guar_id) AS employer,
       encs, movable, blocked, remaining, encs > {threshold} AS over_before, remaining > {threshold} AS over_after
FROM counts c
"""
