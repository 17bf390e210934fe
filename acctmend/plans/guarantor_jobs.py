"""Tables about guarantors and their patients: balances, hidden visits, active guarantors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.operators import backfill as bf
from acctmend.operators import gaps
from acctmend.operators.common import account_holders
from acctmend.plans.defaults import default_as_of
from acctmend.plans.store import mark_plan
from acctmend.sources import Tables
from acctmend.sources.fs import shared_work_dir

# ----- balances -----------------------------------------------------------------


def balances(db: Tables) -> DataFrame:
    """What each guarantor of a practice owes and is owed, over all their visits.

    ``unknown`` counts visits without a known balance.  Visits are added up before accounts
    are looked up, so a guarantor of very many visits reaches the second join as one row.
    """
    known = db.vw_enc_balance.select(norm_guid("enc_id").alias("b_enc_id"), "enc_bal").distinct()
    visits = db.patient_encounter.where(F.col("guar_id").isNotNull()).select(
        norm_guid("enc_id").alias("enc_id"), "practice_id", norm_guid("guar_id").alias("guar_id")
    )
    money = lambda test: F.coalesce(F.sum(F.when(test, F.col("enc_bal"))), F.lit(0)).cast("decimal(28,2)")
    sums = visits.join(known, visits.enc_id == known.b_enc_id, "left").groupBy("practice_id", "guar_id").agg(
        F.count(F.lit(1)).alias("encs"),
        money(F.col("enc_bal") > 0).alias("owed"),
        money(F.col("enc_bal") < 0).alias("credit"),
        F.count_if(F.col("enc_bal").isNull()).alias("unknown"),
    )
    numbers = db.accounts.groupBy(F.col("practice_id").alias("a_practice_id"), norm_guid("guar_id").alias("a_guar_id")).agg(F.min("acct_nbr").alias("acct_nbr"))
    named = sums.join(numbers, (F.col("practice_id") == F.col("a_practice_id")) & (F.col("guar_id") == F.col("a_guar_id")), "left")
    balance = (F.col("owed") + F.col("credit")).cast("decimal(28,2)").alias("balance")
    return named.select("practice_id", "guar_id", "acct_nbr", "encs", "owed", "credit", balance, "unknown")


def guarantor_balances(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """``balances``, written to ``<state>/guarantor_balances`` by practice, for programs that open a guarantor."""
    path = f"{state or shared_work_dir(spark, 'balances')}/guarantor_balances"
    rows = balances(Tables.load(spark, root))
    rows.write.mode("overwrite").partitionBy("practice_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


GUARANTOR_BALANCES_SQL = """
WITH known AS (SELECT DISTINCT upper(enc_id) AS enc_id, enc_bal FROM vw_enc_balance)
SELECT v.practice_id, v.guar_id,
  (SELECT min(acct_nbr) FROM accounts a WHERE a.practice_id = v.practice_id AND upper(a.guar_id) = v.guar_id) AS acct_nbr,
  count(*) AS encs, coalesce(sum(greatest(enc_bal, 0)), 0) AS owed, coalesce(sum(least(enc_bal, 0)), 0) AS credit,
  coalesce(sum(enc_bal), 0) AS balance, count(*) - count(enc_bal) AS unknown
FROM (SELECT practice_id, enc_id, upper(guar_id) AS guar_id FROM patient_encounter) v
LEFT JOIN known k ON k.enc_id = upper(v.enc_id)
WHERE v.guar_id IS NOT NULL GROUP BY v.practice_id, v.guar_id
"""

# ----- hidden visits ------------------------------------------------------------


def hidden_visits_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Patients with visits that no chart shows, because the guarantor has no account anywhere.

    ``stays_hidden`` counts those that a whole missing-guarantor load would not show either,
    on the tables as they stand.  Accounts and counters are only read.
    """
    db = Tables.load(spark, root)
    visits = db.patient_encounter.select(norm_guid("person_id").alias("person_id"), norm_guid("guar_id").alias("guar_id"), F.to_date("create_timestamp").alias("dos"))
    by_pair = visits.groupBy("person_id", "guar_id").agg(F.count(F.lit(1)).alias("encs"), F.min("dos").alias("first"))
    plan = bf.loadable_plan(gaps.missing_guarantors(db), db.system_counters, default_as_of(db), limit=None)
    served = mark_plan(plan, db.accounts, db.system_counters).where(F.col("reason").isNull())
    shown = account_holders(db.accounts).select("held_id", F.lit(0).alias("later"))
    shown = shown.unionByName(served.select(F.col("guar_id").alias("held_id"), F.lit(1).alias("later")))
    shown = shown.groupBy("held_id").agg(F.min("later").alias("later"))
    found = by_pair.join(shown, by_pair.guar_id == shown.held_id, "left")
    hidden = F.coalesce(F.col("later") == 1, F.lit(True))
    patients = found.groupBy("person_id").agg(
        F.sum("encs").alias("encs"),
        F.sum(F.when(hidden, F.col("encs"))).alias("hidden"),
        F.min(F.when(hidden, F.col("first"))).alias("first_hidden"),
        F.coalesce(F.sum(F.when(F.col("later").isNull(), F.col("encs"))), F.lit(0)).alias("stays_hidden"),
    ).where(F.col("hidden") > 0)
    people = db.person.select(norm_guid("person_id").alias("p_person_id"), F.ltrim("person_nbr").alias("person_nbr"))
    named = patients.join(people, patients.person_id == people.p_person_id, "left")
    return named.select("person_id", "person_nbr", "encs", "hidden", "first_hidden", "stays_hidden")


# {loaded} is a query of the accounts that the load appends.
HIDDEN_VISITS_BY_PATIENT_SQL = """
WITH loaded AS ({loaded}),
v AS (SELECT upper(person_id) AS person_id, CAST(create_timestamp AS DATE) AS dos,
    guar_id IS NULL OR upper(guar_id) NOT IN (SELECT upper(guar_id) FROM accounts) AS hidden,
    guar_id IS NULL OR upper(guar_id) NOT IN (SELECT guar_id FROM loaded) AS unserved FROM patient_encounter)
SELECT v.person_id, any_value(ltrim(p.person_nbr)) AS person_nbr, count(*) AS encs, count_if(hidden) AS hidden,
  min(dos) FILTER (WHERE hidden) AS first_hidden, count_if(hidden AND unserved) AS stays_hidden
FROM v LEFT JOIN person p ON upper(p.person_id) = v.person_id GROUP BY v.person_id HAVING count_if(hidden) > 0
"""

# ----- active guarantors ----------------------------------------------------------

#: Base-2 logarithm of a sketch's registers; 2^14 give a standard error of 0.8 %.
SKETCH_SIZE = 14


def daily_guarantors(visits: DataFrame) -> DataFrame:
    """One sketch of the guarantors billed, per practice and day: practice_id, day, guarantors."""
    billed = visits.where(F.col("guar_id").isNotNull())
    sketch = F.hll_sketch_agg(norm_guid("guar_id"), SKETCH_SIZE).alias("guarantors")
    return billed.groupBy("practice_id", F.to_date("create_timestamp").alias("day")).agg(sketch)


def add_visits(summaries: str, visits: DataFrame) -> None:
    """Add the sketches of newly arrived visits to the folder ``summaries``; earlier visits are not read.

    Late visits add a second sketch to their day.  Adding a visit twice changes no estimate.
    """
    daily_guarantors(visits).write.parquet(f"{summaries}/part-{uuid.uuid4().hex}")


def distinct_guarantors(summaries: DataFrame, *by: str) -> DataFrame:
    """The estimated number of different guarantors of the summarised days, for each value of ``by``."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("guarantors")).cast("double").alias("approx_guarantors"))


def active_guarantors(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated guarantors per practice in the ``months`` that end with each month, up to its last month with visits."""
    monthly = summaries.groupBy("practice_id", F.trunc("day", "month").alias("first")).agg(F.hll_union_agg("guarantors").alias("guarantors"))
    last = monthly.groupBy("practice_id").agg(F.max("first").alias("last"))
    counted_in = F.explode(F.sequence("first", F.add_months("first", months - 1), F.expr("interval 1 month")))
    spread = monthly.select("practice_id", "guarantors", counted_in.alias("month")).join(last, "practice_id")
    return distinct_guarantors(spread.where(F.col("month") <= F.col("last")), "practice_id", "month")


def approx_active_guarantors(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """How many different guarantors each practice bills in a rolling year, from daily summaries that are kept."""
    path = f"{state or shared_work_dir(spark, 'active-guarantors')}/summaries"
    add_visits(path, Tables.load(spark, root).patient_encounter)
    return active_guarantors(spark.read.option("recursiveFileLookup", True).parquet(path))


ACTIVE_GUARANTORS_SQL = """
WITH v AS (SELECT practice_id, CAST(date_trunc('month', create_timestamp) AS DATE) AS m, upper(guar_id) AS g
  FROM patient_encounter WHERE guar_id IS NOT NULL),
months AS (SELECT practice_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM v GROUP BY 1)
SELECT practice_id, month, count(DISTINCT g) AS guarantors FROM months JOIN v USING (practice_id)
WHERE m <= month AND m > month - INTERVAL 12 MONTH GROUP BY 1, 2
"""
