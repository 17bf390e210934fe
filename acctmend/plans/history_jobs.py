"""Who was billed for each visit, and when."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctmend.functions import as_of_literal, norm_guid
from acctmend.operators.common import employer_filter, zero_balance_visits
from acctmend.operators.reassign import billed_to_patient
from acctmend.plans.defaults import overloaded_employers
from acctmend.plans.repair_jobs import latest_visit
from acctmend.sources import Tables
from acctmend.sources.fs import shared_work_dir


def guarantor_periods(visits: DataFrame, copies: DataFrame) -> DataFrame:
    """The periods in which each visit had one guarantor.

    ``visits`` is the visit table as it is now; ``copies`` holds the visits that jobs changed,
    as they were before, with the moment of the change in ``changed_at``.  A visit changed n
    times has n + 1 periods, the first from its creation, the last without an end.
    Columns: enc_id, guar_id, guar_type, valid_from, valid_to.
    """
    columns = [norm_guid("enc_id").alias("enc_id"), norm_guid("guar_id").alias("guar_id"), "guar_type", "create_timestamp"]
    ends = copies.select(*columns, F.col("changed_at").alias("valid_to"))
    ends = ends.unionByName(visits.select(*columns, F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    in_order = Window.partitionBy("enc_id").orderBy(F.col("valid_to").asc_nulls_last())
    start = F.coalesce(F.lag("valid_to").over(in_order), F.col("create_timestamp"))
    return ends.select("enc_id", "guar_id", "guar_type", start.alias("valid_from"), "valid_to")


def visits_at(visits: DataFrame, periods: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """The visits that existed at ``moment``, with the guarantor that each had then (ids in upper case)."""
    when = as_of_literal(moment)
    valid = periods.where((F.col("valid_from") <= when) & F.coalesce(F.col("valid_to") > when, F.lit(True)))
    then = valid.select(F.col("enc_id").alias("_id"), F.col("guar_id").alias("_guar_id"), F.col("guar_type").alias("_guar_type"))
    joined = visits.join(then, norm_guid(visits.enc_id) == then._id)
    return joined.select(*[F.col(f"_{c}").alias(c) if c in ("guar_id", "guar_type") else visits[c] for c in visits.columns])


def monthly_moves(db: Tables, employer_ids: Iterable[str], as_of: dt.datetime, min_age_days: int) -> DataFrame:
    """The visits that a reassignment at the start of every month would have moved, with that moment in ``changed_at``.

    Each run sees only visits and accounts created before it.  A visit moves at the first month
    after all of these lie in the past: its creation, its billing by ``min_age_days``, and
    its patient's first account.  So no run has to be played through.
    """
    first_account = db.accounts.groupBy(norm_guid("guar_id").alias("_holder")).agg(F.min("create_timestamp").alias("_held"))
    zero = zero_balance_visits(db.vw_enc_balance)
    visits = db.patient_encounter.where((F.col("enc_status") == "H") & F.col("billable_timestamp").isNotNull() & employer_filter(employer_ids))
    settled = visits.join(zero, norm_guid("enc_id") == zero.bal_enc_id, "left_semi")
    held = settled.join(first_account, norm_guid("person_id") == first_account._holder)
    ready = F.greatest("create_timestamp", F.col("billable_timestamp") + F.make_dt_interval(F.lit(min_age_days)), "_held")
    month = F.add_months(F.trunc(ready, "month"), 1).cast("timestamp_ntz")
    return held.select(*visits.columns, month.alias("changed_at")).where(F.col("changed_at") <= as_of_literal(as_of))


def guarantor_history(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    as_of=None,
    min_age_days: int = 180,
    state: str | None = None,
) -> DataFrame:
    """The guarantor periods of every visit, had settled employer visits moved to their patients each month.

    Saves the moved visits as they were, by run, in ``<state>/moved``, and the periods in
    ``<state>/periods``, from which ``visits_at`` gives the visit table of any past moment.
    """
    db = Tables.load(spark, root)
    folder = state or shared_work_dir(spark, "guarantor-history")
    ids = overloaded_employers(db) if employer_ids is None else employer_ids
    moves = monthly_moves(db, ids, as_of or latest_visit(db) or dt.datetime.min, min_age_days)
    by_run = moves.withColumn("run", F.to_date("changed_at")).hint("rebalance", "run")
    by_run.write.mode("overwrite").partitionBy("run").parquet(f"{folder}/moved")
    moved = spark.read.schema(moves.schema).parquet(f"{folder}/moved").select(*moves.columns)
    ids_moved = moved.select(norm_guid("enc_id").alias("_moved"))
    others = db.patient_encounter.join(ids_moved, norm_guid("enc_id") == ids_moved._moved, "left_anti")
    now = others.unionByName(billed_to_patient(moved.drop("changed_at")))
    guarantor_periods(now, moved).write.mode("overwrite").parquet(f"{folder}/periods")
    return spark.read.parquet(f"{folder}/periods")


GUARANTOR_HISTORY_SQL = """
WITH clock AS (SELECT max(create_timestamp) AS t FROM patient_encounter),
runs AS (SELECT unnest(generate_series(TIMESTAMP '2010-01-01', (SELECT t FROM clock), INTERVAL 1 MONTH)) AS run),
moves AS (
  SELECT e.enc_id, min(run) AS run FROM patient_encounter e JOIN accounts a ON upper(a.guar_id) = upper(e.person_id)
  JOIN runs ON e.create_timestamp < run AND a.create_timestamp < run AND e.billable_timestamp < run - INTERVAL {min_age_days} DAY
  WHERE upper(e.guar_id) IN (SELECT employer_id FROM {employers}) AND e.enc_status = 'H'
    AND upper(e.enc_id) IN (SELECT upper(enc_id) FROM vw_enc_balance WHERE enc_bal = 0)
  GROUP BY e.enc_id)
SELECT upper(e.enc_id) AS enc_id, upper(e.guar_id) AS guar_id, e.guar_type, e.create_timestamp AS valid_from, m.run AS valid_to
FROM patient_encounter e LEFT JOIN moves m ON m.enc_id = e.enc_id
UNION ALL
SELECT upper(e.enc_id), upper(e.person_id), 'P', m.run, NULL FROM patient_encounter e JOIN moves m ON m.enc_id = e.enc_id
"""
