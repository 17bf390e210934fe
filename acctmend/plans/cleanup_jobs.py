"""Repairing the account table itself: guarantors with two accounts, accounts with one number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.operators.backfill import counter_lookup
from acctmend.operators.common import counter_key
from acctmend.operators.counters import highest_numbers, set_counters
from acctmend.operators.numbering import in_ranges, number_rows
from acctmend.plans.backfill_jobs import _store

REPORT_DDL = "acct_id string, practice_id string, action string, kept_acct_id string, old_nbr decimal(12,0), new_nbr decimal(12,0)"


def clean_up_accounts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge the accounts that one guarantor holds twice; give accounts that share a number their own.

    Of a guarantor's accounts of one practice and type, the lowest number stays.  Of those
    left with one number in a practice, the lowest id keeps it; the others are numbered on from
    the practice's counter or highest number, whichever is higher, and the counter follows.
    Saves the removed and renumbered accounts as they were.  Returns one row for each, with the
    account that stays and its final number; no rows, and nothing written, in a clean table.
    """
    store = _store(spark, root, state, "clean-up-accounts")
    account = norm_guid("acct_id")

    def judged() -> DataFrame:
        """Each account with the one that stays in its place, and its turn among those of its number."""
        owner = Window.partitionBy("practice_id", norm_guid("guar_id"), "guar_type")
        kept = F.min(F.struct("acct_nbr", account.alias("id"))).over(owner)["id"].alias("_kept")
        rows = store.tables().accounts.select("*", account.alias("_id"), kept)
        stays = F.col("_kept") == F.col("_id")
        turn = F.row_number().over(Window.partitionBy("practice_id", "acct_nbr", stays).orderBy("_id"))
        return rows.withColumn("_turn", F.when(stays, turn).otherwise(0))

    def settings() -> dict | None:
        return None if judged().where("_turn <> 1").isEmpty() else {}

    def work(seq: int, _: dict) -> None:
        db = store.tables()
        faulty = store.write_side_table(seq, "saved", judged().where("_turn <> 1"))
        order = [F.col("acct_nbr"), F.col("_id")]
        numbered = number_rows(in_ranges(faulty.where("_turn > 1"), order), ["practice_id"], order)
        touched = db.accounts.join(faulty.select("practice_id").distinct(), "practice_id", "left_semi")
        highest = highest_numbers(touched).select(F.col("counter_type").alias("h_type"), "new_value")
        counters = counter_lookup(db.system_counters).select("counter_type", "acc_counter")
        # One row per practice.
        start = highest.join(counters, highest.h_type == counters.counter_type, "left")
        start = start.select("h_type", F.greatest("new_value", "acc_counter").alias("_start"))
        own = numbered.join(start, counter_key("practice_id") == start.h_type)
        own = own.withColumn("new_nbr", (F.col("_start") + F.col("rn")).cast("decimal(12,0)"))
        renumbered = store.write_side_table(seq, "renumbered", own.select(*faulty.columns, "new_nbr"))

        columns = db.accounts.columns
        store.remove_rows(seq, "accounts", faulty)
        store.add_rows(seq, "accounts", renumbered.drop("acct_nbr").withColumnRenamed("new_nbr", "acct_nbr").select(*columns))
        highest_new = highest_numbers(renumbered.select("practice_id", F.col("new_nbr").alias("acct_nbr")))
        store.write_counters(seq, set_counters(db.system_counters, highest_new))

        merged = faulty.where("_turn = 0")
        stays = db.accounts.select(account.alias("k_id"), F.col("acct_nbr").alias("k_nbr"))
        stays = stays.join(merged.select(F.col("_kept").alias("k_id")).distinct(), "k_id", "left_semi")
        given = renumbered.select(F.col("_id").alias("g_id"), "new_nbr")
        merged = merged.join(stays, F.col("_kept") == stays.k_id).join(given, F.col("_kept") == given.g_id, "left")
        report = lambda rows, action, new: rows.select(F.col("_id").alias("acct_id"), "practice_id", F.lit(action).alias("action"), F.col("_kept").alias("kept_acct_id"), F.col("acct_nbr").alias("old_nbr"), new.alias("new_nbr"))
        both = report(merged, "merged", F.coalesce("new_nbr", "k_nbr")).unionByName(report(renumbered, "renumbered", F.col("new_nbr")))
        store.write_side_table(seq, "report", both)

    seq = store.run("clean_up_accounts", settings, work)
    return spark.createDataFrame([], REPORT_DDL) if seq is None else store.side_table(seq, "report")


CLEAN_UP_ACCOUNTS_SQL = """
WITH a AS (SELECT upper(acct_id) AS acct_id, practice_id, acct_nbr,
    first_value(upper(acct_id)) OVER (PARTITION BY practice_id, upper(guar_id), guar_type ORDER BY acct_nbr, upper(acct_id)) AS kept FROM accounts),
turns AS (SELECT *, row_number() OVER (PARTITION BY practice_id, acct_nbr ORDER BY acct_id) AS turn FROM a WHERE kept = acct_id),
top AS (SELECT practice_id, greatest(max(acct_nbr),
    (SELECT max(last_generated) FROM system_counters c WHERE c.counter_type = practice_id || 'account')) AS start FROM accounts GROUP BY practice_id),
final AS (SELECT t.acct_id, t.practice_id, t.acct_nbr, t.turn, CASE WHEN turn = 1 THEN t.acct_nbr
    ELSE start + row_number() OVER (PARTITION BY t.practice_id, turn > 1 ORDER BY t.acct_nbr, t.acct_id) END AS new_nbr
  FROM turns t JOIN top USING (practice_id))
SELECT acct_id, practice_id, 'renumbered' AS action, acct_id AS kept_acct_id, acct_nbr AS old_nbr, new_nbr FROM final WHERE turn > 1
UNION ALL
SELECT a.acct_id, a.practice_id, 'merged', a.kept, a.acct_nbr, f.new_nbr FROM a JOIN final f ON f.acct_id = a.kept WHERE a.kept <> a.acct_id
"""
