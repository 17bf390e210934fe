"""Where jobs keep the billing tables they change, and how a job survives a restart.

Parquet files cannot be updated in place, and no transaction spans the tables that one
job changes.  ``BillingStore`` therefore keeps changes beside the source tables, in a
state folder:

* ``manifest/``                        which of the folders below count (see ``manifest``);
* ``accounts/``, ``patient_encounter/``  rows that jobs added, with the entry that added them;
* ``accounts_removed/``, ``patient_encounter_removed/``  ids of rows that jobs took away;
* ``system_counters/``                 the whole counter table after an entry;
* ``plans/<seq>/``                     one journal entry per job: its kind, staged plan, the plan
  marked by validation (a NULL reason is accepted), backups, and a ``DONE`` marker.

A removal hides the rows with its id that were there before it, so a changed row is a
removal and an addition, and no job rewrites rows that it does not change.

A load stages its plan first, then validates it per practice, writes the marked plan, the
accepted accounts and the next counters, and lists them all in the next manifest, which is
the moment it takes effect.  Until then every step can be repeated.  A job that finds a
staged plan without ``DONE`` replays that plan before planning anything new: planning
afresh from counters that were not yet advanced would reuse numbers.

One writer at a time is assumed, as with the billing system's own procedure; a second one
fails when it writes the manifest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.operators.backfill import account_rows, counter_lookup
from acctmend.operators.common import counter_key
from acctmend.operators.counters import advance_counters
from acctmend.plans.manifest import Manifest, with_folder
from acctmend.sources import Tables
from acctmend.sources.fs import Fs
from acctmend.sources.schemas import ACCOUNT_COLUMNS, PLAN_COLUMNS, SYSTEM_COUNTERS, TABLE_SCHEMAS

#: The tables whose rows jobs change, with their ids.
ROW_IDS = {"accounts": "acct_id", "patient_encounter": "enc_id"}

REJECTED_COLUMNS = (*PLAN_COLUMNS, "reason")

# The job that loads all of its plan or nothing, and keeps an audit log of what it loaded.
BLOCKED_PATIENTS = "blocked-patients"


class PlanRefused(RuntimeError):
    """An all-or-nothing plan failed validation; it is recorded as FAILED and nothing was loaded."""


def _job_of(kind: str) -> str:
    """The job that a journal entry belongs to: its kind without the number of a stream's batch."""
    return re.sub(r"-\d+$", "", kind)


class BillingStore:
    """Current state of the billing tables: source tables plus what jobs wrote."""

    def __init__(self, spark: SparkSession, source_root: str, state_root: str):
        self.spark = spark
        self.source_root = source_root
        self.state = state_root.rstrip("/")
        self.fs = Fs(spark)
        self.manifest = Manifest(self.fs, f"{self.state}/manifest")
        self._written: dict[str, str] = {}  # what the open entry wrote, by table

    # ----- paths -----------------------------------------------------------
    def _plan_dir(self, seq: int) -> str:
        return f"{self.state}/plans/{seq:06d}"

    def _complete(self, path: str) -> bool:
        return self.fs.exists(f"{path}/_SUCCESS")

    def note(self, name: str) -> str:
        return f"{self.state}/{name}"

    # ----- reading the current state ---------------------------------------
    def tables(self) -> Tables:
        """Source tables with every change that took effect."""
        db = Tables.load(self.spark, self.source_root)
        now = self.manifest.read()
        changed = {name: self._changed(getattr(db, name), name, now["folders"]) for name in ROW_IDS}
        if now["counters"]:
            changed["system_counters"] = self.spark.read.schema(SYSTEM_COUNTERS).parquet(now["counters"])
        return db.replace(**changed)

    def _read(self, table: str, folders: dict) -> DataFrame | None:
        paths = [path for path, _ in folders.get(table, [])]
        if not paths:
            return None
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table].fields) if table in ROW_IDS else "_id string"
        return self.spark.read.schema(f"{columns}, _entry int").parquet(*paths)

    def _changed(self, source: DataFrame | None, table: str, folders: dict) -> DataFrame | None:
        """The rows of ``source`` and those added since, without the removed ones."""
        added, removed = self._read(table, folders), self._read(f"{table}_removed", folders)
        if source is None:
            rows = added
        elif added is None and removed is None:
            return source.select(*ACCOUNT_COLUMNS) if table == "accounts" else source
        else:
            rows = source.withColumn("_entry", F.lit(0))
            rows = rows if added is None else rows.unionByName(added)
        if rows is not None and removed is not None:
            gone = removed.select("_id", F.col("_entry").alias("_removed_by"))
            rows = rows.join(gone, (norm_guid(ROW_IDS[table]) == gone._id) & (F.col("_entry") < F.col("_removed_by")), "left_anti")
        if rows is None:
            return None
        return rows.select(*(ACCOUNT_COLUMNS if table == "accounts" else [f.name for f in TABLE_SCHEMAS[table].fields]))

    def appended_accounts(self) -> DataFrame | None:
        """The account rows that jobs added and none removed since; ``None`` if none ever did."""
        return self._changed(None, "accounts", self.manifest.read()["folders"])

    # ----- journal ---------------------------------------------------------
    def plan_seqs(self) -> list[int]:
        return sorted(int(n) for n in self.fs.list_dirs(f"{self.state}/plans") if n.isdigit())

    def last_seq(self) -> int:
        """The latest journal entry, finished or not; 0 if there is none."""
        seq = self.manifest.read()["committed"]
        while self.fs.exists(self._plan_dir(seq + 1)):
            seq += 1
        return seq

    def is_done(self, seq: int) -> bool:
        """Finished: loaded (DONE) or refused as a whole (FAILED)."""
        d = self._plan_dir(seq)
        return self.fs.exists(f"{d}/DONE") or self.fs.exists(f"{d}/FAILED")

    def pending_plan(self) -> int | None:
        """The staged plan whose load did not finish, if any; no job starts another entry before it is."""
        seq = self.last_seq()
        return seq if seq and self._complete(f"{self._plan_dir(seq)}/plan") and not self.is_done(seq) else None

    def plan_kind(self, seq: int) -> str:
        path = f"{self._plan_dir(seq)}/KIND"
        return self.fs.read_text(path).strip() if self.fs.exists(path) else "accounts"

    def last_finished(self, kind: str) -> bool:
        """True when the latest journal entry is of ``kind`` and was loaded or refused."""
        seq = self.last_seq()
        return bool(seq) and self.plan_kind(seq) == kind and self.is_done(seq)

    def latest(self, job: str) -> int:
        """The latest entry of a job that took effect; 0 if there is none."""
        return self.manifest.read()["latest"].get(job, 0)

    def begin(self, kind: str, settings: dict | None = None) -> int:
        """Open a journal entry; a restart finds its ``settings``."""
        seq = self.last_seq() + 1
        d = self._plan_dir(seq)
        self.fs.mkdirs(d)
        self.fs.write_text(f"{d}/SETTINGS", json.dumps(settings or {}))
        self.fs.write_text(f"{d}/KIND", kind)
        self._written = {}
        return seq

    def run(self, kind: str, settings: Callable[[], dict | None], work: Callable[[int, dict], None]) -> int | None:
        """Do a job that loads no plan as one journal entry, and return the entry.

        ``work`` gets the entry and the settings and writes its results with the methods
        below.  A run that stopped is done again with its own settings, since what it wrote
        had no effect, or only marked as done if it had.  ``settings`` may return ``None``
        when there is nothing to do; then nothing is written and ``None`` returned.
        """
        self._finish_plan()
        seq = self.last_seq()
        if seq and self.plan_kind(seq) == kind and not self.is_done(seq):
            chosen = json.loads(self.fs.read_text(f"{self._plan_dir(seq)}/SETTINGS"))
            if seq <= self.manifest.read()["committed"]:
                self.fs.write_text(f"{self._plan_dir(seq)}/DONE", "done")
                return seq
        else:
            chosen = settings()
            if chosen is None:
                return None
            seq = self.begin(kind, chosen)
        self._written = {}
        work(seq, chosen)
        self.mark_done(seq)
        return seq

    def stage(self, plan: DataFrame, kind: str = "accounts") -> int:
        """Write a plan before anything else is written; return its sequence number."""
        seq = self.begin(kind)
        plan.select(*PLAN_COLUMNS).write.mode("overwrite").parquet(f"{self._plan_dir(seq)}/plan")
        return seq

    def staged_plan(self, seq: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._plan_dir(seq)}/plan").select(*PLAN_COLUMNS)

    def staged_seqs(self) -> list[int]:
        """Account plans that were staged completely, in order."""
        return [seq for seq in self.plan_seqs() if self._complete(f"{self._plan_dir(seq)}/plan")]

    def rows_by_plan(self, seqs: list[int], part: str) -> DataFrame:
        """The rows of several plans' ``part`` ("plan" or "checked") in one scan: ``seq`` and ``reason``."""
        rows = self.spark.read.schema("reason string").parquet(*[f"{self._plan_dir(seq)}/{part}" for seq in seqs])
        seq = F.regexp_extract(F.col("_metadata.file_path"), rf"/plans/(\d+)/{part}/[^/]*$", 1).cast("int")
        return rows.select(seq.alias("seq"), "reason")

    def _checked(self, seq: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._plan_dir(seq)}/checked")

    def accepted(self, seq: int) -> DataFrame:
        """Rows of plan ``seq`` that passed validation."""
        return self._checked(seq).where(F.col("reason").isNull()).select(*PLAN_COLUMNS)

    def rejected(self, seq: int) -> DataFrame:
        """Rows of plan ``seq`` whose practice failed validation, with the reason."""
        return self._checked(seq).where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)

    # ----- jobs of several steps -------------------------------------------
    def job_settings(self, job: str, new: Callable[[], dict]) -> dict:
        """The settings with which a stopped run of ``job`` began, or ``new`` ones, which are kept until ``end_job``.

        ``after`` is the last entry before the job began, so a step is done if ``latest(step)`` is above it.
        """
        self._finish_plan(job)
        now = self.manifest.read()
        if now["committed"] and not self.is_done(now["committed"]):  # stopped after a step took effect
            self.fs.write_text(f"{self._plan_dir(now['committed'])}/DONE", "done")
        if job not in now["jobs"]:
            settings = {"after": self.last_seq(), **new()}
            now = self.manifest.read()
            self.manifest.write({**now, "jobs": {**now["jobs"], job: settings}})
            return settings
        return now["jobs"][job]

    def end_job(self, job: str) -> None:
        now = self.manifest.read()
        self.manifest.write({**now, "jobs": {name: s for name, s in now["jobs"].items() if name != job}})

    # ----- loading ---------------------------------------------------------
    def apply(self, seq: int) -> DataFrame:
        """Validate and load staged plan ``seq``; return its accepted plan rows.

        Validation is per practice against the state before this plan (see
        ``mark_plan``); rows of a failing practice go to the rejected output.
        The marked plan is written once and both outputs are read from it.
        For blocked patients any rejection fails the load before it writes accounts,
        and the audit log is written before the plan counts as done.
        """
        all_or_nothing = self.plan_kind(seq) == BLOCKED_PATIENTS
        d = self._plan_dir(seq)
        if seq <= self.manifest.read()["committed"]:  # stopped after it took effect
            self.fs.write_text(f"{d}/DONE", "done")
            return self.accepted(seq)
        self._written = {}
        before = self.tables()

        mark_plan(self.staged_plan(seq), before.accounts, before.system_counters).write.mode("overwrite").parquet(f"{d}/checked")
        if all_or_nothing:
            reasons = sorted(r.reason for r in self.rejected(seq).select("reason").distinct().collect())
            if reasons:
                self.fs.write_text(f"{d}/FAILED", ",".join(reasons))
                raise PlanRefused(f"plan {seq} refused ({', '.join(reasons)}); nothing was loaded")

        accepted = self.accepted(seq)
        self.add_rows(seq, "accounts", account_rows(accepted))
        self.write_counters(seq, advance_counters(before.system_counters, accepted))
        if all_or_nothing:
            self.write_side_table(seq, "audit_log", audit_log(accepted))
        self.mark_done(seq)
        return accepted

    def _finish_plan(self, kind: str | None = None) -> int | None:
        """Load the pending plan of another job, because its numbers are taken; return that of this job."""
        pending = self.pending_plan()
        if pending is None or (kind is not None and self.plan_kind(pending) == kind):
            return pending
        try:
            self.apply(pending)
        except PlanRefused:
            pass  # recorded as FAILED, for the job that planned it
        return None

    def load(self, build_plan: Callable[[Tables], DataFrame], kind: str = "accounts") -> DataFrame | None:
        """Finish this job's own pending plan, or plan, stage and load a new one.

        ``kind`` names the job.  Another job's pending plan is finished first, and then
        this job still plans its own rows.

        ``build_plan`` receives the current tables and returns plan rows.
        Returns accepted plan rows, or ``None`` when there was nothing to plan
        (then nothing at all is written).
        """
        pending = self._finish_plan(kind)
        if pending is not None:
            return self.apply(pending)
        plan = build_plan(self.tables()).persist()
        try:
            if plan.isEmpty():
                return None
            seq = self.stage(plan, kind)
        finally:
            plan.unpersist()
        return self.apply(seq)

    # ----- writes of an open entry; ``mark_done`` makes them count ------------
    def _write(self, seq: int, table: str, rows: DataFrame) -> str:
        path = f"{self.state}/{table}/entry={seq:06d}"
        rows.write.mode("overwrite").parquet(path)
        self._written[table] = path
        return path

    def add_rows(self, seq: int, table: str, rows: DataFrame) -> None:
        self._write(seq, table, rows.withColumn("_entry", F.lit(seq)))

    def remove_rows(self, seq: int, table: str, rows: DataFrame) -> None:
        """Hide the rows of ``table`` that have the ids of ``rows``, except those this entry adds."""
        ids = rows.select(norm_guid(ROW_IDS[table]).alias("_id")).distinct()
        self._write(seq, f"{table}_removed", ids.withColumn("_entry", F.lit(seq)))

    def change_rows(self, seq: int, table: str, rows: DataFrame) -> None:
        """Put ``rows``, which must be stored, in place of the rows with their ids."""
        self.remove_rows(seq, table, rows)
        self.add_rows(seq, table, rows)

    def write_counters(self, seq: int, counters: DataFrame) -> DataFrame:
        path = self._write(seq, "system_counters", counters.select("counter_type", "last_generated"))
        return self.spark.read.schema(SYSTEM_COUNTERS).parquet(path)

    def write_side_table(self, seq: int, name: str, df: DataFrame) -> DataFrame:
        """Write a per-entry output (backup, audit log) and return it read back."""
        df.write.mode("overwrite").parquet(f"{self._plan_dir(seq)}/{name}")
        return self.side_table(seq, name)

    def side_table(self, seq: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._plan_dir(seq)}/{name}")

    def mark_done(self, seq: int) -> None:
        """Make everything the entry wrote part of the tables."""
        now = self.manifest.read()
        folders = dict(now["folders"])
        for table, path in self._written.items():
            if table != "system_counters":
                folders[table] = with_folder(folders.get(table, []), path, lambda paths, n, t=table: self._merged(t, paths, seq, n))
        latest = {**now["latest"], _job_of(self.plan_kind(seq)): seq}
        counters = self._written.get("system_counters", now["counters"])
        self.manifest.write({**now, "committed": seq, "latest": latest, "folders": folders, "counters": counters})
        self._written = {}
        self.fs.write_text(f"{self._plan_dir(seq)}/DONE", "done")

    def _merged(self, table: str, paths: list[str], seq: int, additions: int) -> str:
        path = f"{self.state}/{table}/merged={seq:06d}-{additions}"
        self._read(table, {table: [[p, 1] for p in paths]}).write.mode("overwrite").parquet(path)
        return path


def audit_log(accepted: DataFrame) -> DataFrame:
    """One row per new account: ``iteration``, ``person_id``, ``new_acct``, ``new_acct_nbr``."""
    return accepted.select(
        F.col("rn").cast("int").alias("iteration"),
        F.col("guar_id").alias("person_id"),
        F.col("acct_id").alias("new_acct"),
        F.col("acct_nbr").alias("new_acct_nbr"),
    ).orderBy(F.col("new_acct_nbr").desc())


def numbers_above_counters(accounts: DataFrame, counters: DataFrame) -> DataFrame:
    """(practice_id, acct_nbr) of accounts numbered above their practice's counter.

    A planned number is always above the counter it was drawn from, so only
    these accounts can collide with a plan.  The counter table has one row per
    counter kind and practice, so the planner can broadcast it and filter the
    scan of accounts without a shuffle.
    """
    current = counter_lookup(counters).where(F.col("acc_counter").isNotNull())
    current = current.select(F.col("counter_type").alias("a_type"), F.col("acc_counter").alias("a_value"))
    nums = accounts.select("practice_id", "acct_nbr")
    above = nums.join(current, counter_key("practice_id") == current.a_type, "inner")
    return above.where(F.col("acct_nbr") > F.col("a_value")).select("practice_id", "acct_nbr").distinct()


def mark_plan(plan: DataFrame, accounts: DataFrame, counters: DataFrame) -> DataFrame:
    """Plan rows with ``reason``: NULL when the row's practice may load, else why not.

    Reasons, first match wins per practice: no_counter, repeated_counter, counter_changed (moved since planning), number_in_use (a new number is held
    by an account of the same practice).  The same number in another practice
    is not a conflict.  A row without ``guar_type`` is rejected by itself
    (no_guar_type), because accounts never lack one.
    """
    current = counter_lookup(counters).select(
        F.col("counter_type").alias("c_type"), F.col("acc_counter").alias("c_value"), "counter_rows"
    )
    checked = plan.where(F.col("guar_type").isNotNull()).join(current, counter_key("practice_id") == current.c_type, "left")
    used = numbers_above_counters(accounts, counters).select(
        F.col("practice_id").alias("u_practice_id"), F.col("acct_nbr").alias("u_acct_nbr")
    )
    checked = checked.join(
        used,
        (checked.practice_id == used.u_practice_id) & (checked.acct_nbr == used.u_acct_nbr),
        "left",
    )
    problem = (
        F.when(F.col("counter_rows") > 1, F.lit(2))
        .when(F.col("acc_counter").isNull() | F.col("c_value").isNull(), F.lit(1))
        .when(F.col("acc_counter") != F.col("c_value"), F.lit(3))
        .when(F.col("u_practice_id").isNotNull(), F.lit(4))
    )
    per_practice = checked.groupBy(F.col("practice_id").alias("r_practice_id")).agg(F.min(problem).alias("code"))
    names = F.array(*map(F.lit, ("no_counter", "repeated_counter", "counter_changed", "number_in_use")))
    reason = F.element_at(names, F.col("code"))
    bad = per_practice.where(F.col("code").isNotNull()).select("r_practice_id", reason.alias("reason"))
    marked = plan.join(bad, plan.practice_id.eqNullSafe(bad.r_practice_id), "left")
    own = F.when(F.col("guar_type").isNull(), "no_guar_type").otherwise(F.col("reason"))
    return marked.select(*PLAN_COLUMNS, own.alias("reason"))


def validate_plan(plan: DataFrame, accounts: DataFrame, counters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plan rows into (accepted, rejected with a reason) by practice; see ``mark_plan``."""
    marked = mark_plan(plan, accounts, counters)
    accepted = marked.where(F.col("reason").isNull()).select(*PLAN_COLUMNS)
    rejected = marked.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
    return accepted, rejected
