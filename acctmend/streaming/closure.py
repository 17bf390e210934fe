"""How many guarantor gaps open and close, kept current while visits and accounts both arrive.

A visit opens a gap if its guarantor had no account yet when it was created; any account
of that guarantor closes it.  So all that matters about a guarantor's accounts is when
the first one was created, and that moment can only move back as more accounts arrive.

The state folder therefore keeps two logs: the first account of each guarantor, one row for
each time it moved back, and the visits that opened a gap.  A visit that found an account
never opens one later, so it is not kept.  When a first account moves back, the gaps of its
holder are looked up and taken back from their days or counted as closed.

One manifest lists the logs and the current counts (see ``plans.manifest``), so a micro-batch
takes effect as a whole, once, also when it is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.plans.manifest import Manifest, with_folder
from acctmend.sources.fs import Fs
from acctmend.streaming.jobs import _run, _state_dir
from acctmend.streaming.sources import stream_table

COUNTS = ("opened", "closed", "still_open")
RESULT_DDL = "practice_id string, dos date, opened bigint, closed bigint, still_open bigint"
LOGS = {"gaps": "enc_id string, practice_id string, at timestamp_ntz, holder string", "firsts": "holder string, first timestamp_ntz"}


def _counted(sign: int, first: str) -> list[Column]:
    """What a visit of the gap log adds to its day, if its guarantor's first account is ``first``."""
    opened, known = F.coalesce(F.col(first) > F.col("at"), F.lit(True)), F.col(first).isNotNull()
    return [F.when(test, sign).otherwise(0) for test in (opened, opened & known, opened & ~known)]


class GapLog:
    """The logs and counts in one state folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._manifest = Manifest(Fs(spark), f"{folder}/manifest")

    def _read(self, name: str, folders: dict) -> DataFrame:
        paths = [path for path, _ in folders.get(name, [])]
        return self._spark.read.schema(LOGS[name]).parquet(*paths) if paths else self._spark.createDataFrame([], LOGS[name])

    def counts(self) -> DataFrame:
        path = self._manifest.read()["counters"]
        return self._spark.read.schema(RESULT_DDL).parquet(path) if path else self._spark.createDataFrame([], RESULT_DDL)

    def _write(self, name: str, batch_id: int, rows: DataFrame) -> str:
        path = f"{self._folder}/{name}/batch={batch_id:09d}"
        rows.write.mode("overwrite").parquet(path)
        return path

    def _first_accounts(self, firsts: DataFrame) -> DataFrame:
        return firsts.groupBy("holder").agg(F.min("first").alias("first"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Take up one micro-batch of visits and accounts (``enc_id`` is NULL for an account)."""
        now = self._manifest.read()
        if batch_id < now["committed"]:
            return
        folders = now["folders"]
        known = self._first_accounts(self._read("firsts", folders))
        arrived = rows.where(F.col("enc_id").isNull() & F.col("holder").isNotNull()).groupBy("holder").agg(F.min("at").alias("new_first"))
        moved = arrived.join(known, "holder", "left").where(F.coalesce(F.col("new_first") < F.col("first"), F.lit(True)))
        path = self._write("moved", batch_id, moved.select("holder", "first", "new_first"))
        moved = self._spark.read.schema("holder string, first timestamp_ntz, new_first timestamp_ntz").parquet(path)
        firsts = self._write("firsts", batch_id, moved.select("holder", F.col("new_first").alias("first")))
        known = self._first_accounts(self._read("firsts", {"firsts": [*folders.get("firsts", []), [firsts, 1]]}))

        old_gaps = self._read("gaps", folders)
        visits = rows.where(F.col("enc_id").isNotNull()).dropDuplicates(["enc_id"])
        visits = visits.join(old_gaps.select("enc_id"), "enc_id", "left_anti").join(known, "holder", "left")
        found = visits.where(F.coalesce(F.col("first") > F.col("at"), F.lit(True)))
        gaps = self._write("gaps", batch_id, found.select("enc_id", "practice_id", "at", "holder"))

        day = ["practice_id", F.to_date("at").alias("dos")]
        named = lambda counts: [c.cast("bigint").alias(name) for c, name in zip(counts, COUNTS)]
        new = self._read("gaps", {"gaps": [[gaps, 1]]}).join(known, "holder", "left").select(*day, *named(_counted(1, "first")))
        changed = old_gaps.join(moved, "holder")
        steps = [a + b for a, b in zip(_counted(1, "new_first"), _counted(-1, "first"))]
        total = self.counts().unionByName(new).unionByName(changed.select(*day, *named(steps)))
        total = total.groupBy("practice_id", "dos").agg(*[F.sum(c).alias(c) for c in COUNTS]).where(F.col("opened") > 0)
        counts = self._write("counts", batch_id, total)

        merged = lambda name: lambda paths, n: self._merge(name, paths, batch_id, n)
        folders = {name: with_folder(folders.get(name, []), path, merged(name)) for name, path in (("gaps", gaps), ("firsts", firsts))}
        self._manifest.write({**now, "committed": batch_id + 1, "folders": folders, "counters": counts})

    def _merge(self, name: str, paths: list[str], batch_id: int, additions: int) -> str:
        path = f"{self._folder}/{name}/merged={batch_id:09d}-{additions}"
        rows = self._read(name, {name: [[p, 1] for p in paths]})
        (self._first_accounts(rows) if name == "firsts" else rows).write.mode("overwrite").parquet(path)
        return path


def stream_gap_closure(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> DataFrame:
    """Opened, closed and open guarantor gaps per practice and day of the visit, as visits and accounts arrive.

    An account that arrives late but is dated at or before a visit takes that visit's gap out
    of all counts; a day without opened gaps has no row.  Neither the order of arrival nor a row
    that arrives twice changes the result, and no day is closed.
    """
    folder = _state_dir(spark, state, "stream-gap-closure")
    log = GapLog(spark, folder)
    table = lambda name: stream_table(spark, root, name, max_files_per_trigger)
    row = lambda enc_id, practice: [enc_id.cast("string").alias("enc_id"), practice.cast("string").alias("practice_id"), F.col("create_timestamp").alias("at"), norm_guid("guar_id").alias("holder")]
    visits = table("patient_encounter").select(*row(norm_guid("enc_id"), F.col("practice_id")))
    arriving = visits.unionByName(table("accounts").select(*row(F.lit(None), F.lit(None))))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log.add(batch, batch_id)
        finally:
            batch.unpersist()

    _run(arriving, f"{folder}/checkpoint", sink, continuous, interval, output_mode="append", name="gap_closure")
    return log.counts()


GAP_CLOSURE_SQL = """
WITH firsts AS (SELECT upper(guar_id) AS g, min(create_timestamp) AS t FROM accounts GROUP BY 1)
SELECT practice_id, CAST(create_timestamp AS DATE) AS dos, count(*) AS opened, count(t) AS closed, count(*) - count(t) AS still_open
FROM patient_encounter LEFT JOIN firsts ON g = upper(guar_id) WHERE t IS NULL OR t > create_timestamp GROUP BY 1, 2
"""
