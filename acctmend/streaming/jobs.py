"""Streaming jobs: daily gap counts, employer load and the missing-account backfill.

Each job runs a Structured Streaming query over the arriving visits (or charge
lines) with its checkpoint in ``<state>/checkpoint``.  By default it processes
everything available and stops (``trigger(availableNow=True)``), which is how a
scheduler runs it; ``continuous=True`` keeps it running with a processing-time
trigger instead.  Started again on the same ``state`` folder, a job resumes
after the last committed micro-batch: Spark's offset and commit logs decide
which files are new, and its state store holds the ids already counted.

The static side of each stream-static join is written at each start, as a compact
projection, into ``<state>/static`` and read from there by every micro-batch.

No watermark is set: late visits count in their own creation day however late
they arrive, so no day is ever closed.  The de-duplication state therefore
keeps every counted id; it lives in the state store on the checkpoint folder
(RocksDB is used when the session has not chosen a provider), not in memory.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.operators import backfill as bf
from acctmend.operators import gaps
from acctmend.operators.common import account_holders, employer_filter, zero_balance_visits
from acctmend.plans.defaults import default_as_of, overloaded_employers
from acctmend.plans.store import BillingStore
from acctmend.sources import Tables
from acctmend.sources.fs import Fs, shared_work_dir
from acctmend.sources.schemas import ACCOUNT_ROW
from acctmend.streaming.sources import stream_table
from acctmend.streaming.upsert import UpsertTable

_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_dir(spark: SparkSession, state: str | None, label: str) -> str:
    return (state or shared_work_dir(spark, label)).rstrip("/")


def _use_disk_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(key, _ROCKSDB_PROVIDER)


def _run(
    query_df: DataFrame,
    checkpoint: str,
    sink,
    continuous: bool,
    interval: str,
    output_mode: str = "update",
    name: str | None = None,
):
    """Start the query; it is named ``name`` so a continuous run can be found in ``spark.streams.active``."""
    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


def _static_side(spark: SparkSession, folder: str, name: str, frame: DataFrame) -> DataFrame:
    """The static side of a join, written anew at each start and read back by every micro-batch.

    A stream-static join evaluates its static side in every micro-batch; reading
    a compact copy (a few columns, de-duplicated) keeps each batch from scanning
    the source table again, and a restart sees what has arrived since the last one.
    """
    path = f"{folder}/static/{name}"
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _holders(spark: SparkSession, folder: str, db: Tables) -> DataFrame:
    return _static_side(spark, folder, "account_holders", account_holders(db.accounts).distinct())


def _upsert_sink(table: UpsertTable):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            table.merge(batch, batch_id)
        finally:
            batch.unpersist()

    return sink


def _daily_counts(gap_visits: DataFrame) -> DataFrame:
    """Distinct visits per (practice_id, dos): each visit id is counted once, whenever it arrives."""
    return (
        gap_visits.dropDuplicates(["enc_id"])
        .groupBy("practice_id", "dos")
        .agg(F.count(F.lit(1)).alias("encs"))
    )


def _daily_result(table: UpsertTable, spark: SparkSession) -> DataFrame:
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "practice_id string, acct_id string, dos date, encs bigint")
    return current.select("practice_id", F.lit(None).cast("string").alias("acct_id"), "dos", "encs")


def stream_daily_guarantor_gaps(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> DataFrame:
    """Daily guarantor gap counts kept current as visits arrive.

    A visit counts when its guarantor holds no account in any practice (as of
    the accounts read at start); it counts once, in its creation day.  Returns
    the result table as last written.
    """
    folder = _state_dir(spark, state, "stream-guarantor-gaps")
    _use_disk_state(spark)
    held = _holders(spark, folder, Tables.load(spark, root))
    visits = stream_table(spark, root, "patient_encounter", max_files_per_trigger).select(
        norm_guid("enc_id").alias("enc_id"),
        "practice_id",
        F.to_date("create_timestamp").alias("dos"),
        norm_guid("guar_id").alias("guar_id"),
    )
    gap_visits = visits.join(held, visits.guar_id == held.held_id, "left_anti")
    table = UpsertTable(spark, f"{folder}/result", ["practice_id", "dos"])
    _run(
        _daily_counts(gap_visits), f"{folder}/checkpoint", _upsert_sink(table), continuous, interval,
        name="daily_guarantor_gaps",
    )
    return _daily_result(table, spark)


def stream_daily_employer_gaps(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> DataFrame:
    """Daily employer gap counts kept current as visits arrive.

    A visit counts when it is History, billed to one of the employers, has a
    zero balance and its patient holds no account anywhere.  Balances and
    accounts are read once at start.
    """
    folder = _state_dir(spark, state, "stream-employer-gaps")
    _use_disk_state(spark)
    db = Tables.load(spark, root)
    ids = list(employer_ids) if employer_ids is not None else _saved_employers(spark, folder, db)
    held = _holders(spark, folder, db)
    zero = _static_side(spark, folder, "zero_balances", zero_balance_visits(db.vw_enc_balance).distinct())
    visits = (
        stream_table(spark, root, "patient_encounter", max_files_per_trigger)
        .where((F.col("enc_status") == "H") & employer_filter(ids))
        .select(
            norm_guid("enc_id").alias("enc_id"),
            "practice_id",
            F.to_date("create_timestamp").alias("dos"),
            norm_guid("person_id").alias("person_id"),
        )
    )
    settled = visits.join(zero, visits.enc_id == zero.bal_enc_id, "left_semi")
    gap_visits = settled.join(held, settled.person_id == held.held_id, "left_anti")
    table = UpsertTable(spark, f"{folder}/result", ["practice_id", "dos"])
    _run(
        _daily_counts(gap_visits), f"{folder}/checkpoint", _upsert_sink(table), continuous, interval,
        name="daily_employer_gaps",
    )
    return _daily_result(table, spark)


def _saved_employers(spark: SparkSession, folder: str, db: Tables) -> list[str]:
    """The overloaded employers chosen at the first start, reused on every restart."""
    fs = Fs(spark)
    path = f"{folder}/employers.json"
    if fs.exists(path):
        return json.loads(fs.read_text(path))
    ids = overloaded_employers(db)
    fs.write_text(path, json.dumps(ids))
    return ids


def stream_employer_load(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> DataFrame:
    """Employer load per (practice_id, location_id, guar_id) kept current as charge lines arrive.

    Charge lines are matched to billable, employer-billed visits (read once).
    ``chgs`` counts distinct charge ids and ``encs`` distinct visits: each is
    de-duplicated in its own branch of one query and the branches are summed.
    """
    folder = _state_dir(spark, state, "stream-employer-load")
    _use_disk_state(spark)
    db = Tables.load(spark, root)

    def employer_visits() -> DataFrame:
        billable = db.patient_encounter.where((F.col("guar_type") == "E") & (F.col("billable_ind") == "Y"))
        return billable.select(
            norm_guid("enc_id").alias("enc_id"),
            "practice_id",
            norm_guid("location_id").alias("location_id"),
            norm_guid("guar_id").alias("guar_id"),
        )

    visits = _static_side(spark, folder, "employer_visits", employer_visits())
    charges = (
        stream_table(spark, root, "charges", max_files_per_trigger)
        .where(F.col("source_id").isNotNull())
        .select(norm_guid("charge_id").alias("charge_id"), norm_guid("source_id").alias("source_id"))
    )
    pairs = charges.join(visits, charges.source_id == visits.enc_id, "inner")
    keys = ["practice_id", "location_id", "guar_id"]
    per_charge = pairs.dropDuplicates(["charge_id"]).select(*keys, F.lit(1).alias("c"), F.lit(0).alias("e"))
    per_visit = pairs.dropDuplicates(["enc_id"]).select(*keys, F.lit(0).alias("c"), F.lit(1).alias("e"))
    load = (
        per_charge.unionByName(per_visit)
        .groupBy(*keys)
        .agg(F.sum("e").cast("bigint").alias("encs"), F.sum("c").cast("bigint").alias("chgs"))
    )
    table = UpsertTable(spark, f"{folder}/result", keys)
    _run(load, f"{folder}/checkpoint", _upsert_sink(table), continuous, interval, name="employer_load")
    current = table.current()
    if current is None:
        return spark.createDataFrame(
            [], "practice_id string, location_id string, guar_id string, encs bigint, chgs bigint"
        )
    return current.select(*keys, "encs", "chgs")


def stream_missing_account_backfill(
    spark: SparkSession,
    root: str,
    as_of=None,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> DataFrame:
    """Create accounts for new missing guarantors as visits arrive; return every account appended.

    Each micro-batch plans the third-party guarantors of its visits that hold
    no account in the accounts written so far, with no row limit, and loads
    the plan like ``backfill_missing_load``: staged first, validated per
    practice (rejected rows kept), appended, counters advanced.  A batch
    replayed after a stop finishes its staged plan or, if it was loaded, is
    skipped; numbers are never reused or skipped.
    """
    folder = _state_dir(spark, state, "stream-backfill")
    store = BillingStore(spark, root, folder)
    return _backfill_visits(store, "stream-batch", gaps.missing_guarantors, as_of, max_files_per_trigger, continuous, interval)


def stream_employer_backfill(
    spark: SparkSession,
    root: str,
    employer_ids: Iterable[str] | None = None,
    as_of=None,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> DataFrame:
    """Create patient accounts for new zero-balance visits billed to overloaded employers, as visits arrive.

    Loads each micro-batch as ``stream_missing_account_backfill`` does, and returns every
    account appended.  Balances are read at each start.  Give each stream its own ``state``.
    """
    folder = _state_dir(spark, state, "stream-employer-backfill")
    store = BillingStore(spark, root, folder)
    ids = list(employer_ids) if employer_ids is not None else _saved_employers(spark, folder, store.tables())

    def candidates(db: Tables) -> DataFrame:
        return gaps.patients_without_account(db, ids)

    return _backfill_visits(store, "employer-stream-batch", candidates, as_of, max_files_per_trigger, continuous, interval)


def _backfill_visits(
    store: BillingStore,
    label: str,
    candidates: Callable[[Tables], DataFrame],
    as_of,
    max_files_per_trigger: int | None,
    continuous: bool,
    interval: str,
) -> DataFrame:
    """Load the ``candidates`` of each micro-batch of visits; every account appended."""
    spark, folder = store.spark, store.state
    settings = f"{folder}/settings.json"
    if store.fs.exists(settings):
        when = dt.datetime.fromisoformat(json.loads(store.fs.read_text(settings))["as_of"])
    else:
        when = dt.datetime.fromisoformat(str(as_of if as_of is not None else default_as_of(store.tables())))
        store.fs.write_text(settings, json.dumps({"as_of": when.isoformat(sep=" ")}))

    def sink(batch: DataFrame, batch_id: int) -> None:
        kind = f"{label}-{batch_id}"
        marker = f"{folder}/batches/{batch_id:012d}"
        # Batches run in order, so only the latest journal entry can belong to a
        # replayed batch whose marker was not yet written.
        if store.fs.exists(marker) or store.last_finished(kind):
            store.fs.write_text(marker, "done")
            return

        def build(db: Tables) -> DataFrame:
            found = candidates(db.replace(patient_encounter=batch))
            return bf.loadable_plan(found, db.system_counters, when, limit=None)

        store.load(build, kind=kind)
        store.fs.write_text(marker, "done")

    visits = stream_table(spark, store.source_root, "patient_encounter", max_files_per_trigger)
    _run(visits, f"{folder}/checkpoint", sink, continuous, interval, output_mode="append", name=label.replace("-", "_"))
    appended = store.appended_accounts()
    return appended if appended is not None else spark.createDataFrame([], ACCOUNT_ROW)
