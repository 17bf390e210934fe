"""Moving settled employer visits to the patient, and ranking blocked patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.functions import guid_sort_key, norm_guid
from acctmend.operators.numbering import in_ranges, number_rows


def billed_to_patient(visits: DataFrame) -> DataFrame:
    """The visits with their patient as guarantor, and guar_type 'P'."""
    return visits.withColumns({"guar_id": F.col("person_id"), "guar_type": F.lit("P")})


def reassigned_encounters(encounters: DataFrame, settled: DataFrame, candidates: Column | None = None) -> DataFrame:
    """Next state of the visit table: settled visits with an account move to the patient.

    Where ``settled`` gives a visit a non-NULL account number (in any practice),
    guar_id becomes the visit's person_id and guar_type 'P'.  Every other value
    and row is kept as stored; the row count is unchanged because the moved ids
    are de-duplicated before the join.

    ``candidates``, a row test that every settled visit passes, limits the join
    to that slice of the table; all other rows pass through with no shuffle.
    """
    if candidates is not None:
        inside = F.coalesce(candidates, F.lit(False))
        moved = reassigned_encounters(encounters.where(inside), settled)
        return moved.unionByName(encounters.where(~inside))
    movable = settled.where(F.col("acct_nbr").isNotNull()).select(
        F.col("enc_id").alias("_move_id")
    ).distinct().withColumn("_move", F.lit(True))
    joined = encounters.join(movable, norm_guid(encounters.enc_id) == movable._move_id, "left")
    moved = F.col("_move").isNotNull()
    cols = []
    for c in encounters.columns:
        if c == "guar_id":
            cols.append(F.when(moved, F.col("person_id")).otherwise(F.col("guar_id")).alias("guar_id"))
        elif c == "guar_type":
            cols.append(F.when(moved, F.lit("P")).otherwise(F.col("guar_type")).alias("guar_type"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


REASSIGNED_ENCOUNTERS_SQL_TEMPLATE = """
WITH s AS ({settled}),
movable AS (SELECT DISTINCT enc_id FROM s WHERE acct_nbr IS NOT NULL)
SELECT e.enc_id, e.enc_nbr, e.enterprise_id, e.practice_id, e.site_id, e.location_id, e.person_id,
  CASE WHEN m.enc_id IS NOT NULL THEN e.person_id ELSE e.guar_id END AS guar_id,
  CASE WHEN m.enc_id IS NOT NULL THEN 'P' ELSE e.guar_type END AS guar_type,
  e.enc_status, e.billable_ind, e.billable_timestamp, e.create_timestamp
FROM patient_encounter e LEFT JOIN movable m ON m.enc_id = upper(e.enc_id)
"""


def blocked_patients(blocked_with_person: DataFrame, per_encounter: bool = False) -> DataFrame:
    """Patients of blocked visits ranked 1..n in GUID order, without gaps.

    One row per patient by default; ``per_encounter`` keeps one row per blocked
    visit, so a patient with m visits holds m consecutive ranks.  The rank is
    distributed (ranges of patient and visit), not a single-task window.
    """
    rows = blocked_with_person.select(norm_guid("person_id").alias("person_id"), "enc_id")
    if not per_encounter:
        rows = rows.select("person_id").distinct()
    keyed = rows.withColumn("_pkey", guid_sort_key("person_id"))
    order = [F.col("_pkey")] + ([F.col("enc_id")] if per_encounter else [])
    ranked = number_rows(in_ranges(keyed, order), [], order)
    return ranked.select("person_id", "rn")
