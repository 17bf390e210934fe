"""Run parameters that jobs derive from the tables when the caller gives none.

* ``as_of`` - the run clock.  By default the latest account creation time in
  the extract, i.e. the moment the tables were last written: a rerun over the
  same tables is dated identically and computes the same rows.
* ``employer_ids`` - the overloaded employers.  By default the one employer that
  guarantees most visits, whatever the size of the tables; callers name more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from acctmend.functions import norm_guid
from acctmend.sources import Tables


def default_as_of(db: Tables) -> dt.datetime:
    value = db.accounts.agg(F.max("create_timestamp").alias("t")).first()["t"]
    if value is None:
        raise ValueError("accounts is empty; pass as_of explicitly")
    return value


def overloaded_employers(db: Tables) -> list[str]:
    """The employer guarantor of most visits (upper case), the lowest id on ties; none without such visits."""
    visits = db.patient_encounter.where((F.col("guar_type") == "E") & F.col("guar_id").isNotNull())
    counts = visits.groupBy(norm_guid("guar_id").alias("employer_id")).agg(F.count(F.lit(1)).alias("n"))
    return [r.employer_id for r in counts.orderBy(F.desc("n"), "employer_id").limit(1).collect()]


AS_OF_SQL = "(SELECT max(create_timestamp) FROM accounts)"

OVERLOADED_EMPLOYERS_SQL = """(
  SELECT upper(guar_id) AS employer_id FROM patient_encounter
  WHERE guar_type = 'E' AND guar_id IS NOT NULL
  GROUP BY upper(guar_id) ORDER BY count(*) DESC, upper(guar_id) LIMIT 1)"""


def sql_params(**extra: object) -> dict[str, object]:
    """Placeholder values that turn this package's SQL texts into the default runs."""
    params: dict[str, object] = {
        "employers": OVERLOADED_EMPLOYERS_SQL,
        "as_of": AS_OF_SQL,
        "practice_id": "0001",
        "min_age_days": 180,
    }
    params.update(extra)
    return params
