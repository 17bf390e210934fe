"""Billing-account reconciliation on Spark.

The package finds guarantors and patients who bill without an account,
plans and loads those accounts with gap-free per-practice numbers, moves
old settled employer visits to the patient, repairs account counters, and
reports employer load and daily gap volume.  Every operator is a DataFrame
transformation built from Spark's own expressions; jobs that change tables
stage their plan first so that a restart replays it instead of planning again.

Layout:

* ``sources``    reading the billing tables with their declared schemas, ingest checks
* ``functions``  column expressions: GUID order, hashed ids, dates
* ``operators``  gap detection, numbering, counters, reassignment, reports
* ``plans``      jobs that read a table folder and return or write results
* ``streaming``  Structured Streaming versions of the gap and load reports
"""

__version__ = "0.1.0"
