"""Structured Streaming versions of the daily gap reports, employer load and backfill.

Visits (or charge lines) are read as a file stream in arrival order; the other
tables are read once as static tables.  Each query keeps its progress and
state in a checkpoint folder, so a stopped job resumes where it left off, and
writes its result as a table upserted per key (see ``upsert``).
"""
