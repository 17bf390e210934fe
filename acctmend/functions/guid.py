"""GUID handling: case-insensitive matching, the billing system's sort order, hashed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The billing database sorts uniqueidentifier values by byte groups, with the
# last group most significant.  Ordering the upper-case text by these
# (1-based start, length) slices, in this order, reproduces that ordering.
GUID_SORT_SLICES = ((25, 12), (20, 4), (17, 2), (15, 2), (12, 2), (10, 2), (7, 2), (5, 2), (3, 2), (1, 2))

# Canonical 8-4-4-4-12 hexadecimal form, any case.
GUID_REGEX = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_guid(c: str | Column) -> Column:
    """GUIDs compare ignoring case: every comparison and output uses upper case."""
    return F.upper(_col(c))


def guid_sort_key(c: str | Column) -> Column:
    """A string whose plain ordering equals the billing system's GUID ordering.

    Its leading characters are the most significant group of the GUID, so a
    prefix of this key is also a valid range bucket for distributed ranking.
    """
    u = F.upper(_col(c))
    return F.concat(*[F.substring(u, start, length) for start, length in GUID_SORT_SLICES])


def guid_sort_key_sql(col: str) -> str:
    """The same sort key as ``guid_sort_key``, as SQL text (for reference queries)."""
    u = f"upper({col})"
    return " || ".join(f"substr({u}, {start}, {length})" for start, length in GUID_SORT_SLICES)


def hashed_guid(*parts: str | Column) -> Column:
    """A GUID-formatted upper-case MD5 of the parts joined by '/'.

    New account ids are derived from their practice, number and guarantor, so a
    plan rebuilt after a failure, or on other partitioning, yields the same ids.
    NULL parts are skipped.
    """
    h = F.upper(F.md5(F.concat_ws("/", *[_col(p).cast("string") for p in parts])))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def is_guid(c: str | Column) -> Column:
    """True when the trimmed value has the 8-4-4-4-12 hexadecimal form (NULL stays NULL)."""
    return F.trim(_col(c)).rlike(GUID_REGEX)
