"""Column expressions shared by the operators."""

from acctmend.functions.dates import (
    as_of_date,
    as_of_literal,
    day_of_month,
    minus_years,
    parse_yyyymmdd,
    plus_one_month_yyyymmdd,
    to_timestamp_value,
)
from acctmend.functions.guid import (
    GUID_REGEX,
    guid_sort_key,
    guid_sort_key_sql,
    hashed_guid,
    is_guid,
    norm_guid,
)

__all__ = [
    "GUID_REGEX",
    "as_of_date",
    "as_of_literal",
    "day_of_month",
    "guid_sort_key",
    "guid_sort_key_sql",
    "hashed_guid",
    "is_guid",
    "minus_years",
    "norm_guid",
    "parse_yyyymmdd",
    "plus_one_month_yyyymmdd",
    "to_timestamp_value",
]
