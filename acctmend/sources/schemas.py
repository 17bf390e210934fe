"""Declared schemas of the billing tables, and the column order of account rows."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
NBR = T.DecimalType(12, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_ENCOUNTER = _schema(
    ("enc_id", S),
    ("enc_nbr", T.LongType()),
    ("enterprise_id", S),
    ("practice_id", S),
    ("site_id", S),
    ("location_id", S),
    ("person_id", S),
    ("guar_id", S),
    ("guar_type", S),
    ("enc_status", S),
    ("billable_ind", S),
    ("billable_timestamp", TS),
    ("create_timestamp", TS),
)

VW_ENC_BALANCE = _schema(("enc_id", S), ("enc_bal", T.DecimalType(18, 2)))

CHARGES = _schema(
    ("charge_id", S),
    ("source_id", S),
    ("practice_id", S),
    ("service_item_id", S),
    ("amt", T.DecimalType(12, 2)),
    ("create_timestamp", TS),
)

PERSON = _schema(("person_id", S), ("person_nbr", S), ("date_of_birth", S))

# Column order of an account row everywhere in this package.
ACCOUNT_COLUMNS = (
    "enterprise_id",
    "practice_id",
    "site_id",
    "acct_id",
    "acct_nbr",
    "guar_id",
    "guar_type",
    "print_stmt_ind",
    "print_invoice_ind",
    "stmt_day_of_month",
    "invoice_day_of_month",
    "next_stmt_date",
    "next_invoice_date",
    "create_timestamp",
    "created_by",
    "modified_by",
)

ACCOUNTS = _schema(
    ("acct_id", S),
    ("enterprise_id", S),
    ("practice_id", S),
    ("site_id", S),
    ("acct_nbr", NBR),
    ("guar_id", S),
    ("guar_type", S),
    ("print_stmt_ind", S),
    ("print_invoice_ind", S),
    ("stmt_day_of_month", T.ShortType()),
    ("invoice_day_of_month", T.ShortType()),
    ("next_stmt_date", S),
    ("next_invoice_date", S),
    ("create_timestamp", TS),
    ("created_by", T.LongType()),
    ("modified_by", T.LongType()),
)

# A plan row is an account row with the counter it was numbered from and its rank.
PLAN_COLUMNS = ACCOUNT_COLUMNS[:4] + ("acc_counter",) + ACCOUNT_COLUMNS[4:] + ("rn",)

_ACCOUNT_FIELDS = {f.name: f for f in ACCOUNTS.fields}

# Account rows in ACCOUNT_COLUMNS order, and plan rows (with acc_counter and rn).
ACCOUNT_ROW = T.StructType([_ACCOUNT_FIELDS[c] for c in ACCOUNT_COLUMNS])
PLAN_ROW = T.StructType(
    [
        T.StructField("acc_counter", NBR, True) if c == "acc_counter"
        else T.StructField("rn", T.LongType(), True) if c == "rn"
        else _ACCOUNT_FIELDS[c]
        for c in PLAN_COLUMNS
    ]
)

SYSTEM_COUNTERS = _schema(("counter_type", S), ("last_generated", NBR))
PRACTICE = _schema(("practice_id", S), ("practice_name", S))
ENTERPRISE = _schema(("enterprise_id", S), ("enterprise_name", S))
LOCATION_MSTR = _schema(("location_id", S), ("location_name", S))
EMPLOYER_MSTR = _schema(("employer_id", S), ("name", S))
USER_MSTR = _schema(("user_id", T.LongType()), ("login_id", S))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "patient_encounter": PATIENT_ENCOUNTER,
    "vw_enc_balance": VW_ENC_BALANCE,
    "charges": CHARGES,
    "person": PERSON,
    "accounts": ACCOUNTS,
    "system_counters": SYSTEM_COUNTERS,
    "practice": PRACTICE,
    "enterprise": ENTERPRISE,
    "location_mstr": LOCATION_MSTR,
    "employer_mstr": EMPLOYER_MSTR,
    "user_mstr": USER_MSTR,
}
