"""Property test: the account test equals an anti join."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctmend.operators.common import without_account

# Made-up short ids; case varies on purpose, NULL stands for a missing guarantor.
ids = st.one_of(st.none(), st.sampled_from(["a1", "A1", "b2", "B2", "c3", "d4"]))
slow = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(rows=st.lists(st.tuples(st.integers(0, 5), ids), max_size=25), held=st.lists(ids, max_size=8))
def test_without_account_equals_anti_join(spark, rows, held):
    visits = spark.createDataFrame(rows, "n int, guar_id string").select("n", F.upper("guar_id").alias("guar_id"))
    accounts = spark.createDataFrame([(h,) for h in held], "guar_id string")
    got = sorted(map(tuple, without_account(visits, "guar_id", accounts).collect()), key=repr)
    holders = accounts.select(F.upper("guar_id").alias("h"))
    want = sorted(map(tuple, visits.join(holders, visits.guar_id == holders.h, "left_anti").collect()), key=repr)
    assert got == want

