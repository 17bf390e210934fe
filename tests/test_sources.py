"""Reading the billing tables from a folder or from the session catalog."""

from __future__ import annotations

from acctmend.plans import report_jobs as rj
from acctmend.sources import schemas
from acctmend.sources.tables import Tables, table_path


def test_catalog_tables_give_the_same_results_as_files(spark, small):
    for name in schemas.TABLE_SCHEMAS:
        spark.read.parquet(table_path(small, name)).createOrReplaceTempView(name)
    from_files = sorted(map(tuple, rj.missing_guarantors(spark, small).collect()))
    from_catalog = sorted(map(tuple, rj.missing_guarantors(spark, "catalog:").collect()))
    assert from_catalog == from_files
    db = Tables.load(spark, "catalog:")
    assert db.accounts.schema == Tables.load(spark, small).accounts.schema


def test_a_folder_of_part_files_reads_like_one_file(spark, small, tmp_path):
    root = str(tmp_path)
    for name in schemas.TABLE_SCHEMAS:
        spark.read.parquet(table_path(small, name)).repartition(3).write.parquet(table_path(root, name))
    got = sorted(map(tuple, rj.daily_guarantor_gaps(spark, root).collect()), key=repr)
    want = sorted(map(tuple, rj.daily_guarantor_gaps(spark, small).collect()), key=repr)
    assert got == want
