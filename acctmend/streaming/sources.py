"""Reading a billing table as a file stream, in the order its files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.sources import schemas
from acctmend.sources.fs import Fs
from acctmend.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over ``<root>/<name>.parquet`` with the declared schema.

    A folder of part files is streamed as it is, new files being picked up in
    order of arrival.  A single file is streamed through its parent folder,
    filtered to that file name, because the file source lists folders.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if Fs(spark).is_dir(path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return df.select(*[F.col(f.name) for f in schema.fields])
