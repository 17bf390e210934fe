"""A result table upserted per key from micro-batches, safe under replay.

Parquet files cannot be updated in place, so the table is kept as one
snapshot per micro-batch: ``<path>/batch=<id>/``.  Applying batch ``id``
takes the latest earlier snapshot, drops the keys the batch updates (NULL keys
compare equal), adds the updated rows, and writes snapshot ``id``.  A batch
whose snapshot is already complete is skipped, so a micro-batch replayed after
a restart is applied once.

The tables kept this way are aggregates whose size is bounded by their key
space (practices x days, or practice x location x employer), not by the
number of input rows, so rewriting the snapshot per batch stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from acctmend.sources.fs import Fs


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fs = Fs(spark)

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def versions(self) -> list[int]:
        out = []
        for name in self.fs.list_dirs(self.path):
            if name.startswith("batch=") and self.fs.exists(f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch (one row per key) as snapshot ``batch_id``."""
        target = self._version_path(batch_id)
        if self.fs.exists(f"{target}/_SUCCESS"):
            return
        earlier = [v for v in self.versions() if v < batch_id]
        if earlier:
            previous = self.spark.read.parquet(self._version_path(earlier[-1]))
            cond = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(updates[k]) for k in self.keys])
            kept = previous.join(updates, cond, "left_anti")
            merged = kept.unionByName(updates.select(*previous.columns))
        else:
            merged = updates
        merged.write.mode("overwrite").parquet(target)
