"""Helpers shared by the corpus operators: tables, byte texts, tokenizer files."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def utf8(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty.

    ``bytes.split()`` separates exactly at the white space that ends a word,
    and ``bytes.lower()`` changes exactly A-Z, so operators work on bytes.
    """
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def row_key() -> Column:
    """Tells rows apart where ids are null or repeated; rows equal in id and text share it."""
    return F.xxhash64("doc_id", "text")


def unused(frame: DataFrame, *names: str) -> list[str]:
    """Names that no column of ``frame`` has, made from ``names``."""
    taken = {column.lower() for column in frame.columns}
    prefix = "_"
    while any((prefix + name).lower() in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def in_fold(fold: int, of: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return F.crc32(key) % of == fold


def tokenizer_text(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; ``path`` defaults to ``name`` in ``$TOKENIZER_DIR``.

    The driver reads the file and sends its text with the tasks (a vocabulary
    has a fixed size), so executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


Batches = Iterator[pa.RecordBatch]


def per_row(function: Callable[..., dict], schema: pa.Schema, rows: int = 2000) -> Callable[[Batches], Batches]:
    """A ``mapInArrow`` function that turns each row into one row.

    ``function`` gets the row's values in column order.  Rows are read one by
    one from the Arrow batch, so only one text at a time becomes a Python object.
    """

    def run(batches: Batches) -> Batches:
        out: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                out.append(function(*[column[i].as_py() for column in batch.columns]))
                if len(out) >= rows:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


def release_memory() -> None:
    """Returns memory that a Python worker has freed to the system, as the worker outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Writes a result to the shared folder and reads it back, so that lost executors cost no recomputation."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
