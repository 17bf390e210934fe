"""How differently the sources of a language write: divergences between their term frequencies.

Texts are taken apart and counted by Arrow's compute functions inside the tasks: a batch is
lower-cased, split, encoded as a dictionary and grouped by hash.  Spark merges the partial
counts by term and stores them as columns; each task then turns its share of the terms into
frequencies and adds up what they contribute to every divergence.

All arithmetic is on whole numbers, so the result does not depend on how terms are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctmend.llm.text import Batches, stored
from acctmend.sources.fs import shared_work_dir

#: What separates terms: all of ASCII but its letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must have a term, and listed terms per source.
MIN_DOCUMENTS, TOP_TERMS = 10, 10
#: A frequency of one, and what is added to each count.
UNIT, ADDED = 10**9, 2
#: Bytes of text that are split at once, partial counts that a task holds, and table cells compared at once.
SPLIT_BYTES, HELD_COUNTS, CELLS = 8 << 20, 1_000_000, 1 << 21

COUNTS_DDL = "lang string, source string, term string, n long, docs long"
PARTS_DDL = "lang string, source string, part string, item string, value long"
_KEYS = ["lang", "source", "term"]


def _summed(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term, and documents with it, by language and source."""
    terms = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), SEPARATORS)
    rows, flat = pc.list_parent_indices(terms), pc.list_flatten(terms)
    there = pc.not_equal(flat, "")
    coded = pc.dictionary_encode(flat.filter(there))
    found = pa.table({"row": rows.filter(there), "code": coded.indices})
    by_row = found.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    term = coded.dictionary.take(by_row["code"].combine_chunks())
    table = pa.table({"lang": batch["lang"].take(by_row["row"].combine_chunks()), "source": batch["source"].take(by_row["row"].combine_chunks()), "term": term, "n": by_row["count_all"]})
    sums = table.group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    return sums.select([*_KEYS, "n_sum", "n_count"]).rename_columns([*_KEYS, "n", "docs"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch with some ``SPLIT_BYTES`` of text each, or one text if it is longer."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SPLIT_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _count(batches: Batches) -> Batches:
    held: list[pa.Table] = []
    for batch in batches:
        for part in _slices(batch):
            held.append(count_terms(part))
            if sum(t.num_rows for t in held) > HELD_COUNTS:
                held = [_summed(held)]
                if held[0].num_rows > HELD_COUNTS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _summed(held).to_batches()


def frequencies(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(``UNIT`` * (count + ``ADDED``) / (total + ``ADDED`` * terms)), without overflow."""
    whole, left = divmod(counts + ADDED, total + ADDED * terms)
    for _ in range(3):  # UNIT is 1000 cubed
        digits, left = divmod(left * 1000, total + ADDED * terms)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of a language, each with its occurrences of kept terms; ``terms`` are kept in all."""

    def __init__(self, sources: dict[str, int], terms: int):
        self.names, self.terms = sorted(sources), terms
        self.place = {name: i for i, name in enumerate(self.names)}
        self.totals = np.array([sources[name] for name in self.names], np.int64)

    def compare(self, lang: str, terms: list[str], sources: list[list[str]], counts: list[list[int]]) -> Iterator[tuple]:
        """What some terms add to the divergence of each two sources, and the most distinctive of them."""
        n = np.zeros((len(self.names), len(terms)), np.int64)
        for k, (names, values) in enumerate(zip(sources, counts)):
            n[[self.place[name] for name in names], k] = values
        p = frequencies(n, self.totals[:, None], self.terms)
        q = frequencies(n.sum(axis=0), self.totals.sum(), self.terms)
        for i, name in enumerate(self.names):
            for other, value in zip(self.names[i + 1 :], distance(p[i], p[i + 1 :]).sum(axis=1).tolist()):
                yield lang, name, "pair", other, value
                yield lang, other, "pair", name, value
            value = np.where((n[i] > 0) & (p[i] > q), distance(p[i], q), -1)
            least = np.partition(value, -TOP_TERMS)[-TOP_TERMS] if len(terms) > TOP_TERMS else 0
            for k in np.flatnonzero(value >= max(least, 0)):
                yield lang, name, "term", terms[k], int(value[k])


def _compare(languages: dict[str, Language]):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows: dict[str, list[tuple]] = {}
            for lang, *row in zip(*[column.to_pylist() for column in batch.columns]):
                rows.setdefault(lang, []).append(row)
            found = []
            for lang, own in rows.items():
                step = max(1, CELLS // len(languages[lang].names))
                for start in range(0, len(own), step):
                    found += languages[lang].compare(lang, *map(list, zip(*own[start : start + step])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["lang", "source", "part", "item", "value"])

    return run


def source_divergences(docs: DataFrame) -> DataFrame:
    """Per language and source, how far each other source is from it, and the terms that mark it out.

    Terms are runs of letters (with everything beyond ASCII), A-Z lower-cased; those in fewer
    than ``MIN_DOCUMENTS`` documents of a language are left out there.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: for part ``pair`` the item is another
    source of the language, for ``term`` one of at most ``TOP_TERMS`` terms that the source uses
    more than the language does.  Equal values are ranked by item.  Null texts, languages and
    sources count as empty ones; repeated rows count each time.  A source without kept terms has
    its pairs; an empty table gives no rows.  Languages and their sources are listed on the
    driver, which the result, with a row for each two sources, exceeds.
    """
    work = shared_work_dir(docs.sparkSession, "divergence")
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = texts.mapInArrow(_count, COUNTS_DDL).groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("used"))
    kept = by_term.where(F.col("docs") >= MIN_DOCUMENTS).select("lang", "term", F.col("used.source").alias("sources"), F.col("used.n").alias("counts"))
    kept = stored(kept, f"{work}/kept")

    groups = texts.select("lang", "source").distinct()
    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("u")).groupBy("lang", F.col("u.sources").alias("source")).agg(F.sum("u.counts").alias("total"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")), f"{work}/groups")
    sources: dict[str, dict[str, int]] = {}
    for lang, source, total in groups.collect():
        sources.setdefault(lang, {})[source] = total
    terms = dict(kept.groupBy("lang").count().collect())
    languages = {lang: Language(own, terms.get(lang, 0)) for lang, own in sources.items()}

    parts = kept.mapInArrow(_compare(languages), PARTS_DDL)
    other = groups.select("lang", F.col("source").alias("item"))
    no_terms = groups.join(other, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = parts.unionByName(no_terms).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
