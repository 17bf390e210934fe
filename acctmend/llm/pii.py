"""Personal data in texts, and the terms that give it away.

E-mail and IP addresses, card numbers and phone numbers are found by their
form.  A term can reveal such a value without containing it, as a name
does that always comes with one address.  How strongly is estimated from the
whole corpus: the information content of a value ``v`` is ``-log2 p(v)``, and
a term ``t`` gives ``log2(p(t, v) / (p(t) p(v)))`` bits of it.  What stays hidden is
the difference, ``log2(n(t) / n(t, v))`` with ``n`` documents each.  Terms that
leave less than ``MAX_HIDDEN_BITS`` in doubt are treated as personal data too,
wherever they stand: also far from the value, and in documents without it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.llm.text import Batches, per_row, release_memory, row_key, stored, unused
from acctmend.sources.fs import shared_work_dir

KINDS = ("email", "ip", "card", "phone", "term")
#: A term must leave less than this in doubt, and share this many documents with the value.
MAX_HIDDEN_BITS, MIN_DOCUMENTS = 0.5, 3
#: The commonest terms, whose document counts every task gets, so that they are not dealt out by term.
COMMON_TERMS = 20_000
#: Distinct terms that a task counts before it sends them on.
HELD_TERMS = 500_000
#: Texts that are masked together.
MASKED_ROWS = 200
#: Bits of the table that tells tasks which terms may be revealing; its size does not grow with the corpus.
SLOTS = 1 << 24

# The forms of the four kinds. An address is looked for from its @ on, a number from its first digit.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# It starts at a number's first digit. That is tested after the digit, so that the search can skip other characters.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")
#: Turns what separates terms into spaces, in texts of ASCII characters.
SEPARATORS = {code: " " for code in range(128) if not chr(code).isalnum()}
OTHERS = re.compile("[^0-9]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for found in AT_DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[Span]:
    """Kind, start and end of each value, by start, then by kind as listed in ``KINDS``."""
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", *span) for span in _emails(text)]
    for found in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in found[0].split("."))):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = OTHERS.sub("", found[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= len(OTHERS.sub("", found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def value_keys(text: str, spans: list[Span]) -> set[int]:
    """A hash of each distinct value."""
    values = ((kind, text[a:b].lower() if kind == "email" else OTHERS.sub(".", text[a:b])) for kind, a, b in spans)
    return {xxhash.xxh64_intdigest(f"{kind} {value}") >> 1 for kind, value in values}


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("spans", pa.list_(_SPAN)), ("values", pa.list_(pa.int64())), ("terms", pa.list_(pa.string()))])
SPAN_DDL = "struct<kind:string,start:long,end:long>"
FOUND_DDL = f"doc_id long, row_key long, spans array<{SPAN_DDL}>, values array<long>, terms array<string>"


def terms_of(text: str) -> set[str]:
    """The distinct terms in lower case.  In ASCII texts, splitting finds the same ones as the slower pattern."""
    if text.isascii():
        return set(text.lower().translate(SEPARATORS).split())
    return {term.lower() for term in set(TERM.findall(text))}


def _find(doc_id, row_key, text) -> dict:
    """The spans of a text and, if it has any, its distinct values and terms."""
    spans = personal_spans(text)
    listed = [dict(zip(("kind", "start", "end"), s)) for s in spans]
    return {"doc_id": doc_id, "row_key": row_key, "spans": listed, "values": list(value_keys(text, spans)), "terms": list(terms_of(text)) if spans else []}


def _count_terms(batches: Batches) -> Batches:
    counts: Counter[str] = Counter()

    def summed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "docs"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(terms_of(text.as_py()))
            if len(counts) > HELD_TERMS:
                yield summed()
                counts = Counter()
    yield summed()


def _slots(terms: DataFrame) -> bytes:
    """A table of ``SLOTS`` bits in which the bit of each term's CRC-32 is set."""
    slots = terms.select((F.crc32(F.col("term").cast("binary")) % SLOTS).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    table = np.zeros(SLOTS // 64, "<i8")
    for word, bits in words.collect():
        table[word] = bits
    return table.tobytes()


def _places(slots: bytes) -> Callable[[Batches], Batches]:
    """Every place of the terms whose bit is set, except inside values."""

    table = np.frombuffer(slots, np.uint8)

    def may_reveal(terms: set[str]) -> set[str]:
        slot = np.fromiter(map(zlib.crc32, map(str.encode, terms)), np.int64, len(terms)) % SLOTS
        return set(compress(terms, table[slot >> 3] >> (slot & 7) & 1))

    def places(text: str) -> Iterator[tuple[str, int, int]]:
        wanted = may_reveal(terms_of(text))
        if wanted:
            taken = bytearray(len(text))
            for _, start, end in personal_spans(text):
                taken[start:end] = b"\1" * (end - start)
            for m in TERM.finditer(text):
                if m[0].lower() in wanted and not any(taken[m.start() : m.end()]):
                    yield m[0].lower(), m.start(), m.end()

    def run(batches: Batches) -> Batches:
        for batch in batches:
            found: list[tuple] = []
            for key, text in zip(batch["row_key"], batch["text"]):
                found += [(key.as_py(), *place) for place in places(text.as_py())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["row_key", "term", "start", "end"])

    return run


def revealing_terms(found: DataFrame, counted: DataFrame) -> DataFrame:
    """The terms (``term``) that leave less than ``MAX_HIDDEN_BITS`` of some value in doubt.

    ``found`` has the ``values`` and ``terms`` of each document, ``counted`` the number of
    documents (``docs``) of each term.  A term shares at most all documents of a value, so
    those in too many documents for that are dropped before pairs are counted.  Values that
    occur in the same documents, as all addresses of a copied directory do, have the same
    pairs, so they are counted as one.
    """
    valued = found.select("row_key", F.explode("values").alias("value"))
    # Values of the same documents have the same sum of the documents' hashes.
    same_docs = F.sum(F.xxhash64("row_key").cast("decimal(20,0)")).alias("where")
    often = valued.groupBy("value").agg(F.count("*").alias("docs"), same_docs).where(F.col("docs") >= MIN_DOCUMENTS)
    held = valued.join(often, "value").groupBy("row_key").agg(F.collect_set(F.struct("where", "docs")).alias("held"))
    reveals = lambda docs, together: F.log2(docs / together) < MAX_HIDDEN_BITS
    within_reach = lambda docs: F.filter("held", lambda v: reveals(docs, v["docs"]))

    terms = found.select("row_key", "terms").join(held, "row_key").select(F.explode("terms").alias("term"), "held")
    common = counted.orderBy(F.desc("docs")).limit(COMMON_TERMS)
    rare = terms.join(F.broadcast(common), "term", "left").select("term", within_reach(F.coalesce("docs", F.lit(1))).alias("held")).where(F.size("held") > 0)
    pairs = rare.join(counted, "term").select("term", "docs", F.explode(within_reach(F.col("docs"))).alias("v"))
    shared = pairs.groupBy("term", "docs", "v.where").agg(F.count("*").alias("together"))
    return shared.where((F.col("together") >= MIN_DOCUMENTS) & reveals(F.col("docs"), F.col("together"))).select("term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Values and revealing terms of every text: ``doc_id``, ``row_key``, ``spans``, ``terms``.

    Both are arrays of kind, start and end (code points, end exclusive) in order; ``spans``
    has the four kinds found by form and ``terms`` the rest.  One row per input row; a null
    or empty text has none.
    """
    texts = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    work = shared_work_dir(docs.sparkSession, "personal-data")
    found = stored(texts.mapInArrow(per_row(_find, FOUND, rows=200), FOUND_DDL), f"{work}/found")
    counted = texts.select("text").mapInArrow(_count_terms, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    counted = stored(counted.where(F.col("docs") >= MIN_DOCUMENTS), f"{work}/counted")
    revealing = stored(revealing_terms(found, counted), f"{work}/revealing")
    places = texts.select("row_key", "text").mapInArrow(_places(_slots(revealing)), "row_key long, term string, start long, end long")
    span = F.struct(F.lit("term").alias("kind"), "start", "end").cast(SPAN_DDL)
    terms = places.join(revealing, "term").groupBy("row_key").agg(F.collect_set(span).alias("terms"))
    none = F.array().cast(f"array<{SPAN_DDL}>")
    by_start = lambda spans: F.array_sort(spans, lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
    return found.drop("terms").join(terms, "row_key", "left").select("doc_id", "row_key", "spans", by_start(F.coalesce("terms", none)).alias("terms"))


def _masked(text: str | None, terms: list[dict]) -> str | None:
    """A text with its values, and the terms at the given places, replaced by their kind."""
    if text is None:
        return None
    spans = sorted(personal_spans(text) + [("term", t["start"], t["end"]) for t in terms], key=lambda s: s[1])
    parts, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each value replaced by its kind, as ``[email]``, and revealing terms by ``[term]``."""

    key, terms = unused(docs, "row_key", "terms")
    found = find_personal_data(docs).where(F.size("terms") > 0).select(F.col("row_key").alias(key), F.col("terms").alias(terms)).dropDuplicates([key])
    joined = docs.withColumn(key, row_key()).join(found, key, "left")
    columns = docs.columns

    def mask(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, MASKED_ROWS):
                part = batch.slice(start, MASKED_ROWS)
                texts = [_masked(text, spans or []) for text, spans in zip(part["text"].to_pylist(), part[terms].to_pylist())]
                yield part.select(columns).set_column(columns.index("text"), part.schema.field("text"), pa.array(texts, part["text"].type))
        release_memory()

    return joined.select(*columns, terms).mapInArrow(mask, docs.schema)
