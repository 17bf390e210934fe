"""Removing long passages that occur more than once, found by recompression.

Recompression rewrites texts in rounds.  First a run of one word becomes one symbol;
then, in each round, every pair of neighbours of which the first is a *left* and the
second a *right* symbol becomes one.  A symbol's name is a hash of what it stands for, and
its side is a bit of that name, so all tasks of a round give equal passages equal
symbols without talking to each other, but for a few at the passage's ends.

Each symbol also knows which words decided that it arose.  If a window of words holds all
of those, every copy of the window has the same symbol.  So a symbol that occurs once in
the corpus rules out each such window, which is most of a text.  The windows left have
all their symbols in common with other places; they are verified by a hash of all their words.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.llm.exchange import SENT, SENT_DDL, contains, distinct, in_parts, packed, repeated_keys, unpacked
from acctmend.llm.text import unused

WINDOW = 35
#: Rounds of pair naming; symbols then stand for about four words.
ROUNDS = 5
RESULT = pa.schema(
    [("doc_id", pa.int64()), ("row", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]
)

# Odd constants of the hashes: one for windows, two to mix names.
_BASE, _MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a part's documents in one row, as hashes; ``doc`` numbers each word's document."""

    def __init__(self, texts: pa.ChunkedArray):
        known: dict[bytes, int] = {}
        names, sizes = [], []
        for text in texts:
            words = text.as_py().split()
            for word in set(words):
                if word not in known:
                    known[word] = xxhash.xxh64_intdigest(word)
            names.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            sizes.append(len(words))
        self.names = np.concatenate(names) if names else np.zeros(0, np.uint64)
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.doc = np.repeat(np.arange(len(sizes)), sizes)


def symbols(names: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and the first and last word that each depends on."""
    n = len(names)
    if not n:
        return names, np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Runs: a run depends on its words and on those beside it, which end it. Where a document
    # ends, it depends on a place outside, so that no window of the document holds all.
    starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])])
    length = np.diff(np.r_[starts, n])
    names, where = _mixed(names[starts] + length.astype(np.uint64) * _BASE), doc[starts]
    first, last = starts - 1, starts + length
    for turn in range(rounds):
        right = (_mixed(names ^ np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        beside = where[1:] == where[:-1]
        joins = np.r_[beside & ~right[:-1] & right[1:], False]
        joined = np.r_[False, joins[:-1]]
        # A left symbol looks at the one after it, a right symbol at the one before it.
        after = np.r_[np.where(beside, last[1:], last[:-1] + 1), last[-1] + 1]
        before = np.r_[first[0] - 1, np.where(beside, first[:-1], first[1:] - 1)]
        new_last = np.where(right, last, np.maximum(last, after))
        new_first = np.where(right & ~joined, np.minimum(first, before), first)
        pair = _mixed(names * _MIX_A + np.r_[names[1:], names[:1]] * _MIX_B + _BASE)
        low = np.where(joins, np.minimum(first, np.r_[first[1:], first[:1]]), new_first)
        names, first, last, where = (x[~joined] for x in (np.where(joins, pair, names), low, new_last, where))
    return names, first, last


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window of words starts within one document, and a hash of each window."""
    n = len(words.names)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(words.names * powers, dtype=np.uint64)]
    starts = np.flatnonzero(words.doc[size - 1 :] == words.doc[: n - size + 1])
    return starts, _mixed((sums[starts + size] - sums[starts]) * inverse[starts])


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in an interval (ends exclusive)."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _keys(table: pa.Table) -> np.ndarray:
    return distinct(unpacked(table["keys"], "<u8"))


def repeated_passages(docs: DataFrame, window: int = WINDOW, changed_only: bool = False) -> DataFrame:
    """Texts without the words of any window that starts anywhere else too.

    A window is ``window`` consecutive words of one document; all are judged on the input.
    Returns ``doc_id``, ``row`` (a hash of id and text), ``n_words``, ``n_removed`` and ``kept``
    (the words left, joined by spaces), one row per input row, or per row that loses words if
    ``changed_only``.  A null text has no words.  Repeated rows are copies of each other
    like any equal texts.
    """
    texts, buckets = in_parts(docs, doc_id=F.col("doc_id"), row=F.xxhash64("doc_id", "text"))

    def send(part: int, keys: np.ndarray) -> pa.Table:
        return pa.Table.from_pylist(list(packed(0, part, *np.unique(keys, return_counts=True), buckets)), schema=SENT)

    def send_symbols(table: pa.Table) -> pa.Table:
        words = Words(table["text"])
        return send(table["part"][0].as_py(), symbols(words.names, words.doc)[0])

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return SENT.empty_table()
        words = Words(table["text"])
        names, first, last = symbols(words.names, words.doc)
        alone = ~contains(_keys(shared), names) & (last - first < window)
        first, last = first[alone], last[alone]
        ruled_out = _covered(len(words.names), np.maximum(last - window + 1, 0), np.maximum(first + 1, 0))
        starts, hashes = window_hashes(words, window)
        return send(table["part"][0].as_py(), hashes[~ruled_out[starts]])

    def remove(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return RESULT.empty_table()
        words = Words(table["text"])
        starts, hashes = window_hashes(words, window)
        starts = starts[contains(_keys(shared), hashes)]
        removed = _covered(len(words.names), starts, starts + window)
        rows = []
        for doc_id, row, text, end in zip(table["doc_id"].to_pylist(), table["row"].to_pylist(), table["text"], words.ends):
            own = text.as_py().split()
            gone = removed[end - len(own) : end]
            if changed_only and not gone.any():
                continue
            kept = [w for w, g in zip(own, gone.tolist()) if not g] if gone.any() else own
            rows.append({"doc_id": doc_id, "row": row, "n_words": len(own), "n_removed": len(own) - len(kept), "kept": b" ".join(kept)})
        return pa.Table.from_pylist(rows, schema=RESULT)

    parts = texts.groupBy("part")
    shared_symbols = repeated_keys(parts.applyInArrow(send_symbols, SENT_DDL))
    sent = parts.cogroup(shared_symbols.groupBy("part")).applyInArrow(send_windows, SENT_DDL)
    found = parts.cogroup(repeated_keys(sent).groupBy("part")).applyInArrow(remove, "doc_id long, row long, n_words long, n_removed long, kept binary")
    return found.withColumn("kept", F.col("kept").cast("string"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from their texts; those left without a word go.

    A text that loses nothing stays as it is, white space included.
    """
    cut = repeated_passages(docs, window, changed_only=True)
    row, kept = unused(docs, "row", "kept")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    changed = cut.select(F.col("row").alias(row), F.col("kept").alias(kept)).dropDuplicates([row])
    text = F.coalesce(kept, "text").alias("text")
    joined = keyed.join(changed, row, "left").where(F.coalesce(kept, "text").rlike(r"[^ \t-\r]"))
    return joined.select(*[text if c == "text" else c for c in docs.columns])
