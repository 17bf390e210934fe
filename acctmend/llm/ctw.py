"""Probability of texts by context-tree weighting.

A text is its lower-cased words, joined by spaces and closed by a line end.  Each byte
is eight binary decisions; each decision has a tree of contexts, the last 0, 1, ...
``DEPTH`` bytes.  A node estimates its bit from the counts it has seen (Krichevsky-
Trofimov) and is weighted against the deeper nodes by how well each told the corpus.
A context that was never seen adds nothing; the nodes above it decide.

Counts come from all training texts.  A tree is built where all contexts with the same last
two bytes meet; what lies above, at most 256 x 255 nodes, is summed and sent with the
tasks.  Each part of the corpus asks for the runs of bytes it has and gets their probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.llm.exchange import SENT, SENT_DDL, Places, distinct, in_parts, packed, summed, unpacked
from acctmend.llm.text import Batches, stored
from acctmend.sources.fs import shared_work_dir

#: Bytes of context. A context and its byte fill 48 bits of a key.
DEPTH = 5
GRAMS, WORDS = 0, 1
END = b"\n"
#: Distinct words and places in texts that a task holds before it sums or sends them.
HELD_WORDS, HELD_PLACES = 500_000, 4_000_000

_BYTE, _SYMBOL = np.uint64(8), np.uint64(255)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by six."""
    shift = sum(np.log(x + k) for k in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


def grams(words: list[bytes]) -> np.ndarray:
    """A key for each byte of a text: its context, nearest byte first, then the byte itself.

    The top 16 bits are the two nearest bytes scrambled, so that contexts of one tree share a bucket.
    """
    a = np.frombuffer(END * DEPTH + b" ".join(words) + END, np.uint8).astype(np.uint64)
    n = len(a) - DEPTH
    near = (a[DEPTH - 1 : DEPTH - 1 + n] << _BYTE) | a[DEPTH - 2 : DEPTH - 2 + n]
    key = (((near * np.uint64(40503)) & np.uint64(0xFFFF)) << np.uint64(16)) | near
    for back in range(3, DEPTH + 1):
        key = (key << _BYTE) | a[DEPTH - back : DEPTH - back + n]
    return (key << _BYTE) | a[DEPTH:]


class Node:
    """The nodes of one depth and one binary decision, in order of their keys."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.ones, self.all = keys, ones, zeros + ones
        own = _log_kt(zeros, ones)
        self.log_weighted = own if below is None else np.logaddexp(own, below) - math.log(2)
        self.share = np.ones(len(keys)) if below is None else np.exp(own - math.log(2) - self.log_weighted)

    def mixed(self, keys: np.ndarray, bits: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of each bit, given that of the deeper nodes (NaN where none was seen)."""
        if not len(self.keys):
            return deeper
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        here = (np.where(bits, self.ones[at], self.all[at] - self.ones[at]) + 0.5) / (self.all[at] + 1)
        mix = np.where(np.isnan(deeper), here, self.share[at] * here + (1 - self.share[at]) * deeper)
        return np.where(self.keys[at] == keys, mix, deeper)


def _decision(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of a byte before decision ``bit``, with a leading one, and the bit itself."""
    symbol = keys & _SYMBOL
    return (symbol >> np.uint64(8 - bit)) | np.uint64(1 << bit), ((symbol >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)


def _at_depth(keys: np.ndarray, depth: int, before: np.ndarray) -> np.ndarray:
    """Node keys: the nearest ``depth`` bytes, then the bits before the decision."""
    context = (keys & np.uint64((1 << 48) - 1)) >> np.uint64(8 * (DEPTH + 1 - depth))
    return (context << _BYTE) | before


def lower_nodes(keys: np.ndarray, counts: np.ndarray, bit: int) -> list[Node]:
    """Nodes from ``DEPTH`` bytes of context to two, deepest first."""
    before, ones = _decision(keys, bit)
    nodes: list[Node] = []
    for depth in range(DEPTH, 1, -1):
        own, where = np.unique(_at_depth(keys, depth, before), return_inverse=True)
        n = [np.bincount(where, counts * side, len(own)) for side in (~ones, ones)]
        below = None
        if nodes:
            up = ((nodes[-1].keys >> np.uint64(16)) << _BYTE) | (nodes[-1].keys & _SYMBOL)
            below = np.bincount(np.searchsorted(own, up), nodes[-1].log_weighted, len(own))
        nodes.append(Node(own, *n, below))
    return nodes


def upper_nodes(rows: list[tuple[int, float, float, float]]) -> list[Node]:
    """Nodes with one byte of context and with none, from sums over the nodes below them."""
    rows = sorted(rows)
    keys = np.array([r[0] for r in rows], np.uint64)
    zeros, ones, below = (np.array([r[k] for r in rows], float) for k in (1, 2, 3))
    one = Node(keys, zeros, ones, below)
    top, where = np.unique(keys & _SYMBOL, return_inverse=True)
    total = lambda x: np.bincount(where, x, len(top))
    return [one, Node(top, total(zeros), total(ones), total(one.log_weighted))]


def log10_probability(asked: np.ndarray, keys: np.ndarray, counts: np.ndarray, upper: list[Node]) -> np.ndarray:
    """Of each asked byte in its context, by the tree over ``keys`` and the nodes above it."""
    out = np.zeros(len(asked))
    for bit in range(8):
        before, bits = _decision(asked, bit)
        p = np.full(len(asked), np.nan)
        for depth, node in zip(range(DEPTH, -1, -1), lower_nodes(keys, counts, bit) + upper):
            p = node.mixed(_at_depth(asked, depth, before), bits, p)
        out += np.log10(np.where(np.isnan(p), 0.5, p))
    return out


def _distinct_grams(texts: Iterator[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with counts, for a few million places at a time."""
    held, size = [], 0
    for words in texts:
        held.append(grams(words))
        size += len(held[-1])
        if size > HELD_PLACES:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


COUNTED = pa.schema(
    [("kind", pa.int32()), ("bucket", pa.int32()), ("distinct", pa.int64()), ("total", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
)


def count_corpus(training: DataFrame, buckets: int) -> DataFrame:
    """Counts of all words and byte contexts of the training texts, one row per bucket and kind."""

    def count(batches: Batches) -> Batches:
        words: Counter[bytes] = Counter()

        def sent(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(keys)
            return pa.RecordBatch.from_pylist(list(packed(kind, 0, keys[order], counts[order], buckets)), schema=SENT)

        def all_words() -> pa.RecordBatch:
            return sent(WORDS, _hashed(list(words)), np.fromiter(words.values(), np.int64, len(words)))

        for batch in batches:
            def texts() -> Iterator[list[bytes]]:
                for text in batch["text"]:
                    own = text.as_py().lower().split()
                    words.update(own)
                    words[END] += 1
                    yield own

            parts = list(_distinct_grams(texts()))
            yield sent(GRAMS, *summed([k for k, _ in parts], [c for _, c in parts]))
            if len(words) > HELD_WORDS:
                yield all_words()
                words.clear()
        if words:
            yield all_words()

    def total(table: pa.Table) -> pa.Table:
        keys, counts = summed(unpacked(table["keys"], "<u8"), unpacked(table["counts"], "<u4"))
        row = {"kind": table["kind"][0].as_py(), "bucket": table["bucket"][0].as_py(), "distinct": len(keys)}
        return pa.Table.from_pylist([row | {"total": int(counts.sum()), "keys": keys.tobytes(), "counts": counts.astype("<i8").tobytes()}], schema=COUNTED)

    counted = training.select("text").mapInArrow(count, SENT_DDL).groupBy("kind", "bucket")
    return counted.applyInArrow(total, "kind int, bucket int, distinct long, total long, keys binary, counts binary")


def _upper_sums(batches: Batches) -> Batches:
    """What the lower trees of each bucket add to the nodes with one byte of context."""
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"]):
            keys, counts = np.frombuffer(keys.as_py(), "<u8"), np.frombuffer(counts.as_py(), "<i8")
            for bit in range(8):
                node = lower_nodes(keys, counts, bit)[-1]
                up, where = np.unique(((node.keys >> np.uint64(16)) << _BYTE) | (node.keys & _SYMBOL), return_inverse=True)
                sums = [np.bincount(where, x, len(up)) for x in (node.all - node.ones, node.ones, node.log_weighted)]
                yield pa.RecordBatch.from_arrays([pa.array(up.astype(np.int64)), *map(pa.array, sums)], ["node", "zeros", "ones", "below"])


ANSWERED = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("part", pa.int64()), ("values", pa.binary())])
SCORED = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64())]
    + [("base_score", pa.float64()), ("score", pa.float64()), ("n_bytes", pa.int64())]
)


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (by single-token counts plus one),
    ``score`` (by context-tree weighting) and ``n_bytes``; ``-score / log10(2) / n_bytes`` is the
    code length in bits per byte.  One row per input row; a null text is an empty one, which has
    only its end.  With nothing to learn from, every bit has probability one half.
    """
    spark = docs.sparkSession
    texts, buckets = in_parts(docs, doc_id=F.col("doc_id"), held_out=held_out)
    counted = stored(count_corpus(texts.where(~F.col("held_out")), buckets), f"{shared_work_dir(spark, 'text-model')}/counts")
    tokens = counted.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first()
    n_train, n_distinct = (int(x or 0) for x in tokens)
    sums = counted.where(F.col("kind") == GRAMS).select("keys", "counts").mapInArrow(_upper_sums, "node long, zeros double, ones double, below double")
    upper = upper_nodes([tuple(r) for r in sums.groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).collect()])

    def contents(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The part's words in order of their hashes, those hashes, and its grams."""
        texts = [text.as_py().lower().split() for text in table["text"]]
        words = list({END}.union(*texts))
        keys = _hashed(words)
        order = np.argsort(keys)
        parts = list(_distinct_grams(iter(texts)))
        return [words[i] for i in order], keys[order], distinct([k for k, _ in parts])

    def ask(table: pa.Table) -> pa.Table:
        _, words, seen = contents(table)
        part = table["part"][0].as_py()
        none = np.zeros(0, np.uint32)
        return pa.Table.from_pylist([*packed(GRAMS, part, seen, none, buckets), *packed(WORDS, part, words, none, buckets)], schema=SENT)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return ANSWERED.empty_table()
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if known.num_rows:
            keys, counts = unpacked(known["keys"], "<u8")[0], unpacked(known["counts"], "<i8")[0]
        questions = unpacked(asked["keys"], "<u8")
        every = distinct(questions)
        if asked["kind"][0].as_py() == GRAMS:
            values = log10_probability(every, keys, counts, upper).astype("<f4")
        else:
            at, there = Places(keys).find(every)
            values = np.where(there, np.r_[counts, 0][at], 0).astype("<i8")
        places = Places(every)
        answers = [values[places.find(q)[0]].tobytes() for q in questions]
        return asked.select(["kind", "bucket", "part"]).append_column("values", pa.array(answers, pa.binary()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return SCORED.empty_table()
        words, _, seen = contents(table)
        answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        of = lambda kind, dtype: np.concatenate(unpacked(answers.filter(pc.field("kind") == kind)["values"], dtype))
        count, values, places = dict(zip(words, of(WORDS, "<i8").tolist())), of(GRAMS, "<f4"), Places(seen)
        rows = []
        for doc_id, held, text in zip(table["doc_id"].to_pylist(), table["held_out"].to_pylist(), table["text"]):
            own = text.as_py().lower().split()
            counts = np.array([count[w] for w in [*own, END]])
            at, _ = places.find(grams(own))
            base = float(np.log10((counts + 1) / (n_train + n_distinct + 1)).sum())
            rows.append((doc_id, held, len(counts), int((counts > 0).sum()), n_train, base, float(values[at].sum(dtype=np.float64)), len(at)))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCORED.types)], schema=SCORED)

    parts, bucket = texts.groupBy("part"), ["kind", "bucket"]
    asked = parts.applyInArrow(ask, SENT_DDL).groupBy(*bucket)
    answers = asked.cogroup(counted.groupBy(*bucket)).applyInArrow(answer, "kind int, bucket int, part long, values binary")
    ddl = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"
    return parts.cogroup(answers.groupBy("part")).applyInArrow(score, ddl)
