"""Document fingerprints from closed syncmers, matched by position, with SQL functions only.

A run of ``RUN`` words is a closed syncmer if the smallest word hash in it is
that of its first or last word.  That depends on the run alone, so equal
passages choose the same runs wherever they stand: an edit disturbs only the
anchors that touch it.

Two texts are compared by the places of all their anchors.  In a passage that both
have, the anchors of one text stand at the same distance from those of the other;
a phrase that both happen to use stands alone at its distance and does not count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.llm.columns import let, places, words
from acctmend.llm.text import unused

RUN = 3
#: Anchor hashes in the printed fingerprint; texts are compared by all anchors.
PRINTED = 64


def anchors(text: Column) -> Column:
    """The distinct closed syncmers of a text with their first places, in order: ``array<long>``.

    The high half of an anchor is its hash (31 bits), the low half twice its place in words.
    A text of no more words than a run has one anchor, the hash of all its words.
    """
    high = lambda h: F.shiftleft(F.shiftrightunsigned(h, 33), 32)

    def chosen(h: Column) -> Column:
        edge = lambda i: F.array_min(F.array(h[i], h[i + RUN - 1]))
        inner = lambda i: F.array_min(F.array(*[h[i + k] for k in range(1, RUN - 1)]))
        at_edge = F.filter(places(F.size(h) - RUN + 1), lambda i: edge(i) <= inner(i))
        runs = F.transform(at_edge, lambda i: high(F.xxhash64(*[h[i + k] for k in range(RUN)])) + 2 * i)
        return F.when(F.size(h) <= RUN, F.array(high(F.xxhash64(h)))).otherwise(F.sort_array(runs))

    first = lambda a: F.filter(a, lambda x, i: ~_same_high(x, F.get(a, i - 1)))
    return let(let(F.transform(words(text), lambda w: F.xxhash64(w)), chosen), first)


def _same_high(x: Column, y: Column) -> Column:
    return F.coalesce(F.shiftright(x, 32) == F.shiftright(y, 32), F.lit(False))


def printed(found: Column) -> Column:
    """The smallest anchor hashes of a text as hexadecimal digits, eight for each."""
    return F.array_join(F.transform(F.slice(found, 1, PRINTED), lambda x: F.lpad(F.lower(F.hex(F.shiftright(x, 32))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two texts that lie in passages of both, from 0 to 1.

    A common anchor counts if another one has the same distance between its two places, or
    if one of the texts has no other anchor.
    """
    place = lambda x: F.shiftright(x.bitwiseAND(F.lit(0xFFFFFFFF)), 1)
    # Equal hashes become neighbours; the last bit says which text an anchor is from.
    both = F.sort_array(F.concat(a, F.transform(b, lambda x: x + 1)))
    apart = lambda x, y: F.when(x % 2 == 0, place(x) - place(y)).otherwise(place(y) - place(x))
    distance = lambda m: F.transform(F.filter(places(F.size(m) - 1), lambda i: _same_high(m[i], m[i + 1])), lambda i: apart(m[i], m[i + 1]))
    equal = lambda x, y: F.coalesce(x == y, F.lit(False))
    in_step = lambda d: F.size(F.filter(d, lambda x, i: equal(x, F.get(d, i - 1)) | equal(x, F.get(d, i + 1))))
    single = F.least(F.size(a), F.size(b)) == 1
    matched = let(F.sort_array(let(both, distance)), lambda d: F.when(single, F.size(d)).otherwise(in_step(d)))
    return let(matched, lambda n: n / (F.size(a) + F.size(b) - n))


def compared(docs: DataFrame, text: str, others: Sequence[str] = ()) -> DataFrame:
    """The documents with fingerprints of several text columns and their likeness to the first.

    Adds ``<column>_fingerprint`` for ``text`` and each of ``others``, and ``<column>_likeness``
    for each of ``others``; new columns take the place of any of the same name.  A null text
    counts as empty, and empty texts are alike.  Every row is judged by itself, so repeated rows stay.
    """
    columns = [text, *others]
    names = dict(zip(columns, unused(docs, *(f"{c}_anchors" for c in columns))))
    found = docs.withColumns({name: anchors(F.col(c)) for c, name in names.items()})
    shown = {f"{c}_fingerprint": printed(F.col(names[c])) for c in columns}
    like = {f"{c}_likeness": likeness(F.col(names[text]), F.col(names[c])) for c in others}
    return found.withColumns(shown | like).drop(*names.values())
