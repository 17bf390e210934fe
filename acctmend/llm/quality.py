"""Quality rules run as a short-circuit cascade, with SQL functions only.

A document is kept if it breaks no rule, so the order of the rules changes only
the cost.  Each rule measures the text itself.  A sample of documents shows how
long that takes and how many documents it rejects; the rules then run by
rejections per second, and nothing more is measured in a document that has
broken one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctmend.llm.columns import let, places, total, words
from acctmend.llm.text import unused

#: Documents that cost and selectivity are estimated on; they decide only the order of rules.
SAMPLE_ROWS = 2_000
#: Times that each rule runs on the sample; the fastest counts.
TRIALS = 3
WINDOW = 5

def repeated_words(found: Column) -> Column:
    """Words in runs of ``WINDOW`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes.  Where some repeat, their places are sorted by
    hash, so that equal runs are neighbours and a text takes n log n steps.
    """

    def covered(h: Column) -> Column:
        # A sorted entry holds the hash's high bits and, in the low ones, the run's place.
        below = let(F.size(h), lambda n: F.pow(F.lit(2), F.length(F.bin(n))).cast("long") - 1)

        def by_hash(mask: Column) -> Column:
            entries = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

            def repeats(s: Column) -> Column:
                run = lambda entry: F.get(h, entry.bitwiseAND(mask).cast("int"))
                same = lambda a, b: F.coalesce(run(a) == run(b), F.lit(False))
                twice = F.filter(s, lambda e, k: same(e, F.get(s, k - 1)) | same(e, F.get(s, k + 1)))
                starts = F.sort_array(F.transform(twice, lambda e: e.bitwiseAND(mask)))
                width = F.lit(WINDOW).cast("long")
                new_words = lambda p: F.transform(p, lambda x, k: F.least(width, x - F.coalesce(F.get(p, k - 1), -width)))
                return let(starts, lambda p: total(new_words(p)))

            return let(entries, repeats)

        return let(below, by_hash)

    runs = F.transform(places(F.size(found) - WINDOW + 1), lambda i: F.xxhash64(*[found[i + k] for k in range(WINDOW)]))
    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


#: What can be measured in a text, from its words and the text itself: words, code points in
#: words, characters of ``#*$%&|<>``, lines with a word that equal an earlier line, words in
#: repeated runs, and letters A to Z.  A null text has none of any.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda found, text: F.size(found),
    "word_chars": lambda found, text: F.length(F.array_join(found, "")),
    "n_symbols": lambda found, text: F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
    "n_dup_lines": lambda found, text: _repeated_lines(text),
    "n_repeat_words": lambda found, text: let(found, repeated_words),
    "n_capitals": lambda found, text: F.length(F.regexp_replace(text, "[^A-Z]+", "")),
}

#: A rule gets a function from names of measures to their columns and says when a document breaks it.
Rule = Callable[[Callable[[str], Column]], Column]
RULES: dict[str, Rule] = {
    "few_words": lambda m: m("n_words") < 10,
    "repeated_words": lambda m: 100 * m("n_repeat_words") > 20 * m("n_words"),
    "repeated_lines": lambda m: (m("n_dup_lines") > 3) & (20 * m("n_dup_lines") > m("n_words")),
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word_length": lambda m: ~m("word_chars").between(3 * m("n_words"), 10 * m("n_words")),
    "capitals": lambda m: 2 * m("n_capitals") > m("word_chars"),
}


def _measure(found: str) -> Callable[[str], Column]:
    """Measures of ``text``, whose words are in the column ``found``; each is computed where it is used."""
    return lambda name: MEASURES[name](F.col(found), F.coalesce("text", F.lit(""))).cast("long")


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on a sample, best first; of those that reject none, the fastest."""

    def run(broken: Column) -> tuple[float, int]:
        counted, seconds = sample.agg(F.count_if(broken)), []
        for _ in range(TRIALS):
            began = time.perf_counter()
            rejected = counted.first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds), rejected

    idle, _ = run(F.col("text").isNull())
    rank = {}
    for name, broken in rules.items():
        seconds, rejected = run(broken)
        cost = max(seconds - idle, 0.001)
        rank[name] = (-rejected / cost, cost)
    return sorted(rules, key=rank.__getitem__)


def cascade(docs: DataFrame, rules: dict[str, Column], order: list[str], **shown: Column) -> DataFrame:
    """The documents with ``rejected_by``, the first rule in ``order`` that each breaks, or null.

    Rules after that one are not computed.  A rule whose condition is null counts as kept.
    Columns ``shown`` are added in the same step, so that rules can use their values.
    """
    chain = F.when(rules[order[0]], F.lit(order[0]))
    for name in order[1:]:
        chain = chain.when(rules[name], F.lit(name))
    return docs.withColumns(shown | {"rejected_by": chain})


def judged(docs: DataFrame, rules: dict[str, Rule] = RULES, show: Sequence[str] = ()) -> DataFrame:
    """The documents with ``rejected_by``: a rule that each breaks, or null for those to keep.

    The measures named in ``show`` are added too, which means taking them in every document.
    New columns take the place of any of the same name.

    Where a document breaks several rules, the one named can differ between runs, as their
    order comes from timings; whether one is named cannot.
    """
    (found,) = unused(docs, "words")
    split = docs.withColumn(found, words(F.col("text")))
    broken = {name: rule(_measure(found)) for name, rule in rules.items()}
    # One task reads the sample and stops at its last row; a limit over many tasks sends so many rows from each of them.
    sample = split.select("text", found).coalesce(1).limit(SAMPLE_ROWS).persist()
    sample.count()
    order = cascade_order(sample, broken)
    sample.unpersist()
    return cascade(split, broken, order, **{name: _measure(found)(name) for name in show}).drop(found)
