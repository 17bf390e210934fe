"""Source divergences, source mixes and spelling variants against brute-force versions, on made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from acctmend.llm import divergence, mixing, variants

DDL = "doc_id long, text string, lang string, source string, size long, word string, _source string, bucket int, n int"
# Invented words: capitals, letters beyond ASCII, words one edit apart, doubled letters, the end mark.
VOCABULARY = (
    "balloon baloon ballon balloons salloon Balloon letters leters lettters Étoiles étoiles étoilés a I $ x$y 12 naïveté "
    "commonest comonest commonast ×÷×÷×÷× Ωmegaωω aaaaaaaa aaaaaaa aaaaaaaaa don't end-of-line"
).split()


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    weights = [200 if w in ("balloon", "letters", "commonest") else chance.randint(1, 12) for w in VOCABULARY]
    found = [(None, "balloon letters", None, None), (3, None, "en", "b"), (4, "", "fr", None), (5, "12 $ 7", "xx", "b"), (6, "alone", "xx", "a")]
    for i in range(10, 160):
        words = chance.choices(VOCABULARY, weights, k=chance.choice([0, 3, 30, 80]))
        found.append((i, chance.choice([" ", "\n", " \x0b\t"]).join(words), chance.choice(["en", "fr", None]), chance.choice(["a", "b", "B", "ü", None])))
    found += [found[-1]] * 3 + [(200, "balloon " * 3000, "en", "big")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "w", "s", 2, 3) for r in rows], DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def test_divergences_equal_exact_arithmetic_over_all_terms(docs, empty, rows):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = [t.translate(lower) for t in term.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    want = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= 10]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(n):
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n[k] for k in kept) + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for s in sources:
            pairs = [(other, sum(apart(p[s][t], p[other][t]) for t in kept)) for other in sources if other != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                want |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    got = [tuple(r) for r in divergence.source_divergences(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50
    assert divergence.source_divergences(empty).count() == 0


def test_frequencies_do_not_overflow():
    import numpy as np

    counts, total = np.array([0, 1, 10**14, 3 * 10**14]), np.array(10**15)
    assert divergence.frequencies(counts, total, 7).tolist() == [1 + 10**9 * (int(n) + 2) // (10**15 + 14) for n in counts]


def test_counting_in_small_pieces_changes_nothing(rows, monkeypatch):
    import pyarrow as pa

    columns = [pa.array([r[i] or "" for r in rows]) for i in (1, 2, 3)]
    batch = pa.RecordBatch.from_arrays(columns, ["text", "lang", "source"])

    def counted():
        total = Counter()
        for part in divergence._count(iter([batch])):
            for row in part.to_pylist():
                total[row["lang"], row["source"], row["term"], "n"] += row["n"]
                total[row["lang"], row["source"], row["term"], "docs"] += row["docs"]
        return total

    whole = counted()
    monkeypatch.setattr(divergence, "SPLIT_BYTES", 50)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 40)
    assert counted() == whole and whole["en", "big", "balloon", "n"] == 3000


def _budgets(sizes, weights=(3, 1, 2), share=1.5):
    """Targets by handing out what is above the limit until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return target | {s: 2 * sizes[s] for s in full}
        full |= above


def test_a_mix_meets_its_targets_and_repeats_itself(docs, empty, rows):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words.findall(text or ""))
    targets = _budgets(sizes)
    found = mixing.mixed(docs)
    got = found.collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((d or -1, len(words.findall(t or ""))) for d, t, _, _ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    by_target = Counter()
    for r in got:
        by_target[r.source_size, round(r.target, 6)] += r.taken
    want = {(sizes[s], round(t, 6)): t for s, t in targets.items()}
    assert by_target.keys() == want.keys()
    assert all(abs(taken - want[key]) <= 4 for key, taken in by_target.items())  # repeated rows round down
    assert sorted(map(str, mixing.mixed(docs.repartition(5)).collect())) == sorted(map(str, got))
    assert mixing.mixed(empty).count() == 0
    assert {r.taken for r in mixing.mixed(docs.where("text is null or text = ''")).collect()} == {0}


def test_a_larger_mix_takes_the_same_documents_and_more(docs):
    unique = docs.where("doc_id < 159")
    less, more = ({r.doc_id: r.taken for r in mixing.mixed(unique, share=s).collect()} for s in (0.3, 0.6))
    assert all(more[d] >= n for d, n in less.items()) and sum(more.values()) > sum(less.values())


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def test_variants_equal_trying_every_edit(spark, docs, empty, rows):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(text or "" for _, text, _, _ in rows))
    counts = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert dict(map(tuple, variants.frequent_words(docs).collect())) == counts
    # A chain of forms, each ten times as common, and ties.
    counts |= {"chained": 2, "chainey": 30, "chainex": 30, "chainez": 400, "thainez": 5000, "thainezz": 60000}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    letters, form, want = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near = _edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        want[word] = [form[word], None, n, len(near), counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        want[word][1] = root
    assert {r[0]: list(r[1:]) for r in variants.spelling_variants(words).collect()} == want
    assert want["chainez"][1] == "thainezz"
    assert variants.spelling_variants(variants.frequent_words(empty)).count() == 0


def test_rotations_are_not_grouped_before_they_are_dealt_out(spark, monkeypatch, capsys):
    monkeypatch.setattr(variants, "WORDS_PER_TASK", 2)
    words = spark.createDataFrame([(None, 9), ("", 5), ("a", 70), ("ab", 7), ("abb", 1), ("xyz", 4)], "word string, n long")
    variants.near_words(words).explain()
    plan = capsys.readouterr().out
    assert "partial_collect_list" not in plan and "hashpartitioning(word" in plan and ", 4), REPARTITION_BY_NUM" in plan, plan
    want = [("", "a", "a", 5, 1, 70), ("a", None, "a", 70, 2, None), ("ab", "a", "a", 7, 2, 70), ("abb", None, "abb", 1, 1, None)]
    want += [("xyz", None, "xyz", 4, 0, None), (None, None, None, 9, 0, None)]
    assert sorted(map(tuple, variants.spelling_variants(words).collect()), key=lambda row: (row[0] is None, row[0])) == want


def test_words_are_counted_in_spark_memory(docs, capsys):
    variants.frequent_words(docs).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Arrow" not in plan and "Python" not in plan
