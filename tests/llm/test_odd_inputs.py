"""Corpus operators on texts and tables that once stopped them, and against the plain definition of their results."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from acctmend.llm import langid, packing, pii, queries, repeats, simhash, token_counts
from acctmend.llm.text import tokenizer_text
from acctmend.llm.tokens import Memory

DDL = "doc_id long, text string, lang string, source string"


def test_long_numbers_with_dots_are_no_addresses():
    for text in ("1." + "0" * 5000 + ".2.3", "1." + "9" * 5000 + ".2.3", "000.0.0.00"):
        assert [s[0] for s in pii.personal_spans(text) if s[0] == "ip"] == ([] if "9" in text else ["ip"])


def _by_pattern(text):
    """Spans by the patterns and tests that define the four kinds."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    spans = [(k, m.start(), m.end()) for k, p, good in kinds for m in re.finditer(p, text) if good(m[0])]
    return sorted(spans, key=lambda s: (s[1], [k for k, _, _ in kinds].index(s[0])))


def test_personal_spans_equal_their_definition():
    chance = random.Random(3)
    parts = ["4111 1111 1111 1111", "+1 (555) 555-0100", "10.0.0.3", "a.b@c-d.example", *"0123459.@+- ()ab%\n"]  # made-up values
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 25)))
        assert pii.personal_spans(text) == _by_pattern(text), text


def test_terms_equal_their_definition(monkeypatch):
    draw = random.Random(5)
    for alphabet in ("aB9_ -.\n\x1c\x00@", "aΣσİ²½_ \u0301日é’\x85"):
        for _ in range(3000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(12)))
            runs = ["".join(run) for is_term, run in itertools.groupby(text, str.isalnum) if is_term]
            assert pii.terms_of(text) == {run.lower() for run in runs}, text
    monkeypatch.setattr(pii, "TERM", None)  # not needed for ASCII texts
    assert pii.terms_of("Ann_Lee, ann\x1f9") == {"ann", "lee", "9"}


def test_copies_of_a_page_full_of_addresses_take_seconds(spark):
    page = " ".join(f"Person{i} p{i}@mail{i % 7}.example.com" for i in range(5000))  # made-up people
    docs = spark.createDataFrame([(i, page, "en", "s") for i in range(3)] + [(9, "Person7 wrote", "en", "s")], DDL)
    began = time.monotonic()
    found = {r.doc_id: r for r in pii.find_personal_data(docs.repartition(2)).collect()}
    assert time.monotonic() - began < 60
    assert len(found[0].spans) == 5000 and len(found[1].terms) > 4900
    # The name is in four documents, three of them with the address: that leaves 0.42 bits of doubt.
    assert [(t.start, t.end) for t in found[9].terms] == [(0, 7)]


def test_extra_columns_keep_their_values(spark):
    names = ("terms", "row_key", "_key", "_row", "_kept", "_found", "_terms", "KEPT")
    rows = [(i, f"the word {i} of ann{i}@mail.example.com stands here", "en", "s", *names) for i in range(5)]  # made up
    docs = spark.createDataFrame(rows, DDL + "".join(f", {n} string" for n in names))
    for step in (langid.with_language, simhash.one_per_group, repeats.without_repeats, pii.without_personal_data):
        kept = step(docs)
        assert kept.columns == docs.columns
        assert {tuple(r[4:]) for r in kept.collect()} == {names}


@pytest.fixture(scope="module")
def texts(spark):
    chance = random.Random(1)
    words = ["Alpha", "beta,", "é", "gamma.", "don't", "12.5%", "<|endoftext|>", "x" * 50]
    rows = [(i, " ".join(chance.choices(words, k=chance.choice([0, 5, 3000]))), "en", "s") for i in range(40)]
    return spark.createDataFrame([*rows, (77, None, None, None), rows[7], rows[7], (None, "no id", None, None)], DDL).repartition(2).cache()


def test_packed_ids_are_the_library_s_and_fill_their_sequences(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_text())
    want = sorted([*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in texts.collect())
    pieces = packing.pack(texts, tokenizer_text(), 2).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
        documents.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
    joined = []
    for parts in documents.values():  # rows repeated with one id are told apart by their starts
        copies = sum(start == 0 for start, _, _ in parts)
        assert sum(len(ids) for _, ids, _ in parts) == copies * parts[0][2]
        if copies == 1:
            joined.append([i for _, ids, _ in sorted(parts) for i in ids])
    assert all(ids in want for ids in joined) and len(joined) == 41
    padding = sum(0 if n & (n - 1) == 0 else 4096 - n for n in sequences.values())
    assert max(sequences.values()) <= 4096 and padding == 0 and len(sequences) < sum(sequences.values()) / 4096 + 30
    assert packing.pack(texts.limit(0), tokenizer_text(), 2).count() == 0


def test_token_counts_are_the_library_s(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_text())
    want = sorted((r.doc_id or -1, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in texts.collect())
    assert sorted((r.doc_id or -1, r.n_tokens) for r in token_counts.count_tokens(texts, tokenizer_text(), "v").collect()) == want


def test_a_memory_forgets_but_never_errs():
    asked = []
    memory = Memory(lambda keys: [asked.append(k) or str(k).encode() for k in keys], 10)
    chance = random.Random(2)
    for _ in range(500):
        keys = {min(int(chance.expovariate(0.2)), 99) for _ in range(chance.randint(0, 8))}
        values = memory.values(keys)
        assert all(values[k] == str(k).encode() for k in keys)
        assert len(memory._new) <= 18 and len(memory._old) <= 18
    assert 20 < len(asked) < 700


def test_fingerprints_and_groups_equal_their_definition(spark, texts):
    import xxhash

    docs = texts.where("doc_id is not null and doc_id <> 7")
    prints = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[row.doc_id] = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[o] for o in prints if (prints[o] ^ prints[d]).bit_count() <= 2) for d in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def test_personal_data_query_lists_base_spans(spark, tmp_path):
    rows = [(1, "mail ann@mail.example.com, 10.0.0.3 or +1 (555) 555-0100", "en", "s"), (2, None, None, None)]  # made up
    spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    spans = ",".join(f"{k}:{a}:{b}" for k, a, b in _by_pattern(rows[0][1]))
    assert found[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and found[1].spans == spans
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 0, 1)
    assert found[2].spans == ""
