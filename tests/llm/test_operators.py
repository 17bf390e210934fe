"""The corpus operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import functools
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from acctmend.llm import bpe, ctw, langid, packing, pii, quality, queries, repeats, simhash, syncmers, token_counts, tokens
from acctmend.llm.graph import components
from acctmend.llm.text import in_fold, tokenizer_text
from acctmend.sources.fs import shared_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long, part long, sketch string"
PASSAGE = " ".join(f"w{i}" for i in range(40))
# Made-up texts: empty, null, one word, copies, odd white space, repeats inside and across documents, invented personal data.
TEXTS = [
    None, "", " \n\t ", "one", "a b", PASSAGE, f"x {PASSAGE} y", PASSAGE, f"{PASSAGE} {PASSAGE}", "to " * 90, "la la\nla la\nla la\n",
    "Write to Ann Lee ann@mail.example.com or +1 (555) 555-0100 now, from 10.0.0.300 or 10.0.0.3 with 4111 1111 1111 1111.",
    "É ô\x1cü <|endoftext|> don't İ ΣΑΣ 日本語 12.5%", "Z" * 3000, "# * $ % & | < >",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or ""), 7, "extra") for i, t in enumerate(TEXTS)]
    rows += [(None, "no id here", "en", None, 10, 7, None), (5, PASSAGE, "en", "s", None, 7, None)]
    return spark.createDataFrame(rows, DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def listed(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_encoding_equals_the_library_and_decodes(docs, empty):
    from tokenizers import Tokenizer

    content = tokenizer_text()
    library = Tokenizer.from_str(content)
    for row in bpe.encode_and_decode(docs, content).join(docs, "doc_id").collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert bytes(row["decoded"]).decode() == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, content).count() == 0


def test_words_encoded_together_equal_words_encoded_alone():
    encoder = bpe.BytePairEncoder(tokenizer_text())
    # Made-up words: capitals whose small form depends on what follows or has two parts, special tokens, digits.
    plain, odd = ["Heated", "ΑΣ", "été", "日本語", "thinghable", "heated"], ["İx", "don't", "<|endoftext|>", "a1", "Z" * 3000, "ΣΑΣ"]
    for words in (plain, odd, plain + odd, []):
        assert encoder.encode_each(words) == [encoder.encode(word) for word in words]


def test_ids_of_a_column_equal_the_library(monkeypatch):
    from tokenizers import Tokenizer

    # Made-up texts: white space at both ends, accents, special tokens, a broken character, marks without a word.
    texts = ["", " ", " The the, THE. ", "Été été. E\u0301te", "<|endoftext|> <|EndOfText|>", "a1,b.. ... ,", "İstanbul ΑΣ. ß", "x\u00a0y don't", "word " * 50]
    raw = [*[text.encode() for text in texts], b"caf\xc3 ok"]
    library = Tokenizer.from_str(tokenizer_text())
    expected = [library.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids for text in raw]
    monkeypatch.setattr(tokens, "TOGETHER", 20)
    monkeypatch.setattr(tokens, "KEPT_ROWS", 3)
    for column in (pa.array(raw), pa.array(raw, pa.large_binary()), pa.array([b"cut off", *raw]).slice(1)):
        found = tokens.ids_of_texts(tokenizer_text(), column)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert list(tokens.ids_of_texts(tokenizer_text(), pa.array([], pa.binary()))) == []


def test_token_totals_follow_signed_batches_and_ignore_repeats(spark, docs):
    state = shared_work_dir(spark, "totals-test")
    ledger = token_counts.count_tokens(docs, tokenizer_text(), "v1").cache()
    total = lambda: tuple(token_counts.totals(spark, state).agg(F.sum("n_docs"), F.sum("n_tokens")).first())
    assert token_counts.totals(spark, state).count() == 0
    assert token_counts.commit(spark, state, "load", token_counts.inserted(ledger))
    n, tokens = total()
    assert n == docs.count()
    assert not token_counts.commit(spark, state, "load", token_counts.inserted(ledger))
    assert total() == (n, tokens)
    old = ledger.where("doc_id = 6")
    token_counts.commit(spark, state, "revise", token_counts.revised(old, old.withColumn("n_tokens", F.col("n_tokens") + 5)))
    assert total() == (n, tokens + 5)
    token_counts.commit(spark, state, "delete", token_counts.deleted(ledger.where("doc_id = 3")))
    assert total()[0] == n - 1


@pytest.mark.parametrize("limits", [(64, 3, 64), (64, 8, 20)])
def test_packing_places_every_id_once_within_all_limits(spark, limits):
    rows = [(i, "word " * n) for i, n in enumerate([0, 1, 2, 3, 200, 63, 64, 65, 5, 5, 5, 5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    half = lambda ids: np.arange(len(ids)) % 2  # every other id bears loss
    pieces = packing.pack(docs, tokenizer_text(), 2, loss_mask=half, limits=limits).toPandas()
    for _, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == own["doc_tokens"].iloc[0]
        assert np.frombuffer(b"".join(own["ids"]), "<u4")[-1] == 2
    for _, sequence in pieces.groupby("sequence_id"):
        total = sequence["length"].sum()
        assert total & (total - 1) == 0 and total <= limits[0]
        assert len(sequence) <= limits[1] and sequence["loss_tokens"].sum() <= limits[2]


def test_repeated_passages_equal_brute_force(docs, empty):
    texts = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = []
    for doc_id, words in texts:
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert listed(repeats.repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept")) == sorted(expected, key=str)
    assert repeats.repeated_passages(empty).count() == 0


def test_window_symbols_are_the_same_in_every_copy():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 9, 60).astype(np.uint64)
    names = np.concatenate([rng.integers(0, 9, 30).astype(np.uint64), shared, rng.integers(0, 9, 31).astype(np.uint64), shared])
    found, first, last = repeats.symbols(names, np.zeros(len(names), int))
    inside = [{(n, a - s) for n, a, b in zip(found, first, last) if a >= s and b < s + 60} for s in (30, 121)]
    assert inside[0] == inside[1] and inside[0]


def test_near_copies_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(3)
    values = {int(v) for v in rng.integers(-(2**62), 2**62, 40)}
    for v in list(values):
        for _ in range(3):
            v ^= 1 << int(rng.integers(0, 62))
            values.add(v)
    links = {(a, b) for a, b in itertools.combinations(sorted(values), 2) if bin((a ^ b) & (2**64 - 1)).count("1") <= 2}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    assert {tuple(r) for r in simhash.near_pairs(prints).collect()} == links

    def groups(pairs):
        root = {}
        find = lambda x: x if root.get(x, x) == x else find(root[x])
        for a, b in pairs:
            low, high = sorted((find(a), find(b)))
            root[high] = low
        return {v: find(v) for pair in pairs for v in pair}

    found = components(simhash.near_pairs(prints), shared_work_dir(spark, "links-test"))
    assert {r["node"]: r["root"] for r in found.collect()} == groups(links)
    simhash.CROWD, before = 0, simhash.CROWD  # all fingerprints take the way of crowded halves
    try:
        crowded = components(simhash.near_pairs(prints), shared_work_dir(spark, "links-test"))
        roots = {r["node"]: r["root"] for r in crowded.collect()}
    finally:
        simhash.CROWD = before
    assert all((roots[a] == roots[b]) == (groups(links)[a] == groups(links)[b]) for a in groups(links) for b in groups(links))
    assert simhash.near_copies(empty).count() == 0
    assert simhash.one_per_group(docs).columns == docs.columns


def test_looked_up_fingerprints_are_not_sent_to_every_machine(spark, capsys):
    path = shared_work_dir(spark, "prints-test")
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(path)
    simhash.near_pairs(spark.read.parquet(path)).explain()
    inner = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "Inner" in line]
    assert len(inner) == 1 and "SortMergeJoin" in inner[0]


def test_fingerprints_are_not_collected_by_the_driver(spark, docs, capsys):
    simhash.near_copies(docs).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [fp#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_near_copies_are_dropped_by_row(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, c.upper()), (1, b), (4, None), (None, "")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(map(tuple, kept.collect())) == {(1, a), (1, b), (3, c.upper()), (4, None)}
    assert kept.count() == 4


def test_personal_data_and_terms_that_reveal_it(spark, docs, empty):
    found = {text[a:b]: kind for text in TEXTS if text for kind, a, b in pii.personal_spans(text)}
    assert found == {"ann@mail.example.com": "email", "+1 (555) 555-0100": "phone", "10.0.0.3": "ip", "4111 1111 1111 1111": "card"}
    # An invented name that stands by one address in differing sentences, and nowhere else.
    rows = [(i, f"{a} zorblax {b} zor@mail.example.com {c}") for i, (a, b, c) in enumerate(["abc", "def", "ghi", "jkl"])]
    rows += [(9, "a b c d e f g h i j k l at from")]
    cleaned = pii.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, cleaned.collect()))[0] == "a [term] b [email] c"
    # The same invented name far from the address, and in a document without it.
    far = " ".join(f"w{i}" for i in range(200))
    rows = [(i, f"{a} zorblax {b} zor@mail.example.com {c} {far} Zorblax") for i, (a, b, c) in enumerate(["abc", "def", "ghi", "jkl"])]
    rows += [(8, "m Zorblax n"), *((i, far) for i in range(10, 20))]
    cleaned = dict(map(tuple, pii.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert cleaned[0] == f"a [term] b [email] c {far} [term]"
    assert cleaned[8] == "m [term] n"
    # An invented contact line, copied unchanged, with the name nine words from the address.
    title = "head of sales for the whole northern region"
    rows = [(i, f"Quorvex {title} quo@mail.example.com") for i in range(4)] + [(i, title) for i in range(4, 9)]
    cleaned = dict(map(tuple, pii.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert [cleaned[i] for i in range(9)] == [f"[term] {title} [email]"] * 4 + [title] * 5
    # Rows that are equal in id and text count as often as they stand there.
    rows = [(None, f"Quorvex {title} quo@mail.example.com")] * 4 + [(None, title)] * 5
    cleaned = pii.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r["text"] for r in cleaned.collect()) == {f"[term] {title} [email]": 4, title: 5}
    assert pii.without_personal_data(docs).count() == docs.count()
    assert pii.find_personal_data(empty).count() == 0


def test_quality_measures_equal_brute_force(docs, empty):
    for row in quality.judged(docs, show=list(quality.MEASURES)).collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)]
        n, chars, symbols, doubled, repeated = expected
        capitals = len(re.findall("[A-Z]", text))
        assert [row[m] for m in quality.MEASURES] == [*expected, capitals]
        broken = [n < 10, 100 * repeated > 20 * n, doubled > 3 and 20 * doubled > n, 10 * symbols > n, not 3 * n <= chars <= 10 * n, 2 * capitals > chars]
        names = [name for name, b in zip(quality.RULES, broken) if b]
        assert row["rejected_by"] in (names or [None])
    assert quality.judged(empty).count() == 0


def test_rules_run_only_on_documents_still_kept(spark):
    texts = spark.createDataFrame([("short",), ("long enough",), (None,)], "text string")
    # The second rule stops the job where it meets a text that the first has rejected.
    short = ~F.coalesce(F.length("text") > 6, F.lit(False))
    rules = {"short": short, "strict": F.when(short, F.raise_error(F.lit("looked at a rejected text"))).otherwise(F.lit(False)).cast("boolean")}
    found = quality.cascade(texts, rules, ["short", "strict"])
    assert Counter(r["rejected_by"] for r in found.collect()) == {"short": 2, None: 1}
    with pytest.raises(Exception, match="looked at a rejected text"):
        quality.cascade(texts, rules, ["strict", "short"]).collect()


def test_rules_are_tried_on_a_sample_taken_without_a_shuffle(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 30)
    monkeypatch.setattr(quality, "cascade_order", lambda sample, rules: taken.append((sample.count(), sample.rdd.toDebugString().decode())) or list(rules))
    texts = spark.range(0, 100, 1, 4).select(F.when(F.col("id") % 9 > 0, F.col("id").cast("string")).alias("text"))
    assert quality.judged(texts).where("rejected_by is not null").count() == 100
    ((rows, lineage),) = taken
    assert rows == 30 and "Shuffle" not in lineage, lineage


def test_rules_are_ordered_by_rejections_per_second(spark):
    texts = spark.range(400).select(F.repeat(F.lit("a b "), 500).alias("text"), "id").persist()
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(4000)), F.lit(0), lambda a, x: F.hash(a, x, "text")) == 0
    rules = {"slow": slow | (F.col("id") < 200), "none": F.col("id") < 0, "fast": F.col("id") < 200}
    assert quality.cascade_order(texts, rules) == ["fast", "slow", "none"]


def _anchors(text):
    """First place of each closed syncmer of three words, by its hash."""
    folded = lambda values: functools.reduce(lambda seed, v: xxhash.xxh64_intdigest(v, seed), values, 42)
    h = [xxhash.xxh64_digest(w.encode(), 42)[::-1] for w in WORD.findall(text or "")]
    signed = [int.from_bytes(x, "little", signed=True) for x in h]
    if len(h) <= 3:
        return {folded(h) >> 33: 0}
    chosen = [i for i in range(len(h) - 2) if min(signed[i], signed[i + 2]) <= signed[i + 1]]
    return {folded(h[i : i + 3]) >> 33: i for i in reversed(chosen)}


def _likeness(a, b):
    distances = Counter(a[h] - b[h] for h in a.keys() & b.keys())
    alone = min(len(a), len(b)) == 1
    matched = sum(n for n in distances.values() if n > 1 or alone)
    return matched / (len(a) + len(b) - matched)


def test_fingerprints_match_by_position(spark, empty):
    words = [f"w{i * i % 61}" for i in range(400)]
    long = " ".join(words)
    texts = [*TEXTS, long, " ".join(words[150:]), " ".join([*words[:200], "new", *words[200:]]), " ".join(reversed(words))]
    texts += [f"{' '.join(f'a{i}' for i in range(3000))} {PASSAGE}", f"{PASSAGE} {' '.join(f'b{i}' for i in range(3000))}"]
    pairs = [(a, b, "x") for a in texts for b in texts]
    frame = spark.createDataFrame([*pairs, pairs[0]], "text string, other string, _text_anchors string")
    found = syncmers.compared(frame, "text", ["other"]).collect()
    assert len(found) == len(pairs) + 1 and {r["_text_anchors"] for r in found} == {"x"}
    anchors = {text: _anchors(text) for text in texts}
    for row in found:
        a, b = anchors[row["text"]], anchors[row["other"]]
        assert row["text_fingerprint"] == "".join(f"{h:08x}" for h in sorted(a)[: syncmers.PRINTED])
        assert row["other_likeness"] == pytest.approx(_likeness(a, b))
        assert row["text"] != row["other"] or row["other_likeness"] == 1
    # A passage of 40 words is found between two texts of 3,000.
    assert _likeness(*(anchors[t] for t in texts[-2:])) > 0
    assert syncmers.compared(empty, "text", ["lang"]).count() == 0


def test_texts_of_three_words_are_compared(spark):
    texts = [f"{a} {b} {c}" for a, b, c in itertools.permutations(["one", "two", "three"])]
    found = syncmers.compared(spark.createDataFrame([(a, b) for a in texts for b in texts], "text string, other string"), "text", ["other"])
    for row in found.collect():
        assert len(row["text_fingerprint"]) == 8
        assert row["other_likeness"] == (row["text"] == row["other"])


def test_languages_of_held_out_documents(spark, medium, docs, empty):
    labelled = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, medium).where("held_out").join(labelled, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    assert langid.learn_profiles(empty) == {}
    assert langid.with_language(docs).where("text is null or trim(text) = ''").count() == 0


def test_text_probabilities(spark, docs, empty):
    scores = {r["doc_id"]: r for r in ctw.text_scores(docs.dropDuplicates(["doc_id"]), in_fold(2, of=7)).collect()}
    training = [r["text"] or "" for r in docs.dropDuplicates(["doc_id"]).where(~in_fold(2, of=7)).collect()]
    counts = Counter(w for t in training for w in [*t.encode().lower().split(), b"\n"])
    n, v = sum(counts.values()), len(counts)
    for doc_id, row in scores.items():
        text = "no id here" if doc_id is None else TEXTS[doc_id] or ""
        tokens = [*text.encode().lower().split(), b"\n"]
        assert row["train_tokens"] == n and row["n_known"] == sum(t in counts for t in tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert row["score"] < 0
    assert ctw.text_scores(empty, in_fold(2, of=7)).count() == 0


def test_probabilities_of_the_next_byte_sum_to_one():
    keys, counts = np.unique(ctw.grams(b"the cat sat on the mat and the rat ate that".split()), return_counts=True)
    sums: dict[int, np.ndarray] = {}
    for bit in range(8):
        node = ctw.lower_nodes(keys, counts, bit)[-1]
        for key, row in zip(node.keys, np.c_[node.all - node.ones, node.ones, node.log_weighted]):
            up = int(((key >> np.uint64(16)) << np.uint64(8)) | (key & np.uint64(255)))
            sums[up] = sums.get(up, 0) + row
    upper = ctw.upper_nodes([(k, *v) for k, v in sums.items()])
    for context in (keys[0], keys[-1], np.uint64(12345) << np.uint64(8)):
        asked = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (10 ** ctw.log10_probability(asked, keys, counts, upper)).sum() == pytest.approx(1)


def test_pipeline_keeps_columns_and_clean_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    work = shared_work_dir(spark, "pipeline-test")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, small), f"{work}/{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert before * 0.8 < docs.count() <= before
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.STAGES[-1][1](spark, docs, small).count() >= docs.count()
