"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

Byte-pair encoding joins the pair with the earliest merge rule again and again.
The same tokens follow from one pass over a word: take the longest vocabulary
entry that starts here (found in a trie), keep it if it is *compatible* with the token before it,
else try the next shorter entry, else take back the token before.  Two neighbours are
compatible if the merge rules, run on their joined text, give back just these
two.  Each place fails at most once, so the time is linear in the word's length.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from acctmend.llm.text import per_row, utf8
from acctmend.llm.tokens import JOINED, StemIds, WordIds, packed_ids

#: Remembered answers about neighbouring tokens; beyond that a worker starts afresh.
KEPT_PAIRS = 500_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BytePairEncoder:
    """Encoder and decoder for a ``tokenizers`` file with word ends and dropped white space.

    Inside, tokens are numbered by age: the basic symbols first, then one token per merge rule.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model, vocab = spec["model"], spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a + b for a, b in merges}
        names = [t for t in vocab if t not in made] + [a + b for a, b in merges]
        age = {name: i for i, name in enumerate(names)}
        self._basic = len(vocab) - len(made)
        self._ids = [vocab[name] for name in names]
        self._halves = [(0, 0)] * self._basic + [(age[a], age[b]) for a, b in merges]
        self._joined = {pair: self._basic + i for i, pair in enumerate(self._halves[self._basic :])}
        spelled = [chr(i + 1) for i in range(self._basic)]
        for a, b in self._halves[self._basic :]:
            spelled.append(spelled[a] + spelled[b])
        self._length = [len(s) for s in spelled]
        by_spelling = {s: i for i, s in enumerate(spelled)}
        self._shorter = [next((by_spelling[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in by_spelling), -1) for s in spelled]
        self._most = max(self._length)
        self._starts_of_tokens = ahocorasick.Automaton()
        self._longest: dict[str, int] = {}
        for s in spelled:
            self._starts_of_tokens.add_word(s, 0)
            token = -1
            for k in range(1, len(s) + 1):
                token = self._longest[s[:k]] = by_spelling.get(s[:k], token)
        self._compatible: dict[tuple[int, int], bool] = {}

        self._end = model.get("end_of_word_suffix") or ""
        letters = _byte_letters()
        self._inner = [spelled[age[c]] if c in age else "" for c in letters]
        self._last = [spelled[age[c + self._end]] if c + self._end in age else "" for c in letters]

        self._steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        strings = dict.fromkeys(range(max([*vocab.values(), *self.special.values()]) + 1), "")
        strings |= {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        pieces = [(strings[i] + " ").encode() for i in range(len(strings))]
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._sizes = np.array([len(p) for p in pieces])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives back the two tokens.

        Takes both apart from the youngest merge back, watching the two symbols at the
        border: a rule that joins them before either was used up (the left one first,
        where the same rule does both) would have crossed the border.
        """
        key = (left, right)
        if (known := self._compatible.get(key)) is not None:
            return known
        left_used = right_used = len(self._ids)
        while True:
            join = self._joined.get((left, right))
            if join is not None and join < left_used and join <= right_used:
                answer = False
                break
            if left < self._basic and right < self._basic:
                answer = True
                break
            if left > right:
                left_used, left = left, self._halves[left][1]
            else:
                right_used, right = right, self._halves[right][0]
        if len(self._compatible) > KEPT_PAIRS:
            self._compatible.clear()
        self._compatible[key] = answer
        return answer

    def _encode_word(self, word: str) -> list[int]:
        raw = word.encode()
        symbols = "".join(map(self._inner.__getitem__, raw[:-1])) + self._last[raw[-1]]
        n, length, most = len(symbols), self._length, self._most
        known, longest, reach = self._compatible.get, self._longest, self._starts_of_tokens.longest_prefix
        failed = bytearray(n + 1)
        out: list[int] = []
        place, token = 0, -1
        while place < n:
            if token < 0:
                rest = symbols[place : place + most]
                token = longest[rest[: reach(rest)]]
            end = place + length[token]
            if failed[end]:
                fits = False
            elif not out:
                fits = True
            elif (fits := known((out[-1], token))) is None:
                fits = self.compatible(out[-1], token)
            if fits:
                out.append(token)
                place, token = end, -1
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:
                failed[place] = 1
                token = out.pop()
                place -= length[token]
        return [self._ids[t] for t in out]

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower() if "Lowercase" in self._steps else text
        if "NFC" in self._steps:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" not in self._steps:
            return text
        # Only a capital sigma is lower-cased by what stands around it.
        return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the names of special tokens in it become those tokens."""
        ids: list[int] = []
        for part in self._apart.split(text) if self._apart else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in self._words.findall(self._normal(part)):
                    ids += self._encode_word(word)
        return ids

    def encode_each(self, words: Sequence[str]) -> list[list[int]]:
        """Ids of several words without white space; those made of letters are split as one text.

        Each of them gives at least one part, so as many parts as words mean one for each.
        """
        plain = [word for word in words if word.isalpha()]
        text = " ".join(plain)
        parts = [] if self._apart and self._apart.search(text) else self._words.findall(self._normal(text))
        known = dict(zip(plain, map(self._encode_word, parts))) if len(parts) == len(plain) else {}
        return [known[word] if word in known else self.encode(word) for word in words]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' text, joined by spaces, gathered from the offset table in one step."""
        if not len(ids):
            return b""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._bytes[places[:-1]].tobytes()


@lru_cache(maxsize=2)
def encoder(content: str) -> tuple[BytePairEncoder, WordIds]:
    """The encoder of a tokenizer file and its per-word memory, made once per worker."""
    bpe = BytePairEncoder(content)
    encode = lambda words: [packed_ids(ids) for part in batched(words, JOINED) for ids in bpe.encode_each(part)]
    if not StemIds.takes_words_apart(bpe.encode):
        return bpe, WordIds(encode)
    return bpe, WordIds(StemIds(encode), ignores_case=all("<" in name for name in bpe.special))


CODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def encode_and_decode(docs: DataFrame, content: str) -> DataFrame:
    """Ids of every text, and the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (UTF-8), one row per input row.  A null text is
    encoded as an empty one: no ids.  ``content`` is the text of a tokenizer file.
    """

    def code(doc_id, text):
        bpe, word_ids = encoder(content)
        ids = word_ids(text)
        return {"doc_id": doc_id, "n_tokens": len(ids) // 4, "ids": ids, "decoded": bpe.decode(np.frombuffer(ids, "<u4"))}

    rows = docs.select("doc_id", utf8().alias("text"))
    return rows.mapInArrow(per_row(code, CODED, rows=200), "doc_id long, n_tokens long, ids binary, decoded binary")
