"""Token ids of whole texts, encoding a word again only when it has not been seen for long."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched
from string import ascii_lowercase
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acctmend.llm.text import release_memory

#: Words whose ids are kept in each half of a memory, some 200 bytes each.
KEPT_WORDS = 100_000
#: The same for words without their punctuation, which cost most to encode.
KEPT_STEMS = 300_000
#: Stems handed to the library in one call; what it returns is far larger than the ids.
ENCODED_AT_ONCE = 2_000
#: Plain words handed to it as one text, which costs half as much as one by one.
JOINED = 200


class Memory[K]:
    """The values of keys, each computed when first asked for and forgotten when long unused.

    When ``limit`` keys are new, they become the old half, and the old half before is dropped;
    a key that is found there becomes new again.
    """

    def __init__(self, compute: Callable[[list[K]], Iterable[bytes]], limit: int):
        self._compute, self._limit = compute, limit
        self._new: dict[K, bytes] = {}
        self._old: dict[K, bytes] = {}

    def values(self, keys: set[K]) -> dict[K, bytes]:
        """A table with the values of ``keys``, good until the next call."""
        missing = keys.difference(self._new)
        if missing and len(self._new) > self._limit:
            self._new, self._old, missing = {}, self._new, keys
        unknown = missing.difference(self._old)
        found = missing.difference(unknown)
        self._new.update(zip(found, map(self._old.__getitem__, found)))
        self._new.update(zip(unknown, self._compute(list(unknown))))
        return self._new


class WordIds:
    """Ids of a text as the joined ids of its words.

    This is exact for a tokenizer that never joins across white space.
    ``encode`` maps distinct words to their ids as little-endian 32-bit bytes.  With
    ``ignores_case``, A-Z are lower-cased first, except in a text with ``<``, which may name
    a special token.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], ignores_case: bool = False):
        self._ignores_case = ignores_case
        self._ids = Memory(lambda words: encode([w.decode("utf-8", "replace") for w in words]), KEPT_WORDS)

    def each(self, texts: list[bytes]) -> list[bytes]:
        """The ids of several texts, whose new words are encoded together."""
        split = [(text.lower() if self._ignores_case and b"<" not in text else text).split() for text in texts]
        ids = self._ids.values(set().union(*split))
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def __call__(self, text: bytes) -> bytes:
        return self.each([text])[0]


#: Bytes of text that are encoded together.
TOGETHER = 4 << 20
#: Stems that a ``StemTable`` keeps, some 30 bytes each.
KEPT_ROWS = 500_000
#: Seconds without a text to encode after which a Python worker gives the memory back.
IDLE_SECONDS = 5
_forgetting: Timer | None = None


def _forget() -> None:
    """Drops the tokenizer and its words."""
    library_ids.cache_clear()
    _stem_table.cache_clear()
    release_memory()


class StemTable:
    """Ids of a column of texts, from a table of word stems and their ids.

    Arrow splits the texts and looks the words up, so Python only sees stems that are new.
    Stems are taken apart as in ``StemIds``.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._stems, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self._marks = pa.array([b"", *encode([".", ","])], pa.binary())

    def _ids_of(self, stems: pa.Array) -> pa.Array:
        at = pc.index_in(stems, self._stems)
        if at.null_count:
            if len(self._stems) > KEPT_ROWS:
                self._stems, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
                at = pc.index_in(stems, self._stems)
            new = stems.filter(at.is_null()).unique()
            ids = pa.array(self._encode([stem.decode("utf-8", "replace") for stem in new.view(pa.binary()).to_pylist()]), pa.binary())
            self._stems, self._ids = pa.concat_arrays([self._stems, new]), pa.concat_arrays([self._ids, ids])
            at = pc.index_in(stems, self._stems)
        return self._ids.take(at)

    def each(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column of bytes."""
        split = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        plain = pc.match_substring_regex(words, r"^\p{L}+[.,]?$")
        stems = pc.if_else(plain, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words)
        mark = pc.if_else(plain, pc.add(pc.cast(pc.ends_with(words, "."), "int8"), pc.multiply(pc.cast(pc.ends_with(words, ","), "int8"), 2)), 0)
        ids = pc.binary_join_element_wise(self._ids_of(stems), self._marks.take(mark), b"").take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], "<i4")
        ends = places[np.cumsum(split.value_lengths().to_numpy())].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        for start, end in zip([0, *ends], ends):
            yield joined[start:end].tobytes()


@lru_cache(maxsize=1)
def _stem_table(content: str) -> StemTable | None:
    encode = _stem_encoder(content)
    return encode and StemTable(encode)


def ids_of_texts(content: str, texts: pa.Array) -> Iterator[bytes]:
    """The ids of each text of an Arrow column of bytes, as ``library_ids`` gives them."""
    global _forgetting
    if _forgetting:
        _forgetting.cancel()
    table = _stem_table(content)
    try:
        if table is None:
            yield from map(library_ids(content), (text.as_py() for text in texts))
            return
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from table.each(texts.slice(start, end - start))
    finally:
        _forgetting = Timer(IDLE_SECONDS, _forget)
        _forgetting.daemon = True
        _forgetting.start()


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextIds:
    """Ids of whole texts, for a tokenizer whose words cannot be told apart by white space."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, text: bytes) -> bytes:
        return packed_ids(self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def each(self, texts: list[bytes]) -> list[bytes]:
        return list(map(self, texts))


class StemIds:
    """Ids of words, each taken apart into a lower-cased stem and a full stop or comma.

    Many words differ in these alone, so stems are encoded less often.  Only for a tokenizer
    that ``takes_words_apart``.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._ids = Memory(encode, KEPT_STEMS)

    @staticmethod
    def takes_words_apart(ids: Callable[[str], list[int]]) -> bool:
        return ids("Ab  cd\ne, fg. hé.") == [i for part in ("ab", "cd", "e", ",", "fg", ".", "hé", ".") for i in ids(part)]

    @staticmethod
    def _apart(word: str) -> tuple[str, str]:
        if word.isascii():
            if word.isalpha():
                return word.lower(), ""
            if word[-1] in ".," and word[:-1].isalpha():
                return word[:-1].lower(), word[-1]
        return word, ""

    def __call__(self, words: list[str]) -> list[bytes]:
        apart = list(map(self._apart, words))
        ids = self._ids.values({part for pair in apart for part in pair})
        return [ids[stem] + ids[mark] for stem, mark in apart]


def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _keeps_small_letters(tokenizer) -> bool:
    """Whether a word of a-z reaches the tokenizer's model whole and unchanged."""
    normal, cut = tokenizer.normalizer, tokenizer.pre_tokenizer
    same = normal is None or normal.normalize_str(ascii_lowercase) == ascii_lowercase
    whole = cut is None or [part for part, _ in cut.pre_tokenize_str(ascii_lowercase)] == [ascii_lowercase]
    return same and whole and not any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values())


def _stem_encoder(content: str) -> Callable[[list[str]], list[bytes]] | None:
    """The library's ids of word stems; None for a tokenizer whose words cannot be taken apart."""
    tokenizer = _tokenizer(content)
    if not StemIds.takes_words_apart(lambda text: tokenizer.encode(text, add_special_tokens=False).ids):
        return None

    vocabulary, suffix = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode_one_by_one(stems: list[str]) -> Iterator[bytes]:
        for part in batched(stems, ENCODED_AT_ONCE):
            for encoding in tokenizer.encode_batch_fast(part, add_special_tokens=False):
                yield packed_ids(encoding.ids)

    model, small_letters = tokenizer.model, _keeps_small_letters(tokenizer)

    def encode(stems: list[str]) -> list[bytes]:
        """Words of small letters go straight to the model; those of other letters are joined to texts.

        Such a text is taken apart where a token ends a word.  Each word has at least one such
        token, so as many ends as words mean one for each.
        """
        small = [stem for stem in stems if stem.isascii() and stem.isalpha() and stem.islower()] if small_letters else []
        known = {stem: packed_ids([token.id for token in model.tokenize(stem)]) for stem in small}
        plain = [stem for stem in stems if stem.isalpha() and stem not in known]
        for part in batched(plain, JOINED):
            ids = np.array(tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(ends_word[ids]) + 1)).tolist()
            if len(ends) == len(part):
                raw = ids.tobytes()
                known.update(zip(part, [raw[start:end] for start, end in zip([0, *ends], ends)]))
        others = [stem for stem in stems if stem not in known]
        known.update(zip(others, encode_one_by_one(others)))
        return [known[stem] for stem in stems]

    return encode


@lru_cache(maxsize=1)
def library_ids(content: str) -> WordIds | TextIds:
    """A function from UTF-8 text to its ids as the ``tokenizers`` library gives them.

    A vocabulary that drops white space, case and the link to punctuation is asked once per
    distinct word stem; any other one gets whole texts.  A Python worker keeps the function, and
    the words that it remembers, for the tasks that follow, until it is idle or does other work.
    """
    encode = _stem_encoder(content)
    if encode is None:
        return TextIds(_tokenizer(content))
    special = _tokenizer(content).get_added_tokens_decoder().values()
    return WordIds(StemIds(encode), ignores_case=all("<" in t.content for t in special))
