"""Packing documents into fixed-length token sequences under several limits at once.

Each sequence has three limits: tokens, segments (pieces of documents) and
loss-bearing tokens (those that training learns to predict; in instruction data
only the answers).  This is vector bin packing.  The dot-product heuristic fills
one sequence at a time with the piece whose sizes, as shares of the limits,
have the largest product with the room still left.  When no whole piece fits,
the largest is cut to fill the rest.

Spark deals the documents to tasks as it reads them; a task keeps a window of
pieces in memory and carries what is left over to the next window, so nothing
is shuffled.  The last sequences of a task are cut to powers of two, lengths
that need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctmend.llm.text import Batches, release_memory, utf8
from acctmend.llm.tokens import ids_of_texts

MAX_TOKENS, MAX_SEGMENTS, MAX_LOSS_TOKENS = 4096, 64, 4096
#: Tokens that a task holds before it packs them.
WINDOW_TOKENS = 1_000_000
#: Sequence numbers that each task may use.
SEQUENCES_PER_TASK = 1 << 36

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("loss_tokens", pa.int64()), ("ids", pa.binary())]
    + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
PIECES_DDL = "doc_id long, start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece:
    """The part of a document from ``start`` on that has no place yet."""

    def __init__(self, doc_id: int | None, ids: np.ndarray, loss: np.ndarray | None):
        self.doc_id, self.ids, self.start = doc_id, ids, 0
        self.loss_before = None if loss is None else np.concatenate([[0], np.cumsum(loss, dtype=np.int64)])

    def loss(self, length: int) -> int:
        return length if self.loss_before is None else int(self.loss_before[self.start + length] - self.loss_before[self.start])

    @property
    def left(self) -> int:
        return len(self.ids) - self.start

    def fitting(self, tokens: int, loss: int) -> int:
        """The longest cut with at most so many tokens and loss-bearing tokens."""
        if self.loss_before is None:
            return min(self.left, tokens, loss)
        reach = int(np.searchsorted(self.loss_before, self.loss_before[self.start] + loss, "right")) - 1
        return min(self.left, tokens, reach - self.start)


class Packer:
    """Fills sequences one after another; ``first`` numbers the first one."""

    def __init__(self, first: int, limits: tuple[int, int, int]):
        self._limits, self._next = np.array(limits, float), first
        self._open: list[tuple[Piece, int, int]] = []  # piece, start, length
        self._room = [int(x) for x in limits]
        self._waiting: list[Piece] = []
        self.held = 0

    def add(self, piece: Piece) -> Iterator[dict]:
        """Takes a document; its full-length parts get sequences of their own."""
        tokens = int(self._limits[0])
        while piece.left >= tokens and piece.fitting(tokens, int(self._limits[2])) == tokens:
            yield from self._rows([(piece, piece.start, tokens)])
            piece.start += tokens
        if piece.left:
            self._waiting.append(piece)
            self.held += piece.left

    def pack(self, last: bool = False) -> Iterator[dict]:
        """Packs what waits; the sequence that is not full stays open unless this is the last call."""
        waiting, self._waiting, self.held = self._waiting, [], 0
        sizes = np.array([(p.left, 1, p.loss(p.left)) for p in waiting], float).reshape(-1, 3).T.copy()
        shares = sizes / self._limits[:, None]
        there = len(waiting)
        while there:
            room = np.array(self._room, float)
            fits = (sizes[0] <= room[0]) & (sizes[2] <= room[2])
            if fits.any() and self._room[1] > 1:
                k = int(np.argmax(np.where(fits, (room / self._limits) @ shares, -1.0)))
                length = waiting[k].left
            else:
                k = int(np.argmax(sizes[0]))
                length = waiting[k].fitting(self._room[0], self._room[2])
            if length:
                piece = waiting[k]
                self._room = [self._room[0] - length, self._room[1] - 1, self._room[2] - piece.loss(length)]
                self._open.append((piece, piece.start, length))
                piece.start += length
                if piece.left:
                    sizes[:, k] = piece.left, 1, piece.loss(piece.left)
                    shares[:, k] = sizes[:, k] / self._limits
                else:
                    sizes[:, k], there = (-1, np.inf, np.inf), there - 1  # never fits, never the largest
            if not length or self._room[0] == 0 or self._room[1] == 0:
                yield from self._close()
        if last:
            yield from self._close()

    def _close(self) -> Iterator[dict]:
        """Emits the open sequence: whole if full, else cut at powers of two."""
        parts, self._open, self._room = self._open, [], [int(x) for x in self._limits]
        total = sum(length for _, _, length in parts)
        while parts:
            size = total if total == self._limits[0] else 1 << (total.bit_length() - 1)
            total, room, now = total - size, size, []
            while room:
                piece, start, length = parts.pop(0)
                now.append((piece, start, min(length, room)))
                if length > room:
                    parts.insert(0, (piece, start + room, length - room))
                room -= min(length, room)
            yield from self._rows(now)

    def _rows(self, parts: list[tuple[Piece, int, int]]) -> Iterator[dict]:
        offset = 0
        for piece, start, length in parts:
            loss = length if piece.loss_before is None else int(piece.loss_before[start + length] - piece.loss_before[start])
            yield {
                "doc_id": piece.doc_id,
                "start": start,
                "length": length,
                "loss_tokens": loss,
                "ids": piece.ids[start : start + length].tobytes(),
                "doc_tokens": len(piece.ids),
                "sequence_id": self._next,
                "offset": offset,
            }
            offset += length
        self._next += 1


def _in_batches(rows: Iterator[dict], size: int = 1000) -> Batches:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.RecordBatch.from_pylist(held, schema=PIECES)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=PIECES)


def pack(
    docs: DataFrame,
    content: str,
    end_id: int,
    loss_mask: Callable[[np.ndarray], np.ndarray] | None = None,
    limits: tuple[int, int, int] = (MAX_TOKENS, MAX_SEGMENTS, MAX_LOSS_TOKENS),
) -> DataFrame:
    """Packs every document's ids, each followed by ``end_id``, into sequences.

    ``content`` is the text of a tokenizer file.  ``limits`` are the most tokens,
    segments and loss-bearing tokens of a sequence; the first is a power of two.
    ``loss_mask`` marks a document's loss-bearing ids; without it, all are.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``loss_tokens``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Each id lies in
    exactly one piece.  A null or empty text has only ``end_id``; repeated rows are
    packed like any others, and an empty table gives no rows.  Sequence numbers
    depend on the order of rows in a task, so pass a stored table, not the result of a shuffle.
    """

    def run(batches: Batches) -> Batches:
        def rows() -> Iterator[dict]:
            release_memory()  # what earlier tasks left in this worker
            packer = Packer(TaskContext.get().partitionId() * SEQUENCES_PER_TASK, limits)
            for batch in batches:
                for doc_id, raw in zip(batch["doc_id"], ids_of_texts(content, batch["text"])):
                    ids = np.append(np.frombuffer(raw, "<u4"), np.uint32(end_id)).astype("<u4")
                    yield from packer.add(Piece(doc_id.as_py(), ids, loss_mask and loss_mask(ids)))
                    if packer.held >= WINDOW_TOKENS:
                        yield from packer.pack()
            yield from packer.pack(last=True)
            release_memory()

        return _in_batches(rows())

    return docs.select("doc_id", utf8().alias("text")).mapInArrow(run, PIECES_DDL)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
