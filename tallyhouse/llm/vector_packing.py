"""Pack training examples under several limits at once: tokens, segments and loss-bearing tokens.

Instruction data limits more than the length of a sequence: how many examples may share it, and
how many of its tokens may bear loss. Each task packs the examples that it reads, without a
shuffle. It fills one sequence after the other. Of the waiting examples that fit, the one comes
next whose needs have the largest dot product with the room left, each need weighed by how scarce
it is among the waiting examples. When none fits, the best one is cut to fill the rest. A sequence
that still cannot be filled (too many short examples, or the end of the input) is cut back to a
power of two, a length that needs no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import ranks_path, word_ids

END_OF_EXAMPLE = 0  # id that closes every example
_SCHEMA = ("doc_id long, start long, length long, loss_tokens long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` is a power of two; each limit is at least 1."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``stop`` of an example, whose loss begins at token ``prompt``."""

    doc_id: int
    ids: bytes
    prompt: int
    start: int
    stop: int

    @property
    def tokens(self) -> int:
        return self.stop - self.start

    @property
    def loss_tokens(self) -> int:
        return self.stop - min(max(self.start, self.prompt), self.stop)

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece | None]:
        """The longest first part within both limits, and the rest."""
        at = min(self.start + tokens, max(self.start, self.prompt) + loss_tokens, self.stop)
        first = Piece(self.doc_id, self.ids, self.prompt, self.start, at)
        return first, Piece(self.doc_id, self.ids, self.prompt, at, self.stop) if at < self.stop else None


class Waiting:
    """Pieces not placed yet, by their tokens and loss-bearing tokens."""

    def __init__(self, limits: Limits):
        self._limits = limits
        self._squares = np.array([limits.tokens, limits.loss_tokens], float) ** 2
        self._own: list[list[Piece]] = []
        self._index: dict[tuple[int, int], int] = {}
        self._needs = np.empty((64, 2))  # a row per pair of needs seen
        self._count = np.zeros(64, np.int64)
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        key = (piece.tokens, piece.loss_tokens)
        row = self._index.get(key)
        if row is None:
            row = self._index[key] = len(self._own)
            self._own.append([])
            if row == len(self._count):
                self._needs = np.concatenate([self._needs, self._needs])
                self._count = np.concatenate([self._count, np.zeros_like(self._count)])
            self._needs[row] = key
        self._own[row].append(piece)
        self._count[row] += 1
        self.tokens += piece.tokens

    def _take(self, row: int) -> Piece:
        self._count[row] -= 1
        piece = self._own[row].pop()
        self.tokens -= piece.tokens
        return piece

    def left(self) -> Waiting:
        """The same pieces, without the needs that no piece has any more."""
        fresh = Waiting(self._limits)
        for own in self._own:
            for piece in own:
                fresh.add(piece)
        return fresh

    def weights(self) -> np.ndarray:
        """How scarce tokens and loss-bearing tokens are: all that is needed, in sequences."""
        used = len(self._own)
        return self._count[:used] @ self._needs[:used] / [self._limits.tokens, self._limits.loss_tokens]

    def best(self, room: np.ndarray, weights: np.ndarray) -> tuple[Piece, bool]:
        """The piece with the largest dot product, and whether it fits; those that fit come first.

        Every piece takes one segment, so that need is the same for all and decides nothing.
        """
        used = len(self._own)
        needs, there = self._needs[:used], self._count[:used] > 0
        score = needs @ (weights * room / self._squares)
        fits = there & (needs[:, 0] <= room[0]) & (needs[:, 1] <= room[1])
        row = int(np.where(fits, score, -1.0).argmax())
        if fits[row]:
            return self._take(row), True
        return self._take(int(np.where(there, score, -1.0).argmax())), False


def fill_sequence(waiting: Waiting, limits: Limits) -> list[Piece]:
    """Take pieces for the next sequence; together they are as long as a power of two."""
    chosen: list[Piece] = []
    room = np.array([limits.tokens, limits.loss_tokens], float)
    weights = waiting.weights()
    while waiting.tokens and room[0] and len(chosen) < limits.segments:
        piece, fits = waiting.best(room, weights)
        if not fits:
            piece, rest = piece.cut(int(room[0]), int(room[1]))
            if rest is not None:
                waiting.add(rest)
            if not piece.tokens:  # no loss-bearing token may be added
                break
        chosen.append(piece)
        room -= piece.tokens, piece.loss_tokens
    total = limits.tokens - int(room[0])
    spare = total - (1 << total.bit_length() - 1)
    while spare:
        piece = chosen.pop()
        kept = max(piece.tokens - spare, 0)
        spare -= piece.tokens - kept
        if kept:
            chosen.append(Piece(piece.doc_id, piece.ids, piece.prompt, piece.start, piece.start + kept))
        waiting.add(Piece(piece.doc_id, piece.ids, piece.prompt, piece.start + kept, piece.stop))
    return chosen


def _pack(ranks_file: str, limits: Limits):
    def rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        out = []
        for number, pieces in sequences:
            offset = 0
            for p in pieces:
                out.append((p.doc_id, p.start, p.tokens, p.loss_tokens, p.ids[4 * p.start:4 * p.stop],
                            len(p.ids) // 4, number, offset))
                offset += p.tokens
        names = ["doc_id", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = word_ids(ranks_file), END_OF_EXAMPLE.to_bytes(4, "little")
        waiting, number = Waiting(limits), TaskContext.get().partitionId() << 33
        for batch in batches:
            sequences = []
            for doc_id, prompt, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "prompt", "text")), strict=True):
                before = vocabulary.of_text(prompt) if prompt else b""
                ids = before + vocabulary.of_text(text or "") + end
                rest = Piece(doc_id, ids, len(before) // 4, 0, len(ids) // 4)
                while rest.tokens > limits.tokens:  # whole sequences first, as far as the loss limit allows
                    piece, rest = rest.cut(limits.tokens, limits.loss_tokens)
                    if piece.tokens == limits.tokens:
                        sequences.append((number, [piece]))
                        number += 1
                    else:
                        waiting.add(piece)
                waiting.add(rest)
            while waiting.tokens >= limits.tokens:
                sequences.append((number, fill_sequence(waiting, limits)))
                number += 1
            waiting = waiting.left()
            if sequences:
                yield rows(sequences)
        sequences = []
        while waiting.tokens:
            sequences.append((number, fill_sequence(waiting, limits)))
            number += 1
        if sequences:
            yield rows(sequences)
    return run


def pack_examples(examples: DataFrame, limits: Limits = Limits(), tokenizers: str | None = None) -> DataFrame:
    """Place every token of every example in a sequence; returns a row per piece with its ``ids``.

    ``examples`` holds ``doc_id`` and ``text``, and may hold ``prompt``: text that comes first and
    bears no loss. Other columns are ignored. An example ends with ``END_OF_EXAMPLE``, which bears
    loss. ``start`` counts the example's tokens before the piece, ``doc_tokens`` all of them. A null
    text or prompt is an empty one, repeated rows are packed each time, and an empty table gives no
    pieces. ``tokenizers`` is the folder that holds the vocabulary on every machine; the environment
    variable TOKENIZER_DIR by default.
    """
    prompt = F.col("prompt").cast("string") if "prompt" in examples.columns else F.lit(None).cast("string")
    return examples.select(F.col("doc_id").cast("long").alias("doc_id"), prompt.alias("prompt"), "text").mapInArrow(
        _pack(ranks_path(tokenizers), limits), _SCHEMA)


def packed_documents(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids.

    Every token of a document bears loss; ``prompt`` columns are not read.
    """
    return pack_examples(documents.select("doc_id", "text")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")
