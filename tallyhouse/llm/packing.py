"""Pack tokenised documents into sequences of fixed length.

Each task packs the documents that it reads, without a shuffle. It keeps a fixed number of open
sequences in a bitset keyed by free space. A piece goes where it leaves the least space (the
lowest set bit at or above its length); when too many sequences are open, the fullest is closed.
The pieces of one Arrow batch are placed longest first, which leaves short ones to fill the gaps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import ranks_path, word_ids

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2  # id that closes every document
OPEN_SEQUENCES = 4096
_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """Sequences that can still take pieces."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self._capacity, self._most, self._next = capacity, most, first_id
        self._free, self._count = 0, 0  # bit n: some open sequence has n free places
        self._by_free: defaultdict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        own = self._by_free[free]
        sequence = own.pop()
        if not own:
            self._free ^= 1 << free
        self._count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's place in it."""
        fitting = self._free >> length << length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._capacity, self._next
            self._next += 1
        left = free - length
        if left:
            self._by_free[left].append(sequence)
            self._free |= 1 << left
            self._count += 1
            if self._count > self._most:
                self._take((self._free & -self._free).bit_length() - 1)
        return sequence, self._capacity - free


def _pack(ranks_file: str, capacity: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = word_ids(ranks_file), END_OF_TEXT.to_bytes(4, "little")
        open_ones = OpenSequences(capacity, most, TaskContext.get().partitionId() << 33)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = vocabulary.of_text(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                pieces += [(doc_id, n, a, b - a, ids[4 * a:4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            pieces.sort(key=lambda p: -p[3])
            rows = [(*p, *open_ones.place(p[3])) for p in pieces]
            names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=names)
    return run


def pack_sequences(documents: DataFrame, tokenizers: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Place every document in a sequence; returns a row per piece with its token ``ids``.

    ``ids`` are unsigned little-endian 32-bit integers and end with ``END_OF_TEXT``. A document
    longer than a sequence is cut into full pieces, of which the first may be shorter. A null text
    is an empty one. Repeated documents are packed each time. ``tokenizers`` is the folder that
    holds the vocabulary on every machine; the environment variable TOKENIZER_DIR by default. An
    empty table gives no pieces.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(ranks_path(tokenizers), sequence_tokens, open_sequences), _SCHEMA)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids."""
    return pack_sequences(documents).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
