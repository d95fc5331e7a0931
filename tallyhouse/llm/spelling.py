"""Group spelling variants: words that differ from a more frequent word by one edit.

An edit inserts, deletes or replaces one character. Near words are found by partition and
enumeration. A word's letters, with repeats but without order, are a binary vector; one edit
changes at most two of its places. The alphabet is dealt into ``PARTS`` parts, so two near words
agree in all parts but two at most. Each word is therefore listed under a signature for every way
to leave out two parts, and an equality join of signatures brings every pair of near words
together. The real edit distance then decides.

One edit also leaves a word's first or last half as it is. Each signature holds one of the halves,
which keeps groups small where many words use the same letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import combine
from tallyhouse.session import checkpoint_root

MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2  # a word's form is at least this many times as frequent
PARTS = 4
_STEP = 1 << 20  # characters of text handled at once; a longer text is handled alone
# All letters are single bytes in Latin-1; A to Z become lower case, other characters blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Frequent letters first, so that every part gets some of them.
_PART = np.zeros(256, np.int64)
_PART[list(b"etaoinsrhldcumfpgwybvkxjqz")] = np.arange(26) % PARTS
_PART[0xC0:] = np.arange(64) % PARTS
_BIT = (np.arange(256) % 64).astype(np.uint64)
_RANDOM = np.random.default_rng(1729).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0xD1342543DE82EF95)


def letter_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: every run of Latin letters, A to Z in lower case, repeats kept.

    Letters are A to Z and the characters from U+00C0 to U+00FF. A null text has no words.
    """
    def result(ids: list, words: list) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, words), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(ids, np.int64), sizes)),
                                           pa.array([word for own in words for word in own], pa.string())], names=["doc_id", "word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                plain = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).decode("latin-1")
                ids.append(doc_id)
                words.append(list(filter(None, plain.split(" "))))
                size += len(plain)
                if size >= _STEP:
                    yield result(ids, words)
                    ids, words, size = [], [], 0
            if ids:
                yield result(ids, words)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, word string")


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 64-bit signature of every word, and the word's letters as a bit vector.

    A letter flips a bit, so an edit changes at most two bits.
    """
    for batch in batches:
        column = batch.column("word")
        texts = column.to_pylist()
        if not texts:
            continue
        data = np.frombuffer("".join(texts).encode("latin-1"), np.uint8)
        size = np.fromiter(map(len, texts), np.int64)
        first = np.cumsum(size) - size
        # Adding up a random number per letter hashes letters without their order.
        part = _PART[data]
        letters = [np.add.reduceat(np.where(part == p, _RANDOM[0][data], np.uint64(0)), first) for p in range(PARTS)]
        kept = [sum((letters[p] for p in own), np.uint64(n)) for n, own in enumerate(combinations(range(PARTS), PARTS - 2))]
        bits = np.bitwise_xor.reduceat(np.uint64(1) << _BIT[data], first).view(np.int64)
        powers = np.full(int(size.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        place = np.arange(len(data)) - np.repeat(first, size)
        upto = np.r_[np.uint64(0), np.cumsum(_RANDOM[1][data] * powers[place])]
        after = np.r_[np.uint64(0), np.cumsum(_RANDOM[1][data] * powers[np.repeat(size, size) - 1 - place])]
        rows, signatures = [], []
        # Halves as long as they are for this length and for one letter less.
        for half, own in ((size // 2, np.arange(len(size))), ((size - 1) // 2, np.flatnonzero(size % 2 == 0))):
            a, b, n = first[own], (first + size)[own], half[own]
            for side in (upto[a + n] - upto[a], ~(after[b] - after[b - n])):
                for letter_hash in kept:
                    rows.append(own)
                    signatures.append(combine(letter_hash[own], side))
        rows = np.concatenate(rows)
        yield pa.RecordBatch.from_arrays(
            [column.take(pa.array(rows)), batch.column("n").take(pa.array(rows)), pa.array(bits[rows]),
             pa.array(np.concatenate(signatures).view(np.int64))], names=["word", "n", "bits", "signature"])


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs ``word`` and ``near`` that are one edit apart, both ways round, with their ``n``.

    ``counts`` holds each ``word`` once, with its ``n``. A pair comes once per signature shared.
    """
    keys = counts.select("word", "n").mapInArrow(_signatures, "word string, n long, bits long, signature long")
    left, right = [keys.select("signature", F.col("bits").alias(f"{side}_bits"), F.struct("word", "n").alias(side)) for side in "ab"]
    alike = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 2
    near = alike & (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = left.join(right, "signature").where(near)
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select(
        F.col("p.a.word").alias("word"), F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root has a form of its own.

    Counts at least double from form to form, and each step doubles the distance covered, so a few
    steps reach the end of every chain.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = forms.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        forms = joined.select("word", "root")
        if not joined.where("_moved").take(1):
            return forms


def spelling_variants(words: DataFrame) -> DataFrame:
    """The form that each frequent word is probably a variant of.

    ``words`` has a row per occurrence in ``word``; other columns and nulls are ignored. Returns a
    row per distinct word of at least ``MIN_LENGTH`` characters found ``MIN_COUNT`` times: ``form``
    is its most frequent near word (the first in code-point order of equal ones) if that is
    ``DOMINANCE`` times as frequent, else null. ``root`` is where following forms ends, the word
    itself if it has none. ``n``, ``n_near`` and ``form_n`` count occurrences, near words and the
    form's occurrences. An empty table gives an empty one.
    """
    checkpoint_root(words.sparkSession)
    counts = (words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= MIN_COUNT).checkpoint())
    best = near_words(counts).groupBy("word").agg(
        F.count_distinct("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= DOMINANCE * F.col("n")
    variants = counts.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
