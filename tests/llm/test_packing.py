import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm import packing


def _texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß'1,.\n", k=rng.randint(1, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 900))) for _ in range(150)]
    return texts + [None, "", " ", "  a  b ", "a \n b\t c", " lead", "trail ", "a  b  c", "x" * 9000, "it's 's  's",
                    "<|endoftext|> here", "a <|endoftext|> b<|endoftext|>c  <|endoftext|>\n", "it <|endoftext|>", "<|endoftext|><|endoftext|> <|endoftext", "日本語 の テキスト", texts[0], texts[0], "\n\n a\n\nb \n"]


def test_pieces_fill_sequences_and_hold_all_tokens(spark):
    texts = _texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.packed_pieces(documents).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(range(len(texts)))
    total = 0
    for doc_id, own in pieces.items():
        ids = np.array([*reference.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        own.sort(key=lambda r: r.piece)
        at = 0
        for n, r in enumerate(own):
            assert (r.piece, r.start) == (n, at)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert n == 0 or r.length == packing.SEQUENCE_TOKENS
            at += r.length
        assert at == len(ids)
        assert len(own) == -(-at // packing.SEQUENCE_TOKENS)
        total += at
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= 1.1 * total / packing.SEQUENCE_TOKENS + 3


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(2) == (1, 7)  # the sequence with 8 of 10 was closed
    assert bins.place(4) == (0, 6)


def test_very_long_blank_runs_keep_their_ids(spark):
    blank = 1_200_000
    texts = [" " * blank, "\n" * blank, "a" + " " * blank + "b", "a" + "\n" * blank + "b  c", " " * blank + "<|endoftext|> x"]
    rows = packing.pack_sequences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2))
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in rows.select("doc_id", "start", "ids").orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).append(r.ids)
    for doc_id, text in enumerate(texts):
        want = np.array([*reference.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(ids[doc_id]) == want


def test_empty_table_gives_no_pieces(spark):
    assert packing.packed_pieces(spark.createDataFrame([], "doc_id long, text string, ids string")).count() == 0
