import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm import vector_packing as vp


def _texts():
    # Made-up words and odd texts.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé',.\n", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 40, 300, 900]))) for _ in range(400)]
    return texts + [None, "", " ", "x" * 9000, texts[0], texts[0], "a  b \n", " ".join(rng.choices(words, k=20_000))]


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _check(rows, expected, limits):
    """Every token lies in exactly one piece, and every sequence is gapless and within the limits."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(expected)
    for doc_id, own in pieces.items():
        ids, at = expected[doc_id], 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at & (at - 1) == 0 and at <= limits.tokens
        assert len(own) <= limits.segments and sum(r.loss_tokens for r in own) <= limits.loss_tokens
    return pieces, sequences


def test_documents_fill_sequences_without_padding(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)],
                                      "doc_id long, text string, prompt string, length int").repartition(3)
    rows = vp.packed_documents(documents).collect()
    reference = _tokenizer()
    expected = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces, sequences = _check(rows, expected, vp.Limits())
    total = sum(map(len, expected.values()))
    assert len(sequences) <= total / 1024 + 3 * 14  # full ones, and short ends of three tasks
    short = [own for i, own in pieces.items() if len(expected[i]) <= 1024]
    assert sum(len(own) == 1 for own in short) > 0.7 * len(short)  # most are not cut


def test_prompts_bear_no_loss_and_every_limit_holds(spark):
    rng = random.Random(6)
    reference = _tokenizer()
    rows, expected, prompts = [], {}, {}
    for i in range(300):
        # Made-up questions and answers.
        prompt, text = ("why " * rng.randint(0, 200), "so " * rng.choice([0, 3, 50, 700]))
        rows.append((i, prompt, text))
        before = reference.encode(prompt, add_special_tokens=False).ids
        expected[i] = [*before, *reference.encode(text, add_special_tokens=False).ids, 0]
        prompts[i] = len(before)
    limits = vp.Limits(tokens=512, segments=6, loss_tokens=300)
    packed = vp.pack_examples(spark.createDataFrame(rows, "doc_id long, prompt string, text string"), limits)
    got = packed.selectExpr("*", "crc32(ids) AS ids_crc32").collect()
    _check(got, expected, limits)
    for r in got:
        assert r.loss_tokens == sum(r.start <= t < r.start + r.length for t in range(prompts[r.doc_id], r.doc_tokens))


def test_sequence_mixes_needs_by_the_room_left():
    limits = vp.Limits(tokens=8, segments=4, loss_tokens=4)
    waiting = vp.Waiting(limits)
    for doc_id, (tokens, loss) in enumerate([(4, 4), (4, 4), (4, 0), (4, 0)]):
        waiting.add(vp.Piece(doc_id, b"", tokens - loss, 0, tokens))
    for _ in range(2):  # one piece full of loss and one free of it fill a sequence
        assert sorted(p.loss_tokens for p in vp.fill_sequence(waiting, limits)) == [0, 4]
    assert not waiting.tokens


def test_empty_table_gives_no_pieces(spark):
    assert vp.packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
