import hashlib
import random

from tallyhouse.llm import repeats


def _brute(texts):
    """Every window of every text, compared as whole strings."""
    seen = {}
    for t in texts.values():
        for i in range(len(t) - repeats.WINDOW + 1):
            w = t[i:i + repeats.WINDOW]
            seen[w] = seen.get(w, 0) + 1
    out = {}
    for key, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - repeats.WINDOW + 1):
            if seen[t[i:i + repeats.WINDOW]] > 1:
                gone[i:i + repeats.WINDOW] = b"\1" * repeats.WINDOW
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[key] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def _texts():
    # Invented words, so that passages can be repeated, edited and overlapped at will.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(400), prose(60)
    texts = [base, base, prose(300), None, "", "short", "a" * 1500, "ab" * 300 + prose(40), passage, passage[:199]]
    for _ in range(25):
        own = base.split(" ")
        for _ in range(rng.randint(1, 12)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    for _ in range(25):
        cut = rng.randint(0, 60)
        texts.append(prose(rng.randint(0, 50)) + passage[cut:len(passage) - rng.randint(0, 60)] + prose(rng.randint(0, 50)))
    own = prose(60)
    texts += [own + prose(30) + own, prose(40000) + passage]
    return texts


def test_matches_comparison_of_all_windows(spark):
    texts = dict(enumerate(_texts()))
    documents = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, start string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in repeats.repeats_removed(documents.repartition(5)).collect()}
    assert got == _brute({k: (t or "").encode() for k, t in texts.items()})


def test_empty_table(spark):
    assert repeats.repeats_removed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
