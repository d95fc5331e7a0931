import hashlib
import random
import re
from fractions import Fraction

from tallyhouse.llm import periodic_runs as pr


def _brute(words):
    """Every run, by trying each period at each place."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            run = words[i:i + length]
            if length >= max(24, 3 * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    # Made-up texts with repetitions of many lengths, some broken by a stray word.
    rng = random.Random(9)
    texts = [None, "", "   \n", "a", "a " * 23, "a " * 24, "a b " * 12, "A a " * 12, "x " * 500 + "y " * 24, "a b a a b " * 9]
    for _ in range(250):
        alphabet = [str(i) for i in range(rng.choice([1, 2, 3, 50]))]
        words = []
        for _ in range(rng.randint(1, 4)):
            unit = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 13, 14, 20, 21, 22, 33, 34, 50]))
            words += (unit * rng.randint(1, 6))[:rng.randint(1, 300)]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "é"
        texts.append(rng.choice([" ", "\t\r\n", " "]).join(words))
    return texts + texts[20:25]


def test_runs_match_plain_search(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = pr.runs_report(documents.repartition(3)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        words = re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = _brute(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert r.n_runs == len(runs), (r, runs)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (words, runs)
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_long_periods_in_very_long_texts(spark):
    rng = random.Random(10)
    unit = [str(rng.randrange(5000)) for _ in range(40_011)]
    words = ["start"] * 2 + unit * 3 + unit[:7] + ["end"] + [str(rng.randrange(50)) for _ in range(100_000)]
    row = pr.periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(run) for run in row.runs] == [(2, 3 * 40_011 + 7, 40_011)]
    assert row.n_words == len(words)
    assert row.collapsed.split() == words[:2 + 40_011] + words[2 + 3 * 40_011 + 7:]


def test_empty_table_gives_an_empty_one(spark):
    assert pr.runs_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
