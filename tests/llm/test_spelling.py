import random
import re
from collections import Counter

from tallyhouse.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def _brute(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if _one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[w] = (form, n, len(near), counts.get(form))
    rows = set()
    for w, (form, *rest) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.add((w, form, root, *rest))
    return rows


def test_variants_match_plain_comparison(spark):
    # Made-up words: stems with edits, and chains of ever more frequent neighbours.
    rng = random.Random(4)
    letters = "abcdeéßÿ"
    words = []
    for _ in range(60):
        stem = "".join(rng.choices(letters, k=rng.randint(5, 12)))
        words += [stem] * rng.randint(3, 200)
        for _ in range(rng.randint(0, 12)):
            at, kind, new = rng.randrange(len(stem)), rng.randrange(3), rng.choice(letters)
            words += [stem[:at] + ("" if kind == 0 else new) + stem[at + (kind < 2):]] * rng.choice([2, 3, 4, 9])
    for i in range(7):
        words += ["chain" + "abcdefg"[:i]] * 3 * 2**i
    words += ["aaaaa"] * 5 + ["aaaaaa"] * 10 + ["aaaab"] * 10 + ["zzzzz", "zzzzy"] * 4
    rng.shuffle(words)
    table = spark.createDataFrame([(w, 0) for w in words] + [(None, 1)], "word string, n int").repartition(3)
    got = spelling.spelling_variants(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == _brute(words)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Ärger im ÉCOLE-Haus, don't x1y", None, "", "İstanbul Å Kngström naïve×2 Ÿ"]
    got = spelling.letter_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lower = lambda run: "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
    want = [(i, lower(run)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
