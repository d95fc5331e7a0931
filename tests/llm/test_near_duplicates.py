import random
import re

from tallyhouse.llm import near_duplicates as nd


def _brute(texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[key] = runs
    label = {k: k for k in texts}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {k: (len(sets[k]), root(k)) for k in keys}


def _texts():
    # Invented words; copies differ in as many places as needed to fall on both sides of the threshold.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeÉ", k=rng.randint(1, 7))) for _ in range(3000)]
    texts = [None, "", " \n ", "one", "One", "one two", "a b c d e", "a b c d e f", "A B c d e", "x " * 4000]
    for size, copies in ((200, 60), (60, 40), (12, 30), (900, 20)):
        for _ in range(3):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for _ in range(copies):
                own = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    own[rng.randrange(len(own))] = rng.choice(words)
                texts.append(" ".join(own[:len(own) - rng.choice([0, 0, rng.randint(0, size // 6)])]))
                if rng.random() < 0.3:  # a copy of the copy
                    base = own
    passage = " ".join(rng.choices(words, k=60))
    texts += [" ".join(rng.choices(words, k=rng.randint(10, 80))) + " " + passage for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_groups_match_comparison_of_all_pairs(spark):
    texts = dict(enumerate(_texts(), 100))
    rows = [(k, t, "x") for k, t in texts.items()]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(4))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _brute(texts)


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_beginnings_are_joined_instead_of_texts(spark, capsys):
    texts = spark.createDataFrame([(i, f"one two three four five {i}") for i in range(9)], "doc_id long, text string")
    firsts = nd._beginnings(texts, texts.where("doc_id < 5"))
    assert {r.set_id for r in firsts.collect()} == set(range(5))
    firsts.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("MapInArrow")
