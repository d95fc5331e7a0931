import hashlib
import random
import re
import time

from tallyhouse.llm import personal_data as pd


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(s):
    return re.sub("[^0-9]", "", s)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15),
}


def _brute(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text or "") if ok(m[0])]


# Every address, number and key here is made up for the test.
TEXTS = [
    None, "", "no data", "a@b.c@d.e x@y.org", "mail a.b%c@host.example.com, or @x.y", "é😀 1.2.3.4 and 1.2.3.4.5 001.002.003.255 1.2.3.256",
    "4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111", "+1 (017) 555-7713 +44 20 7946 0958 +12", "1.2.3.4" * 50,
    "9" * 60_000, "a" * 60_000 + "@x", "x@" + "a." * 20_000, "+1 " + "(" * 3000, "a@b-c.d_e@f.gh", "+1 2 3@4.5 +1234567890@x.y",
    "10.0.0.1 127.0.0.1, 192.168.0.1", "0.0.0.0 and 000.1.2.3", "0000.00.0.0256 0.0.0.256", "0" * 4000 + ".0.0.1",
]


def test_common_kinds_match_plain_search(spark):
    rng = random.Random(3)
    noise = ["".join(rng.choices("ab01234.@+-() é", k=rng.randint(5, 120))) for _ in range(1500)]
    rows = list(enumerate(TEXTS + noise))
    got = pd.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = _brute(rows[r.doc_id][1])
        assert [s for s in r.spans.split(",") if s and s.split(":")[0] in PLAIN] == want, rows[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert r.n_card == sum(w.startswith("card") for w in want)


def test_checked_and_scored_kinds(spark):
    # Made-up account and key; the account's check digits are right in the first text only.
    rows = [(1, "IBAN GB82 WEST 1234 5698 7654 32"), (2, "IBAN GB83 WEST 1234 5698 7654 32"),
            (3, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'), (4, "see 04dbebab91ab85687d33eeaaf9ac699e1188f962")]
    got = {r.doc_id: r.spans for r in pd.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "iban:5:32", 2: "", 3: "key:9:49", 4: ""}


def test_accounts_end_at_their_length_whatever_follows(spark):
    # Published sample accounts, with made-up text around them.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    rows = [(1, f"IBAN: {german} BIC: COBADEFFXXX"), (2, f"{german} 12 EUR"), (3, f"{german} {british} NO9386011117947 X"),
            (4, german.replace(" ", "") + " BIC"), (5, german + "1 BIC")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in pd.redact(documents).collect()}
    assert got == {1: "IBAN: <iban> BIC: COBADEFFXXX", 2: "<iban> 12 EUR", 3: "<iban> <iban> <iban> X", 4: "<iban> BIC", 5: rows[4][1]}


def test_redaction_replaces_spans_and_nothing_else(spark):
    rows = [(1, "é a@b.cd, +1 (017) 555-7713!", 7), (2, None, 8), (3, "clean  text ", 9), (4, "+49123456789@x.yz", 1)]
    got = pd.redact(spark.createDataFrame(rows, "doc_id long, text string, spans int")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "é <email>, <phone>!", 7), (2, None, 8), (3, "clean  text ", 9), (4, "<email>", 1)]


def test_very_many_hits_take_time_in_proportion(spark):
    # Made-up addresses; the second text alternates kinds and overlaps them.
    rows = [(1, "é" + " ".join(f"u{i}@mail.example" for i in range(100_000))), (2, "a@b.cd +49123456789@x.yz 10.0.0.1, " * 20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    began = time.monotonic()
    got = {r.doc_id: r for r in pd.personal_data_report(documents).collect()}
    clean = {r.doc_id: r.text for r in pd.redact(documents).collect()}
    assert time.monotonic() - began < 60
    for doc_id, text in rows:
        want = _brute(text)
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
    assert clean == {1: "é" + " ".join(["<email>"] * 100_000), 2: "<email> <email> <ip>, " * 20_000}


def test_long_keys_are_found(spark):
    key = "a1" * 3000  # made up
    got = pd.redact(spark.createDataFrame([(1, f"secret {key}, {key}")], "doc_id long, text string")).first()
    assert got.text == f"secret <key>, {key}"


def test_empty_table_gives_an_empty_one(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pd.personal_data_report(empty).count() == 0 and pd.redact(empty).count() == 0
