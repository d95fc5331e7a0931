"""Find personal data in texts and blank it out.

Regular expressions propose spans; validators confirm them (Luhn for card numbers, mod 97 for
bank accounts, ranges for IP addresses, digit counts for phone numbers); words shortly before a
span raise or lower its score. Email, IP, card and phone spans that pass their validator always
stay. Bank accounts and access keys, which are easier to mistake, need a score of ``MIN_SCORE``.

Only Spark's own functions are used, and texts are not shuffled. The patterns match without
backtracking over long runs, and running totals over the matches are built in doubling steps, so
the time follows the text's length however many matches it holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.7
_NEAR = 40  # characters before a span that are read as its context
_BLOCK = 1024  # characters in a block of text when pieces are cut out
_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"  # of a run of digits; zeros alone are 0

# Length of a bank account number by country, without blanks.
_IBAN_LENGTHS = dict(zip(*[iter("""
    AD 24 AE 23 AL 28 AO 25 AT 20 AZ 28 BA 20 BE 16 BF 28 BG 22 BH 22 BI 27 BJ 28 BR 29 BY 28 CF 27 CG 27 CH 21 CI 28
    CM 27 CR 22 CV 25 CY 28 CZ 24 DE 22 DJ 27 DK 18 DO 28 DZ 26 EE 20 EG 29 ES 24 FI 18 FK 18 FO 18 FR 27 GA 27 GB 22
    GE 22 GI 23 GL 18 GQ 27 GR 27 GT 28 GW 25 HN 28 HR 21 HU 28 IE 22 IL 23 IQ 23 IR 26 IS 26 IT 27 JO 30 KM 27 KW 30
    KZ 20 LB 28 LC 32 LI 21 LT 20 LU 20 LV 21 LY 25 MA 28 MC 27 MD 24 ME 22 MG 27 MK 19 ML 28 MN 20 MR 27 MT 31 MU 30
    MZ 25 NE 28 NI 28 NL 18 NO 15 OM 23 PK 24 PL 28 PS 29 PT 25 QA 29 RO 24 RS 22 RU 33 SA 24 SC 31 SD 18 SE 24 SI 19
    SK 24 SM 27 SN 28 SO 23 ST 25 SV 28 TD 27 TG 28 TL 23 TN 24 TR 26 UA 29 VA 22 VG 24 XK 20 YE 30""".split())] * 2))


def _iban_pattern() -> str:
    """An account ends where its country's length does, whatever follows; other codes take all they can."""
    countries = defaultdict(list)
    for country, length in _IBAN_LENGTHS.items():
        countries[int(length)].append(country)
    known = "".join(rf"(?:{'|'.join(own)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])|"
                    for length, own in countries.items())
    return (rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}"
            r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9]))")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    return F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit))


def _mod_97(hit: Column) -> Column:
    """The account check of ISO 13616: country and check digits go last, letters count from 10."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(turned, F.lit(0), lambda so_far, c: F.when(c == "", so_far).otherwise(
        (so_far * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


# Kind: (cheap test for texts that can hold one, pattern, validator, score, context words).
# A pattern starts where a run of its characters starts or where the last match ended, which is
# where the leftmost match lies anyway.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda hit: F.lit(True), 0.9, "mail|contact|write"),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
           lambda hit: hit.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.7, "ip|host|server|address"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.8, "card|visa|credit|payment"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
              lambda hit: F.length(_digits(hit)).between(9, 15), 0.8, "phone|tel|call|mobile"),
    "iban": (r"[A-Z]{2}[0-9]{2}", _iban_pattern(), _mod_97, 0.8, "iban|account|bank|konto"),
    "key": (r"[A-Za-z0-9_]{32}", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{32,}+",
            lambda hit: hit.rlike("[0-9]") & hit.rlike("[A-Za-z]"), 0.5, "token|secret|password|api.?key"),
}
ALWAYS_KEPT = ("email", "ip", "card", "phone")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to it joined.

    Each step joins every value with the one 1, 2, 4, ... places before it. Appending to a growing
    array instead would copy it for every value.
    """
    steps = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda so_far, step: F.transform(so_far, lambda value, i: F.when(
        i >= step, join(value, F.get(so_far, i - step))).otherwise(value)))


def _spans(text: Column, kind: str) -> Column:
    """Array of ``kind, start, end, score``, in code points, for the valid matches of one pattern.

    The text between matches and the matches themselves alternate, so adding up their lengths
    gives every match's place.
    """
    hint, pattern, valid, score, context = KINDS[kind]
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def judged(gap: Column, hit: Column) -> Column:
        near = F.lower(F.right(gap, F.lit(_NEAR))).rlike(context)
        points = F.round(F.lit(score) + F.when(near, 0.2).otherwise(-0.1), 2)
        keep = hit.isNotNull() & valid(hit)
        if kind not in ALWAYS_KEPT:
            keep = keep & (points >= MIN_SCORE)
        size = F.coalesce(F.char_length(hit), F.lit(0))
        return F.struct(keep.alias("keep"), points.alias("score"), size.alias("size"), (F.char_length(gap) + size).alias("step"))

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda s: s["step"]), lambda a, b: a + b)
        spans = F.zip_with(found, ends, lambda s, end: F.struct(s["keep"].alias("keep"), F.struct(
            F.lit(kind).alias("kind"), (end - s["size"]).alias("start"), end.alias("end"), s["score"].alias("score")).alias("span")))
        return F.transform(F.filter(spans, lambda s: s["keep"]), lambda s: s["span"])

    possible = text.contains(hint) if hint == "@" else text.rlike(hint)
    return F.when(possible, _with(F.zip_with(gaps, hits, judged), placed)).otherwise(F.array().cast(_SPAN))


def find_personal_data(documents: DataFrame, text_column: str = "text", name: str = "spans") -> DataFrame:
    """Add ``name``: the spans found in each text, by kind in the order of ``KINDS``, then by place.

    Starts and ends count code points, ends exclusive. A null text has none.
    """
    text = F.coalesce(text_column, F.lit(""))
    return documents.withColumn(name, F.concat(*[_spans(text, kind) for kind in KINDS]))


def redact(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span found by its kind in angle brackets; overlapping spans become one.

    All other columns, and texts without spans, stay as they are.
    """
    # By start, the longest first.
    spans = F.sort_array(F.transform("_th_spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("less"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col(text_column)
    # Cutting a piece out of a long text steps over all before it, so pieces are cut from blocks.
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def clean(parts: Column) -> Column:
        reached, own, blocks = parts["reached"], parts["spans"], parts["blocks"]

        def piece(a: Column, b: Column) -> Column:
            first = F.floor(a / _BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(b / _BLOCK).cast("int") - first + 1), "")
            return F.substr(near, a % _BLOCK + 1, b - a)

        def replaced(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when(s["start"] >= before, F.concat(piece(before, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        return F.concat(F.array_join(F.transform(own, replaced), ""), piece(F.element_at(reached, -1), parts["size"]))

    def with_reach(own: Column) -> Column:
        reached = _running(F.transform(own, lambda s: s["end"]), F.greatest)
        parts = F.struct(own.alias("spans"), reached.alias("reached"), blocks.alias("blocks"), F.char_length(text).alias("size"))
        return _with(parts, clean)

    found = find_personal_data(documents, text_column, "_th_spans")
    return found.withColumn(text_column, F.when(F.size("_th_spans") > 0, _with(spans, with_reach)).otherwise(text)).drop("_th_spans")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each common kind, all spans as text, and their best score."""
    found = find_personal_data(documents.select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    common = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS_KEPT))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ALWAYS_KEPT],
        F.sha2(listed(common), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("best_score"))
