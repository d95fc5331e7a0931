"""Reject documents whose text statistics are outliers for their language and source.

Fixed rules catch texts that are too short or mostly repeated. For the rest, each (language,
source) gets a robust centre and covariance of four transformed statistics: the mean and
covariance of the three quarters of its documents that lie closest together, found by repeating
"estimate, keep the closest" as in the minimum covariance determinant method. A few documents say
little about what is usual, so a group's estimates are blended by its size with those of its
language, and these with those of the whole corpus. A document is rejected when its Mahalanobis
distance from the blended centre is beyond the cutoff.

Only Spark's own functions are used. Texts are read once; the estimates come from partial sums
over a narrow table, so a source with a third of all documents is no harder than the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import words
from tallyhouse.session import checkpoint_root

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEPT_SHARE = 0.75  # of a group's documents that its estimates rest on
STEPS = 4
EVEN_DOCUMENTS = 100  # a group of this size counts as much as what it is blended with
CUTOFF_SIGMAS = 4.0  # of the normal distribution, turned into a chi-square distance
# Each statistic varies at least this much (standard deviation) in a group: a source whose
# documents are nearly all free of symbols must not reject one for a few.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.12, "repeats": 0.12, "same_lines": 0.25}
GROUP = ("lang", "source")
_KEY = ("level", *GROUP)  # level 0: a group, 1: a language, 2: the corpus


def _repeated_words(word_list: Column, hashes: Column) -> Column:
    """Words that lie in a three-word run found at least twice, by sorting the runs of a text."""
    ordered = F.sort_array(F.arrays_zip(hashes.alias("h"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("i")))
    marked = F.filter(
        F.arrays_zip(ordered.alias("own"), F.concat(F.array(F.lit(None)), ordered).alias("before"),
                     F.slice(ordered, 2, F.size(word_list)).alias("after")),
        lambda r: r["own"].isNotNull() & (r["own"]["h"].eqNullSafe(r["before"]["h"]) | r["own"]["h"].eqNullSafe(r["after"]["h"])))
    places = F.flatten(F.transform(marked, lambda r: F.array(*[r["own"]["i"] + k for k in range(3)])))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.size(F.array_distinct(places))).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, the group columns and the counts that the rules use; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    runs = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.xxhash64(F.slice("words", i, 3)))
    ).otherwise(F.array().cast("array<bigint>"))
    staged = documents.select("doc_id", *GROUP, text.alias("text"), words(F.col("text")).alias("words"),
                              lines.alias("lines")).withColumn("runs", runs)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length("text") - F.char_length(F.translate("text", "#*$%&|<>", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words"), F.col("runs")),
    }
    return staged.select("doc_id", *GROUP, *[c.cast("long").alias(name) for name, c in counts.items()])


def _vector() -> dict[str, Column]:
    """Statistics on scales where ordinary prose is roughly normal."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "repeats": F.sqrt(F.col("n_repeat_words") / n),
        "same_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
    }


def _pairs(names: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, b in enumerate(names) for a in names[:i + 1]]


def _factors(estimates: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the Cholesky factors of each group's covariance, column by column."""
    for i, row in enumerate(names):
        for j, column in enumerate(names[:i + 1]):
            rest = F.col(f"c_{column}_{row}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates.select(*[F.col(g).alias(f"of_{g}") for g in _KEY], *[c for c in estimates.columns if c[:2] in ("m_", "c_", "l_")]).checkpoint()


def _same(prefix: str) -> Column:
    return (F.col("level") == F.col(f"{prefix}_level")) & F.col("lang").eqNullSafe(F.col(f"{prefix}_lang")) & (
        F.col("source").eqNullSafe(F.col(f"{prefix}_source")))


def _distances(vectors: DataFrame, estimates: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    joined = vectors.join(estimates, _same("of"))
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{name}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    squares = [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))]
    return joined.select(*vectors.columns, sum(squares[1:], squares[0]).alias("distance"))


def _chi_square(degrees: int, sigmas: float) -> float:
    """The chi-square value as far out as ``sigmas`` of a normal one (Wilson and Hilferty)."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + sigmas * part ** 0.5) ** 3


def _robust_estimates(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    """``size``, centre ``m_`` and covariance ``c_`` of each group, language and the corpus, each on its own."""
    least = lambda a, b: F.lit(LEAST_SPREAD[a] ** 2 if a == b else 0.0)
    quarters = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{n}") for n in names]
    start = vectors.groupBy(*_KEY).agg(*quarters).select(
        *_KEY, *[F.col(f"q_{n}")[1].alias(f"m_{n}") for n in names],
        *[((F.pow((F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.35, F.lit(2)) if a == b else F.lit(0.0)) + least(a, b))
          .alias(f"c_{a}_{b}") for a, b in _pairs(names)])
    estimates = _factors(start, names)

    def quantiles(distances: DataFrame, share: float) -> DataFrame:
        return distances.groupBy(*[F.col(g).alias(f"in_{g}") for g in _KEY]).agg(
            F.percentile_approx("distance", share, 1000).alias("limit"), F.count(F.lit(1)).alias("size"))

    for _ in range(STEPS):
        distances = _distances(vectors, estimates, names)
        closest = distances.join(quantiles(distances, KEPT_SHARE), _same("in")).where("distance <= limit")
        estimates = _factors(closest.groupBy(*_KEY).agg(
            *[F.avg(n).alias(f"m_{n}") for n in names],
            *[(F.covar_pop(a, b) + least(a, b)).alias(f"c_{a}_{b}") for a, b in _pairs(names)]), names)
    # The closest documents understate the covariance: bring the median distance to its normal value.
    medians = quantiles(_distances(vectors, estimates, names), 0.5)
    scale = F.greatest(F.lit(1.0), F.col("limit") / _chi_square(len(names), 0.0))
    own = estimates.select(*[F.col(f"of_{g}").alias(g) for g in _KEY], *[c for c in estimates.columns if c[:2] in ("m_", "c_")])
    return own.join(medians, _same("in")).select(
        *_KEY, "size", *[f"m_{n}" for n in names], *[(F.col(f"c_{a}_{b}") * scale).alias(f"c_{a}_{b}") for a, b in _pairs(names)]).checkpoint()


def _blended(own: DataFrame, wider: DataFrame, same: Column) -> DataFrame:
    """Estimates that lean on those of the wider group, the more so the fewer documents there are."""
    parts = [c for c in own.columns if c[:2] in ("m_", "c_")]
    wider = wider.select(F.col("lang").alias("w_lang"), *[F.col(c).alias(f"w_{c}") for c in parts])
    weight = F.col("size") / (F.col("size") + EVEN_DOCUMENTS)
    return own.join(F.broadcast(wider), same).select(
        *_KEY, "size", *[(weight * F.col(c) + (1 - weight) * F.col(f"w_{c}")).alias(c) for c in parts])


def _robust_distances(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    none = F.lit(None).cast("string")
    levels = [F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")) for level, (lang, source) in
              enumerate([(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)])]
    everywhere = vectors.select(*names, F.inline(F.array(*levels)))
    own = _robust_estimates(everywhere, names)
    languages = _blended(own.where("level = 1"), own.where("level = 2"), F.lit(True))
    groups = _blended(own.where("level = 0"), languages, F.col("lang").eqNullSafe(F.col("w_lang")))
    return _distances(vectors.withColumn("level", F.lit(0)), _factors(groups, names), names)


def judge_quality(documents: DataFrame) -> DataFrame:
    """The counts of every document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` percent
    of them in repeated runs; such documents have no distance and do not shape the estimates.
    Documents without a language or source form groups of their own. Ids must be unique.
    """
    checkpoint_root(documents.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = text_statistics(documents).withColumn("base_failed", failed).checkpoint()
    vector = _vector()
    vectors = counts.where("not base_failed").select("doc_id", *GROUP, *[c.alias(n) for n, c in vector.items()])
    distances = _robust_distances(vectors, list(vector)).select("doc_id", "distance")
    near = F.coalesce(F.col("distance") <= _chi_square(len(vector), CUTOFF_SIGMAS), F.lit(False))
    return counts.join(distances, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "distance")
