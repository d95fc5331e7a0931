"""Score text quality with a model learned from rules of thumb instead of labels.

Several simple labellers look at one trait each. A labeller objects when it sees its fault, approves
when there is no trace of it, and is silent in between; so labellers overlap and often disagree.
Expectation-maximisation over the counts of all vote combinations estimates, without any true
labels, how common good documents are and how each labeller votes on good and on bad ones. That
gives each combination a probability of being good. These probabilities train a linear scorer on
hashed words and word shapes, which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import shingles, text_parts

TRAINING_DOCUMENTS = 6000  # at most about so many documents, picked by a hash of their id, fit the scorer
TRAINING_WORDS = 4_000_000  # and at most about so many words in them, some 130 MB on the driver
BUCKETS = 1 << 16
KEPT_FROM = 0.35  # least score of a document that is kept

_class = lambda chars: np.isin(np.arange(256), list(chars))
_UPPER, _SYMBOL, _SHOUT = _class(range(65, 91)), _class(b"#*$%&|<>{}[]\\~^="), _class(b"!?")
_DIGIT, _STOP, _BLANK = _class(range(48, 58)), _class(b".:;"), _class([32, *range(9, 14)])
_LETTER = _class([*range(65, 91), *range(97, 123), *range(128, 256)])
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[65:91], _SHAPE[48:58] = 1, 48  # not a letter, as case is ignored in words

# Share that is measured, from where a labeller objects, and below where it approves.
LABELLERS = {
    "symbols": (0.05, 0.01), "capitals": (0.35, 0.12), "shouting": (0.05, 0.01),
    "digits": (0.6, 0.4), "unpunctuated": (0.995, 0.99), "same_runs": (0.3, 0.1),
    "marks": (0.12, 0.07), "same_words": (0.1, 0.02),
}


def _votes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number in base 3 per text, a digit per labeller: 0 silent, 1 bad, 2 good; 0 without words."""
    count = lambda marked: np.diff(np.r_[0, np.cumsum(marked[data])][ends])
    filled = np.maximum(count(~_BLANK), 1)
    runs, bounds = shingles(data, ends, 3)
    number = np.diff(bounds)
    distinct = np.array([len(np.unique(runs[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    words, word_bounds = shingles(data, ends, 1)
    again = np.r_[0, np.cumsum(np.r_[False, words[1:] == words[:-1]])]
    first = np.minimum(word_bounds[:-1] + 1, word_bounds[1:])  # a text's first word repeats none
    shares = {"symbols": count(_SYMBOL) / filled, "capitals": count(_UPPER) / filled, "shouting": count(_SHOUT) / filled,
              "digits": count(_DIGIT) / filled, "unpunctuated": 1 - count(_STOP) / filled,
              "same_runs": 1 - distinct / np.maximum(number, 1), "marks": count(~(_LETTER | _DIGIT | _BLANK)) / filled,
              "same_words": (again[word_bounds[1:]] - again[first]) / np.maximum(np.diff(word_bounds), 1)}
    code = np.zeros(len(number), np.int64)
    for name, (bad, trace) in LABELLERS.items():
        code = code * 3 + (shares[name] >= bad) + 2 * (shares[name] < trace)
    return np.where(number > 0, code, 0)


def _features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words, and of the shapes of all pairs of words, with their bounds."""
    words, word_bounds = shingles(data, ends, 1)
    shapes = _SHAPE[data]
    kept = np.r_[True, shapes[1:] != shapes[:-1]]
    kept[ends[:-1][ends[:-1] < len(data)]] = True
    pairs, pair_bounds = shingles(shapes[kept], np.r_[0, np.cumsum(kept)][ends], 2)
    owner = np.r_[np.repeat(np.arange(len(ends) - 1), np.diff(word_bounds)), np.repeat(np.arange(len(ends) - 1), np.diff(pair_bounds))]
    order = np.argsort(owner, kind="stable")
    buckets = np.r_[words >> np.uint64(49), (pairs >> np.uint64(49)) + np.uint64(BUCKETS // 2)].astype(np.int64)
    return buckets[order], word_bounds + pair_bounds


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, ends in text_parts(batch.column("text")):
            words = np.diff(shingles(data, ends, 1)[1])
            yield pa.RecordBatch.from_arrays([pa.array(_votes(data, ends)), pa.array(words)], names=["votes", "words"])


def _training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, ends in text_parts(batch.column("text")):
            buckets, bounds = _features(data, ends)
            counted = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_votes(data, ends)), pa.array([b for b, _ in counted], pa.list_(pa.int64())),
                 pa.array([c / max(c.sum(), 1) for _, c in counted], pa.list_(pa.float64()))],
                names=["votes", "buckets", "shares"])


@dataclass(frozen=True)
class Labelling:
    """What the votes say: share of good documents, each labeller's accuracy, and each combination's chance."""

    good_share: float
    accuracy: np.ndarray  # of the votes that a labeller casts
    chances: dict[int, float]


def weigh_labellers(patterns: dict[int, int], labellers: int = len(LABELLERS), rounds: int = 200) -> Labelling:
    """Estimate from how often each vote combination occurs; ``patterns`` counts them by number.

    Votes are taken as independent among good and among bad documents. The search starts from the
    guess that a document is bad if anyone objects.
    """
    codes = np.array(sorted(patterns), np.int64)
    weight = np.array([patterns[c] for c in codes.tolist()], float)
    digits = codes[:, None] // 3 ** np.arange(labellers)[::-1] % 3
    cast = np.eye(3)[digits]  # combination, labeller, vote
    good = np.where((digits == 1).any(1), 0.1, 0.9)
    for _ in range(rounds):
        share = np.array([weight @ (1 - good), weight @ good]) + 1
        share /= share.sum()
        # How often each vote is cast on bad and on good documents, from slightly more than was seen.
        how = np.stack([np.tensordot(weight * part, cast, 1) + 0.1 for part in (1 - good, good)])
        how /= how.sum(2, keepdims=True)
        logs = np.log(share) + np.einsum("nlv,clv->nc", cast, np.log(how))
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -30, 30)))
    right = share[0] * how[0, :, 1] + share[1] * how[1, :, 2]
    wrong = share[0] * how[0, :, 2] + share[1] * how[1, :, 1]
    return Labelling(float(share[1]), right / (right + wrong), dict(zip(codes.tolist(), good.tolist(), strict=True)))


def _fit(rows: list, targets: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on rows of (buckets, shares), by adaptive steps over single rows."""
    weights, squares, bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6), 0.0
    picks = np.random.default_rng(1)
    for _ in range(rounds if rows else 0):
        for i in picks.permutation(len(rows)):
            buckets, shares = rows[i]
            error = 1 / (1 + np.exp(-np.clip(bias + weights[buckets] @ shares, -30, 30))) - targets[i]
            step = error * shares
            squares[buckets] += step * step
            weights[buckets] -= 0.5 * step / np.sqrt(squares[buckets])
            bias -= 0.02 * error
    return weights, bias


def _score(weights: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for data, ends in text_parts(batch.column("text")):
                buckets, bounds = _features(data, ends)
                total = np.diff(np.r_[0, np.cumsum(weights[buckets])][bounds])
                number = np.diff(bounds)
                own = 1 / (1 + np.exp(-np.clip(bias + total / np.maximum(number, 1), -30, 30)))
                scores.append(np.where(number > 0, own, 0.0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"])
    return run


def score_quality(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
                  training_words: int = TRAINING_WORDS) -> DataFrame:
    """``doc_id, score, kept`` of every document; scores lie between 0 and 1.

    The votes of all documents are counted. A sample fits the scorer, of about ``training_documents``
    that hold about ``training_words`` words, whichever is less. A text without words, or null,
    scores 0. Repeated documents score alike, and an empty table gives an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # At most 3 ** len(LABELLERS) combinations come to the driver, whatever the input.
    counted = texts.select("text").mapInArrow(_vote_batches, "votes long, words long").groupBy("votes").agg(
        F.count("*").alias("documents"), F.sum("words").alias("words")).collect()
    patterns = {r["votes"]: r["documents"] for r in counted}
    chances = weigh_labellers(patterns).chances if patterns else {}
    share = min(1.0, training_documents / max(sum(patterns.values()), 1), training_words / max(sum(r["words"] for r in counted), 1))
    picked = texts.where(F.xxhash64("doc_id", F.lit(3)) / F.lit(2.0 ** 64) + 0.5 < share).select("text")
    sample = picked.mapInArrow(_training_batches, "votes long, buckets array<long>, shares array<double>").toArrow()
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(sample["buckets"], sample["shares"], strict=True)]
    targets = np.array([chances.get(v, 0.5) for v in sample["votes"].to_pylist()])
    return texts.mapInArrow(_score(*_fit(rows, targets)), "doc_id long, score double").withColumn(
        "kept", F.col("score") >= KEPT_FROM)
