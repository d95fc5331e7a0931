"""Find stretches of a text that repeat themselves with a fixed period, and collapse them.

A run is a stretch of words that repeats with a smallest period of q words (words q apart are the
same), at least three times and over at least ``MIN_WORDS`` words, and cannot be made longer on
either side. Generated tables, stuck counters and looping model output look like this.

Multi-scale minimizers find the runs. At each scale, hashes stand for all stretches of ``size``
words, and the least hash of every window is marked. Inside a run those marks repeat exactly one
period apart, so neighbouring marks with equal hashes name a place and a period. Comparing the
words themselves then gives the exact bounds. Periods too short for marks are found by comparing
each word directly with the one q before it.

Many texts are handled at once as one array of word numbers, with a number of its own between two
texts. Nothing is shuffled. Time grows with the words times the logarithm of the longest text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import combine

MIN_WORDS = 24
MIN_REPEATS = 3
_DIRECT = 8  # longest period found by direct comparison
_STEP = 1 << 20  # bytes of text handled at once; a longer text is handled alone
_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _over_windows(values: np.ndarray, size: int, pick: Callable) -> np.ndarray:
    """``pick`` (which may see a value twice) over every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:-(size - width)], values[size - width:]) if size > width else values


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the maximal stretches of True."""
    edges = np.flatnonzero(np.diff(np.r_[False, same, False].view(np.int8)))
    return edges[::2], edges[1::2]


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on (``step`` 1) or before it (-1) equal the word ``lag`` later."""
    found, block = 0, 64
    while True:
        if step > 0:
            a = at + found
            b = min(a + block, len(words) - lag)
            differs = np.flatnonzero(words[a:b] != words[a + lag:b + lag])
        else:
            b = at - found
            a = max(b - block, 0)
            differs = np.flatnonzero((words[a:b] != words[a + lag:b + lag])[::-1])
        if len(differs):
            return found + int(differs[0])
        if b - a < block:
            return found + max(b - a, 0)
        found, block = found + block, 2 * block


def _marked_pairs(words: np.ndarray, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods (``least`` to ``size``) at which neighbouring marks have equal hashes.

    A stretch as long as the period occurs in a run only at whole periods, and three periods hold
    a window of ``2 * least - size + 1`` stretches together with its repetition. So every run with
    such a period has marks one period apart.
    """
    window = 2 * least - size + 1
    hashes = _over_windows(combine(words.view(np.uint64), words.view(np.uint64)), size, combine)
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lowest = _over_windows(hashes, window, np.minimum)
    # A hash is marked if it is the least of any window that holds it.
    edge = np.zeros(window - 1, np.uint64)
    marked = np.flatnonzero(_over_windows(np.r_[edge, lowest, edge], window, np.maximum) == hashes)
    marked = marked[np.argsort(hashes[marked], kind="stable")]
    apart = np.diff(marked)
    pairs = (hashes[marked[1:]] == hashes[marked[:-1]]) & (apart >= least) & (apart <= size)
    return marked[:-1][pairs], apart[pairs]


def _smallest(words: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether a stretch has no smaller period; over three repetitions, such a one divides it."""
    part, rest = 2, period
    while rest > 1:
        if part * part > rest:
            part = rest
        if rest % part == 0:
            lag = period // part
            if np.array_equal(words[start:start + length - lag], words[start + lag:start + length]):
                return False
            while rest % part == 0:
                rest //= part
        part += 1
    return True


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as ``(start, length, period)``, by start, then period.

    ``words`` numbers the words of texts that lie end to end. Text i takes places ``bounds[i]`` to
    ``bounds[i + 1] - 1``, of which the last holds a number found nowhere else.
    """
    found = set()

    def keep(start: int, stop: int, lag: int, shift: np.ndarray | None) -> None:
        """Take the words from ``start`` to ``stop``, each equal to the one ``lag`` later."""
        length = stop - start + lag
        if length >= max(MIN_WORDS, MIN_REPEATS * lag) and _smallest(own, start, length, lag):
            text = int(np.searchsorted(own_bounds, start, side="right")) - 1
            found.add((start if shift is None else start + int(shift[text]), length, lag))

    own, own_bounds = words, bounds
    for lag in range(1, _DIRECT + 1):
        starts, stops = _stretches(words[lag:] == words[:-lag])
        long_enough = stops - starts + lag >= MIN_WORDS
        for start, stop in zip(starts[long_enough].tolist(), stops[long_enough].tolist()):
            keep(start, stop, lag, None)

    least = _DIRECT + 1
    while True:
        # Only texts that can hold three such periods go on.
        sizes = np.diff(bounds)
        longer = sizes > MIN_REPEATS * least
        if not longer.any():
            return sorted(found, key=lambda run: (run[0], run[2]))
        own = words[np.repeat(longer, sizes)]
        own_bounds = np.r_[0, np.cumsum(sizes[longer])]
        shift = bounds[:-1][longer] - own_bounds[:-1]
        size = least * 3 // 2
        places, lags = _marked_pairs(own, least, size)
        order = np.lexsort([places, lags])
        reached = (0, 0)  # lag, and the place up to which its words are known
        for start, lag in zip(places[order].tolist(), lags[order].tolist()):
            if reached[0] == lag and start < reached[1]:
                continue
            stop = start + _reach(own, start, lag, 1)
            keep(start - _reach(own, start, lag, -1), stop, lag, shift)
            reached = (lag, stop)
        least = size + 1


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut to its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = defaultdict(count().__next__)
        for i, text in enumerate(texts):
            text.append(i)  # ends the text; no word equals a number
        words = np.fromiter((numbers[word] for text in texts for word in text), np.int64)
        bounds = np.r_[0, np.cumsum([len(text) for text in texts])]
        runs = [[] for _ in texts]
        found = find_runs(words, bounds)
        for text, (start, length, period) in zip(np.searchsorted(bounds, [r[0] for r in found], side="right") - 1, found):
            runs[text].append((start - int(bounds[text]), length, period))
        collapsed = [_collapse(text[:-1], own).decode() for text, own in zip(texts, runs)]
        fields = ("start", "length", "period")
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(text) - 1 for text in texts], pa.int64()),
             pa.array([[dict(zip(fields, run)) for run in own] for own in runs], kind), pa.array(collapsed, pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            plain = (text.as_py() or "").encode()
            ids.append(doc_id.as_py())
            texts.append(plain.split())  # at the space and the control characters tab to carriage return
            size += len(plain)
            if size >= _STEP:
                yield result(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield result(ids, texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of each text, by start, then period, and the text with each cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (start and length in words, period) and
    ``collapsed``, whose words are joined by one space. Words are compared exactly. A word is cut if
    any run holds it after its first period. A null or empty text has no words, runs or text left.
    Repeated rows each give a row, other columns are ignored, an empty table gives an empty one.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, _SCHEMA)


def _strongest(runs: Column) -> Column:
    """The run with most repetitions, the first of equal ones."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def runs_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the strongest one, and checksums of runs and text left."""
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    found = periodic_runs(documents).select("*", _strongest(F.col("runs")).alias("best"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
