"""Remove long byte strings that occur more than once anywhere in a corpus.

A suffix array would group all suffixes that start with the same ``WINDOW`` bytes. Only these
groups matter here, so suffixes are put in buckets and refined by bucket pointers instead of
being sorted in full:

1. Every window of ``WINDOW`` bytes holds an anchor, the smallest hash among its ``GRAM``-byte
   strings. Neighbouring windows with one anchor form a piece, and the anchor's string is the
   piece's first bucket. Equal windows have equal anchors, so they always share a bucket.
2. A bucket identifier of a longer prefix is made from the identifiers at a position and at a
   later offset, which doubles the compared length each time. No text is compared twice.
3. A piece alone in its bucket is unique and leaves. A piece whose whole context occurs again is
   repeated and leaves too. The rest is cut into smaller pieces with longer common strings and
   goes round again, down to single windows, where the answer is exact.

Identifiers are 64-bit hashes, so every task computes the same ones without a lookup. Buckets are
counted with partial aggregation, and rows meet their count in a join that Spark can split, so a
passage that a third of all documents share does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import combine, text_bytes
from tallyhouse.session import checkpoint_root, scratch_path

WINDOW, GRAM = 200, 64
_CHUNK = 1 << 17  # bytes hashed at a time, so that memory does not follow a text's length
_PLACE = np.uint64((1 << 20) - 1)  # low bits that hold a place in the chunk
_STEP = 16  # windows in a piece of the second round
_PIECE = "bucket long, context long, id long, origin long, start long, windows int"


def _double(ids: np.ndarray, length: int, target: int) -> np.ndarray:
    """Bucket identifiers of ``target`` bytes from those of ``length`` bytes, by later offsets."""
    while length < target:
        shift = min(length, target - length)
        ids = combine(ids[:-shift], ids[shift:])
        length += shift
    return ids


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while size < width:
        shift = min(size, width - size)
        keys = np.minimum(keys[:-shift], keys[shift:])
        size += shift
    return keys


def _pieces(data: np.ndarray, ends: np.ndarray, step: int | None) -> tuple[np.ndarray, ...]:
    """Cut the windows of texts that lie end to end into pieces.

    Returns bucket, context, row of the text, first window and number of windows. Without
    ``step`` a piece holds all neighbouring windows of one anchor and its bucket is the anchor's
    string. With it, a piece holds at most ``step`` windows, counted from the anchor, and its
    bucket is the string that they all share.
    """
    grams = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,)).copy()
    grams = _double(grams, 8, GRAM)
    places = np.arange(len(grams), dtype=np.uint64)
    anchor = (_smallest((grams & ~_PLACE) | places, WINDOW - GRAM + 1) & _PLACE).astype(np.int64)
    whole = _double(grams, GRAM, WINDOW)
    start = np.arange(len(whole))
    row = np.searchsorted(ends, start, side="right") - 1
    inside = start + WINDOW <= ends[row + 1]
    part = anchor if step is None else anchor * WINDOW + (anchor - start) // step
    first = np.flatnonzero(inside & np.r_[True, (np.diff(part) != 0) | (np.diff(row) != 0) | ~inside[:-1]])
    stop = np.flatnonzero(inside & np.r_[(np.diff(part) != 0) | (np.diff(row) != 0) | ~inside[1:], True])
    windows = stop - first + 1
    context = combine(whole[first], whole[stop]) + windows.astype(np.uint64)
    if step is None:
        bucket = grams[anchor[first]]
    elif step == 1:
        bucket = context
    else:
        shared = _double(grams, GRAM, WINDOW - step + 1)
        skipped = (anchor[first] - first) // step
        bucket = shared[anchor[first] - skipped * step] + skipped.astype(np.uint64)
    return bucket, context, row[first], first - ends[row[first]], windows


def _chunks(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of short texts, or overlapping parts of a long one: first row, shift, bytes, ends."""
    row, last = 0, len(ends) - 1
    while row < last:
        stop = max(int(np.searchsorted(ends, ends[row] + _CHUNK, side="right")) - 1, row + 1)
        low, high = int(ends[row]), int(ends[stop])
        if high - low <= _CHUNK:
            yield row, 0, data[low:high], ends[row:stop + 1] - low
        else:
            for at in range(low, high - WINDOW + 1, _CHUNK - WINDOW + 1):
                part = data[at:min(at + _CHUNK, high)]
                yield row, at - low, part, np.array([0, len(part)])
        row = stop


def _hash_pieces(step: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            ids, base = batch.column("id").to_numpy(), batch.column("start").to_numpy()
            for row, shift, part, own_ends in _chunks(data, ends):
                if len(part) < WINDOW:
                    continue
                bucket, context, rows, start, windows = _pieces(part, own_ends, step)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(context.view(np.int64)),
                     pa.array(ids[row + rows]), pa.array(base[row + rows]), pa.array(base[row + rows] + shift + start),
                     pa.array(windows.astype(np.int32))],
                    names=["bucket", "context", "id", "origin", "start", "windows"])
    return run


def _refine(pieces: DataFrame) -> DataFrame:
    """Pieces that are not alone in their bucket, with ``repeated`` and ``open``.

    ``repeated``: the whole piece occurs again. ``open``: the piece must be cut further, because
    it or another piece of its bucket is undecided; of equal pieces only one stays open.
    """
    buckets = pieces.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"),
                                           (F.min("context") != F.max("context")).alias("mixed"))
    # Spark splits a hot bucket only in a join that does not also aggregate, so the counts are stored.
    buckets = buckets.where("members > 1").drop("members").checkpoint()
    # Most pieces are unique. What remains is stored, so that the texts are not hashed for each use.
    shared = pieces.join(buckets, "bucket").checkpoint()
    place = F.struct("id", "start")
    contexts = (shared.where("mixed").groupBy("bucket", "context")
                .agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("keeper")))
    undecided = contexts.where("copies = 1").select("bucket", F.lit(True).alias("undecided")).distinct()
    contexts = contexts.join(undecided, "bucket", "left")
    mixed = (shared.where("mixed").join(contexts, ["bucket", "context"])
             .select("id", "origin", "start", "windows", (F.col("copies") > 1).alias("repeated"),
                     (F.col("undecided").isNotNull() & (place == F.col("keeper"))).alias("open")))
    return (shared.where("not mixed")
            .select("id", "origin", "start", "windows", F.lit(True).alias("repeated"), F.lit(False).alias("open"))
            .unionByName(mixed.where("repeated or open")))


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each open piece's windows cover."""
    for batch in batches:
        texts, pieces, ids = batch.column("text"), batch.column("pieces"), batch.column("id").to_pylist()
        data, ends = text_bytes(texts)
        for row, own in enumerate(pieces):
            found = [(p["start"], p["windows"]) for p in own.as_py() or () if p["open"]]
            if found:
                low = int(ends[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[row]] * len(found), pa.int64()), pa.array([s for s, _ in found], pa.int64()),
                     pa.array([data[low + s:low + s + n - 1 + WINDOW].tobytes() for s, n in found], pa.binary())],
                    names=["id", "start", "text"])


def _drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = text_bytes(batch.column("text"))
        out: dict[str, list] = {"id": batch.column("id").to_pylist(), "n_removed": [], "n_spans": [], "kept": []}
        for row, (coarse, fine) in enumerate(zip(batch.column("pieces"), batch.column("finer"), strict=True)):
            text = data[ends[row]:ends[row + 1]]
            edge = np.zeros(len(text) + 1, np.int32)
            for p in [*(coarse.as_py() or ()), *(fine.as_py() or ())]:
                if p["repeated"]:
                    edge[p["start"]] += 1
                    edge[p["start"] + p["windows"] - 1 + WINDOW] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            out["kept"].append(text[~gone].tobytes())
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``WINDOW``-byte string which also starts elsewhere.

    Strings never cross documents, and all are judged on the input. Returns ``id_column``,
    ``n_removed`` and ``n_spans`` (bytes and maximal runs cut) and ``kept`` (binary, the
    remaining bytes joined), for the documents that lose something. A null text is empty, and
    texts shorter than ``WINDOW`` bytes lose nothing. Ids must be unique and are integers.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.lit(0).cast("long").alias("start"),
                             F.col(text_column).alias("text")).where(F.octet_length("text") >= WINDOW)
    found = _refine(texts.mapInArrow(_hash_pieces(None), _PIECE))
    # A document's pieces are bounded by its own length.
    per_document = found.groupBy("id").agg(
        F.collect_list(F.struct("start", "windows", "repeated", "open")).alias("pieces"))
    path = scratch_path(spark, "repeats")
    texts.select("id", "text").join(per_document, "id").write.parquet(path)
    shared = spark.read.parquet(path)

    contexts = (shared.where(F.exists("pieces", lambda p: p["open"]))
                .mapInArrow(_cut_contexts, "id long, start long, text binary").checkpoint())
    finer = None
    for step in (_STEP, 1):
        pieces = _refine(contexts.mapInArrow(_hash_pieces(step), _PIECE)).checkpoint()
        repeated = pieces.where("repeated").select("id", "start", "windows", "repeated")
        finer = repeated if finer is None else finer.unionByName(repeated)
        if step > 1:
            # Cut the undecided parts out of the contexts that hold them.
            inner = pieces.where("open").select("id", "origin", F.col("start").alias("at"), "windows")
            contexts = contexts.withColumnRenamed("start", "origin").join(inner, ["id", "origin"]).select(
                "id", F.col("at").alias("start"),
                F.expr(f"substring(text, int(at - origin) + 1, windows - 1 + {WINDOW})").alias("text"))
    finer = finer.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "repeated")).alias("finer"))
    return (shared.join(finer, "id", "left").mapInArrow(
        _drop_repeats, "id long, n_removed long, n_spans long, kept binary")
        .where("n_removed > 0").withColumnRenamed("id", id_column))


def repeats_removed(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, what was cut, and a digest of what stays."""
    cut = remove_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                             F.sha2(text.cast("binary"), 256).alias("whole_sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
