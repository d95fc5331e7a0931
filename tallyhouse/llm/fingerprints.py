"""Bottom-k sketches: short fingerprints of documents that can be compared and merged.

A sketch keeps the ``k`` smallest hashes among a text's distinct word shingles. Two sketches
estimate how much two texts share; sketches of the parts of a text, or of the documents of a
source, merge into the sketch of the whole. Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import shingle_hashes, words
from tallyhouse.operators.ranking import global_row_number

SKETCH_SIZE, SHINGLE_WORDS = 128, 5


def _lowest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def with_sketch(df: DataFrame, text_column: str, name: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Add ``name``, the sorted sketch of a text; a text without words has an empty one."""
    staged = df.withColumn("_th_words", words(F.col(text_column)))
    hashes = F.array_distinct(shingle_hashes(F.col("_th_words"), SHINGLE_WORDS))
    return staged.withColumn(name, _lowest(hashes, k)).drop("_th_words")


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; two empty sets are alike."""
    union = _lowest(F.array_union(a, b), k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    position = F.element_at(sketch, -1) / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / position)


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` holds too; 0 for an empty part."""
    alike, own, other = resemblance(part, whole, k), distinct_shingles(part, k), distinct_shingles(whole, k)
    return F.when(F.size(part) == 0, 0.0).otherwise(
        F.least(F.lit(1.0), alike / (1 + alike) * (own + other) / own))


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per key: that of all the texts together.

    A key sends at most ``k`` hashes from each input partition through the last shuffle.
    """
    hashes = df.select(*keys, F.explode(sketch).alias("_th_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_th_hash"))
    return (hashes.withColumn("_th_place", place).where(F.col("_th_place") <= k)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_th_hash")).alias(sketch)))


def as_text(sketch: Column) -> Column:
    """A sketch as base64 text, eight bytes a hash."""
    digits = F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.base64(F.unhex(digits))


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another document.

    The last quarter of each text is replaced by the start of the next document's (by ascending
    ``doc_id``, the first after the last). Returns both fingerprints and their resemblance, and
    that to the next document. A null text is empty. Ids must be unique.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = global_row_number(texts.select("doc_id", F.char_length("text").alias("n_chars")),
                              [F.col("doc_id").asc()], "place").checkpoint()
    total = order.count()
    following = order.select(F.col("doc_id").alias("next_id"), F.col("place").alias("next_place"))
    links = (order.withColumn("next_place", F.col("place") % F.lit(max(total, 1)) + 1)
             .join(following, "next_place")
             .select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"),
                     F.floor(F.col("n_chars") / 4).cast("int").alias("n_replaced")))
    heads = with_sketch(texts.join(links, "doc_id"), "text", "next_sketch").select(
        F.col("for_id").alias("doc_id"), "n_replaced", "next_sketch",
        F.expr("substring(text, 1, n_replaced)").alias("head"))
    edited = texts.join(heads, "doc_id").withColumn("n_chars", F.char_length("text")).withColumn(
        "edited", F.concat(F.expr("substring(text, 1, n_chars - n_replaced)"), "head"))
    both = with_sketch(with_sketch(edited, "text", "sketch"), "edited", "edited_sketch")
    return both.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_share"))
