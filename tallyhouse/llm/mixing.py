"""Mix the sources of a corpus to target weights, counted in words.

Each source gets a word budget. Its documents are put in random but repeatable order, and are
taken until the words add up to the budget; a budget beyond the source's size starts over with
the same order. Only ids and sizes are shuffled, never texts, and no source is ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import WORD
from tallyhouse.operators.ranking import global_row_number
from tallyhouse.session import checkpoint_root

WEIGHTS = (3, 1, 2)  # of the sources in order of name, repeating
SHARE = 1.5  # words in the mix, for each word of the corpus
EPOCHS = 2  # most times that a document is taken
_RANGE_ROWS = 2_000  # documents ordered together


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   epochs: int = EPOCHS) -> DataFrame:
    """``source, source_size, n_documents, target``: split the mix by weight.

    A source gets at most ``epochs`` times its own words; what it cannot give is split among the
    others by weight, until none is above. Only totals come to the driver.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int"))).checkpoint()
    limit = F.col("source_size") * float(epochs)
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight; rises until the limited sources stay the same
    while True:
        full = limit <= F.col("weight") * level
        given, open_weight = ranked.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - given) / open_weight <= level:
            break
        level = (total - given) / open_weight
    return ranked.select("source", "source_size", "n_documents", F.least(limit, F.col("weight") * level).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                epochs: int = EPOCHS, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words the mix takes of each document.

    ``taken`` counts repeats. The document at which a source's budget ends is taken in part, so
    that the sources' words equal their targets, rounded down. A null text or source is a text
    without words and a source of its own. Equal ids or texts are separate documents.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    budgets = source_budgets(sizes, weights, share, epochs)
    # A random key cuts each source into ranges of bounded size, whatever the source's share.
    key = F.xxhash64("doc_id", F.lit(seed))
    spread = F.col("key") / F.lit(2.0 ** 64) + 0.5
    keyed = (sizes.withColumnRenamed("source", "own").join(budgets, F.col("own").eqNullSafe(F.col("source")))
             .withColumn("key", key)
             .withColumn("range", F.floor(spread * F.ceil(F.col("n_documents") / _RANGE_ROWS))))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(F.col("source").alias("own_source"), F.col("range").alias("own_range"),
                            F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = summed.join(offsets, F.col("source").eqNullSafe(F.col("own_source")) & (F.col("range") == F.col("own_range")))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - F.col("offset") - F.col("start")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, one row for each time that one is taken.

    Keeps the columns of ``documents``. A document taken in part ends after its last taken word.
    """
    plan = mix.where("taken > 0").select(F.col("doc_id").alias("_th_id"), F.col("size").alias("_th_size"),
                                         F.col("taken").alias("_th_taken"))
    size, taken = F.col("_th_size"), F.col("_th_taken")
    copies = documents.join(plan, F.col("doc_id") == F.col("_th_id")).withColumn(
        "_th_copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))))
    part = taken - (F.col("_th_copy") - 1) * size
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), part, F.lit("}+"))
    cut = F.call_function("regexp_extract", F.col("text"), first_words, F.lit(0))
    return copies.withColumn("text", F.when(part >= size, F.col("text")).otherwise(cut)).select(*documents.columns)
