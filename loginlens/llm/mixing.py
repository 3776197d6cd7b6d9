"""Mixing sources to target weights.

Each document gets a random but repeatable key, its hash. Sorted by key, a source is a
shuffled sequence of documents, and the mix takes words from its front until the source's
budget is spent, starting over when the source ends first. Where a document stands in the
sequence comes from distributed prefix sums: keys are cut into ranges of bounded size,
each range is summed, and only within a range are documents sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.rows import with_row_key

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
ROWS_IN_RANGE = 20_000


def word_count(text: Column) -> Column:
    """Words (runs without ASCII white space) of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target`` words to ``sizes`` (source, source_size, ...).

    Sources in code point order, NULL last, take the weights in turn and share the words of
    all sources by weight. None gets more than ``most_repeats`` times what it has; what is
    left over goes to the others by weight. Works on one row per source."""
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))) \
                   .withColumn("cap", F.col("source_size") * most_repeats)
    # Sources reach their cap in the order of cap per weight. The level is the words per unit
    # of weight that the first source under its cap gets, and all after it.
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)) \
        .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight"))) \
        .drop("weight", "cap", "level")


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                rows_in_range: int = ROWS_IN_RANGE) -> DataFrame:
    """How many words of each document the mix takes.

    Returns id, ``size`` (words), ``source_size``, ``target`` and ``taken``. The words taken
    from a source add up to its target, rounded down: all its documents as many times as
    they fit, then documents in random order, the last one in part. Documents without words
    are taken 0 times. The order depends on ids only, so reruns agree."""
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")) \
                .withColumn("key", F.xxhash64("_id", F.lit("mix"))).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # One row per source, read back for each use.
    targets = source_targets(sizes, weights, most_repeats).checkpoint()
    # Hashes are spread evenly, so equal slices of their span hold about equally many rows.
    ranges = F.ceil(F.col("n_docs") / rows_in_range)
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    placed = sized.alias("s").join(targets.alias("t"), same_source).select(
        "s.*", "source_size", "target",
        F.floor((F.shiftrightunsigned("key", 32) / math.pow(2, 32)) * ranges).alias("part"))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    up_to_here = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(up_to_here), F.lit(0)))
    same_part = (F.col("p.part") == F.col("o.part")) & F.col("p.source").eqNullSafe(F.col("o.source"))
    within = Window.partitionBy("source", "part").orderBy("key", "_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - F.col("start")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.alias("p").join(offsets.alias("o"), same_part).select("p.*", "offset") \
        .withColumn("start", start) \
        .select(F.col("_id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of the mix: each document as often as it is taken. Documents stay whole, so
    the one at the end of a source's budget counts in full."""
    keyed = with_row_key(docs, id_col, text_col)
    texts = keyed.select("_row", F.col(f"_doc.{text_col}").alias("text"), F.col(f"_doc.{source_col}").alias("source"))
    mix = mix_sources(texts, weights, most_repeats, "_row")
    times = mix.groupBy("_row").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_times"))
    return keyed.join(times.where("_times > 0"), "_row") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*")
