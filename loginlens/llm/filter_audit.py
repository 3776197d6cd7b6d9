"""How quality filters overlap, whatever order they run in.

Each document gets one bit for every filter that it fails. Documents are then counted by
their combination of bits, and those few counts hold the answer for every order of filters.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.sources.store import default_store_root

WORD_BREAKS = r"[\x20\x09-\x0D]+"


def has_earlier_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text some row with a smaller id has too.

    NULL counts as empty. Rows without an id are neither copies nor originals, and rows that
    repeat an id are no copies of each other. Texts that occur once never enter the join, and
    of the others it gets one original each, written first so that Spark can split the copies
    of a very common text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    folder = default_store_root(docs.sparkSession, "originals")
    (keyed.groupBy("hash", "text").agg(F.min("id").alias("original"), F.max("id").alias("latest"))
          .where("original < latest").drop("latest").write.parquet(folder))
    originals = docs.sparkSession.read.parquet(folder).withColumnsRenamed({"hash": "known_hash", "text": "known_text"})
    earlier = (F.col("hash") == F.col("known_hash")) & (F.col("text") == F.col("known_text")) & (F.col("original") < F.col("id"))
    return keyed.join(originals, earlier, "left_semi").select("doc.*")


def text_failures(text: str = "text") -> dict[str, Column]:
    """Filters on a text column: A fails under 200 words, B if less than half of the words
    are distinct, C if over 3 % of the characters are A-Z, D if it holds any of ``#$%&*|``.
    NULL counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, WORD_BREAKS), lambda w: w != "")
    n = F.size(words)
    capitals = F.length(whole) - F.length(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": n < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * n,
            "C": 100 * capitals > 3 * F.length(whole), "D": whole.rlike(r"[#$%&*|]")}


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes at each place of each order, by part of the corpus.

    ``failures`` maps a filter's letter to a condition on ``docs`` (NULL passes); the filter
    ``copies`` fails documents that :func:`has_earlier_copy` finds. ``labels`` has the id,
    ``quality`` and ``toxic``; documents without a label are neither good nor toxic, and a
    repeated label counts if any of its rows has it. Rows count as often as they come; NULL
    parts are the empty string; without documents there are no rows.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and counts of documents: ``kept``
    after the step, ``removed`` in it, ``redundant`` (removed earlier, though it would fail
    here), ``unique_fails`` (failing this filter alone), ``good_lost`` and ``toxic_lost``
    (removed here, of quality 1 or toxic 1), and ``shapley``: what the filter removes, summed
    over all orders."""
    letters = [*failures, copies]
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    part = F.coalesce(F.col(part_col), F.lit(""))

    def marked(rows: DataFrame, mask: Column, n: int) -> DataFrame:
        return rows.select(F.col(id_col).alias("id"), text_hash.alias("hash"), part.alias("part"), mask.alias("mask"), F.lit(n).alias("n"))

    own = sum((F.when(c, bits[letter]).otherwise(0) for letter, c in failures.items()), F.lit(0))
    fails = marked(docs, own, 1).unionByName(marked(has_earlier_copy(docs.select(id_col, text_col, part_col), id_col, text_col), F.lit(bits[copies]), 0))
    found = fails.groupBy("id", "hash", "part").agg(F.bit_or("mask").alias("mask"), F.sum("n").alias("n"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = found.join(known, "id", "left").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    return _by_order(counts, letters)


def _by_order(counts: DataFrame, letters: list[str]) -> DataFrame:
    """Spread counts by combination of failures (part, mask, good, toxic, n) over all orders."""
    n = len(letters)
    each = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))).alias("before")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("filter")) \
        .where("before & shiftleft(1, filter) = 0")
    fails, gone = F.expr("mask & shiftleft(1, filter) != 0"), F.expr("mask & before != 0")

    def count(condition: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    # Of k filters that a document fails, each comes first in one of k orders.
    turns = F.col("n") * (F.lit(factorial(n)) / F.bit_count("mask")).cast("long")
    places = each.groupBy("part", "filter", "before").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.expr("mask = shiftleft(1, filter)")).alias("unique_fails"),
        count(fails & ~gone & F.col("good")).alias("good_lost"), count(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        count(fails, turns).alias("shapley"))
    orders = [("".join(letters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
              for order in permutations(range(n)) for step in range(n)]
    listed = counts.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    return places.join(listed, ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
