"""Picking rows of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24  # bits of the maps that tell rows apart before a join
PAGE = 1 << 15  # bits that Spark puts into one bitmap


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that only rows with the same id and text share; NULL text counts as empty."""
    return F.xxhash64(id_col, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The key of each row as ``_row`` and the row as ``_doc``, whatever its columns are named."""
    return docs.select(row_key(id_col, text_col).alias("_row"), F.struct("*").alias("_doc"))


def rows_of_keys(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys`` (_row), one row for each key.

    Only rows that repeat an id and its text have to be sorted out by comparing them."""
    counted = keys.groupBy("_row").count()
    keyed = with_row_key(docs, id_col, text_col)
    once = keyed.join(counted.where("count = 1"), "_row", "left_semi")
    repeated = keyed.join(counted.where("count > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated).select("_doc.*")


def slots(keys: DataFrame, key: str, *others: str) -> DataFrame:
    """The ``slot`` of each 64-bit hash in ``keys``, with any other columns. Few hashes share one."""
    return keys.select(F.col(key).bitwiseAND(SLOTS - 1).alias("slot"), *others)


def split_by_slot(rows: DataFrame, key: str, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash has a slot among ``taken`` and the others.

    Slots travel as bitmaps of 2 MB at most in all, so that wide rows needn't move to meet a
    long list of keys. Only those in a taken slot are left to be joined."""
    # Dealt by page first: otherwise each task would make and send bitmaps of all pages.
    maps = taken.withColumn("_page", F.shiftright("slot", 15)).repartition("_page").groupBy("_page").agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(PAGE - 1)).alias("_bits"))
    page = F.shiftright(F.col(key).bitwiseAND(SLOTS - 1), 15)
    byte = F.expr(f"conv(hex(substring(_bits, cast((`{key}` & {PAGE - 1}) div 8 as int) + 1, 1)), 16, 10)").cast("int")
    found = F.coalesce(F.getbit(byte, F.col(key).bitwiseAND(7).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(maps), page == F.col("_page"), "left")
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def rows_except(docs: DataFrame, others: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` without those whose key is in ``others`` (_row, stays); of keys that
    stay, one row is kept."""
    named, rest = split_by_slot(with_row_key(docs, id_col, text_col), "_row", slots(others, "_row"))
    repeated = named.join(others.where("stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return rest.unionByName(named.join(others, "_row", "left_anti")).unionByName(repeated).select("_doc.*")
