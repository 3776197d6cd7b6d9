"""Top-1 per key, and ranking of keys by volume.

Keeping the first or last row per key is written as a grouped ``min_by``/``max_by``
over a struct ordering key rather than ``row_number()`` over a window. The aggregate
is partial on the map side, so a key that owns a third of all rows is reduced to one
row per input partition before the shuffle, where a window would pull every row of
that key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Column | str, values: Sequence[str],
          last: bool, where: Column | None) -> DataFrame:
    if where is not None:
        df = df.where(where)
    fn = "max_by" if last else "min_by"
    payload = "struct(" + ", ".join(f"`{v}`" for v in values) + ")"
    if isinstance(order, str):
        agg = F.expr(f"{fn}({payload}, {order})")
    else:
        agg = (F.max_by if last else F.min_by)(F.expr(payload), order)
    return (df.groupBy(*keys).agg(agg.alias("_pick"))
              .selectExpr(*[f"`{k}`" for k in keys], *[f"`_pick`.`{v}` AS `{v}`" for v in values]))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str,
                  values: Sequence[str], where: Column | None = None) -> DataFrame:
    """The earliest qualifying row per key, by the struct ordering ``order`` (a
    Column or SQL text)."""
    return _pick(df, keys, order, values, last=False, where=where)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str,
                 values: Sequence[str], where: Column | None = None) -> DataFrame:
    """The latest qualifying row per key. ``order`` may use columns not in ``values``."""
    return _pick(df, keys, order, values, last=True, where=where)


def top_k_per_group(df: DataFrame, group: Sequence[str], count_col: str, tie_col: str,
                    k: int, rank_col: str = "rnk") -> DataFrame:
    """The ``k`` rows with the largest ``count_col`` per group, ranked 1..k with ties
    broken by ``tie_col`` ascending. Spark plans the filter on ``row_number`` as a
    group limit before the sort, so only ``k`` rows per group survive each task."""
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(tie_col).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rnk") -> DataFrame:
    """1, 2, ... over the whole table in ``order`` (which must be a total order),
    without gathering the table into one task.

    The table is range-partitioned and sorted by ``order`` and checkpointed so that
    both passes see the same partitions; a small pass counts the rows of each
    partition (one number per partition reaches the driver), and each task then
    numbers its rows starting after the rows of all earlier partitions."""
    import pandas as pd
    from pyspark.sql.types import LongType, StructField, StructType

    sorted_df = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                      .checkpoint(eager=True))
    counts = {r["_pid"]: r["n"] for r in sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets[pid] = running
        running += counts.get(pid, 0)

    def number(batches):
        seen = None
        for b in batches:
            if not len(b):
                continue
            if seen is None:
                seen = offsets.get(int(b["_pid"].iloc[0]), 0)
            b[rank_col] = pd.RangeIndex(seen + 1, seen + 1 + len(b)).to_numpy()
            seen += len(b)
            yield b.drop(columns=["_pid"])

    out_schema = StructType([f for f in df.schema.fields] + [StructField(rank_col, LongType(), False)])
    return sorted_df.mapInPandas(number, out_schema)

