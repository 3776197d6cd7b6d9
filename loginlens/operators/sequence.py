"""Consecutive pairs within a key, without pulling a hot key into one task.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one task; a
key that owns a third of the log would then be sorted by a single core. Here rows are
range-partitioned on (key, order), which splits a hot key over many tasks, and sorted
within each partition. Each task then pairs every row with its predecessor; the first
row of a partition takes its predecessor from the last row of the nearest earlier
non-empty partition, collected in a small side pass (one row per partition). The
sorted data is checkpointed to the session's checkpoint folder first so both passes
see the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def with_previous(df: DataFrame, key: str, order: Sequence[Column], values: Sequence[str],
                  start: str, partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` (its ``key``, ``values`` and ``keep`` columns) with
    ``prev_<v>`` for each value column: the value on the previous row of the same key
    in ``order``, or ``start`` on a key's first row. Values are strings."""
    values = list(values)
    order_names = [f"_o{i}" for i in range(len(order))]
    base = df.select(F.col(key).alias("_k"), *[o.alias(n) for o, n in zip(order, order_names)],
                     *[F.col(v).cast("string").alias(v) for v in values], *keep)
    n = partitions or base.sparkSession.sparkContext.defaultParallelism * 2
    sorted_df = (base.repartitionByRange(n, "_k", *order_names)
                     .sortWithinPartitions("_k", *order_names)
                     .withColumn("_pid", F.spark_partition_id())
                     .checkpoint(eager=True))

    def last_row(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for b in batches:
            if len(b):
                tail = b.iloc[[-1]]
        if tail is not None:
            yield tail[["_pid", "_k", *values]]

    tail_schema = StructType([sorted_df.schema["_pid"], sorted_df.schema["_k"],
                              *[sorted_df.schema[v] for v in values]])
    tails = {r["_pid"]: r for r in sorted_df.mapInPandas(last_row, tail_schema).collect()}
    carry_in: dict[int, tuple] = {}
    last = None
    for pid in range(max(tails) + 1 if tails else 0):
        carry_in[pid] = last
        if pid in tails:
            r = tails[pid]
            last = (r["_k"], *[r[v] for v in values])

    prev_cols = [f"prev_{v}" for v in values]

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        carry = None
        started = False
        for b in batches:
            if not len(b):
                continue
            if not started:
                carry = carry_in.get(int(b["_pid"].iloc[0]))
                started = True
            keys = b["_k"].astype(object)
            prev_keys = keys.shift(1)
            has_prev = pd.Series([True] * len(b), index=b.index)
            if carry is None:
                has_prev.iloc[0] = False
            else:
                prev_keys.iloc[0] = carry[0]
            both_null = prev_keys.isna() & keys.isna()
            same = has_prev & ((prev_keys == keys) | both_null)
            for j, (v, pv) in enumerate(zip(values, prev_cols)):
                prev = b[v].astype(object).shift(1)
                if carry is not None:
                    prev.iloc[0] = carry[1 + j]
                b[pv] = prev.where(same, start)
            last = b.iloc[-1]
            carry = (last["_k"], *[last[v] for v in values])
            yield b.drop(columns=["_pid"])

    out_schema = StructType([f for f in sorted_df.schema.fields if f.name != "_pid"]
                            + [StructField(p, sorted_df.schema[v].dataType, True) for v, p in zip(values, prev_cols)])
    paired = sorted_df.mapInPandas(pair, out_schema)
    return paired.withColumnRenamed("_k", key).drop(*order_names)
