"""Heavy hitters in one pass with mergeable Misra-Gries summaries.

Each task keeps at most ``capacity`` counters over its share of the keys; when a new
batch pushes it over capacity, every counter is reduced by the (capacity+1)-th largest
count and non-positive counters are dropped. Summed across tasks the estimate of a
key's count is low by at most N / (capacity + 1), where N is the number of rows, so
only ``capacity`` rows per task are shuffled regardless of how many distinct keys or
how much skew the input has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def misra_gries(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """(key, count) estimates whose error is at most N / (capacity + 1) from below."""
    null_token = "\x00null"

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        summary = pd.Series(dtype="int64")
        for b in batches:
            counts = b[key].fillna(null_token).value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            out = pd.DataFrame({key: summary.index.astype(object), "approx_rows": summary.to_numpy()})
            out[key] = out[key].where(out[key] != null_token, None)
            yield out

    schema = f"{key} string, approx_rows long"
    partial = df.select(F.col(key).cast("string").alias(key)).mapInPandas(summarize, schema)
    return partial.groupBy(key).agg(F.sum("approx_rows").cast("long").alias("approx_rows"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.0075, error: float = 0.0005,
                  limit: int = 20) -> DataFrame:
    """Keys estimated to hold at least ``share`` of all rows, largest first, at most
    ``limit`` of them. With ``error`` = 1 / (capacity + 1) every estimate is within
    ``error * N`` below the exact count."""
    capacity = int(1 / error)
    # The row count is one number; it is fetched once and used as a literal.
    n = df.count()
    est = misra_gries(df, key, capacity)
    return (est.where(F.col("approx_rows") >= F.lit(n * share))
               .orderBy(F.col("approx_rows").desc(), F.col(key).asc_nulls_last())
               .limit(limit).select(key, "approx_rows"))
