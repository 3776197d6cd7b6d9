"""Reusable relational steps: cohort restriction, filtered left joins, anti-joins,
update-by-join and key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UniqueKeyViolation(ValueError):
    """Raised when a result that must be unique by key has repeated keys."""


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys appear in ``cohort`` (a semi-join; adds no columns)."""
    return df.join(cohort.select(*keys), list(keys), "left_semi")


def left_join_filtered(left: DataFrame, right: DataFrame, on: Sequence[str] | Column,
                       right_cond: Column | None = None) -> DataFrame:
    """Left join where ``right_cond`` filters the right side before matching, so
    unmatched left rows survive with NULLs."""
    if right_cond is not None:
        right = right.where(right_cond)
    return left.join(right, on if isinstance(on, Column) else list(on), "left")


def exclude_seen(df: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``seen`` (a ``NOT IN`` for non-NULL keys).

    ``seen`` may grow without limit, so this is a shuffled anti-join; adaptive
    execution may still broadcast it when its measured size is small."""
    return df.where(F.col(key).isNotNull()).join(
        seen.select(key).where(F.col(key).isNotNull()), [key], "left_anti")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: Mapping[str, str]) -> DataFrame:
    """Overwrite ``target`` columns from matching ``source`` rows and keep the rest.

    ``assignments`` maps a target column to a source column. Source keys must be
    unique; the update is a left join with a match marker."""
    src = source.select(*keys, *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, list(keys), "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "result") -> DataFrame:
    """Refuse ``df`` if any key repeats (one small job; only violations reach the
    driver, at most five of them)."""
    bad = unique_key_violations(df, keys).limit(5).collect()
    if bad:
        raise UniqueKeyViolation(f"{what} repeats key {list(keys)}: {[tuple(r) for r in bad]}")
    return df


def any_flag(cond: Column | str) -> Column:
    """Aggregate: 1 if any row of the group satisfies ``cond`` (a Column or SQL
    text), else 0."""
    if isinstance(cond, str):
        return F.expr(f"CAST(max(CASE WHEN {cond} THEN 1 ELSE 0 END) AS INT)")
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def count_distinct_by(df: DataFrame, dims: Sequence[str | Column], col: str,
                      alias: str = "count") -> DataFrame:
    return df.groupBy(*dims).agg(F.count_distinct(col).alias(alias))
