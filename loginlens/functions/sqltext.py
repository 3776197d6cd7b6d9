"""Helpers that write column expressions as Spark SQL text.

A rule with dozens of terms built through the Column API costs one Python-to-JVM
call per term; the same rule written as SQL text is parsed by Spark in one call and
yields the same expression tree."""

from __future__ import annotations

from collections.abc import Iterable


def ident(name: str) -> str:
    """A column reference; dotted names address struct fields."""
    return ".".join(f"`{part}`" for part in name.split("."))


def lit(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(column: str, values: Iterable[str]) -> str:
    return f"{ident(column)} IN ({', '.join(lit(v) for v in values)})"


def any_of(terms: Iterable[str]) -> str:
    terms = list(terms)
    return "(" + " OR ".join(terms) + ")" if terms else "false"


def contains_any(column: str, fragments: Iterable[str]) -> str:
    return any_of(f"contains({ident(column)}, {lit(f)})" for f in fragments)


def contains_id(column: str, ids: Iterable[str]) -> str:
    """Whether any of the numeric ids occurs in the text, as one pattern."""
    pattern = "|".join(ids)
    return f"{ident(column)} RLIKE {lit(pattern)}" if pattern else "false"


ORDER_KEY = "struct(`evnt_ts` IS NOT NULL AS has_ts, `evnt_ts` AS ts, `evnt_key` AS key)"
