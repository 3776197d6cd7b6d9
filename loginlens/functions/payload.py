"""Table-wide extraction from ``key=value&key=value`` payloads and from JSON text.

Payload rule: the value of key ``k`` is taken from the first ``&``-separated pair
whose text before its first ``=`` equals ``k`` exactly. A missing key or an empty
value gives NULL, values are not URL-decoded, and by default the value is cut to
100 characters.

JSON rule: the first scalar held by a member with the given name, at any depth and in
document order, with escapes decoded; invalid JSON gives NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _regex_literal(text: str) -> str:
    # Escape every non-word character so the key is matched literally by both Java
    # and RE2 regular expressions.
    return re.sub(r"(\W)", r"\\\1", text)


def pair_pattern(key: str, sep: str = "&", eq: str = "=") -> str:
    """Regex whose group 1 is the value of the first pair named ``key``.

    A pair that has the key but no ``=`` still counts as the first occurrence, and
    its (missing) value gives NULL."""
    s, e, k = _regex_literal(sep), _regex_literal(eq), _regex_literal(key)
    return f"(?:^|{s}){k}(?:{e}([^{s}]*))?(?:{s}|$)"


def pair_value(payload: str | Column, key: str, max_len: int | None = 100,
               sep: str = "&", eq: str = "=") -> Column:
    """Value of ``key`` in a ``k=v&k=v`` payload (NULL when missing or empty)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    raw = F.nullif(F.regexp_extract(p, pair_pattern(key, sep, eq), 1), F.lit(""))
    return F.substring(raw, 1, max_len) if max_len else raw


def json_scalar_pattern(key: str) -> str:
    """Regex whose group 1 is the JSON literal of the first scalar member ``key``. Strings
    are read without backtracking, which keeps long ones off the matcher's stack.

    A member name can only follow ``{`` or ``,`` outside of strings, so the match
    never lands inside a string value."""
    k = _regex_literal(key)
    return (r'[{,]\s*"' + k + r'"\s*:\s*('
            r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|true|false|null)')


def json_find(text: str | Column, key: str, max_len: int | None = 100) -> Column:
    """Decoded first scalar under member ``key`` at any depth; NULL for invalid JSON."""
    t = F.col(text) if isinstance(text, str) else text
    literal = F.regexp_extract(t, json_scalar_pattern(key), 1)
    decoded = F.get_json_object(F.concat(F.lit('{"v":'), literal, F.lit("}")), "$.v")
    # Reading the whole text as a member and as an element tells whether it is one valid value,
    # repeated members included: what closes one of the two too early breaks the other.
    valid = (F.get_json_object(F.concat(F.lit('{"v":'), t, F.lit("}")), "$").isNotNull()
             & F.get_json_object(F.concat(F.lit("["), t, F.lit("]")), "$").isNotNull())
    value = F.when(valid & (literal != F.lit("")), decoded)
    return F.substring(value, 1, max_len) if max_len else value
