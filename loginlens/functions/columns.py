"""Scalar column helpers: sentinels, bounded strings, time keys, date codes and
pattern predicates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.functions import sqltext as sq

SENTINEL = "#"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bounded_string(c: str | Column, n: int = 100) -> Column:
    """Keep the first ``n`` characters, as a ``VARCHAR(n)`` column would."""
    return F.substring(_col(c), 1, n)


def fill_sentinel(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """Replace NULL by the missing-value sentinel ``'#'``."""
    return F.coalesce(_col(c), F.lit(sentinel))


def real_context(c: str | Column = "context_id") -> Column:
    """True for a context id that is neither NULL nor the ``'#'`` sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(SENTINEL))


def event_time(epoch: str | Column = "evnt_ts_epoch", msecs: str | Column = "evnt_ts_msecs") -> Column:
    """The ordering key of an event: epoch milliseconds plus the millisecond part.
    NULL if either part is NULL."""
    return (_col(epoch) + _col(msecs)).cast("long")


def order_key(ts: str | Column = "evnt_ts", key: str | Column = "evnt_key") -> Column:
    """A struct that orders events by time with NULL time first, then by event key.

    Used as the ordering argument of ``min_by``/``max_by`` so that top-1 per key runs
    as an aggregate with map-side partial aggregation instead of a window that would
    pull every event of a hot key into one task."""
    if isinstance(ts, str) and isinstance(key, str):
        return F.expr(f"struct({sq.ident(ts)} IS NOT NULL AS has_ts, {sq.ident(ts)} AS ts, {sq.ident(key)} AS key)")
    ts = _col(ts)
    return F.struct(ts.isNotNull().alias("has_ts"), ts.alias("ts"), _col(key).alias("key"))


def previous_day(c: str | Column) -> Column:
    return F.date_sub(_col(c), 1)


def date_from_int(c: str | Column) -> Column:
    """Decode the integer date form ``(year - 1900) * 10000 + month * 100 + day``."""
    n = _col(c).cast("int")
    return F.make_date(F.lit(1900) + F.floor(n / 10000).cast("int"),
                       F.floor(n / 100).cast("int") % 100, n % 100)


def to_date_value(value: dt.date | dt.datetime | str | int) -> dt.date:
    """Driver-side version of :func:`date_from_int` for job parameters; also accepts
    dates and ISO strings."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, int):
        return dt.date(1900 + value // 10000, value // 100 % 100, value % 100)
    return dt.date.fromisoformat(str(value))


def none_set(*flags: str | Column) -> Column:
    """True when 0/1 flags add up to zero."""
    total = _col(flags[0])
    for f in flags[1:]:
        total = total + _col(f)
    return total == 0


def like_any(c: str | Column, patterns: Iterable[str]) -> Column:
    """SQL ``LIKE ANY``: true if any pattern matches."""
    if isinstance(c, str):
        return F.expr(sq.any_of(f"{sq.ident(c)} LIKE {sq.lit(p)}" for p in patterns))
    c = _col(c)
    cond = None
    for p in patterns:
        term = c.like(p)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def contains_any(c: str | Column, fragments: Iterable[str]) -> Column:
    """True if the text contains any of the fragments (a ``LIKE '%x%'`` test)."""
    if isinstance(c, str):
        return F.expr(sq.contains_any(c, fragments))
    c = _col(c)
    cond = None
    for frag in fragments:
        term = c.contains(frag)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def mask_matching(c: str | Column, pattern: str) -> Column:
    """NULL where the value matches ``pattern`` (or is NULL), else the value."""
    c = _col(c)
    return F.when(~c.like(pattern), c)
