"""Column expressions: payload and JSON extraction, date codes, patterns."""

import datetime as dt

from pyspark.sql import functions as F

from loginlens.functions import date_from_int, event_time, json_find, like_any, mask_matching, pair_value
from loginlens.functions.columns import to_date_value


def test_pair_value_rules(spark):
    rows = [("a=1&a=2",), ("xa=9&a=3",), ("a=",), ("a=x=y",), ("a&a=5",), (None,), ("b=1",), ("a=%20z",),
            ("a=" + "v" * 150,)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(pair_value("p", "a")).collect()]
    assert got == ["1", "3", None, "x=y", None, None, None, "%20z", "v" * 100]


def test_pair_value_key_is_literal(spark):
    got = spark.createDataFrame([("a.b=1&axb=2",)], "p string").select(pair_value("p", "axb")).first()[0]
    assert got == "2"


def test_json_find_any_depth(spark):
    rows = [('{"user_session_guid":"s1","v":2}',), ('{"a":[{"x":1},{"user_session_guid":"s2"}]}',),
            ('{"meta":{"hop":3}}',), ('{"user_session_guid":"s3"',), ('{"user_session_guid":"q\\"x"}',),
            ('{"note":"a,\\"user_session_guid\\":\\"no\\"","user_session_guid":"yes"}',), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "j string").select(json_find("j", "user_session_guid")).collect()]
    assert got == ["s1", "s2", None, None, 'q"x', "yes", None]


def test_date_from_int(spark):
    got = spark.range(1).select(date_from_int(F.lit(1240316)), date_from_int(F.lit(1190619))).first()
    assert got[0] == dt.date(2024, 3, 16) and got[1] == dt.date(2019, 6, 19)
    assert to_date_value(1240316) == dt.date(2024, 3, 16)


def test_event_time_null_when_part_missing(spark):
    df = spark.createDataFrame([(1000, 5), (1000, None)], "e long, m int")
    assert [r[0] for r in df.select(event_time("e", "m")).collect()] == [1005, None]


def test_like_underscore_is_wildcard(spark):
    df = spark.createDataFrame([("prepareXpwd_v2",), ("prepare_pwd",), ("prepare-email",)], "t string")
    got = [r[0] for r in df.select(like_any("t", ["prepare_pwd%"])).collect()]
    assert got == [True, True, False]


def test_mask_matching(spark):
    df = spark.createDataFrame([("EAP1",), ("c-1",), (None,)], "c string")
    assert [r[0] for r in df.select(mask_matching("c", "EAP%")).collect()] == [None, "c-1", None]


def test_json_find_on_long_and_odd_texts(spark):
    # Made-up headers: a long value, many escapes, a repeated member, and text after the end.
    long, escaped = "x" * 100_000, "\\\\n" * 50_000
    rows = [(f'{{"k":"{long}"}}',), (f'{{"a":"{escaped}","k":"v"}}',), ('{"k":"first","k":"second"}',),
            ('{"k":"v"} more',), ('{"k":"v"',), ('{"k":"v"}}',), ('{"k":"v"},"w":{"b":1}',), ('{"k":"v"},{"k":"w"}',)]
    out = spark.createDataFrame(rows, "t string").select(json_find("t", "k").alias("v")).collect()
    assert [r.v for r in out] == [long[:100], "v", "first", None, None, None, None, None]
