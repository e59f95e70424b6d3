"""Which messages count as one complete JSON object of the expected types. All messages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions import json as js
from rivulet.functions.parse import strict_long
from rivulet.functions.time import utc8_day_key, utc8_wall_time

VISITS = [
    ('{"id":"a","pageId":3}', True),
    ('{"id":"a"}\n', True),
    ('\t {"id":"a"} \r\n', True),
    ('{"id":"a","x":1,"x":2}', True),
    ('{"id":null}', True),
    ("{}", True),
    ('{"id":"a"}{"id":"b"}', False),
    ('{"id":"a"},{"id":"b"}', False),
    ('{"id":"a"} junk}', False),
    ('{"id":"a"}}', False),
    ('{"id":"a"}] junk', False),
    ('{"id":"a"},0] junk', False),
    ('{"id":"a"', False),
    ("{'id':'a'}", False),
    ('[{"id":"a"}]', False),
    ('{"id":7}', False),
    ('{"pageId":"3"}', False),
    ('{"pageId":3.5}', False),
    ("", False),
    (None, False),
]


@pytest.mark.parametrize("shape, cases", [
    (js.VISIT, VISITS),
    (js.METRIC, [('{"fields":{"used":1.5,"max":2}}', True), ('{"fields":{"used":null}}', True),
                 ('{"fields":{"used":"NaN"}}', False), ('{"fields":{"used":"Infinity"}}', False),
                 ('{"fields":{"used":NaN}}', False), ('{"tags":{"a":1}}', False), ('{"tags":{"a":"1"}}', True)]),
])
def test_decoding(spark, shape, cases):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value string")
    got = {r["i"]: r["ok"] for r in df.select("i", shape.decode(F.col("value"))[1].alias("ok")).collect()}
    assert [(v, got[i]) for i, (v, _) in enumerate(cases)] == cases


def test_integers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("12\n",), ("12\r",), (" 1",)], "t string")
    assert [r[0] for r in df.select(strict_long(F.col("t"))).collect()] == [12, -3, None, None, None]


def test_wall_time_does_not_depend_on_the_session_zone(spark):
    # 2026-03-07 18:30:00.123 UTC is 02:30 the next day in UTC+8, an hour that New York skips.
    df = spark.createDataFrame([(1772908200123,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(utc8_wall_time(F.col("ms")), utc8_wall_time(F.col("ms"), "T", millis=True),
                        utc8_day_key(F.col("ms"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-03-08 02:30:00", "2026-03-08T02:30:00.123", "20260308")
