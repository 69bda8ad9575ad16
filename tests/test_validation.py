"""Envelope parsing, typing and rejection reasons on small made-up staged rows."""

import datetime as dt
import json

import pytest

from ledgerflow.operators import loads as LD
from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.schemas import STAGING_DDL

TS = dt.datetime(2024, 6, 30, 2, 0, 0)


def staged(spark, values):
    return spark.createDataFrame([(i + 1, TS, v) for i, v in enumerate(values)], STAGING_DDL)


def delivery(**over):
    rec = {"address": "ул. Лесная, 1", "courier_id": "c1", "delivery_id": "d1",
           "delivery_ts": "2023-04-10 12:30:00", "order_id": "o1", "order_ts": "2023-04-10 12:00:00",
           "rate": 3, "sum": 1000, "tip_sum": 100}
    rec.update(over)
    return {k: v for k, v in rec.items() if v is not Ellipsis}


def envelope(*records):
    return json.dumps({"objects": list(records)}, ensure_ascii=False, sort_keys=True)


def test_envelope_status(spark):
    values = ['{bad', '{"objects": 5}', '{"objects": []}', "{}", None, envelope(delivery()),
              '{"objects": [{"order_id":', '{"objects": [{"a": 1}]} trailing']
    got = {r.id: (r.status, r.record_count) for r in S.parse_status(staged(spark, values)).collect()}
    assert got == {1: ("malformed", None), 2: ("not_array", None), 3: ("ok", 0), 4: ("ok", 0),
                   5: ("null_value", None), 6: ("ok", 1), 7: ("malformed", None), 8: ("malformed", None)}
    assert S.flatten_deliveries(staged(spark, values)).count() == 1


def test_text_is_kept_exactly(spark):
    # Made-up names with quotes, backslashes, line breaks and a combining accent.
    names = ['Cafe "North"', "back\\slash", "line\nbreak", "  spaced  ", "é"]
    value = envelope(*[{"_id": f"r{i}", "name": n} for i, n in enumerate(names)])
    got = [r.name for r in S.flatten_restaurants(staged(spark, [value])).orderBy("array_pos").collect()]
    assert got == names


def reasons(spark, *records, known=("c1",)):
    known_df = spark.createDataFrame([(k,) for k in known], "courier_id string")
    checked = Q.checked_deliveries(staged(spark, [envelope(*records)]), known_df)
    return [sorted(r.reasons) for r in checked.orderBy("array_pos").collect()], checked


@pytest.mark.parametrize("over,expected", [
    ({}, []),
    ({"rate": 4.5}, ["bad_rate"]),
    ({"rate": "x"}, ["bad_rate"]),
    ({"order_ts": "x"}, ["bad_timestamp"]),
    ({"order_ts": "2024"}, ["bad_timestamp"]),
    ({"order_ts": "2024-06-24T12:07:48.826718Z"}, []),
    ({"sum": "10.005"}, []),
    ({"sum": "-0.004"}, []),
    ({"sum": "-0.005"}, ["negative_sum"]),
    ({"sum": 1e12}, ["amount_overflow"]),
    ({"sum": "abc"}, ["bad_number"]),
    ({"tip_sum": -1}, []),
    ({"rate": 0}, []),
    ({"rate": 6}, []),
    ({"address": "я" * 255}, []),
    ({"address": "я" * 256}, ["too_long"]),
    ({"address": "я" * 255 + "   "}, []),
    ({"address": None}, ["missing_field"]),
    ({"address": ...}, ["missing_field"]),
    ({"courier_id": "zz"}, ["unknown_courier"]),
    ({"extra": 1}, []),
])
def test_delivery_rules(spark, over, expected):
    got, _ = reasons(spark, delivery(**over))
    assert got == [sorted(expected)]


def test_rounded_amounts(spark):
    _, checked = reasons(spark, delivery(sum="10.005"), delivery(sum="-0.004", order_id="o2"))
    sums = [str(r.sum) for r in checked.orderBy("array_pos").collect()]
    assert sums == ["10.01", "0.00"]


def test_newest_version_wins_then_position(spark):
    first = envelope(delivery(tip_sum=1))
    second = envelope(delivery(tip_sum=2), delivery(tip_sum=3))
    rows = spark.createDataFrame([(1, TS, first), (2, TS + dt.timedelta(minutes=1), second),
                                  (3, None, envelope(delivery(tip_sum=9)))], STAGING_DDL)
    known = spark.createDataFrame([("c1",)], "courier_id string")
    winners = LD.delivery_winners(Q.checked_deliveries(rows, known)).collect()
    assert [(w.order_id, str(w.tip_sum), w.staging_id, w.array_pos) for w in winners] == [("o1", "3.00", 2, 1)]
