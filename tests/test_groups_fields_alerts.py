"""Groups of requests by person, fields of raw JSON, and price alerts."""

from collections import Counter
from fractions import Fraction

import pytest

from conftest import  spark_rows
from spillway.operators.field_types import field_types, json_field_types
from spillway.operators.groups import connected_groups
from spillway.plans import lake
from spillway.session import read_table
from spillway.streaming import alerts


def test_long_chains_and_stars_are_connected(spark, tmp_path):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5), (9, 250)]
    found = connected_groups(spark.createDataFrame(links, "a long, b long").repartition(3), f"{tmp_path}/links")
    assert {tuple(r) for r in found.collect()} == (
        {(i, 100) for i in range(101, 161)} | {(i, 7) for i in [9, *range(200, 260)]} | {(5, 4)})


@pytest.mark.parametrize("document, found", [
    (b' {"a.b[": [1, -0, 2.0, 1e3, null], "c\\\\": {}} ',
     {("", "object"): 1, (".a\\.b\\[", "array"): 1, (".a\\.b\\[[]", "integer"): 2, (".a\\.b\\[[]", "double"): 2,
      (".a\\.b\\[[]", "null"): 1, (".c\\\\", "object"): 1}),
    (b'{"a": 1, "a": "{}"}', {("", "object"): 1, (".a", "string"): 1}),
    (b'[[true]]', {("", "array"): 1, ("[]", "array"): 1, ("[][]", "boolean"): 1}),
    (b'{"\\ud800": 1}', {("", "object"): 1, (".?", "integer"): 1}),
    (b"9" * 5000, {("", "integer"): 1}),
    *((bad, {("", "invalid"): 1}) for bad in (b"", b"NaN", b"[1,]", b"{} {}", b"{'a': 1}", b'"\xff"', b"\xef\xbb\xbf1", b'"\n"', b"[" * 200_000)),
])
def test_fields_of_a_document(document, found):
    assert field_types(document) == Counter(found)


def test_field_counts_add_up(spark, small_dir):
    found = lake.json_field_types_job(spark, small_dir).collect()
    roots = Counter()
    for r in found:
        assert 0 < r.documents <= r.occurrences
        roots[r.source] += r.documents if r.path == "" else 0
    assert roots == {"ticks": read_table(spark, small_dir, "quote_messages").filter("value is not null").count(),
                     "forecasts": read_table(spark, small_dir, "forecast_responses").filter("body is not null").count(),
                     "profiles": read_table(spark, small_dir, "profile_requests").filter("event is not null").count()}
    rows = spark.createDataFrame([("x", b"[1, 2]"), ("x", b"[3]"), ("x", None), (None, b"1")], "source string, document binary")
    assert spark_rows(json_field_types(rows)) == sorted(
        [("x", "", "array", 2, 2), ("x", "[]", "integer", 2, 3), (None, "", "integer", 1, 1)], key=repr)


def plain_alerts(trades):
    references, found = {}, []
    for t in sorted(trades, key=lambda t: (t.broker_time, t.topic, t.partition, t.offset)):
        before = references.setdefault(t.symbol, t.price)
        exact = Fraction(repr(before))
        if t.price != before and abs(Fraction(repr(t.price)) - exact) >= abs(exact) / 20:
            found.append((t.topic, t.partition, t.offset, t.symbol, t.broker_time, t.price, before))
            references[t.symbol] = t.price
    return sorted(found)


def test_moves_are_exact():
    share = Fraction("0.05")
    assert alerts.moved(21.21, 20.20, share) and not alerts.moved(21.209999, 20.20, share)
    assert alerts.moved(0.01, 0.0, share) and not alerts.moved(0.0, 0.0, share)
    assert alerts.moved(-0.95, -1.0, share) and alerts.moved(1.0, float("inf"), share)
