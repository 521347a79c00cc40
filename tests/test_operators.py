"""Generic operators: reply arrays, file lines, live queries, upserts, samples, properties."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import spark_rows
from spillway.functions.json import response_array
from spillway.plans import marketing


def test_response_array(spark):
    # Lookup replies made up for the test.
    rows = [(200, '{"jobs": [{"id": 1}, {"id": 2}]}'), (500, '{"jobs": [{"id": 3}]}'),
            (200, '{"jobs": "none"}'), (200, "not json"), (None, None)]
    df = spark.createDataFrame(rows, "status int, body string")
    got = [r[0] for r in df.select(response_array(F.col("status"), F.col("body"), "jobs", "struct<id:int>")).collect()]
    assert [[j.id for j in g] for g in got] == [[1, 2], [], [], [], []]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet='0123456789,"\\ab- ', max_size=40), min_size=1, max_size=25))
def test_loaded_plus_rejected_equals_input(spark, lines):
    # Random stage lines made up by the property test.
    t = datetime(2025, 1, 1)
    rows = [("f.csv", t, 1, "header")] + [("f.csv", t, i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, file_arrived_at timestamp_ntz, line_no int, line string")
    c = marketing.classify_lines(df)
    assert marketing.loaded_rows(c).count() + marketing.rejected_lines(c).count() == len(lines)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**40, 2**40), st.one_of(st.none(), st.text(max_size=20)),
                          st.one_of(st.none(), st.decimals(min_value=-9999, max_value=9999, places=2,
                                                           allow_nan=False, allow_infinity=False))),
                min_size=1, max_size=20))
def test_publish_decode_round_trip(spark, rows):
    # Rows made up by the property test: any ints, texts (with quotes and unicode) and decimals survive.
    from spillway.plans.ticker import publish_rows

    df = spark.createDataFrame(rows, "id bigint, t string, d decimal(6,2)")
    back = publish_rows(df, "x").select(F.from_json("value", df.schema).alias("r")).select("r.*")
    assert spark_rows(back) == spark_rows(df)
