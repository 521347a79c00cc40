"""Inputs that once were lost, cut or misread: late files, long fields, text after JSON, folders of part files."""

import json

import pytest
from pyspark.sql import functions as F

from spillway.functions.json import is_json_object
from spillway.functions.numbers import to_double, to_int_trunc
from spillway.plans import ticker
from spillway.session import read_table
from spillway.sources.stage import FileFormat, split_fields


def test_one_json_object_and_nothing_after_it(spark):
    texts = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"a":2}': True, '{"a":{"b":[1]}}': True, '{"a":1} trailing': False,
             '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "[1]": False, "7": False, '{"a":': False, "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_only_decimal_notation_is_a_number(spark):
    df = spark.createDataFrame([("12d",), ("0x1p3",), ("5f",), ("1e2",), (" 5",), ("-.5",)], "t string")
    assert [r.x for r in df.select(to_double("t").alias("x")).collect()] == [None, None, None, 100.0, 5.0, -0.5]
    assert [r.x for r in df.select(to_int_trunc("t").alias("x")).collect()] == [None, None, None, 100, 5, 0]


def test_fields_of_any_length_and_other_delimiters(spark):
    long = "x," * 60_000
    line = spark.createDataFrame([(f'a,"{long}",b',)], "line string")
    assert line.select(split_fields(F.col("line"))).first()[0] == ["a", long, "b"]
    other = FileFormat(delimiter="|", enclosed_by="'", escape_unenclosed="^")
    line = spark.createDataFrame([("a,b|'c|''d'|e^|f|",)], "line string")
    assert line.select(split_fields(F.col("line"), other)).first()[0] == ["a,b", "c|'d", "e|f", None]


@pytest.fixture
def growing(spark, small_dir, tmp_path):
    """A folder whose tables are folders of part files, and a function that adds a table's rows once more."""
    names = ["order_file_lines", "quote_messages"]
    for name in names:
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")

    def add(name):
        read_table(spark, small_dir, name).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), add


def test_a_topic_in_part_files_is_archived_whole(spark, small_dir, growing):
    archived = lambda folder: ticker.archive_stream_job(spark, folder).count()
    assert archived(growing[0]) == archived(small_dir) > 0
