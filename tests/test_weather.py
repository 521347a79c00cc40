"""Weather ETL jobs against independent SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck
from spillway.functions.json import first_element_fields
from spillway.functions.udf import weather_fields_udf


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


def test_first_condition_reads_python_literals(spark):
    texts = ["[{'main': None, 'description': 'None left', 'icon': '01d'}]", r"[{'main': 'caf\xe9', 'description': 'a\\x41', 'icon': None}]",
             r"""[{'main': 'it\'s "wet"', 'description': "None's", 'icon': '02n'}]""", "[None]", "None", None]
    rows = spark.createDataFrame([(t,) for t in texts], "weather string")
    native = first_element_fields("weather", ["main", "description", "icon"])
    both = rows.select(F.struct(*[c.alias(n) for n, c in native.items()]).alias("a"), weather_fields_udf("weather").alias("b")).collect()
    assert [r.a for r in both] == [r.b for r in both]
    assert tuple(both[0].a) == ("", "None left", "01d") and both[1].a.main == "caf\u00e9"
