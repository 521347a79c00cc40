"""File sinks: versioned replace, append, snapshots, per-batch partitions; catalog tables."""

from __future__ import annotations

import pytest
from spillway.plans.marketing import MARKETING_TABLE
from spillway.sinks.tables import create_table


def test_typed_table_records_constraints(spark, tmp_path):
    name = create_table(spark, MARKETING_TABLE, str(tmp_path / "tables" / "marketingdata"))
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["primary_key"] == "ad_id" and props["not_null"] == "ad_id"
    fields = {f.name: f for f in spark.table(name).schema.fields}
    assert fields["Spent"].dataType.simpleString() == "decimal(10,2)"
