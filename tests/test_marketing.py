"""Marketing stage load and reports against independent SQL, plus dialect edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from spillway.plans import marketing, marketing_sql
from spillway.session import read_table
from spillway.sources.stage import split_fields


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def lines(spark, mid_dir):
    return read_table(spark, mid_dir, "ad_stage_lines")


def test_stage_load_matches_sql(lines, con):
    assert_same(marketing.stage_load(lines), con, marketing_sql.STAGE_LOAD_SQL)


def test_rejects_match_sql(lines, con):
    assert_same(marketing.rejected_lines(marketing.classify_lines(lines)), con, marketing_sql.LOAD_REJECTS_SQL)


def test_loaded_plus_rejected_is_input(lines):
    c = marketing.classify_lines(lines)
    data = lines.filter("line_no > 1").count()
    assert marketing.loaded_rows(c).count() + marketing.rejected_lines(c).count() == data


@pytest.mark.parametrize("fn,sql", [
    (marketing.file_load_report, marketing_sql.FILE_LOAD_REPORT_SQL),
    (marketing.stage_list, marketing_sql.STAGE_LIST_SQL),
    (marketing.ingest_daily_monitor, marketing_sql.INGEST_DAILY_MONITOR_SQL),
    (marketing.campaign_daily_trend, marketing_sql.CAMPAIGN_DAILY_TREND_SQL),
])
def test_line_reports_match_sql(lines, con, fn, sql):
    assert_same(fn(lines), con, sql)


@pytest.mark.parametrize("fn,sql", [
    (marketing.campaign_kpis, marketing_sql.CAMPAIGN_KPIS_SQL),
    (marketing.audience_kpis, marketing_sql.AUDIENCE_KPIS_SQL),
    (marketing.marketing_key_violations, marketing_sql.KEY_VIOLATIONS_SQL),
])
def test_loaded_reports_match_sql(lines, con, fn, sql):
    assert_same(fn(marketing.stage_load(lines)), con, sql)


def test_distinct_ads_within_tolerance(lines):
    loaded = marketing.stage_load(lines)
    exact = {r[0]: r[1] for r in loaded.groupBy("xyz_campaign_id").agg(F.count_distinct("ad_id")).collect()}
    for r in marketing.distinct_ads_approx(loaded).collect():
        assert abs(r.distinct_ads - exact[r.xyz_campaign_id]) <= 0.05 * exact[r.xyz_campaign_id]


def test_split_dialect(spark):
    rows = [('a,"b,c",d\\,e,,""',), ('x\\\\,y',), ('"he said ""hi""",z',), ('',)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(split_fields(F.col("line"))).collect()]
    assert got[0] == ["a", "b,c", "d,e", None, ""]
    assert got[1] == ["x\\", "y"]
    assert got[2] == ['he said "hi"', "z"]
    assert got[3] == [None]


def test_reasons_in_check_order(spark):
    header = "ad_id,xyz_campaign_id,fb_campaign_id,age,gender,interest,Impressions,Clicks,Spent,Total_Conversion,Approved_Conversion"
    data = [
        "1,2,3,30-34,M,5,100,2,1.005,1,0",            # loads, Spent rounds half up
        ",2,3,30-34,M,5,100,2,1.0,1,0",               # null_key
        "1,2,3,30-34,M,5,100,2,1.0,1",                # column_count (10 fields)
        "1,many,3,30-34,M,5,100,2,1.0,1,0",           # not_a_number
        "1,2,3,30-34-x,M,5,100,2,1.0,1,0",            # too_long (age)
        "1,2,3,30-34, M,5,100,2,1.0,1,0",             # too_long (gender with a blank)
        "1,2,3,30-34,M,5,100,2,123456789.99,1,0",     # decimal_overflow
        "1,2,3,30-34,M,5,100,2,,,",                   # loads with nulls
    ]
    ts = datetime(2025, 4, 1)
    rows = [("f.csv", ts, 1, header)] + [("f.csv", ts, i + 2, line) for i, line in enumerate(data)]
    df = spark.createDataFrame(rows, "file_path string, file_arrived_at timestamp_ntz, line_no int, line string")
    got = {r.line_no: r for r in marketing.classify_lines(df).collect()}
    assert [got[i].reason for i in range(2, 10)] == [
        None, "null_key", "column_count", "not_a_number", "too_long", "too_long", "decimal_overflow", None]
    assert str(got[2].Spent) == "1.01"
    assert got[9].Spent is None and got[9].Total_Conversion is None


def test_run_stage_load_creates_table_and_rejects(spark, lines, tmp_path):
    out = str(tmp_path / "mk")
    loaded = marketing.run_stage_load(lines, out)
    n = loaded.count()
    assert spark.table("store_superstore.marketingdata").count() >= n > 0
    assert spark.read.parquet(f"{out}/rejects").count() == lines.filter("line_no > 1").count() - n


def test_preview_returns_distinct_loaded_rows(spark, lines, mid_dir):
    loaded = marketing.stage_load(lines)
    got = marketing.preview_job(spark, mid_dir).collect()
    table_rows = {tuple(r) for r in loaded.select(*marketing.TABLE_COLUMNS).collect()}
    assert len(got) == min(10, loaded.count())
    assert len({tuple(r) for r in got}) == len(got) and all(tuple(r) in table_rows for r in got)
