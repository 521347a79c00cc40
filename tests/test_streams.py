"""Standing loads: restarts resume, replays change nothing, late files still load."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from conftest import spark_rows
from spillway.plans import marketing
from spillway.session import read_table


def _arrive(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_marketing_replayed_batch_changes_nothing(spark, mid_dir, tmp_path):
    lines = read_table(spark, mid_dir, "ad_stage_lines")
    out = str(tmp_path / "out")
    batch = lines
    handle = marketing.ingest_batch_handler(out)
    handle(batch, 0)
    first = spark_rows(marketing.ingested_rows(spark, out))
    handle(batch, 0)
    assert spark_rows(marketing.ingested_rows(spark, out)) == first
    handle(batch, 1)  # the same files again in a later batch add nothing
    assert spark_rows(marketing.ingested_rows(spark, out)) == first


def test_auto_ingest_watches_the_stage_folder(spark, tmp_path):
    import gzip

    from spillway.sources.stage import Stage, read_stage_lines, stage_line_stream

    # Stage files made up for the test; the third arrives later, compressed.
    stage = tmp_path / "stage"
    stage.mkdir()
    header = "ad_id,xyz_campaign_id,fb_campaign_id,age,gender,interest,Impressions,Clicks,Spent,Total_Conversion,Approved_Conversion"
    (stage / "a.csv").write_text(header + "\n1,2,3,30-34,M,5,100,2,1.5,1,0\n,2,3,30-34,M,5,100,2,1.5,1,0\n")
    (stage / "b.csv").write_text(header + "\n2,2,3,\"35,39\",F,5,10,1,0.5,0,0\n")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    marketing.auto_ingest(stage_line_stream(spark, Stage("marketing", str(stage)), 1), out, cp)
    with gzip.open(stage / "c.csv.gz", "wt") as f:
        f.write(header + "\n3,2,3,40-44,M,5,100,2,1.5,1,0\n")
    marketing.auto_ingest(stage_line_stream(spark, Stage("marketing", str(stage)), 1), out, cp)
    expected = marketing.stage_load(read_stage_lines(spark, Stage("marketing", str(stage))))
    assert spark_rows(marketing.ingested_rows(spark, out)) == spark_rows(expected)
    assert sorted(r.ad_id for r in marketing.ingested_rows(spark, out).collect()) == [1, 2, 3]
    assert spark.read.parquet(f"{out}/rejects").count() == 1
