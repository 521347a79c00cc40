"""Marketing auto-ingest: stage CSV files into the typed marketing table.

Every data line of every stage file is split under the stage dialect,
checked against the table declaration and either loaded or rejected with
the reason of its first failing check, so that loaded plus rejected equals
the data lines.  Duplicated primary keys are loaded (the table cannot enforce
them) and reported.  Dashboards aggregate the loaded rows per campaign and
per audience segment.

Scale: splitting and validation are per-line native expressions in the scan
stage; reports are single aggregations with map-side partial aggregation,
so the campaign holding half of the lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.analytics import approx_distinct, key_violations, ratio
from spillway.operators.sample import preview
from spillway.operators.upsert import change_history
from spillway.operators.validate import conform_types
from spillway.session import read_table, run_dir, work_dir
from spillway.sinks.tables import Column, TableSpec, append_to_table, create_table
from spillway.sources.stage import FileFormat, data_lines, split_fields, stage_list

# The marketing table as declared in the warehouse.
MARKETING_TABLE = TableSpec(
    namespace="store_superstore",
    name="marketingdata",
    columns=(
        Column("ad_id", "int", nullable=False),
        Column("xyz_campaign_id", "int"),
        Column("fb_campaign_id", "int"),
        Column("age", "string", max_length=5),
        Column("gender", "string", max_length=1),
        Column("interest", "int"),
        Column("Impressions", "bigint"),
        Column("Clicks", "int"),
        Column("Spent", "decimal(10,2)"),
        Column("Total_Conversion", "int"),
        Column("Approved_Conversion", "int"),
    ),
    primary_key=("ad_id",),
)
TABLE_COLUMNS = [c.name for c in MARKETING_TABLE.columns]
LINE_KEY = ["file_path", "line_no"]


def classify_lines(lines: DataFrame, file_format: FileFormat = FileFormat()) -> DataFrame:
    """Every data line of the stage files with typed values and ``reason``."""
    data = data_lines(lines, ["file_path"], file_format).select(
        "file_path", "file_arrived_at", "line_no", "line", split_fields(F.col("line"), file_format).alias("fields"))
    return conform_types(data, "fields", MARKETING_TABLE, keep=["file_path", "file_arrived_at", "line_no", "line"])


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Rows that load: ``file_path, line_no`` and the table's 11 columns."""
    return classified.filter(F.col("reason").isNull()).select(*LINE_KEY, *TABLE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that do not load, with the reason of the first failing check."""
    return classified.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def stage_load(lines: DataFrame) -> DataFrame:
    return loaded_rows(classify_lines(lines))


def file_load_report(lines: DataFrame) -> DataFrame:
    """Per stage file: data lines, loaded and rejected (header-only files included)."""
    per_file = lines.groupBy("file_path").agg(F.max("file_arrived_at").alias("file_arrived_at"))
    counts = (classify_lines(lines).groupBy("file_path")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count_if(F.col("reason").isNull()).alias("loaded"),
                   F.count_if(F.col("reason").isNotNull()).alias("rejected")))
    return (per_file.join(counts, "file_path", "left")
            .select("file_path", "file_arrived_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "loaded", "rejected")]))


def ingest_daily_monitor(lines: DataFrame) -> DataFrame:
    """Per arrival day and outcome ('loaded' or a reject reason): files and lines."""
    c = classify_lines(lines).select(
        F.to_date("file_arrived_at").alias("day"),
        F.coalesce(F.col("reason"), F.lit("loaded")).alias("outcome"), "file_path")
    return c.groupBy("day", "outcome").agg(F.count_distinct("file_path").alias("files"),
                                           F.count(F.lit(1)).alias("lines"))


def marketing_key_violations(loaded: DataFrame) -> DataFrame:
    """ad_id values loaded more than once, with the number of rows and files."""
    return key_violations(loaded, "ad_id", extra=[F.count_distinct("file_path").alias("files")])


def _kpis(loaded: DataFrame, dims: list[str]) -> DataFrame:
    agg = loaded.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("ads"),
        F.sum("Impressions").cast("bigint").alias("impressions"),
        F.sum("Clicks").cast("bigint").alias("clicks"),
        F.sum("Spent").cast("decimal(20,2)").alias("spent"),
        F.sum("Total_Conversion").cast("bigint").alias("conversions"),
        F.sum("Approved_Conversion").cast("bigint").alias("approved"),
    )
    return agg.select(*dims, "ads", "impressions", "clicks", "spent", "conversions", "approved",
                      ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                      ratio(F.col("spent"), F.col("clicks")).alias("cpc"),
                      ratio(F.col("conversions"), F.col("clicks")).alias("conversion_rate"))


def campaign_kpis(loaded: DataFrame) -> DataFrame:
    """Totals, click-through rate, cost per click and conversion rate per campaign."""
    return _kpis(loaded, ["xyz_campaign_id"])


def audience_kpis(loaded: DataFrame) -> DataFrame:
    """The same metrics per audience segment (age band, gender) as loaded."""
    return _kpis(loaded, ["age", "gender"])


def campaign_daily_trend(lines: DataFrame) -> DataFrame:
    """Campaign metrics per arrival day of the stage files, for trend charts."""
    loaded = classify_lines(lines).filter(F.col("reason").isNull()).withColumn("day", F.to_date("file_arrived_at"))
    return _kpis(loaded, ["day", "xyz_campaign_id"])


def distinct_ads_approx(loaded: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct ads per campaign."""
    return approx_distinct(loaded, ["xyz_campaign_id"], "ad_id", "distinct_ads")


def ad_history(lines: DataFrame) -> DataFrame:
    """Every version of each loaded ad, with the period in which it was current.

    The warehouse doesn't enforce the table's primary key; the current versions hold each ``ad_id`` once.
    """
    loaded = classify_lines(lines).filter(F.col("reason").isNull())
    return change_history(loaded, MARKETING_TABLE.primary_key, TABLE_COLUMNS[1:], "file_arrived_at", LINE_KEY)


def run_stage_load(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the stage into ``store_superstore.marketingdata`` and write rejects.

    The lines are classified once and written under a new
    ``out_dir/classified/run=...`` folder; loaded rows are appended to the
    table (created with its namespace under ``out_dir/tables`` on first use),
    rejected lines with reasons to ``out_dir/rejects``.  Later runs with the
    same ``out_dir`` append to the same table and rejects.  Returns the loaded
    rows of this run with their file and line.
    """
    import uuid

    spark = lines.sparkSession
    classified_path = f"{out_dir}/classified/run={uuid.uuid4().hex[:12]}"
    classify_lines(lines).drop("fields").write.parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    create_table(spark, MARKETING_TABLE, f"{out_dir}/tables/marketingdata")
    loaded = loaded_rows(classified)
    append_to_table(loaded, MARKETING_TABLE)
    rejected_lines(classified).write.mode("append").parquet(f"{out_dir}/rejects")
    return loaded


def ingest_batch_handler(out_dir: str):
    """The micro-batch handler of :func:`auto_ingest` writing under ``out_dir``.

    Per batch, lines already in the ledger of *earlier* batches are skipped,
    the rest are classified, and loaded rows, rejects and ledger entries are
    written as partition ``batch_id=N`` of ``out_dir/loaded``,
    ``out_dir/rejects`` and ``out_dir/ledger``.  A replayed batch recomputes
    the same result and replaces its own partitions, so it changes nothing.
    """
    from spillway.session import path_exists
    from spillway.sinks.files import write_batch_partition

    ledger = f"{out_dir}/ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch
        if path_exists(spark, ledger):
            seen = spark.read.parquet(ledger).filter(F.col("batch_id") < batch_id).select("file_path", "line_no")
            lines = lines.join(seen, ["file_path", "line_no"], "left_anti")
        classified = classify_lines(lines).drop("fields").persist()
        try:
            write_batch_partition(loaded_rows(classified), f"{out_dir}/loaded", batch_id)
            write_batch_partition(rejected_lines(classified), f"{out_dir}/rejects", batch_id)
            write_batch_partition(lines.select("file_path", "line_no").distinct(), ledger, batch_id)
        finally:
            classified.unpersist()

    return handle


def auto_ingest(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Standing load: every stage line is loaded once, whatever the restarts or replays.

    ``stream`` delivers numbered stage lines; a file's lines may arrive in
    several micro-batches.  The checkpoint
    records the source files already read; see :func:`ingest_batch_handler`
    for what each batch writes.
    """
    from spillway.streaming.runner import run_to_end

    run_to_end(stream, ingest_batch_handler(out_dir), checkpoint)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The marketing table as loaded by :func:`auto_ingest`."""
    return spark.read.parquet(f"{out_dir}/loaded").select(*LINE_KEY, *TABLE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: each takes (spark, data_dir) and returns its result.


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_stage_lines")


def stage_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stage file into the marketing table; rejects go to their own table."""
    return run_stage_load(_lines(spark, data_dir), f"{work_dir(spark)}/marketing")


def load_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage line the load skips, with the reason of its first failing check."""
    return rejected_lines(classify_lines(_lines(spark, data_dir)))


def file_load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage file: data lines, loaded and rejected."""
    return file_load_report(_lines(spark, data_dir))


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ad_id values loaded more than once, with their rows and files."""
    return marketing_key_violations(stage_load(_lines(spark, data_dir)))


def campaign_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, click-through rate, cost per click and conversion rate per campaign."""
    return campaign_kpis(stage_load(_lines(spark, data_dir)))


def audience_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing metrics per audience segment (age band, gender) of the loaded stage rows."""
    return audience_kpis(stage_load(_lines(spark, data_dir)))


def campaign_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing metrics per arrival day and campaign, for trend charts."""
    return campaign_daily_trend(_lines(spark, data_dir))


def stage_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage's files with line count, text size, arrival time and compression."""
    return stage_list(_lines(spark, data_dir))


def preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten loaded marketing rows, for a quick look."""
    return preview(stage_load(_lines(spark, data_dir)).select(*TABLE_COLUMNS), 10)


def distinct_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct ads per campaign."""
    return distinct_ads_approx(stage_load(_lines(spark, data_dir)))


def auto_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standing load over the stage until it is drained; returns the table's content."""
    from spillway.streaming.sources import table_stream

    out = run_dir(spark, "marketing-stream")
    auto_ingest(table_stream(spark, data_dir, "ad_stage_lines"), out, f"{out}/checkpoint")
    return ingested_rows(spark, out)


def daily_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day and outcome (loaded or a reject reason): files and lines."""
    return ingest_daily_monitor(_lines(spark, data_dir))


def ad_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each ad in the marketing table, with its period."""
    return ad_history(_lines(spark, data_dir))
