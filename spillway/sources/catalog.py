"""Catalog tables over raw lake folders, and SQL over files in place."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def crawl_table(spark: SparkSession, path: str, fmt: str, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Discover the schema of the files under ``path`` and register them as table ``name``.

    Partition folders (``key=value``) become partition columns.  The table is
    external: dropping it leaves the files.  ``recoverPartitions`` registers
    the partitions already present, without which a partitioned table reads
    as empty.
    """
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    inferred = reader.load(path)
    partitions = _partition_columns(spark, path)
    data_cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in inferred.schema.fields if f.name not in partitions
    )
    part_cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in inferred.schema.fields if f.name in partitions
    )
    opts = ""
    if options:
        opts = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({data_cols}{', ' + part_cols if part_cols else ''}) USING {fmt} {opts} "
        + (f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partitions)}) " if partitions else "")
        + f"LOCATION '{path}'"
    )
    if partitions:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of ``key=value`` folder levels directly under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names: list[str] = []
    current = hpath
    while True:
        dirs = [s for s in fs.listStatus(current) if s.isDirectory() and "=" in s.getPath().getName()
                and not s.getPath().getName().startswith(("_", "."))]
        if not dirs:
            return names
        names.append(dirs[0].getPath().getName().split("=", 1)[0])
        current = dirs[0].getPath()


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table."""
    return spark.table(name)


def query_files(spark: SparkSession, sql: str, locations: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Run ``sql`` over files in place: each ``name -> (format, path)`` becomes a temporary view."""
    for name, (fmt, path) in locations.items():
        spark.read.format(fmt).load(path).createOrReplaceTempView(name)
    return spark.sql(sql)
