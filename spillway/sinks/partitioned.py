"""Tables kept in parts that are replaced one by one.

A merge that touches a few parts of a large table writes only those anew.
Files are never changed in place: a commit adds one small manifest that names the folder of
each part it wrote, so readers see a merge whole or not at all, and a failed one
leaves the table as it was.  One writer at a time may commit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spillway.sinks.files import current_version, write_version

MANIFEST_SCHEMA = "part string, folder string, until timestamp_ntz"


def merge_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with all rows of each key in ``changes`` replaced by those of ``changes``.

    Every other row stays as it is, repeated ones and those with a null key too.
    """
    return table.join(changes.select(key).distinct(), key, "left_anti").select(table.columns).unionByName(changes)


class PartitionedTable:
    """The table of ``schema`` below ``folder``, with rows dealt to parts by the text that ``part`` gives them."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, part: Column):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.part = F.coalesce(part, F.lit("none"))

    def _manifest(self) -> list:
        """One row for each part."""
        version = current_version(self.spark, f"{self.folder}/manifests")
        return self.spark.read.parquet(version).collect() if version else []

    def until(self) -> datetime | None:
        """The time up to which changes have been merged."""
        return next((row.until for row in self._manifest()), None)

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The rows of all or some parts."""
        folders = [row.folder for row in self._manifest() if row.folder and (parts is None or row.part in parts)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, until: datetime | None, parts: set[str] | None = None) -> None:
        """Make ``rows`` the content of ``parts``, or of the whole table, and ``until`` its time.

        Rows are spread over tasks by size, so many tasks write a part that holds most of them.
        """
        named = rows.withColumn("_part", F.hex(F.encode(self.part, "UTF-8")))
        version = write_version(named.hint("rebalance", "_part"), f"{self.folder}/rows", ["_part"])
        written = self.spark.read.schema(named.schema).parquet(version).select("_part").distinct().collect()
        folders = {r.part: r.folder for r in self._manifest() if r.folder and parts is not None and r.part not in parts}
        folders |= {bytes.fromhex(r[0]).decode(): f"{version}/_part={r[0]}" for r in written}
        manifest = [(part, folder, until) for part, folder in folders.items()] or [(None, None, until)]
        write_version(self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1), f"{self.folder}/manifests")

    def merge(self, changes: DataFrame, key: str, until: datetime | None) -> None:
        """Merge ``changes`` (see :func:`merge_by_key`), writing only the parts that this alters."""
        held = self.read().join(changes.select(key).distinct(), key, "left_semi")
        touched = changes.select(self.part.alias("part")).union(held.select(self.part)).distinct()
        parts = {r.part for r in touched.collect()}
        self.replace(merge_by_key(self.read(parts), changes, key), until, parts)
