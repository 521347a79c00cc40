"""Typed catalog tables with declared constraints.

Spark's file-based tables do not enforce ``NOT NULL`` or primary keys, so a
:class:`TableSpec` keeps the declaration and the loaders check it before
writing: rows violating ``NOT NULL`` are rejected with a reason, and primary
key duplicates are reported (see ``operators.analytics.key_violations``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None  # VARCHAR(n) / CHAR(n) length, checked on load


@dataclass(frozen=True)
class TableSpec:
    namespace: str
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}"

    def ddl_columns(self) -> str:
        parts = []
        for c in self.columns:
            parts.append(f"`{c.name}` {c.type}" + ("" if c.nullable else " NOT NULL"))
        return ", ".join(parts)


def create_table(spark: SparkSession, spec: TableSpec, location: str) -> str:
    """Create the namespace and the table (if absent) at ``location``; return its name.

    A new namespace is located beside the table's folder, so nothing is
    written to the session's default warehouse folder.

    The column list carries the declared types and ``NOT NULL``.  File-based
    tables enforce neither ``NOT NULL`` nor keys, so both are also recorded
    as table properties (``not_null``, ``primary_key``) and enforced by the
    loaders' validation before rows are appended.
    """
    parent = location.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{spec.namespace}` LOCATION '{parent}/{spec.namespace}.db'")
    not_null = ",".join(c.name for c in spec.columns if not c.nullable)
    props = f"TBLPROPERTIES ('primary_key' = '{','.join(spec.primary_key)}', 'not_null' = '{not_null}')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{spec.namespace}`.`{spec.name}` ({spec.ddl_columns()}) "
        f"USING parquet LOCATION '{location}' {props}"
    )
    return spec.qualified


def append_to_table(df: DataFrame, spec: TableSpec) -> None:
    """Append rows to the table, columns matched by name in table order."""
    df.select(*[f"`{c.name}`" for c in spec.columns]).write.insertInto(spec.qualified)
