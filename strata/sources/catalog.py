"""Catalog registration of layer tables written as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, name: str, path: str, partition_columns: list[str] | None = None) -> DataFrame:
    """Create or replace the catalog entry ``name`` over the Parquet folder ``path``.

    The entry is dropped and created again so that a schema change is
    picked up; partitioned tables get their partitions discovered, otherwise
    they would read as empty.  Dropping an entry over an external path keeps
    the data.
    """
    # A temporary view of that name would be dropped in place of the table.
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalogued table."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
