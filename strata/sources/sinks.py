"""Sinks: silver snapshots, plain tables, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, keep_history: bool = False, partition_col: str = "ingest_date") -> None:
    """Write a silver snapshot partitioned by ``partition_col``.

    Without history the whole table is replaced (each run is a full
    snapshot).  With history only the partitions present in ``df`` are
    replaced, so other run dates stay and rerunning a date replaces it.
    """
    mode = "dynamic" if keep_history else "static"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a result as CSV with a header, text kept exactly.

    Whitespace is not trimmed, fields with quotes, commas or newlines are
    quoted, and NULL is written as an empty unquoted field while "" is
    written quoted, so both survive a read back.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("quoteAll", "false")
        .csv(path)
    )
