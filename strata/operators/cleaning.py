"""Generic bronze cleaning rules, applied to any source whatever its schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def q(name: str) -> Column:
    """Column by exact name, safe for names holding spaces or dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def key_columns(columns: list[str]) -> list[str]:
    """Deduplication key inferred from names alone: every column named ``id`` or
    ending in ``_id``, in any case, in column order."""
    return [c for c in columns if c.lower() == "id" or c.lower().endswith("_id")]


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per top-level column: ``column_name``, ``kept`` and ``non_null``.

    All columns are counted in a single aggregate (one scan, partial
    aggregation per task).  Only NULL is missing: "", NaN, empty arrays and
    structs of NULL fields count as values.
    """
    cols = df.columns
    counts = df.agg(*[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(cols)])
    return counts.select(F.inline(entries)).select(
        "column_name", (F.col("non_null") > 0).alias("kept"), "non_null"
    )


def empty_columns(df: DataFrame) -> list[str]:
    """Names of top-level columns that hold no non-NULL value (one Spark
    action).  A table without rows keeps all its columns: there is nothing
    to judge them by, and its schema is what readers expect."""
    if not df.columns:
        return []
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    if row["_rows"] == 0:
        return []
    return [c for i, c in enumerate(df.columns) if row[f"c{i}"] == 0]


def drop_null_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop all-NULL top-level columns; returns the frame and the dropped names."""
    dropped = empty_columns(df)
    return df.select(*[q(c) for c in df.columns if c not in dropped]), dropped


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces of every top-level string column.

    Blank text becomes "", never NULL; nested text is left alone.
    """
    return df.select(
        *[F.trim(q(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else q(f.name) for f in df.schema.fields]
    )


def any_not_null(cols: list[str]) -> Column:
    """True when at least one of ``cols`` is non-NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | q(c).isNotNull()
    return cond


def drop_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows where any of ``cols`` (default: all columns) is non-NULL.

    Unlike ``na.drop("all")`` a NaN counts as a value.
    """
    return df.filter(any_not_null(cols or df.columns))


def stamp_ingest_date(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Add (or replace) ``ingest_date`` with the run's date."""
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return df.withColumn("ingest_date", F.lit(day))


# Expected results as SQL (DuckDB dialect) for the contact cleaning jobs.
TRIM_CONTACTS_SQL = """
SELECT crm_id, trim(name, ' ') AS name, trim(email, ' ') AS email, trim(lifecycle_stage, ' ') AS lifecycle_stage,
       trim(notes, ' ') AS notes, address, tags, updated_at
FROM crm_contacts
"""

DROP_NULL_ROWS_CONTACTS_SQL = """
SELECT name, email, lifecycle_stage FROM crm_contacts
WHERE name IS NOT NULL OR email IS NOT NULL OR lifecycle_stage IS NOT NULL
"""

NON_NULL_CONTACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) > 0 AS kept, count({c}) AS non_null FROM crm_contacts"
    for c in ["crm_id", "name", "email", "lifecycle_stage", "notes", "address", "tags", "updated_at"]
)

INFER_KEY_SQL = """
SELECT * FROM (VALUES
  ('phone_listings', ['listing_id']), ('crm_contacts', ['crm_id']), ('customer_replica', ['customer_id']),
  ('spend_export', []::VARCHAR[]), ('job_runs', ['log_id', 'job_run_id']), ('example_bank', ['example_id']),
  ('user_questions', ['request_id', 'session_id']), ('model_replies', ['reply_id', 'request_id']),
  ('landing_objects', []::VARCHAR[])
) t(table_name, key_columns)
"""
