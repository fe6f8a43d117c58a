"""Deduplication: by inferred key, whole rows, first occurrence and latest version.

Per-key choices use ``row_number() ... = 1``, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so a hot key (one import
account, the NULL key) is cut down to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from strata.operators.cleaning import q


def _sortable(df: DataFrame, name: str) -> Column:
    """A sort key for a column; maps are compared by their sorted entries."""
    f = df.schema[name]
    if isinstance(f.dataType, MapType):
        return F.array_sort(F.map_entries(q(name)))
    return q(name)


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key value (NULLs equal), the first by ``order``."""
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def dedup_by_key(df: DataFrame, keys: list[str], prefer: list[Column] | None = None) -> DataFrame:
    """One whole row per key value, NULL keys counting as one value.

    The survivor is the first row in a total order: ``prefer`` first (for
    example the latest version), then every other column ascending with NULLs
    last, so the result does not depend on partitioning or arrival order.
    """
    rest = [_sortable(df, c).asc_nulls_last() for c in df.columns if c not in keys]
    return keep_first(df, keys, list(prefer or []) + rest)


def dedup_full_row(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (NULL equal to NULL)."""
    return df.dropDuplicates()


def latest_by_key(df: DataFrame, keys: list[str], version: str, skip_null_keys: bool = True) -> DataFrame:
    """Latest version per key: the row with the greatest ``version``.

    Rows equal in key and version are copies, so the pick among them is free.
    """
    if skip_null_keys:
        for k in keys:
            df = df.filter(q(k).isNotNull())
    return keep_first(df, keys, [q(version).desc()])
