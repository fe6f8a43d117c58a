"""The bronze landing area: which objects are real data files, and is there
anything worth a run.

Listings come either from an object listing table (object_key, source,
size_bytes, modified_at, etag) or from ``list_landing``, which lists a
folder tree with Spark's ``binaryFile`` source without reading contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import utc_date


def is_data_file(key: Column, size: Column) -> Column:
    """A non-empty object whose key is not a folder marker and has no path
    segment starting with "_" (``_SUCCESS``, ``_temporary/...``)."""
    return (
        (size > 0)
        & ~key.endswith("/")
        & ~F.exists(F.split(key, "/"), lambda seg: seg.startswith("_"))
    )


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Object listing of a landing folder tree: key relative to ``root``,
    source (first folder), size, modification time and a content-free etag.

    Only file metadata is selected, so no file content is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    prefix = root.rstrip("/") + "/"
    key = F.substring_index(F.col("path"), prefix.split(":", 1)[-1].lstrip("/"), -1)
    return files.select(
        key.alias("object_key"),
        F.split(key, "/")[0].alias("source"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.md5(F.concat_ws("|", F.col("path"), F.col("length").cast("string"), F.col("modificationTime").cast("string"))).alias("etag"),
    )


def landing_manifest(objects: DataFrame) -> DataFrame:
    """Real data files, one row per distinct key: the listing with the
    latest ``modified_at``, ties broken by the greatest etag."""
    files = objects.filter(is_data_file(F.col("object_key"), F.col("size_bytes")))
    w = Window.partitionBy("object_key").orderBy(F.col("modified_at").desc(), F.col("etag").desc())
    return (
        files.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("object_key", "source", "size_bytes", "modified_at")
    )


def bronze_gate(objects: DataFrame) -> DataFrame:
    """Per source: has_data, data_files, total_bytes and latest_modified.

    Sources holding only markers or empty files appear with has_data false.
    """
    per_source = landing_manifest(objects).groupBy("source").agg(
        F.count(F.lit(1)).alias("data_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("latest_modified"),
    )
    sources = objects.select("source").distinct()
    joined = sources.join(per_source, sources["source"].eqNullSafe(per_source["source"]), "left").select(
        sources["source"], "data_files", "total_bytes", "latest_modified"
    )
    return joined.select(
        "source",
        (F.coalesce(F.col("data_files"), F.lit(0)) > 0).alias("has_data"),
        F.coalesce(F.col("data_files"), F.lit(0)).cast("bigint").alias("data_files"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        "latest_modified",
    )


def has_data(objects: DataFrame) -> bool:
    """True when the landing area holds at least one data file.

    ``isEmpty`` stops at the first qualifying object.
    """
    return not objects.filter(is_data_file(F.col("object_key"), F.col("size_bytes"))).isEmpty()


def intake_daily(objects: DataFrame) -> DataFrame:
    """Data files and bytes per source and UTC day of modification."""
    return landing_manifest(objects).groupBy("source", utc_date(F.col("modified_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes")
    )


# Expected results as SQL (DuckDB dialect) over the object listing table.
DATA_FILE_SQL = ("size_bytes > 0 AND NOT ends_with(object_key, '/') AND "
                 "NOT list_bool_or(list_transform(string_split(object_key, '/'), lambda s: starts_with(s, '_')))")

MANIFEST_SQL = f"""
SELECT object_key, source, size_bytes, modified_at FROM landing_objects WHERE {DATA_FILE_SQL}
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, etag DESC) = 1
"""

BRONZE_GATE_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
s AS (SELECT DISTINCT source FROM landing_objects),
a AS (SELECT source, count(*) AS n, sum(size_bytes) AS b, max(modified_at) AS t FROM m GROUP BY source)
SELECT s.source, coalesce(a.n, 0) > 0 AS has_data, coalesce(a.n, 0) AS data_files,
       CAST(coalesce(a.b, 0) AS BIGINT) AS total_bytes, a.t AS latest_modified
FROM s LEFT JOIN a ON s.source IS NOT DISTINCT FROM a.source
"""

INTAKE_DAILY_SQL = f"""
SELECT source, CAST(modified_at AS DATE) AS day, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM ({MANIFEST_SQL}) GROUP BY 1, 2
"""
