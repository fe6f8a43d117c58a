"""File scans of bronze folders: Parquet, JSON Lines and CSV, recursively."""

from __future__ import annotations

import json
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.session import path_exists
from strata.sources.sinks import write_table

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
#: How CSV is read, here and through the catalog.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
}
#: With a declared schema, so many lines with text tell whether a folder is JSON.
PROBED_LINES = 100


def scan_parquet(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Every Parquet file below ``path``; file schemas are merged so that a
    column added in later files survives (NULL in the older ones)."""
    return spark.read.options(recursiveFileLookup="true", mergeSchema=str(merge_schema).lower()).parquet(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """JSON Lines below ``path``, recursively, with a declared or inferred schema."""
    reader = spark.read.option("recursiveFileLookup", "true").options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """CSV files with a header below ``path``, every column as text.

    Header names are checked against the first file's header (column order
    included), so files with different headers fail the read instead of
    misaligning columns.  Values are not trimmed, and an unquoted empty
    field reads as NULL while a quoted one ("") stays the empty string (the
    NUL character stands in as the null marker so that the two differ).

    Large files are read by many tasks, for which every line feed must end a
    row; for quoted values with line feeds pass ``multiLine="true"``, which
    reads each file in one task.
    """
    reader = spark.read.options(**CSV_OPTIONS | options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _readable(df: DataFrame, fmt: str) -> bool:
    cols = df.columns
    if not cols:
        return False
    if fmt == "json" and cols == [CORRUPT]:
        return False
    return True


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines below ``path`` that are not blank."""
    return spark.read.option("recursiveFileLookup", "true").text(path).filter(F.length(F.trim("value")) > 0)


def _json_lines_probe(spark: SparkSession, path: str) -> DataFrame:
    """A one-column frame when most of the folder's first lines are JSON
    objects, else a frame with only a corrupt-record column (a miss).  Only
    those lines are read, instead of inferring a schema from everything, and
    a few broken ones don't decide."""
    lines = _text_lines(spark, path).limit(PROBED_LINES).collect()

    def is_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    found = sum(is_object(r["value"]) for r in lines)
    return spark.createDataFrame([], "probe string" if 2 * found > len(lines) else f"{CORRUPT} string")


def scan_auto(spark: SparkSession, path: str, schema: StructType | str | None = None) -> tuple[str | None, DataFrame | None]:
    """Detect a folder's format: Parquet, then JSON, then CSV.

    A read that fails, gives no columns, or (for JSON) gives only a
    corrupt-record column is a miss.  A declared ``schema`` is used to read
    the text formats once detected (Parquet carries its own), and with one a
    folder without any line of text is a table without rows, landed as JSON.
    Returns ``(format, frame)``, or ``(None, None)`` when no format reads the
    folder.
    """
    attempts = (
        ("parquet", lambda: scan_parquet(spark, path)),
        # With a declared schema, JSON is detected from the first lines only.
        ("json", lambda: scan_json(spark, path) if schema is None else _json_lines_probe(spark, path)),
        ("csv", lambda: scan_csv(spark, path)),
    )
    for fmt, read in attempts:
        try:
            df = read()
        except (AnalysisException, PySparkException, Py4JJavaError) as exc:
            log.debug("%s is not %s: %s", path, fmt, exc)
            continue
        if _readable(df, fmt):
            if schema is not None and fmt == "json":
                df = scan_json(spark, path, schema)
            elif schema is not None and fmt == "csv":
                df = scan_csv(spark, path, schema)
            return fmt, df
    if schema is not None and path_exists(spark, path) and _text_lines(spark, path).isEmpty():
        return "json", scan_json(spark, path, schema)
    return None, None


def scan(spark: SparkSession, path: str, fmt: str = "auto", schema: StructType | str | None = None) -> tuple[str | None, DataFrame | None]:
    """Read a folder in a given format, or detect it when ``fmt`` is "auto"."""
    if fmt == "auto":
        return scan_auto(spark, path, schema)
    if fmt == "parquet":
        return fmt, scan_parquet(spark, path)
    if fmt == "json":
        return fmt, scan_json(spark, path, schema)
    if fmt == "csv":
        return fmt, scan_csv(spark, path, schema)
    raise ValueError(f"unknown format {fmt!r}")


def checked_json(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Every line of JSON below ``path``, broken ones included.

    Gives the columns of ``schema``, then ``broken_record`` (the line as it
    landed), ``reason`` and ``file``.  A line is broken when it is no complete
    JSON object or a value does not fit its declared type; then all columns
    of ``schema`` are NULL.  ``broken_record`` and ``reason`` are NULL for
    sound lines.  Blank lines are no records.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    lines = spark.read.option("recursiveFileLookup", "true").text(path).filter(F.length(F.trim("value")) > 0)
    whole = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    read = lines.select("value", F.col("_metadata.file_path").alias("file"), F.from_json("value", whole, options | {"columnNameOfCorruptRecord": CORRUPT}).alias("r"))
    # As the only element of a list, so that text after an object counts too.
    alone = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<variant>")
    is_object = F.col("value").rlike(r"^\s*\{") & (F.coalesce(F.size(alone), F.lit(0)) == 1)
    reason = F.when(~is_object, "not a complete JSON object").when(F.col("r").isNull() | F.col(f"r.{CORRUPT}").isNotNull(), "a value does not fit its type")
    return _with_records(read.withColumn("reason", reason), schema, F.col("value"))


def checked_csv(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Every record of the CSV files below ``path``, as ``checked_json`` gives
    them; one with missing or extra fields is broken.  Files have a header."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    whole = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "enforceSchema": "true"} | options
    read = spark.read.options(**options).schema(whole).csv(path).select(F.struct("*").alias("r"), F.col("_metadata.file_path").alias("file"))
    broken = F.col(f"r.{CORRUPT}")
    return _with_records(read.withColumn("reason", F.when(broken.isNotNull(), "missing or extra fields, or a value that does not fit its type")), schema, broken)


def _with_records(read: DataFrame, schema: StructType, record: Column) -> DataFrame:
    sound = F.col("reason").isNull()
    return read.select(*[F.when(sound, F.col("r")[f.name]).alias(f.name) for f in schema.fields], F.when(~sound, record).alias("broken_record"), "reason", "file")


def load_checked(records: DataFrame, bronze: str, aside: str) -> int:
    """Write the sound rows of ``checked_json`` or ``checked_csv`` to
    ``bronze`` and the broken ones to ``aside`` with file and reason; returns
    how many were broken.  The files are read a second time only if any were."""
    spark, counted = records.sparkSession, Observation()
    seen = records.observe(counted, F.count("reason").alias("broken"))
    write_table(seen.filter("reason is null").drop("broken_record", "reason", "file"), bronze)
    broken = records.filter("reason is not null").select("file", "reason", "broken_record")
    write_table(broken if counted.get["broken"] else spark.createDataFrame([], broken.schema), aside)
    return counted.get["broken"]
