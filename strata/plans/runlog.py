"""The run log: append-only JSON records of medallion stages, and reports on it.

A record is (log_id, job_name, job_run_id, table_name, status, logged_at,
row_count).  Each stage appends STARTED before it runs and SUCCEEDED (with
the rows written) or FAILED after, so the log is durable even when the
driver dies mid-stage.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import seconds_between
from strata.session import path_exists

LOG_SCHEMA = (
    "log_id bigint, job_name string, job_run_id string, table_name string, "
    "status string, logged_at timestamp, row_count bigint"
)
# Microsecond timestamps in the JSON text, so a read back is exact.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def new_id() -> int:
    """A random positive 63-bit id."""
    return uuid.uuid4().int >> 65


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log folder, all its subfolders included, as a table (empty when
    nothing was logged yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("timestampFormat", TS_FORMAT)
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def _normalised(records: DataFrame) -> DataFrame:
    return records.select(
        "log_id", "job_name", "job_run_id",
        F.coalesce(F.col("table_name"), F.lit("NA")).alias("table_name"),
        "status", "logged_at", "row_count",
    )


def append_records(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Append log records idempotently by ``log_id``.

    A missing table name becomes "NA"; a record whose log_id is already in
    the log is not appended again, so a redelivered batch adds nothing.
    Records are only ever appended, never rewritten.
    """
    recs = _normalised(records).dropDuplicates(["log_id"])
    existing = read_log(spark, path).select("log_id")
    new = recs.join(existing, "log_id", "left_anti")
    # Every append lands in a subfolder of its own, so concurrent writers
    # never share a commit directory.
    new.write.mode("append").option("timestampFormat", TS_FORMAT).json(f"{path}/batch={uuid.uuid4().hex}")


class RunLog:
    """Writer of one run's records, kept in the run's own subfolder.

    Stages of a run may log from several threads; their appends are
    serialised so they never share a commit directory.
    """

    def __init__(self, spark: SparkSession, path: str, job_run_id: str | None = None):
        self.spark = spark
        self.path = path
        self.job_run_id = job_run_id or uuid.uuid4().hex
        self.folder = f"{path}/run={self.job_run_id}"
        self._lock = threading.Lock()

    def record(self, job_name: str, table_name: str | None, status: str, row_count: int | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        row = [(new_id(), job_name, self.job_run_id, table_name, status, now, row_count)]
        # A fresh random log_id cannot be in the log yet: append without the check.
        with self._lock:
            _normalised(self.spark.createDataFrame(row, LOG_SCHEMA)).coalesce(1).write.mode("append") \
                .option("timestampFormat", TS_FORMAT).json(self.folder)

    def records(self) -> DataFrame:
        return read_log(self.spark, self.folder).filter(F.col("job_run_id") == self.job_run_id)


def latest_status(log: DataFrame) -> DataFrame:
    """Latest record per job_name: greatest logged_at, then greatest log_id."""
    w = Window.partitionBy("job_name").orderBy(F.col("logged_at").desc(), F.col("log_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "job_name", "job_run_id", "status", "logged_at", "row_count"
    )


def stage_durations(log: DataFrame) -> DataFrame:
    """Per (job_name, job_run_id) with a STARTED record: start, outcome, end,
    rows and duration.  The outcome is the earliest SUCCEEDED or FAILED
    record, SUCCEEDED winning a tie; records written twice change nothing."""
    runs = log.filter(F.col("job_run_id") != "NA")
    started = runs.filter(F.col("status") == "STARTED").groupBy("job_name", "job_run_id").agg(
        F.min("logged_at").alias("started_at")
    )
    ends = runs.filter(F.col("status").isin("SUCCEEDED", "FAILED"))
    w = Window.partitionBy("job_name", "job_run_id").orderBy(
        F.col("logged_at").asc(), F.when(F.col("status") == "SUCCEEDED", 0).otherwise(1), F.col("log_id").asc()
    )
    outcome = ends.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "job_name", "job_run_id", F.col("status").alias("outcome"), F.col("logged_at").alias("ended_at"), "row_count"
    )
    joined = started.join(outcome, ["job_name", "job_run_id"], "left")
    return joined.select(
        "job_name", "job_run_id", "started_at", "ended_at", "outcome", "row_count",
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("duration_s"),
    )


def failure_summary(log: DataFrame) -> DataFrame:
    """Per job: stage records started, succeeded, failed, never finished, and
    the failure rate; a record written twice counts once."""
    distinct = log.dropDuplicates(["job_name", "job_run_id", "table_name", "status", "logged_at"])
    agg = distinct.groupBy("job_name").agg(
        F.count_if(F.col("status") == "STARTED").alias("started"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )
    return agg.select(
        "job_name", "started", "succeeded", "failed",
        (F.col("started") - F.col("succeeded") - F.col("failed")).alias("unfinished"),
        (F.col("failed").cast("double") / F.when(F.col("started") > 0, F.col("started"))).alias("failure_rate"),
    )


RUN_LATEST_STATUS_SQL = """
SELECT job_name, job_run_id, status, logged_at, row_count FROM job_runs
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY logged_at DESC, log_id DESC) = 1
"""

STAGE_DURATIONS_SQL = """
WITH runs AS (SELECT * FROM job_runs WHERE job_run_id <> 'NA'),
started AS (SELECT job_name, job_run_id, min(logged_at) AS started_at FROM runs WHERE status = 'STARTED' GROUP BY 1, 2),
outcome AS (
  SELECT job_name, job_run_id, status AS outcome, logged_at AS ended_at, row_count FROM runs
  WHERE status IN ('SUCCEEDED', 'FAILED')
  QUALIFY row_number() OVER (PARTITION BY job_name, job_run_id
                             ORDER BY logged_at, CASE WHEN status = 'SUCCEEDED' THEN 0 ELSE 1 END, log_id) = 1
)
SELECT s.job_name, s.job_run_id, s.started_at, o.ended_at, o.outcome, o.row_count,
       (epoch_us(o.ended_at) - epoch_us(s.started_at)) / 1e6 AS duration_s
FROM started s LEFT JOIN outcome o USING (job_name, job_run_id)
"""

FAILED_STAGE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT job_name, job_run_id, table_name, status, logged_at FROM job_runs)
SELECT job_name, count(*) FILTER (WHERE status = 'STARTED') AS started,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'STARTED') - count(*) FILTER (WHERE status = 'SUCCEEDED')
         - count(*) FILTER (WHERE status = 'FAILED') AS unfinished,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status = 'STARTED'), 0) AS failure_rate
FROM d GROUP BY job_name
"""
