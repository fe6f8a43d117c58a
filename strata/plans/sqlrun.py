"""The gate for SQL from outside, and running what it accepts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.replies import looks_like_query, reaches_outside, statement_of, wrap_query
from strata.session import fresh_folder

#: Statements parsed between two writes of their verdicts.
PARSED_AT_ONCE = 5_000


class RejectedStatement(ValueError):
    """The text is not a single read-only query."""


def parses_as_query(spark: SparkSession, statement: str) -> bool:
    """Whether Spark's own parser takes the whole text for one query.  Nothing runs."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except (PySparkException, Py4JJavaError):
        return False
    return True


def judged(statements: DataFrame) -> DataFrame:
    """Add ``accepted`` to rows with a ``statement``: true exactly when it is a single query.

    Only Spark's parser can tell, and it runs on the Spark driver.  So the
    distinct statements that begin as a query does pass through there, some
    thousand at a time, and those that it refuses are written to a table; the
    rows themselves stay on the cluster.
    """
    spark = statements.sparkSession
    refused = fresh_folder(spark, "refused")
    spark.createDataFrame([], "statement string").write.parquet(f"{refused}/part=none")
    waiting = statements.select("statement").filter(looks_like_query(F.col("statement"))).distinct().toLocalIterator()
    part = 0
    with ThreadPoolExecutor(max_workers=8) as pool:
        while batch := [r["statement"] for r in islice(waiting, PARSED_AT_ONCE)]:
            verdicts = pool.map(lambda s: parses_as_query(spark, s), batch)
            bad = [(s,) for s, ok in zip(batch, verdicts, strict=True) if not ok]
            if bad:
                spark.createDataFrame(bad, "statement string").write.parquet(f"{refused}/part={part}")
            part += 1
    known = spark.read.schema("statement string").option("recursiveFileLookup", "true").parquet(refused).withColumn("refused", F.lit(True))
    found = statements.join(known, "statement", "left").withColumn("accepted", looks_like_query(F.col("statement")) & F.col("refused").isNull())
    return found.select(*statements.columns, "accepted")


def run_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run one read-only query and return its result as a DataFrame.

    The text passes the same gate as model-written SQL and is then wrapped in
    ``SELECT * FROM (...)``.  Queries that call Java methods or read files by
    path are refused too.  Failures raise.
    """
    s = F.col("s")
    check = spark.range(1).select(statement_of(F.lit(sql)).alias("s")).select("s", (looks_like_query(s) & ~reaches_outside(s)).alias("ok")).first()
    if not check["ok"] or not parses_as_query(spark, check["s"]):
        raise RejectedStatement(f"not a single read-only query: {sql!r}")
    return spark.sql(wrap_query(check["s"]))
