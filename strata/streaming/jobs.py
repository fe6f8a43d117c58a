"""The streaming jobs.  Each takes the landing folder, output folders and a
checkpoint folder, runs until the landed input is consumed and returns the
resulting table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.text import PRICE, plain_decimal
from strata.operators import changes as chg
from strata.operators.dedup import keep_first, latest_by_key
from strata.plans import questions as qa
from strata.session import path_exists
from strata.sources.files import CSV_OPTIONS
from strata.streaming.store import Kept, Store

ANSWER_SCHEMA = "request_id bigint, status string, reply string, ordinal bigint, row map<string,string>"


def landed(spark: SparkSession, landing: str, schema: StructType | str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed files as a stream with a declared schema; CSV files are read as ``scan_csv`` does."""
    reader = spark.readStream.format(fmt).schema(schema).options(**CSV_OPTIONS if fmt == "csv" else {}).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing)


def run_stream(writer, checkpoint: str) -> None:
    """Run a stream until it has consumed what has landed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def ingest_incremental(spark: SparkSession, landing: str, bronze: str, schema, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Land new files into the bronze Parquet folder, each row exactly once.

    The file sink commits every micro-batch in its metadata log together
    with the checkpoint, so a stop at any point and a restart neither lose
    nor repeat rows; reading the folder uses that log.
    """
    stream = landed(spark, landing, schema, files_per_batch)
    run_stream(stream.writeStream.format("parquet").option("path", bronze), checkpoint)
    return spark.read.schema(schema).parquet(bronze)


def merge_stream(spark: SparkSession, landing: str, schema, table: str, checkpoint: str,
                 newest: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None) -> Store:
    """Merge landed rows into a current table: of each micro-batch and of the
    table, the rows that ``newest`` keeps stay (table ``rows`` of the store)."""
    stream = landed(spark, landing, schema, files_per_batch)
    store = Store(spark, table, {"rows": Kept(stream.schema, newest)})
    run_stream(stream.writeStream.foreachBatch(lambda batch, i: store.take(checkpoint, i, {"rows": newest(batch)})), checkpoint)
    return store


def newest_listings(feed: DataFrame) -> DataFrame:
    """The latest version of each listing; rows without a listing_id are left out."""
    return latest_by_key(feed, ["listing_id"], "updated_at")


def stream_listings_latest(spark: SparkSession, landing: str, schema, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """The current listings.  A micro-batch adds only its own newest rows,
    which are merged with earlier ones as they grow (``strata.streaming.store``)."""
    return merge_stream(spark, landing, schema, table, checkpoint, newest_listings, files_per_batch).read("rows")


def newest_contacts(feed: DataFrame) -> DataFrame:
    """The latest version of each contact; rows without a crm_id are left out."""
    return latest_by_key(feed, ["crm_id"], "updated_at")


def stream_customer_cdc(spark: SparkSession, landing: str, schema, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """The current customers from replicated changes.  A micro-batch adds only
    its newest change per customer, deletes included."""
    return chg.current_customers(merge_stream(spark, landing, schema, table, checkpoint, chg.newest_changes, files_per_batch).read("rows"))


def _latest_totals(spark: SparkSession, totals: DataFrame, keys: list[str], table: str, checkpoint: str) -> DataFrame:
    """Add to ``table`` the totals that each micro-batch changed; returns the last ones of every key."""
    schema = StructType(totals.schema.fields).add("batch_id", "long")
    store = Store(spark, table, {"totals": Kept(schema, lambda rows: keep_first(rows, keys, [F.col("batch_id").desc()]))})

    def add(batch: DataFrame, batch_id: int) -> None:
        store.take(checkpoint, batch_id, {"totals": batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))})

    run_stream(totals.writeStream.outputMode("update").foreachBatch(add), checkpoint)
    return store.read("totals").drop("batch_id")


def stream_spend_by_region(spark: SparkSession, landing: str, schema, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running spend per region and currency, from landed CSV files.

    Rows that are equal once trimmed count once, in whatever files or batches
    they land: the state holds a digest of every distinct row, and behind it
    the totals.  Every micro-batch adds the totals that it changed.
    """
    stream = landed(spark, landing, schema, files_per_batch, "csv")
    rows = stream.select(*[F.trim(c).alias(c) for c in stream.columns])
    # A NULL and an empty text must not give the same digest.
    whole = F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in rows.columns]))
    once = rows.withColumn("digest", F.sha2(whole, 256)).dropDuplicates(["digest"])
    spend = plain_decimal(F.col("total_spend"), PRICE)
    totals = once.groupBy("region", "currency").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(spend).alias("priced"), F.sum(spend).alias("total_spend"))
    return _latest_totals(spark, totals, ["region", "currency"], table, checkpoint)


def stream_brand_intake(spark: SparkSession, landing: str, schema, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running per-brand totals.  Spark keeps the aggregation state in the
    checkpoint; every micro-batch adds the totals that it changed."""
    stream = landed(spark, landing, schema, files_per_batch)
    price = plain_decimal(F.col("selling_price"), PRICE)
    totals = stream.groupBy(F.trim("brand").alias("brand")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(price).alias("priced"), F.sum(price).alias("total_selling")
    )
    return _latest_totals(spark, totals, ["brand"], table, checkpoint)


def stream_failed_stage_alerts(spark: SparkSession, landing: str, schema, alerts: str, checkpoint: str,
                               files_per_batch: int | None = None, watermark: str | None = None) -> DataFrame:
    """One alert per distinct FAILED record.  The dedup state holds only the
    keys of failed records, so a record written twice alerts once, also
    across restarts; the file sink appends each alert exactly once.

    By default no record is ever dropped, so the state grows with the number
    of failures.  ``watermark`` (such as "7 days") bounds it instead: state
    older than the watermark on ``logged_at`` is purged, and records arriving
    later than that are ignored.
    """
    stream = landed(spark, landing, schema, files_per_batch)
    keys = ["job_name", "job_run_id", "table_name", "logged_at"]
    failed = stream.filter(F.col("status") == "FAILED").select(*keys)
    if watermark:
        failed = failed.withWatermark("logged_at", watermark)
    failed = failed.dropDuplicates(keys)
    run_stream(failed.writeStream.format("parquet").option("path", alerts), checkpoint)
    return spark.read.schema(failed.schema).parquet(alerts)


def stream_answer_questions(spark: SparkSession, landing: str, schema, replies: DataFrame, bank: DataFrame | None,
                            answers: str, work: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Answer requests as they land.  Each micro-batch answers the request_ids
    not seen by earlier batches and writes them as ``batch=<id>``; a
    replayed batch rewrites its own folder, so every request is answered
    once across batches and restarts.  Gold must not change during the call:
    a statement that several batches ask for runs once."""
    stream = landed(spark, landing, schema, files_per_batch)
    seen, answered = f"{work}/seen", []

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        requests = batch
        if path_exists(spark, seen):
            done = spark.read.parquet(seen).filter(F.col("batch") < batch_id).select("request_id").distinct()
            requests = batch.join(done, "request_id", "left_anti")
        out = qa.answer(spark, requests, replies, f"{work}/batch={batch_id}", bank, answered)
        out.write.mode("overwrite").parquet(f"{answers}/batch={batch_id}")
        # Every handled request counts as seen, also one that asks for no answer.
        batch.select("request_id").distinct().write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        answered.append(f"{work}/batch={batch_id}")

    run_stream(stream.writeStream.foreachBatch(answer_batch), checkpoint)
    if not path_exists(spark, answers):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(answers).drop("batch")
