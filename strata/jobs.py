"""Runnable jobs, one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write tables put them in a fresh folder below the shared root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import seconds_between, utc_date
from strata.functions.vectors import hashed_embedding
from strata.operators import changes as chg
from strata.operators import cleaning as c
from strata.operators import models, retrieval
from strata.operators import quality as qual
from strata.operators.dedup import dedup_by_key, latest_by_key
from strata.operators.joins import join_left
from strata.plans import customers as cust
from strata.plans import embeddings
from strata.plans import gold as g
from strata.plans import medallion as med
from strata.plans import questions as qa
from strata.plans import runlog as rl
from strata.session import cut_lineage, fresh_folder, read_table
from strata.sources import landing as land
from strata.sources.catalog import register_table
from strata.sources.files import scan_csv
from strata.sources.sinks import export_csv, write_table


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.build_gold(read_table(spark, data_dir, "phone_listings"))


# --- gold -----------------------------------------------------------------

def gold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold listing table, register it as ``gold`` and return it."""
    path = fresh_folder(spark, "gold")
    write_table(_gold(spark, data_dir), path)
    return register_table(spark, "gold", path)


def gold_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-brand summary, register it as ``gold_brand`` and return it."""
    path = fresh_folder(spark, "gold_brand")
    write_table(g.brand_summary(_gold(spark, data_dir)), path)
    return register_table(spark, "gold_brand", path)


def gold_brand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand listings and revenue per day of the listing version, for trends."""
    return g.brand_daily(_gold(spark, data_dir))


def coerce_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing row with typed prices, rating and profit."""
    return g.typed_listings(read_table(spark, data_dir, "phone_listings")).select(
        "listing_id", "original_price", "selling_price", "rating", "profit"
    )


def filter_rating_above(spark: SparkSession, data_dir: str, above: float = 4.5) -> DataFrame:
    """Gold listings rated strictly above ``above`` (4.5 by default)."""
    return g.filter_rating(_gold(spark, data_dir), above)


def filter_memory_storage(spark: SparkSession, data_dir: str, memory: str = "8 GB", storage: str = "256 GB") -> DataFrame:
    """Gold listings with exactly this RAM and storage text (8 GB and 256 GB by default)."""
    return g.filter_spec(_gold(spark, data_dir), memory, storage)


def top_products_by_profit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` gold listings by profit, ties by listing_id, with their rank."""
    return g.top_listings(_gold(spark, data_dir), "profit", n)


def top_sellers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` gold listings by selling price ('top sellers'), ties by listing_id, with their rank."""
    return g.top_listings(_gold(spark, data_dir), "selling_price", n)


def top_products_dedup(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Top ``n`` by profit, then rows repeating an earlier (brand, model, profit) dropped; the answer may shrink."""
    top = g.top_listings(_gold(spark, data_dir), "profit", n)
    return g.drop_repeated_triples(top).select("rank", "listing_id", "brand", "model", "profit")


def dedup_brand_model_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first gold listing (smallest listing_id) of every (brand, model, profit)."""
    return g.first_per_triple(_gold(spark, data_dir))


def loss_making_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: listings sold below their original price, the total lost and their share."""
    return g.loss_making(_gold(spark, data_dir))


def colors_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (brand, colour) in gold."""
    return g.colors_by_brand(_gold(spark, data_dir))


def listings_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product (brand, model): listings and the minimum, maximum and total selling price."""
    return g.product_prices(_gold(spark, data_dir))


def stringify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold row as a label-to-text map for serving."""
    return g.stringify(_gold(spark, data_dir))


def brand_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of selling price per brand."""
    return g.price_quantiles(_gold(spark, data_dir))


def approx_distinct_models_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct models per brand (exact when small)."""
    return g.distinct_models(_gold(spark, data_dir))


# --- bronze cleaning and silver ---------------------------------------------



RUN_DATE = "2026-07-01"
BRONZE = ["phone_listings", "crm_contacts", "customer_replica", "spend_export"]
# Per source, the column whose latest value survives deduplication.
VERSIONS = {"phone_listings": "updated_at", "crm_contacts": "updated_at", "customer_replica": "lsn"}
JOIN_MAP = {"crm_contacts": {"join_with": "customer_replica", "left_key": "crm_id", "right_key": "customer_id"}}
LOGGED_TABLES = ["phone_listings", "crm_contacts", "customer_replica", "spend_export", "job_runs",
                 "example_bank", "user_questions", "model_replies", "landing_objects"]


def bronze_sources(data_dir: str) -> list[med.Source]:
    """The four bronze sources of a data folder, each deduplicated latest-first where it has a version column."""
    return [med.Source(n, f"{data_dir.rstrip('/')}/{n}.parquet", "auto", version=VERSIONS.get(n)) for n in BRONZE]


def medallion_config(spark: SparkSession, data_dir: str) -> med.Medallion:
    """A medallion over the bronze sources of ``data_dir`` with its tables in a fresh folder."""
    return med.Medallion(bronze_sources(data_dir), med.Layout(fresh_folder(spark, "lake")), JOIN_MAP)


def trim_contact_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact feed with its top-level text trimmed of spaces."""
    return c.trim_strings(read_table(spark, data_dir, "crm_contacts"))


def drop_null_rows_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact name, email and stage for rows carrying any of them."""
    return c.drop_null_rows(read_table(spark, data_dir, "crm_contacts").select("name", "email", "lifecycle_stage"))


def drop_null_columns_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contact columns hold a value, with their non-NULL counts."""
    return c.non_null_counts(read_table(spark, data_dir, "crm_contacts"))


def infer_dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplication key each raw table gets from its column names."""
    rows = [(t, c.key_columns(read_table(spark, data_dir, t).columns)) for t in LOGGED_TABLES]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate listing rows; valid rows and the quarantine are written in one
    pass as the two partitions ``valid=true`` and ``valid=false``."""
    path = fresh_folder(spark, "validated")
    annotated = qual.listing_reasons(read_table(spark, data_dir, "phone_listings"))
    annotated.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(annotated.schema).parquet(path).select("listing_id", "received_at", "reasons", "valid")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined listing rows per reason and arrival day."""
    return qual.quarantine_summary(qual.listing_reasons(read_table(spark, data_dir, "phone_listings")))


def listing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the listing feed: NULLs, blanks, unconvertible numbers, distinct values."""
    return qual.column_profile(read_table(spark, data_dir, "phone_listings"))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and key duplicates of each bronze source before cleaning."""
    parts = [qual.duplicate_counts(n, read_table(spark, data_dir, n)) for n in BRONZE]
    return reduce(DataFrame.unionByName, parts)


def _silver(spark: SparkSession, data_dir: str, name: str, run_date: str = RUN_DATE) -> DataFrame:
    root = fresh_folder(spark, "silver")
    src = [s for s in bronze_sources(data_dir) if s.name == name]
    med.bronze_to_silver(spark, src, root, run_date)
    return med.read_silver(spark, root, name)


def silver_phone_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver listing snapshot for the run date and return it."""
    return _silver(spark, data_dir, "phone_listings")


def silver_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver contact snapshot for the run date and return it."""
    return _silver(spark, data_dir, "crm_contacts")


def silver_customer_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver snapshot of the replicated customers and return it."""
    return _silver(spark, data_dir, "customer_replica")


def silver_spend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver spend snapshot (exact repeats removed) and return it."""
    return _silver(spark, data_dir, "spend_export")


def bronze_to_silver(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Clean all bronze sources into silver; one report row per source."""
    return med.bronze_to_silver(spark, bronze_sources(data_dir), fresh_folder(spark, "silver"), run_date)


def join_contacts_customers(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Write silver contacts and customers, then the joined table of the join map; return the joined table."""
    m = medallion_config(spark, data_dir)
    src = [s for s in m.sources if s.name in ("crm_contacts", "customer_replica")]
    med.bronze_to_silver(spark, src, m.layout.silver, run_date)
    med.write_joined(spark, m.layout.silver, m.layout.joined, JOIN_MAP, run_date)
    return spark.read.parquet(f"{m.layout.joined}/crm_contacts_customer_replica")


def silver_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three history-keeping runs (two dates, the second one twice); rows per date."""
    root = fresh_folder(spark, "silver")
    src = [s for s in bronze_sources(data_dir) if s.name == "phone_listings"]
    for day in ("2026-07-01", "2026-07-02", "2026-07-02"):
        med.bronze_to_silver(spark, src, root, day, keep_history=True)
    return med.read_silver(spark, root, "phone_listings").groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))


def run_medallion(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """One gated medallion run over the bronze sources; returns the run's log records."""
    m = medallion_config(spark, data_dir)
    return med.run_medallion(spark, m, run_date, landing=read_table(spark, data_dir, "landing_objects"))


def register_tables(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Run the medallion, then read every registered table back through its name."""
    m = medallion_config(spark, data_dir)
    med.run_medallion(spark, m, run_date, landing=read_table(spark, data_dir, "landing_objects"))
    registered = med.register_layers(spark, m)
    parts = [
        spark.table(f"`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"),
            F.array(*[F.lit(p) for p in parts_]).cast("array<string>").alias("partition_columns"), "row_count",
        )
        for name, layer, parts_ in registered
    ]
    return reduce(DataFrame.unionByName, parts)


# --- change logs, customers and spend ---------------------------------------



def _current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return chg.current_customers(read_table(spark, data_dir, "customer_replica"))


def _silver_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return med.clean(read_table(spark, data_dir, "spend_export"), RUN_DATE).frame.drop("ingest_date")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that a customer has had, with the time from and until which it held."""
    return chg.customer_history(read_table(spark, data_dir, "customer_replica"))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later version of a listing with its price before and the difference."""
    return g.price_changes(read_table(spark, data_dir, "phone_listings"))


def customer_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current customer table (replicated changes applied) and return it."""
    path = fresh_folder(spark, "customers")
    write_table(_current_customers(spark, data_dir), path)
    return spark.read.parquet(path)


def contacts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current contact table (latest version per crm_id) and return it."""
    path = fresh_folder(spark, "contacts")
    feed = read_table(spark, data_dir, "crm_contacts").drop("notes")
    write_table(latest_by_key(feed, ["crm_id"], "updated_at"), path)
    return spark.read.parquet(path)


def latest_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current listing table (latest version per listing_id) and return it."""
    path = fresh_folder(spark, "listings_current")
    feed = read_table(spark, data_dir, "phone_listings")
    write_table(latest_by_key(feed, ["listing_id"], "updated_at"), path)
    return spark.read.parquet(path)


def customer_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live customers per trimmed tier."""
    return cust.tier_counts(_current_customers(spark, data_dir))


def contact_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How CRM contacts and live customers overlap, as one row."""
    return cust.match_rate(read_table(spark, data_dir, "crm_contacts"), _current_customers(spark, data_dir))


def spend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per region and currency from the cleaned spend export."""
    return cust.spend_by_region(_silver_spend(spark, data_dir))


def spend_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per current customer tier and currency."""
    return cust.spend_by_tier(_silver_spend(spark, data_dir), _current_customers(spark, data_dir))


def late_listing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, rows arriving over a day late and the worst lateness."""
    feed = read_table(spark, data_dir, "phone_listings")
    lateness = seconds_between(F.col("received_at"), F.col("updated_at"))
    return feed.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.unix_micros("received_at") - F.unix_micros("updated_at")) > 86_400_000_000).alias("late_rows"),
        F.max(lateness).alias("max_lateness_s"),
    )


# --- landing area and run log -----------------------------------------------

def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real data files of the landing area, each key once."""
    return land.landing_manifest(read_table(spark, data_dir, "landing_objects"))


def bronze_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing source: whether it holds data, with file and byte totals."""
    return land.bronze_gate(read_table(spark, data_dir, "landing_objects"))


def landing_intake_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files and bytes per landing source and day."""
    return land.intake_daily(read_table(spark, data_dir, "landing_objects"))


def run_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged record of each job in the run log."""
    return rl.latest_status(read_table(spark, data_dir, "job_runs"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, outcome, end and duration of every logged job run."""
    return rl.stage_durations(read_table(spark, data_dir, "job_runs"))


def failed_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: stage records started, succeeded, failed and unfinished, with the failure rate."""
    return rl.failure_summary(read_table(spark, data_dir, "job_runs"))


# --- question answering -------------------------------------------------------



def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_questions")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged requests with their kind; invalid ones are also set aside in
    their own table."""
    v = qa.validate_requests(_requests(spark, data_dir))
    path = fresh_folder(spark, "requests")
    out = v.select("request_id", "received_at", "copies", "kind", "action", "user_message")
    out.write.mode("overwrite").partitionBy("kind").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select("request_id", "received_at", "copies", "kind")


def dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every request: ETL triggers start one medallion run, questions
    are answered, invalid requests get the refusal reply (also when there is
    no question)."""
    requests = _requests(spark, data_dir)
    routes = cut_lineage(qa.dispatch_routes(requests))
    if not routes.filter(F.col("route") == "etl").isEmpty():
        med.run_medallion(spark, medallion_config(spark, data_dir), RUN_DATE,
                          landing=read_table(spark, data_dir, "landing_objects"))
    if not routes.filter(F.col("route") != "etl").isEmpty():
        _answer(spark, data_dir).write.mode("overwrite").parquet(fresh_folder(spark, "answers"))
    return routes


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model reply parsed into action, SQL and reply text."""
    return qa.parse_replies(read_table(spark, data_dir, "model_replies")).select(
        "reply_id", "request_id", "action", "sql", "reply", "runs_sql"
    )


def final_reply_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply that answers each request (highest attempt)."""
    final = qa.final_replies(qa.parse_replies(read_table(spark, data_dir, "model_replies")))
    return final.select("request_id", "reply_id", "attempt", "action", "runs_sql", "attempts")


def sql_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of every SQL-running reply and whether it is a single read-only query."""
    return qa.guard(qa.parse_replies(read_table(spark, data_dir, "model_replies")))


def _first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.merge_retries(_requests(spark, data_dir))


def score_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine score of every question embedding with every example embedding."""
    bank = read_table(spark, data_dir, "example_bank")
    return retrieval.score_all(_first_copies(spark, data_dir), bank, "request_id", "embedding", "example_id", "embedding")


def top_k_examples(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` most similar few-shot examples per question, exactly."""
    bank = read_table(spark, data_dir, "example_bank")
    return retrieval.top_k(_first_copies(spark, data_dir), bank, "request_id", "embedding", "example_id", "embedding", k)


def approx_top_k_examples(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` most similar few-shot examples per question, approximately (SimHash)."""
    bank = read_table(spark, data_dir, "example_bank")
    return retrieval.approx_top_k(_first_copies(spark, data_dir), bank, "request_id", "embedding", "example_id", "embedding", k)


def top_k_shared_embeddings(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Exact retrieval on the shared embeddings table: ids below 50 are the bank."""
    emb = read_table(spark, data_dir, "embeddings")
    bank = emb.filter(F.col("vec_id") < 50)
    queries_ = emb.filter(F.col("vec_id") >= 50)
    return retrieval.top_k(queries_, bank, "vec_id", "embedding", "vec_id", "embedding", k, "query_id", "bank_id")


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model prompt of every question: instructions, gold schema, two examples, the question."""
    return qa.build_prompts(_requests(spark, data_dir), read_table(spark, data_dir, "example_bank"))


def hash_embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline hashed token-count embedding of every question."""
    return _first_copies(spark, data_dir).select("request_id", hashed_embedding(F.col("user_message")).alias("vector"))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed question and example texts with the offline hashed encoder."""
    texts = _first_copies(spark, data_dir).select(
        F.lit("question").alias("kind"), F.col("request_id").alias("id"), F.col("user_message").alias("text")
    ).unionByName(read_table(spark, data_dir, "example_bank").select(
        F.lit("example").alias("kind"), F.col("example_id").alias("id"), F.col("example_input_question").alias("text")
    ))
    return cut_lineage(models.embed_text(texts, "text", models.hashed_encoder(), ["kind", "id"]))


def reembed_and_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all questions and examples with a new encoder, store the vectors,
    and find each question's two nearest examples."""
    questions = qa.validate_requests(_requests(spark, data_dir)).filter("kind = 'question'")
    texts = questions.select(F.lit("question").alias("kind"), F.col("request_id").alias("id"), F.col("user_message").alias("text")).union(
        read_table(spark, data_dir, "example_bank").select(F.lit("example"), "example_id", "example_input_question"))
    encoder = models.PerTask(lambda: models.hashed_encoder(unit=False))
    vectors = embeddings.current_vectors(texts, fresh_folder(spark, "vectors"), encoder, "token-counts")
    asked, bank = (vectors.filter(F.col("kind") == kind) for kind in ("question", "example"))
    return retrieval.top_k(asked, bank, "id", "vector", "id", "vector", places=6)


def complete_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every question's prompt to the offline stand-in model."""
    prompts = build_prompts(spark, data_dir)
    return cut_lineage(models.complete_prompts(prompts, "prompt", models.offline_chat_model, ["request_id"]))


def _answer(spark: SparkSession, data_dir: str) -> DataFrame:
    gold_listings(spark, data_dir)
    return qa.answer(
        spark, _requests(spark, data_dir), read_table(spark, data_dir, "model_replies"),
        fresh_folder(spark, "answering"), read_table(spark, data_dir, "example_bank"),
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request with the recorded model replies, over gold."""
    path = fresh_folder(spark, "answers")
    _answer(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def answer_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered requests per UTC day of first arrival and outcome status."""
    return qa.status_daily(answer_questions(spark, data_dir), _requests(spark, data_dir))


def run_sql(spark: SparkSession, data_dir: str, statement: str | None = None) -> DataFrame:
    """Run one read-only statement against the catalogued gold table."""
    from strata.plans.sqlrun import run_sql as run

    gold_listings(spark, data_dir)
    return run(spark, statement or "SELECT brand, count(*) AS listings, sum(selling_price) AS revenue FROM gold GROUP BY brand")


# --- shared tables and exports --------------------------------------------------



def join_documents_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join-map step on documents and labels, joined on doc_id."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return join_left(docs, labels, "doc_id", "doc_id", "labels", drop_right=())


def dedup_events_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events deduplicated by their inferred key, the survivor chosen by a
    total order over the other columns."""
    events = read_table(spark, data_dir, "events")
    return dedup_by_key(events, c.key_columns(events.columns))


def export_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings rated above 4.5 as CSV and read the folder back as text."""
    path = fresh_folder(spark, "export")
    export_csv(filter_rating_above(spark, data_dir), path)
    return scan_csv(spark, path, multiLine="true")
