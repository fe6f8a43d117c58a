"""Medallion runs: bronze sources to silver snapshots, the join map, gold.

Each source is cleaned by the same generic rules (drop empty columns, trim
text, drop empty rows, deduplicate by the inferred key or whole rows, stamp
the run date) and written as a snapshot partitioned by ``ingest_date``.
Joined tables are built from the written silver tables only after every
source is written, and gold from the silver listing snapshot.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.cleaning import (
    drop_null_columns, drop_null_rows, key_columns, q, stamp_ingest_date, trim_strings,
)
from strata.operators.dedup import dedup_by_key, dedup_full_row
from strata.operators.joins import join_by_map
from strata.plans import gold as g
from strata.plans.runlog import RunLog
from strata.session import path_exists
from strata.sources.catalog import register_table
from strata.sources.files import CSV_OPTIONS, scan
from strata.sources.landing import has_data
from strata.sources.sinks import write_snapshot, write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "source string, rows_in bigint, rows_out bigint, dropped_columns array<string>, "
    "key_columns array<string>, ingest_date date"
)
LOG_OUTPUT = ["job_name", "table_name", "status", "row_count"]


@dataclass(frozen=True)
class Source:
    """A bronze source folder.

    ``fmt`` is parquet, json, csv or auto (detect).  ``version`` names a
    column whose greatest value should survive deduplication (the latest
    version of a key); other columns break ties.
    """

    name: str
    path: str
    fmt: str = "auto"
    schema: str | None = None
    version: str | None = None


@dataclass
class Layout:
    """Folders of one lakehouse: silver, joined, gold and the run log."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def joined(self) -> str:
        return f"{self.root}/joined"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def log(self) -> str:
        return f"{self.root}/log"


@dataclass
class Cleaned:
    frame: DataFrame
    dropped: list[str]
    keys: list[str]


def _as_date(run_date: str | dt.date) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))


def clean(df: DataFrame, run_date: str | dt.date, version: str | None = None) -> Cleaned:
    """Apply the silver rules to one source (one Spark action, to find the
    empty columns; the rest is a lazy plan)."""
    kept, dropped = drop_null_columns(df)
    rows = drop_null_rows(trim_strings(kept)) if kept.columns else kept
    keys = key_columns(rows.columns)
    if keys:
        prefer = [q(version).desc_nulls_last()] if version and version in rows.columns else []
        deduped = dedup_by_key(rows, keys, prefer)
    else:
        deduped = dedup_full_row(rows)
    return Cleaned(stamp_ingest_date(deduped, _as_date(run_date)), sorted(dropped), keys)


def silver_one(spark: SparkSession, source: Source, silver_root: str, run_date, keep_history: bool = False,
               formats: dict | None = None) -> tuple | None:
    """Clean and write one source; returns its report row, or None when no
    format reads the folder.  The detected format goes into ``formats``."""
    fmt, raw = scan(spark, source.path, source.fmt, source.schema)
    if formats is not None:
        formats[source.name] = fmt
    if raw is None:
        return None
    tag = uuid.uuid4().hex[:8]
    obs_in, obs_out = Observation(f"in_{source.name}_{tag}"), Observation(f"out_{source.name}_{tag}")
    raw = raw.observe(obs_in, F.count(F.lit(1)).alias("n"))
    cleaned = clean(raw, run_date, source.version)
    write_snapshot(cleaned.frame.observe(obs_out, F.count(F.lit(1)).alias("n")), f"{silver_root}/{source.name}", keep_history)
    rows_in = obs_in.get["n"]
    rows_out = obs_out.get["n"]
    if rows_out == 0:
        # A partitioned write of no rows leaves no file; an empty file in the
        # run date's partition keeps the snapshot readable with its schema.
        day = _as_date(run_date).isoformat()
        cleaned.frame.drop("ingest_date").limit(0).coalesce(1).write.mode("overwrite") \
            .parquet(f"{silver_root}/{source.name}/ingest_date={day}")
    return (source.name, rows_in, rows_out, cleaned.dropped, cleaned.keys, _as_date(run_date))


def read_silver(spark: SparkSession, silver_root: str, name: str, run_date=None) -> DataFrame:
    """A silver table, optionally restricted to one run date (partition pruned)."""
    df = spark.read.parquet(f"{silver_root}/{name}")
    if run_date is not None:
        df = df.filter(F.col("ingest_date") == F.lit(_as_date(run_date)))
    return df


def bronze_to_silver(spark: SparkSession, sources: list[Source], silver_root: str, run_date, keep_history: bool = False,
                     runlog: RunLog | None = None, parallel: int = 4, formats: dict | None = None) -> DataFrame:
    """Clean every source into its silver snapshot; one report row per source
    written.  Sources are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs.  Unreadable sources are skipped and logged as
    SKIPPED; a failing source is logged as FAILED and fails the stage."""

    def one(s: Source):
        if runlog:
            runlog.record("silver", s.name, "STARTED")
        try:
            row = silver_one(spark, s, silver_root, run_date, keep_history, formats)
        except Exception:
            if runlog:
                runlog.record("silver", s.name, "FAILED")
            raise
        if row is None:
            log.warning("skipping %s: no format reads %s", s.name, s.path)
            if runlog:
                runlog.record("silver", s.name, "SKIPPED")
        elif runlog:
            runlog.record("silver", s.name, "SUCCEEDED", row[2])
        return row

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(one, sources))
    return spark.createDataFrame([r for r in rows if r is not None], REPORT_SCHEMA)


def write_joined(spark: SparkSession, silver_root: str, joined_root: str, join_map: dict, run_date, runlog: RunLog | None = None) -> dict[str, int]:
    """Build every joined table of the map from written silver tables.

    Each join is its own logged stage: STARTED, then SUCCEEDED with its row
    count, or FAILED (also when the map names a missing table or column).
    """
    counts = {}
    for left, spec in join_map.items():
        name = f"{left}_{spec['join_with']}"
        if runlog:
            runlog.record("joined", name, "STARTED")
        try:
            tables = {n: read_silver(spark, silver_root, n, run_date) for n in (left, spec["join_with"])}
            df = join_by_map(tables, {left: spec})[name]
            obs = Observation(f"joined_{name}_{uuid.uuid4().hex[:8]}")
            write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{joined_root}/{name}")
            counts[name] = obs.get["n"]
        except Exception:
            if runlog:
                runlog.record("joined", name, "FAILED")
            raise
        if runlog:
            runlog.record("joined", name, "SUCCEEDED", counts[name])
    return counts


def write_gold(spark: SparkSession, silver_root: str, gold_root: str, run_date, listings: str = "phone_listings",
               runlog: RunLog | None = None, latest_first: bool = False) -> dict[str, int]:
    """Write ``gold`` from the silver listing snapshot and ``gold_brand`` from
    gold.  When silver kept the latest version of each listing
    (``latest_first``), gold needs no second per-listing choice."""
    counts = {}
    silver = read_silver(spark, silver_root, listings, run_date)
    steps = [
        ("gold", lambda: g.build_gold(silver, latest=not latest_first)),
        ("gold_brand", lambda: g.brand_summary(spark.read.parquet(f"{gold_root}/gold"))),
    ]
    for name, build in steps:
        if runlog:
            runlog.record("gold", name, "STARTED")
        try:
            obs = Observation(f"gold_{name}_{uuid.uuid4().hex[:8]}")
            write_table(build().observe(obs, F.count(F.lit(1)).alias("n")), f"{gold_root}/{name}")
            counts[name] = obs.get["n"]
        except Exception:
            if runlog:
                runlog.record("gold", name, "FAILED")
            raise
        if runlog:
            runlog.record("gold", name, "SUCCEEDED", counts[name])
    return counts


@dataclass
class Medallion:
    """Configuration of a medallion run."""

    sources: list[Source]
    layout: Layout
    join_map: dict = field(default_factory=dict)
    listings: str = "phone_listings"
    formats: dict = field(default_factory=dict)


STAGES = ("silver", "joined", "gold")


def register_layers(spark: SparkSession, m: Medallion) -> list[tuple[str, str, list[str]]]:
    """Register bronze, silver, joined and gold tables in the catalog.

    Returns (name, layer, partition columns) for every registered table.
    """
    out = []
    for s in m.sources:
        fmt = s.fmt if s.fmt != "auto" else (m.formats.get(s.name) or scan(spark, s.path)[0])
        if fmt is None:
            continue
        spark.sql(f"DROP TABLE IF EXISTS `bronze_{s.name}`")
        options = CSV_OPTIONS if fmt == "csv" else {"recursiveFileLookup": "true"}
        # A declared schema spares the catalog a schema inference over the text files.
        schema = None
        if s.schema is not None and fmt in ("json", "csv"):
            schema = s.schema if isinstance(s.schema, StructType) else StructType.fromDDL(s.schema)
        spark.catalog.createTable(f"bronze_{s.name}", path=s.path, source=fmt, schema=schema, **options)
        out.append((f"bronze_{s.name}", "bronze", []))
    for s in m.sources:
        path = f"{m.layout.silver}/{s.name}"
        if path_exists(spark, path):
            register_table(spark, f"silver_{s.name}", path, ["ingest_date"])
            out.append((f"silver_{s.name}", "silver", ["ingest_date"]))
    for left, spec in m.join_map.items():
        name = f"{left}_{spec['join_with']}"
        if path_exists(spark, f"{m.layout.joined}/{name}"):
            register_table(spark, name, f"{m.layout.joined}/{name}")
            out.append((name, "joined", []))
    for name in ("gold", "gold_brand"):
        if path_exists(spark, f"{m.layout.gold}/{name}"):
            register_table(spark, name, f"{m.layout.gold}/{name}")
            out.append((name, "gold", []))
    return out


def run_medallion(spark: SparkSession, m: Medallion, run_date, landing: DataFrame | None = None,
                  stages: tuple[str, ...] = STAGES, job_run_id: str | None = None) -> DataFrame:
    """One run: gate on landed data, then silver, joined and gold in order.

    Every stage logs STARTED and then SUCCEEDED with its row count or
    FAILED; a failure stops the run.  Snapshots are replaced, so rerunning
    a date (also after a stopped or failed run) leaves the same tables as
    one clean run.  Returns this run's log records.
    """
    runlog = RunLog(spark, m.layout.log, job_run_id)
    if landing is not None and not has_data(landing):
        return spark.createDataFrame([], "job_name string, table_name string, status string, row_count bigint")
    try:
        if "silver" in stages:
            bronze_to_silver(spark, m.sources, m.layout.silver, run_date, runlog=runlog, formats=m.formats)
        if "joined" in stages:
            write_joined(spark, m.layout.silver, m.layout.joined, m.join_map, run_date, runlog)
        if "gold" in stages:
            latest_first = any(s.name == m.listings and s.version == "updated_at" for s in m.sources)
            write_gold(spark, m.layout.silver, m.layout.gold, run_date, m.listings, runlog, latest_first)
    except Exception as exc:
        log.error("medallion run %s stopped: %s", runlog.job_run_id, exc)
    register_layers(spark, m)
    return runlog.records().select(*LOG_OUTPUT)


# Expected results as SQL (DuckDB dialect) for the silver rules over the raw tables, run
# date 2026-07-01.  Survivors follow the same order as ``clean``: latest
# version first, then the other columns ascending with NULLs last.
def _trimmed(cols: list[str], text: set[str]) -> str:
    return ", ".join(f"trim({c}, ' ') AS {c}" if c in text else c for c in cols)


def _silver_sql(table: str, cols: list[str], text: set[str], key: str | None, version: str | None) -> str:
    rest = [c for c in cols if c != key]
    not_all_null = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    if key:
        order = ([f"{version} DESC NULLS LAST"] if version else []) + [f"{c} ASC NULLS LAST" for c in rest]
        pick = f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}) = 1"
        body = f"SELECT * FROM t WHERE {not_all_null} {pick}"
    else:
        body = f"SELECT DISTINCT * FROM t WHERE {not_all_null}"
    return (f"WITH t AS (SELECT {_trimmed(cols, text)} FROM {table}), s AS ({body}) "
            f"SELECT *, DATE '2026-07-01' AS ingest_date FROM s")


LISTING_COLS = ["listing_id", "brand", "model", "color", "memory", "storage", "original_price",
                "selling_price", "rating", "description", "updated_at", "received_at"]
CONTACT_COLS = ["crm_id", "name", "email", "lifecycle_stage", "address", "tags", "updated_at"]
REPLICA_COLS = ["lsn", "op", "customer_id", "name", "tier", "city", "commit_ts"]
SPEND_COLS = ["region", "period", "account_ref", "total_spend", "currency"]

SILVER_LISTINGS_SQL = _silver_sql("phone_listings", LISTING_COLS, set(LISTING_COLS[1:10]), "listing_id", "updated_at")
SILVER_CONTACTS_SQL = _silver_sql("crm_contacts", CONTACT_COLS, {"name", "email", "lifecycle_stage"}, "crm_id", "updated_at")
SILVER_REPLICA_SQL = _silver_sql("customer_replica", REPLICA_COLS, {"op", "name", "tier", "city"}, "customer_id", "lsn")
SILVER_SPEND_SQL = _silver_sql("spend_export", SPEND_COLS, set(SPEND_COLS), None, None)

JOINED_CONTACTS_SQL = f"""
WITH l AS ({SILVER_CONTACTS_SQL}), r AS ({SILVER_REPLICA_SQL})
SELECT l.*, r.lsn, r.op, r.customer_id, r.name AS customer_replica_name, r.tier, r.city, r.commit_ts
FROM l LEFT JOIN r ON l.crm_id = r.customer_id
"""

BRONZE_TO_SILVER_SQL = f"""
SELECT 'phone_listings' AS source, (SELECT count(*) FROM phone_listings) AS rows_in,
       (SELECT count(*) FROM ({SILVER_LISTINGS_SQL})) AS rows_out, []::VARCHAR[] AS dropped_columns,
       ['listing_id'] AS key_columns, DATE '2026-07-01' AS ingest_date
UNION ALL
SELECT 'crm_contacts', (SELECT count(*) FROM crm_contacts), (SELECT count(*) FROM ({SILVER_CONTACTS_SQL})),
       ['notes'], ['crm_id'], DATE '2026-07-01'
UNION ALL
SELECT 'customer_replica', (SELECT count(*) FROM customer_replica), (SELECT count(*) FROM ({SILVER_REPLICA_SQL})),
       []::VARCHAR[], ['customer_id'], DATE '2026-07-01'
UNION ALL
SELECT 'spend_export', (SELECT count(*) FROM spend_export), (SELECT count(*) FROM ({SILVER_SPEND_SQL})),
       []::VARCHAR[], []::VARCHAR[], DATE '2026-07-01'
"""

SILVER_HISTORY_SQL = f"""
SELECT DATE '2026-07-01' AS ingest_date, count(*) AS n_rows FROM ({SILVER_LISTINGS_SQL})
UNION ALL SELECT DATE '2026-07-02', count(*) FROM ({SILVER_LISTINGS_SQL})
"""

_GOLD_COUNT = f"(SELECT count(*) FROM ({g.GOLD_SQL}))"
_GOLD_BRAND_COUNT = f"(SELECT count(*) FROM ({g.GOLD_BRAND_SQL}))"
_SILVER_COUNTS = [
    ("silver", "phone_listings", f"(SELECT count(*) FROM ({SILVER_LISTINGS_SQL}))"),
    ("silver", "crm_contacts", f"(SELECT count(*) FROM ({SILVER_CONTACTS_SQL}))"),
    ("silver", "customer_replica", f"(SELECT count(*) FROM ({SILVER_REPLICA_SQL}))"),
    ("silver", "spend_export", f"(SELECT count(*) FROM ({SILVER_SPEND_SQL}))"),
    ("joined", "crm_contacts_customer_replica", f"(SELECT count(*) FROM ({JOINED_CONTACTS_SQL}))"),
    ("gold", "gold", _GOLD_COUNT),
    ("gold", "gold_brand", _GOLD_BRAND_COUNT),
]
_DATA_FILE = ("size_bytes > 0 AND NOT ends_with(object_key, '/') AND "
              "NOT list_bool_or(list_transform(string_split(object_key, '/'), lambda s: starts_with(s, '_')))")
RUN_MEDALLION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{job}' AS job_name, '{table}' AS table_name, s.status, "
    f"CASE WHEN s.status = 'SUCCEEDED' THEN {count} END AS row_count "
    f"FROM (VALUES ('STARTED'), ('SUCCEEDED')) s(status) "
    f"WHERE EXISTS (SELECT 1 FROM landing_objects WHERE {_DATA_FILE})"
    for job, table, count in _SILVER_COUNTS
)

REGISTER_TABLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze_{t}' AS table_name, 'bronze' AS layer, []::VARCHAR[] AS partition_columns, "
     f"(SELECT count(*) FROM {t}) AS row_count" for t in ("phone_listings", "crm_contacts", "customer_replica", "spend_export")]
    + [f"SELECT '{'silver_' + t if job == 'silver' else t}', '{job}', "
       f"{'[' + chr(39) + 'ingest_date' + chr(39) + ']' if job == 'silver' else '[]::VARCHAR[]'}, {count}"
       for job, t, count in _SILVER_COUNTS]
)
