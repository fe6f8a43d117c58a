"""Silver, gold and the brand summary, kept current as listing batches land.

A refresh takes in one batch: it compares the batch's newest listings with
those that gold holds, adds the newer ones, and corrects each brand's totals
by what they bring and what they replace.  Gold is read only in the columns
that this takes, and never rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.cleaning import drop_null_rows, trim_strings
from strata.operators.dedup import latest_by_key
from strata.plans.gold import build_gold
from strata.plans.runlog import RunLog
from strata.streaming.jobs import landed, run_stream
from strata.streaming.store import Kept, Store

GOLD_SCHEMA = ("listing_id bigint, brand string, model string, color string, memory string, storage string, original_price decimal(12,2), "
               "selling_price decimal(12,2), rating decimal(3,2), profit decimal(13,2), updated_at timestamp")
#: What a brand's listings add up to: how many there are, and sum and number of the values of each measure.
TOTALS = {"listings": "bigint", **{f"{m}_{k}": t for m in ("price", "profit", "rating") for k, t in (("sum", "decimal(30,2)"), ("n", "bigint"))}}
TOTALS_SCHEMA = "brand string, " + ", ".join(f"{c} {t}" for c, t in TOTALS.items())
MEASURES = {"price": "selling_price", "profit": "profit", "rating": "rating"}


def _latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["listing_id"], "updated_at")


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("brand").agg(*[F.sum(c).cast(t).alias(c) for c, t in TOTALS.items()])


def listing_store(spark: SparkSession, root: str, schema: StructType) -> Store:
    """The tables ``silver``, ``gold`` and ``brands`` below ``root``; ``schema`` is that of the feed."""
    return Store(spark, root, {
        "silver": Kept(schema, _latest), "gold": Kept(GOLD_SCHEMA, _latest), "brands": Kept(TOTALS_SCHEMA, _summed)})


def newer_listings(batch: DataFrame, gold: DataFrame) -> DataFrame:
    """The batch's listings as gold rows (``new``), each with the row of gold
    that it replaces (``old``, NULL for a first version).  Versions that gold
    holds already, or newer ones of, are left out."""
    new = build_gold(batch).select("listing_id", F.struct("*").alias("new"))
    # Gold is cut to the batch's listings before it is sorted out or shuffled.
    old = gold.join(new.select("listing_id"), "listing_id", "left_semi").select("listing_id", F.struct(*gold.columns).alias("old"))
    pairs = new.join(old, "listing_id", "left")
    return pairs.filter(F.col("old").isNull() | (F.col("new.updated_at") > F.col("old.updated_at"))).select("new", "old")


def brand_changes(pairs: DataFrame) -> DataFrame:
    """What replacing old listings by new ones adds to each brand's totals."""
    sides = pairs.select(F.explode(F.array(*[
        F.struct(F.lit(sign).alias("sign"), *[F.col(side)[c].alias(c) for c in ("brand", "listing_id", *MEASURES.values())])
        for side, sign in (("new", 1), ("old", -1))])).alias("side")).select("side.*").filter("listing_id is not null")
    return _summed(sides.select("brand", F.col("sign").cast("bigint").alias("listings"), *[
        c for m, value in MEASURES.items() for c in (
            (F.col(value) * F.col("sign")).alias(f"{m}_sum"), F.when(F.col(value).isNotNull(), F.col("sign")).otherwise(0).alias(f"{m}_n"))]))


def brand_summary(totals: DataFrame) -> DataFrame:
    """Listings, revenue, average profit and average rating from the brands'
    totals; a brand without listings has no row."""
    def if_any(measure: str, value: F.Column) -> F.Column:
        return F.when(F.col(f"{measure}_n") > 0, value)

    return totals.filter("listings > 0").select(
        "brand", "listings", if_any("price", F.col("price_sum").cast("decimal(22,2)")).alias("revenue"),
        *[if_any(m, F.col(f"{m}_sum").cast("double") / F.col(f"{m}_n")).alias(f"avg_{m}") for m in ("profit", "rating")])


def refresh_gold(spark: SparkSession, landing: str, schema: StructType, root: str, checkpoint: str, log: str,
                 files_per_batch: int | None = None) -> Store:
    """Take in the listing files that no earlier refresh has seen.

    Every micro-batch is one refresh, logged below ``log`` with its status
    and the number of listings that it changed.  Silver, gold and the brand
    totals change together.  A refresh that was stopped starts over; one that
    was complete but is repeated changes nothing.  Late older versions,
    repeated rows and rows without a listing_id change neither gold nor the
    totals.  Read the tables with the store that is returned.
    """
    store, runs = listing_store(spark, root, schema), RunLog(spark, log)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if store.has_taken(checkpoint, batch_id):
            return
        runs.record("refresh", "gold", "STARTED")
        pairs = newer_listings(batch, store.read("gold")).persist()
        try:
            silver = _latest(drop_null_rows(trim_strings(batch)))
            store.take(checkpoint, batch_id, {"silver": silver, "gold": pairs.select("new.*"), "brands": brand_changes(pairs)})
            runs.record("refresh", "gold", "SUCCEEDED", pairs.count())
        except Exception:
            runs.record("refresh", "gold", "FAILED")
            raise
        finally:
            pairs.unpersist()

    run_stream(landed(spark, landing, schema, files_per_batch).writeStream.foreachBatch(refresh), checkpoint)
    return store
