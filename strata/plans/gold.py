"""Gold layer: typed listings and the business questions asked of them.

Gold holds one row per listing (its latest version) with prices and rating
as decimals, so sums are exact and independent of partitioning, and filters
on typed columns reach the Parquet scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import PRICE, PROFIT, RATING, plain_decimal
from strata.functions.time import utc_date
from strata.operators.dedup import latest_by_key
from strata.operators.ordered import with_neighbour

TEXT_COLUMNS = ["brand", "model", "color", "memory", "storage"]
GOLD_COLUMNS = ["listing_id", *TEXT_COLUMNS, "original_price", "selling_price", "rating", "profit", "updated_at"]
# The nine columns the question service exposes as table ``gold``.
SERVED_COLUMNS = [*TEXT_COLUMNS, "rating", "selling_price", "original_price", "profit"]


def typed_listings(listings: DataFrame) -> DataFrame:
    """Trim the text columns, convert prices and rating, derive profit.

    Row-local: every input row yields one output row.  ``description`` is not
    selected, so the widest column never leaves the scan.
    """
    cols = {c: (F.col(c) if c in listings.columns else F.lit(None).cast("string")) for c in TEXT_COLUMNS + ["original_price", "selling_price", "rating"]}
    orig = plain_decimal(cols["original_price"], PRICE)
    sell = plain_decimal(cols["selling_price"], PRICE)
    return listings.select(
        "listing_id",
        *[F.trim(cols[c]).alias(c) for c in TEXT_COLUMNS],
        orig.alias("original_price"),
        sell.alias("selling_price"),
        plain_decimal(cols["rating"], RATING).alias("rating"),
        (sell - orig).cast(PROFIT).alias("profit"),
        "updated_at",
    )


def build_gold(listings: DataFrame, latest: bool = True) -> DataFrame:
    """Gold listings: latest version of each non-NULL listing_id, typed.

    Typing happens before the shuffle so that decimals, not text, are moved.
    ``latest=False`` skips the per-listing choice for input that already
    holds one row per listing (a silver snapshot kept latest-first).
    """
    typed = typed_listings(listings.filter(F.col("listing_id").isNotNull()))
    if latest:
        typed = latest_by_key(typed, ["listing_id"], "updated_at")
    return typed.select(*GOLD_COLUMNS)


def brand_summary(gold: DataFrame) -> DataFrame:
    """Per brand: listings, revenue, average profit and average rating.

    One aggregate with partial aggregation per task, so a dominant brand
    costs no more shuffle than any other.  Averages are sums over counts of
    non-NULL values in double precision, NULL when the count is 0.
    """
    agg = gold.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("selling_price").alias("revenue"),
        F.sum("profit").alias("_sp"),
        F.count("profit").alias("_np"),
        F.sum("rating").alias("_sr"),
        F.count("rating").alias("_nr"),
    )
    return agg.select(
        "brand",
        "listings",
        "revenue",
        (F.col("_sp").cast("double") / F.when(F.col("_np") > 0, F.col("_np"))).alias("avg_profit"),
        (F.col("_sr").cast("double") / F.when(F.col("_nr") > 0, F.col("_nr"))).alias("avg_rating"),
    )


def brand_daily(gold: DataFrame) -> DataFrame:
    """Per brand and UTC day of the listing version: listings and revenue."""
    return gold.groupBy("brand", utc_date(F.col("updated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("listings"), F.sum("selling_price").alias("revenue")
    )


def price_changes(listings: DataFrame) -> DataFrame:
    """Each later version of a listing with the selling price before it.

    Versions follow each other by ``updated_at``; copies count once, and rows
    without a listing_id are left out.  A price that is no plain number gives
    NULL, and so does the change to or from it; it is not bridged by an older one.
    """
    versions = listings.filter(F.col("listing_id").isNotNull()).select(
        "listing_id", "updated_at", plain_decimal(F.col("selling_price"), PRICE).alias("selling_price")).dropDuplicates(["listing_id", "updated_at"])
    week = F.floor(F.unix_micros("updated_at") / (7 * 86_400_000_000))
    both = with_neighbour(versions, "listing_id", "updated_at", week, ["updated_at", "selling_price"], "previous", backwards=True)
    return both.filter("previous is not null").select(
        "listing_id", "updated_at", F.col("previous.updated_at").alias("previous_updated_at"), "selling_price",
        F.col("previous.selling_price").alias("previous_price"), (F.col("selling_price") - F.col("previous.selling_price")).cast(PROFIT).alias("price_change"))


def filter_rating(gold: DataFrame, above: float = 4.5) -> DataFrame:
    """Listings rated strictly above ``above``; NULL ratings never qualify."""
    return gold.filter(F.col("rating") > F.lit(Decimal(str(above)))).select(
        "listing_id", "brand", "model", "color", "memory", "storage", "selling_price", "rating"
    )


def filter_spec(gold: DataFrame, memory: str = "8 GB", storage: str = "256 GB") -> DataFrame:
    """Listings with exactly this RAM and storage text."""
    return gold.filter((F.col("memory") == memory) & (F.col("storage") == storage)).select(
        "listing_id", "brand", "model", "memory", "storage", "selling_price"
    )


def top_listings(gold: DataFrame, by: str, n: int = 5) -> DataFrame:
    """Top ``n`` listings by ``by`` descending, ties by listing_id, with rank.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top n, so only n rows per task are shuffled.
    """
    top = (
        gold.filter(F.col(by).isNotNull())
        .orderBy(F.col(by).desc(), F.col("listing_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col(by).desc(), F.col("listing_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "listing_id", "brand", "model", "selling_price", "profit",
    )


def drop_repeated_triples(ranked: DataFrame) -> DataFrame:
    """Walk rows by rank and drop those repeating an earlier (brand, model,
    profit); NULL equals NULL.  Used after a limit, so the answer can shrink."""
    w = Window.partitionBy("brand", "model", "profit").orderBy("rank")
    return ranked.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_per_triple(gold: DataFrame) -> DataFrame:
    """First listing (smallest listing_id) per (brand, model, profit).

    A plain ``min`` aggregate: combinable per task, no sort needed.
    """
    return gold.groupBy("brand", "model", "profit").agg(F.min("listing_id").alias("listing_id")).select(
        "listing_id", "brand", "model", "profit"
    )


def loss_making(gold: DataFrame) -> DataFrame:
    """Per brand with a loss: listings sold below their original price,
    the total lost and their share of the brand's priced listings."""
    agg = gold.groupBy("brand").agg(
        F.count_if(F.col("profit") < 0).alias("loss_listings"),
        F.sum(F.when(F.col("profit") < 0, F.col("profit"))).alias("total_loss"),
        F.count("profit").alias("_priced"),
    )
    return agg.filter("loss_listings > 0").select(
        "brand", "loss_listings", "total_loss",
        (F.col("loss_listings").cast("double") / F.col("_priced")).alias("share"),
    )


def colors_by_brand(gold: DataFrame) -> DataFrame:
    """Listings per (brand, color)."""
    return gold.groupBy("brand", "color").agg(F.count(F.lit(1)).alias("listings"))


def product_prices(gold: DataFrame) -> DataFrame:
    """Per product (brand, model): listing count and min, max, total price."""
    return gold.groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("selling_price").alias("priced"),
        F.min("selling_price").alias("min_price"),
        F.max("selling_price").alias("max_price"),
        F.sum("selling_price").alias("total_price"),
    )


def stringify(gold: DataFrame, key: str = "listing_id", labels: list[str] | None = None) -> DataFrame:
    """Each row as a label-to-text map; NULL becomes "" and decimals keep
    their scale in plain notation ("0.00")."""
    labels = labels or ["brand", "model", "color", "memory", "storage", "original_price", "selling_price", "rating", "profit"]
    pairs = []
    for c in labels:
        pairs += [F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return gold.select(key, F.create_map(*pairs).alias("row"))


def price_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of selling price per brand.

    ``percentile_approx`` keeps a bounded sketch per brand and task; its rank
    error is at most priced / accuracy.
    """
    agg = gold.groupBy("brand").agg(
        F.count("selling_price").alias("priced"),
        F.percentile_approx("selling_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.filter("priced > 0").select(
        "brand", "priced", F.col("_q")[0].cast(PRICE).alias("p50"), F.col("_q")[1].cast(PRICE).alias("p90")
    )


def distinct_models(gold: DataFrame) -> DataFrame:
    """Distinct models per brand, counted exactly at every size.

    The distinct (brand, model) pairs are combined before the shuffle, so a
    dominant brand sends each of its models once per task.
    """
    pairs = gold.select("brand", "model").distinct()
    return pairs.groupBy("brand").agg(F.count("model").cast("double").alias("models_estimate"))


# Expected results as SQL (DuckDB dialect) over the raw tables, stating what the gold
# jobs return.  ``conv`` turns text into the gold decimal types.
_CONV = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim({c}, ' ') AS DECIMAL({p},2)) END"

GOLD_SQL = f"""
WITH latest AS (
  SELECT * FROM phone_listings WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) = 1
), typed AS (
  SELECT listing_id, trim(brand, ' ') AS brand, trim(model, ' ') AS model, trim(color, ' ') AS color,
         trim(memory, ' ') AS memory, trim(storage, ' ') AS storage,
         {_CONV.format(c='original_price', p=12)} AS original_price,
         {_CONV.format(c='selling_price', p=12)} AS selling_price,
         {_CONV.format(c='rating', p=3)} AS rating,
         updated_at
  FROM latest
)
SELECT listing_id, brand, model, color, memory, storage, original_price, selling_price, rating,
       CAST(selling_price - original_price AS DECIMAL(13,2)) AS profit, updated_at
FROM typed
"""

GOLD_BRAND_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT brand, count(*) AS listings, CAST(sum(selling_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DOUBLE) / nullif(count(profit), 0) AS avg_profit,
       CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating
FROM gold GROUP BY brand
"""

FILTER_RATING_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT listing_id, brand, model, color, memory, storage, selling_price, rating FROM gold WHERE rating > 4.5
"""

FILTER_SPEC_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT listing_id, brand, model, memory, storage, selling_price FROM gold
WHERE memory = '8 GB' AND storage = '256 GB'
"""

TOP_BY_PROFIT_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT CAST(row_number() OVER (ORDER BY profit DESC, listing_id) AS INTEGER) AS rank,
       listing_id, brand, model, selling_price, profit
FROM gold WHERE profit IS NOT NULL ORDER BY profit DESC, listing_id LIMIT 5
"""

TOP_SELLERS_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT CAST(row_number() OVER (ORDER BY selling_price DESC, listing_id) AS INTEGER) AS rank,
       listing_id, brand, model, selling_price, profit
FROM gold WHERE selling_price IS NOT NULL ORDER BY selling_price DESC, listing_id LIMIT 5
"""

TOP_DEDUP_SQL = f"""
WITH gold AS ({GOLD_SQL}),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY profit DESC, listing_id) AS INTEGER) AS rank,
         listing_id, brand, model, profit
  FROM gold WHERE profit IS NOT NULL ORDER BY profit DESC, listing_id LIMIT 4
)
SELECT rank, listing_id, brand, model, profit FROM top
QUALIFY row_number() OVER (PARTITION BY brand, model, profit ORDER BY rank) = 1
"""

FIRST_PER_TRIPLE_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT min(listing_id) AS listing_id, brand, model, profit FROM gold GROUP BY brand, model, profit
"""

LOSS_MAKING_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT brand, count(*) FILTER (WHERE profit < 0) AS loss_listings,
       CAST(sum(profit) FILTER (WHERE profit < 0) AS DECIMAL(23,2)) AS total_loss,
       CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(profit) AS share
FROM gold GROUP BY brand HAVING count(*) FILTER (WHERE profit < 0) > 0
"""

COLORS_BY_BRAND_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT brand, color, count(*) AS listings FROM gold GROUP BY brand, color
"""

PRODUCT_PRICES_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT brand, model, count(*) AS listings, count(selling_price) AS priced,
       min(selling_price) AS min_price, max(selling_price) AS max_price,
       CAST(sum(selling_price) AS DECIMAL(22,2)) AS total_price
FROM gold GROUP BY brand, model
"""

STRINGIFY_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT listing_id, MAP {{
  'brand': coalesce(brand, ''), 'model': coalesce(model, ''), 'color': coalesce(color, ''),
  'memory': coalesce(memory, ''), 'storage': coalesce(storage, ''),
  'original_price': coalesce(CAST(original_price AS VARCHAR), ''),
  'selling_price': coalesce(CAST(selling_price AS VARCHAR), ''),
  'rating': coalesce(CAST(rating AS VARCHAR), ''), 'profit': coalesce(CAST(profit AS VARCHAR), '')
}} AS row FROM gold
"""

COERCE_PRICES_SQL = f"""
SELECT listing_id,
       {_CONV.format(c='original_price', p=12)} AS original_price,
       {_CONV.format(c='selling_price', p=12)} AS selling_price,
       {_CONV.format(c='rating', p=3)} AS rating,
       CAST({_CONV.format(c='selling_price', p=12)} - {_CONV.format(c='original_price', p=12)} AS DECIMAL(13,2)) AS profit
FROM phone_listings
"""

DISTINCT_MODELS_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT brand, CAST(count(DISTINCT model) AS DOUBLE) AS models_estimate FROM gold GROUP BY brand
"""

EXPORT_SQL = f"""
SELECT CAST(listing_id AS VARCHAR) AS listing_id, brand, model, color, memory, storage,
       CAST(selling_price AS VARCHAR) AS selling_price, CAST(rating AS VARCHAR) AS rating
FROM ({FILTER_RATING_SQL})
"""

JOIN_DOCUMENTS_LABELS_SQL = """
SELECT d.doc_id, d.text, d.lang, d.source, d.n_chars, l.doc_id AS labels_doc_id, l.quality, l.toxic
FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
"""

DEDUP_EVENTS_SQL = """
SELECT * FROM events
QUALIFY row_number() OVER (PARTITION BY event_id, user_id
                           ORDER BY ts ASC NULLS LAST, event_type ASC NULLS LAST, value ASC NULLS LAST,
                                    props ASC NULLS LAST) = 1
"""

BRAND_DAILY_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT brand, CAST(updated_at AS DATE) AS day, count(*) AS listings, CAST(sum(selling_price) AS DECIMAL(22,2)) AS revenue
FROM gold GROUP BY 1, 2
"""

PRICE_CHANGES_SQL = f"""
WITH versions AS (
  SELECT DISTINCT ON (listing_id, updated_at) listing_id, updated_at, {_CONV.format(c='selling_price', p=12)} AS selling_price
  FROM phone_listings WHERE listing_id IS NOT NULL
)
SELECT listing_id, updated_at, previous_updated_at, selling_price, previous_price,
       CAST(selling_price - previous_price AS DECIMAL(13,2)) AS price_change
FROM (SELECT *, lag(updated_at) OVER w AS previous_updated_at, lag(selling_price) OVER w AS previous_price
      FROM versions WINDOW w AS (PARTITION BY listing_id ORDER BY updated_at))
WHERE previous_updated_at IS NOT NULL
"""
