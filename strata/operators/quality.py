"""Data-quality operators: row validation, column profiles and duplicate counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.text import PRICE, RATING, plain_decimal
from strata.functions.time import utc_date
from strata.operators.cleaning import key_columns, q

NUMERIC_TEXT = {"original_price": PRICE, "selling_price": PRICE, "rating": RATING}


def listing_reasons(listings: DataFrame) -> DataFrame:
    """Every listing row with its validation reasons and a ``valid`` flag.

    Reasons: missing_listing_id, bad_original_price, bad_selling_price (NULL
    or unconvertible price) and bad_rating (non-blank rating that does not
    convert or lies outside 1 to 5).  Row-local, so it streams through tasks.
    """
    rating_text = F.trim(F.col("rating"))
    rating = plain_decimal(F.col("rating"), RATING)
    reasons = F.array_compact(F.array(
        F.when(F.col("listing_id").isNull(), F.lit("missing_listing_id")),
        F.when(plain_decimal(F.col("original_price"), PRICE).isNull(), F.lit("bad_original_price")),
        F.when(plain_decimal(F.col("selling_price"), PRICE).isNull(), F.lit("bad_selling_price")),
        F.when(
            rating_text.isNotNull() & (rating_text != "") & (rating.isNull() | (rating < 1) | (rating > 5)),
            F.lit("bad_rating"),
        ),
    ))
    return listings.withColumn("reasons", F.array_sort(F.array_distinct(reasons))).withColumn(
        "valid", F.size("reasons") == 0
    )


def quarantine_summary(annotated: DataFrame) -> DataFrame:
    """Quarantined rows per reason and UTC arrival day (a row with two
    reasons counts under both)."""
    bad = annotated.filter(~F.col("valid")).select(utc_date(F.col("received_at")).alias("day"), F.explode("reasons").alias("reason"))
    return bad.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _distinct_key(v):
    """Value used for distinct counting: long text is replaced by its SHA-256
    digest (marked so it cannot equal a short value), so the shuffle carries
    at most about 70 bytes per value."""
    return F.when(F.length(v) > 64, F.concat(F.lit("\u0001"), F.sha2(v, 256))).otherwise(v)


def column_profile(df: DataFrame, numeric_text: dict = NUMERIC_TEXT) -> DataFrame:
    """Per column: nulls, blanks (text that is "" after trimming), unparsed
    (numeric text that does not convert; NULL for other columns) and exact
    distinct non-NULL values.

    The counts come from one aggregate.  Distinct values are counted from
    (column, value) pairs: a partial aggregate per task removes repeats
    before the shuffle, then one count per column; long text travels as a
    digest.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = q(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"b{i}"))
        if f.name in numeric_text:
            t = F.trim(c)
            aggs.append(F.count_if(c.isNotNull() & (t != "") & plain_decimal(c, numeric_text[f.name]).isNull()).alias(f"u{i}"))
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            (F.col(f"b{i}") if isinstance(f.dataType, StringType) else F.lit(0).cast("bigint")).alias("blanks"),
            (F.col(f"u{i}") if f.name in numeric_text else F.lit(None).cast("bigint")).alias("unparsed"),
        )
        for i, f in enumerate(fields)
    ])
    stats = counts.select(F.inline(entries))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _distinct_key(q(f.name).cast("string")).alias("v")) for f in fields
    ])).alias("p")).select("p.*")
    distinct = pairs.filter(F.col("v").isNotNull()).dropDuplicates().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    return stats.join(distinct, "column_name", "left").select(
        "column_name", "nulls", "blanks", "unparsed",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """One row for a source: rows, distinct rows, inferred key, distinct keys
    and rows with a NULL key column.

    Each measure is its own aggregate; they are unioned as (metric, value)
    rows and pivoted by a grouped ``max``, so no two frames are paired up.
    """
    keys = key_columns(df.columns)
    any_null = reduce(lambda a, b: a | b, [q(k).isNull() for k in keys]) if keys else F.lit(False)
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("null_key_rows"))
    metrics = [
        counts.select(F.lit("n_rows").alias("metric"), F.col("n_rows").alias("value")),
        counts.select(F.lit("null_key_rows").alias("metric"), F.col("null_key_rows").alias("value")),
        df.dropDuplicates().agg(F.count(F.lit(1)).alias("value")).select(F.lit("distinct_rows").alias("metric"), "value"),
    ]
    if keys:
        metrics.append(df.select(*[q(k) for k in keys]).dropDuplicates().agg(F.count(F.lit(1)).alias("value"))
                       .select(F.lit("distinct_keys").alias("metric"), "value"))
    stacked = reduce(DataFrame.unionByName, metrics).withColumn("source", F.lit(name))
    wide = stacked.groupBy("source").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
        for m in ["n_rows", "distinct_rows", "distinct_keys", "null_key_rows"]
    ])
    return wide.select(
        "source", "n_rows", "distinct_rows",
        F.array(*[F.lit(k) for k in keys]).cast("array<string>").alias("key_columns"),
        F.coalesce(F.col("distinct_keys"), F.col("distinct_rows")).alias("distinct_keys"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )


# Expected results as SQL (DuckDB dialect) for the quality jobs over the raw tables.
_CONV = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
         "THEN TRY_CAST(trim({c}, ' ') AS DECIMAL({p},2)) END")

VALIDATE_LISTINGS_SQL = f"""
WITH r AS (
  SELECT listing_id, received_at, list_sort(list_filter([
    CASE WHEN listing_id IS NULL THEN 'missing_listing_id' END,
    CASE WHEN {_CONV.format(c='original_price', p=12)} IS NULL THEN 'bad_original_price' END,
    CASE WHEN {_CONV.format(c='selling_price', p=12)} IS NULL THEN 'bad_selling_price' END,
    CASE WHEN trim(rating, ' ') IS NOT NULL AND trim(rating, ' ') <> ''
          AND coalesce({_CONV.format(c='rating', p=3)} NOT BETWEEN 1 AND 5, true) THEN 'bad_rating' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM phone_listings
)
SELECT listing_id, received_at, reasons, len(reasons) = 0 AS valid FROM r
"""

_PROFILE_COLS = [
    ("listing_id", False, None), ("brand", True, None), ("model", True, None), ("color", True, None),
    ("memory", True, None), ("storage", True, None), ("original_price", True, 12), ("selling_price", True, 12),
    ("rating", True, 3), ("description", True, None), ("updated_at", False, None), ("received_at", False, None),
]
LISTING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if text else "0::BIGINT") + " AS blanks, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {_CONV.format(c=c, p=p)} IS NULL)" if p else "NULL::BIGINT")
    + f" AS unparsed, count(DISTINCT {c}) AS distinct_values FROM phone_listings"
    for c, text, p in _PROFILE_COLS
)

_KEYS = {"phone_listings": ["listing_id"], "crm_contacts": ["crm_id"], "customer_replica": ["customer_id"], "spend_export": []}
DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    + (f"['{k[0]}']" if k else "[]::VARCHAR[]") + " AS key_columns, "
    + (f"(SELECT count(*) FROM (SELECT DISTINCT {k[0]} FROM {t}))" if k else f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
    + " AS distinct_keys, "
    + (f"(SELECT count(*) FROM {t} WHERE {k[0]} IS NULL)" if k else "0::BIGINT") + " AS null_key_rows"
    for t, k in _KEYS.items()
)

QUARANTINE_SUMMARY_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, reason, count(*) AS rows
FROM (SELECT received_at, unnest(reasons) AS reason FROM ({VALIDATE_LISTINGS_SQL}) WHERE NOT valid)
GROUP BY 1, 2
"""
