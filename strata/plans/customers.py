"""Customer-facing reports: current state, contacts, spend and their overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import PRICE, plain_decimal
from strata.sources.sinks import write_table


def spend_by_region(spend: DataFrame) -> DataFrame:
    """Rows, convertible rows and total spend per (region, currency)."""
    typed = spend.withColumn("_spend", plain_decimal(F.col("total_spend"), PRICE))
    return typed.groupBy("region", "currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_spend").alias("priced"),
        F.sum("_spend").alias("total_spend"),
    )


def spend_by_tier(spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spend per current customer tier and currency.

    A spend row belongs to the customer whose id, as decimal digits, equals
    its account_ref.  Rows without an account_ref cannot match; they get a
    join key of their own that no customer id has (it is not made of
    digits), so they spread over all shuffle partitions instead of piling up
    in the one that NULL keys would hash to.
    """
    typed = spend.withColumn("_spend", plain_decimal(F.col("total_spend"), PRICE))
    key = F.coalesce(F.col("account_ref"), F.concat(F.lit("~"), F.xxhash64(*spend.columns).cast("string")))
    keyed = typed.withColumn("_key", key)
    tiers = customers.select(F.col("customer_id").cast("string").alias("_ref"), F.trim("tier").alias("tier"))
    rows = keyed.join(tiers, keyed["_key"] == tiers["_ref"], "left").drop("_key", "_ref")
    return rows.groupBy("tier", "currency").agg(
        F.count_distinct("account_ref").alias("accounts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_spend").alias("total_spend"),
    )


def people(contacts: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per person known to the CRM or the customer database.

    ``contacts`` and ``customers`` hold one current row per id, ``spend`` the
    cleaned export.  A contact and a customer are one person when their ids
    are equal.  ``spend`` becomes a map from currency to total; it is summed
    per account first, so an account with very many rows costs no more than
    another in the join.
    """
    c = contacts.select(F.col("crm_id").alias("person_id"), F.lit(True).alias("in_crm"),
                        *[F.trim(v).alias(n) for n, v in (("contact_name", "name"), ("email", "email"), ("lifecycle_stage", "lifecycle_stage"))])
    d = customers.select(F.col("customer_id").alias("person_id"), F.lit(True).alias("in_database"),
                         *[F.trim(v).alias(n) for n, v in (("customer_name", "name"), ("tier", "tier"), ("city", "city"))])
    sums = spend.withColumn("_spend", plain_decimal(F.col("total_spend"), PRICE)).filter("_spend is not null and account_ref is not null and currency is not null")
    sums = sums.groupBy("account_ref", "currency").agg(F.sum("_spend").alias("total")).groupBy("account_ref").agg(
        F.map_from_entries(F.collect_list(F.struct("currency", "total"))).alias("spend"))
    both = c.join(d, "person_id", "full_outer").withColumn("_ref", F.col("person_id").cast("string"))
    return both.join(sums, both["_ref"] == sums["account_ref"], "left").select(
        "person_id", *[F.coalesce(f, F.lit(False)).alias(f) for f in ("in_crm", "in_database")], "contact_name", "email", "lifecycle_stage",
        "customer_name", "tier", "city", F.coalesce("spend", F.create_map().cast("map<string,decimal(22,2)>")).alias("spend"))


def spend_without_person(spend: DataFrame, persons: DataFrame) -> DataFrame:
    """The spend rows whose account is nobody's, those without an account included."""
    known = persons.select(F.col("person_id").cast("string").alias("account_ref"))
    # Rows without an account match nothing and take no part in the join.
    return spend.filter("account_ref is not null").join(known, "account_ref", "left_anti").select(spend.columns).union(
        spend.filter("account_ref is null"))


def customer_360(contacts: DataFrame, customers: DataFrame, spend: DataFrame, gold: str, unmatched: str) -> DataFrame:
    """Write the table of people to the gold layer and spend rows without a
    person to the side table ``unmatched``; returns the people."""
    write_table(people(contacts, customers, spend), gold)
    persons = contacts.sparkSession.read.parquet(gold)
    write_table(spend_without_person(spend, persons), unmatched)
    return persons


def match_rate(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Overlap of CRM contacts and live customers, as one row."""
    c = contacts.filter(F.col("crm_id").isNotNull()).select(F.col("crm_id").alias("id"), F.lit(True).alias("c")).dropDuplicates(["id"])
    l = customers.select(F.col("customer_id").alias("id"), F.lit(True).alias("l")).dropDuplicates(["id"])
    both = c.join(l, "id", "full_outer")
    agg = both.agg(
        F.count_if(F.col("c")).alias("contacts"),
        F.count_if(F.col("c") & F.col("l")).alias("matched"),
        F.count_if(F.col("l")).alias("customers"),
        F.count_if(F.col("l") & F.col("c").isNull()).alias("unmatched_customers"),
    )
    return agg.select(
        "contacts", "matched", "customers", "unmatched_customers",
        (F.col("matched").cast("double") / F.when(F.col("contacts") > 0, F.col("contacts"))).alias("match_rate"),
    )


def tier_counts(customers: DataFrame) -> DataFrame:
    """Live customers per trimmed tier."""
    return customers.groupBy(F.trim("tier").alias("tier")).agg(F.count(F.lit(1)).alias("customers"))


# Expected results as SQL (DuckDB dialect) over the raw tables.
_CONV = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
         "THEN TRY_CAST(trim({c}, ' ') AS DECIMAL(12,2)) END")

CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, name, tier, city, lsn AS last_lsn, commit_ts AS updated_at FROM (
  SELECT * FROM customer_replica
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lsn DESC) = 1
) WHERE op IS NULL OR op <> 'D'
"""

CONTACTS_LATEST_SQL = """
SELECT crm_id, name, email, lifecycle_stage, address, tags, updated_at FROM crm_contacts
WHERE crm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY updated_at DESC) = 1
"""

LISTINGS_LATEST_SQL = """
SELECT * FROM phone_listings WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) = 1
"""

_SPEND = ("(SELECT DISTINCT trim(region, ' ') AS region, trim(period, ' ') AS period, "
          "trim(account_ref, ' ') AS account_ref, trim(total_spend, ' ') AS total_spend, "
          "trim(currency, ' ') AS currency FROM spend_export)")

SPEND_BY_REGION_SQL = f"""
SELECT region, currency, count(*) AS n_rows, count({_CONV.format(c='total_spend')}) AS priced,
       CAST(sum({_CONV.format(c='total_spend')}) AS DECIMAL(22,2)) AS total_spend
FROM {_SPEND} GROUP BY region, currency
"""

SPEND_BY_TIER_SQL = f"""
WITH cur AS ({CURRENT_CUSTOMERS_SQL})
SELECT trim(cur.tier, ' ') AS tier, s.currency, count(DISTINCT s.account_ref) AS accounts, count(*) AS n_rows,
       CAST(sum({_CONV.format(c='s.total_spend')}) AS DECIMAL(22,2)) AS total_spend
FROM {_SPEND} s LEFT JOIN cur ON s.account_ref = CAST(cur.customer_id AS VARCHAR)
GROUP BY 1, 2
"""

CUSTOMER_360_SQL = f"""
WITH c AS ({CONTACTS_LATEST_SQL}), d AS ({CURRENT_CUSTOMERS_SQL}),
totals AS (SELECT account_ref, currency, CAST(sum({_CONV.format(c='total_spend')}) AS DECIMAL(22,2)) AS total FROM {_SPEND} GROUP BY 1, 2),
spend AS (SELECT account_ref, map_from_entries(list((currency, total))) AS spend FROM totals WHERE total IS NOT NULL GROUP BY 1)
SELECT coalesce(c.crm_id, d.customer_id) AS person_id, c.crm_id IS NOT NULL AS in_crm, d.customer_id IS NOT NULL AS in_database,
       trim(c.name, ' ') AS contact_name, trim(c.email, ' ') AS email, trim(c.lifecycle_stage, ' ') AS lifecycle_stage,
       trim(d.name, ' ') AS customer_name, trim(d.tier, ' ') AS tier, trim(d.city, ' ') AS city,
       coalesce(s.spend, MAP {{}}) AS spend
FROM c FULL JOIN d ON c.crm_id = d.customer_id
LEFT JOIN spend s ON s.account_ref = CAST(coalesce(c.crm_id, d.customer_id) AS VARCHAR)
"""

MATCH_RATE_SQL = f"""
WITH c AS (SELECT DISTINCT crm_id AS id FROM crm_contacts WHERE crm_id IS NOT NULL),
l AS (SELECT customer_id AS id FROM ({CURRENT_CUSTOMERS_SQL}))
SELECT (SELECT count(*) FROM c) AS contacts,
       (SELECT count(*) FROM c WHERE id IN (SELECT id FROM l)) AS matched,
       (SELECT count(*) FROM l) AS customers,
       (SELECT count(*) FROM l WHERE id NOT IN (SELECT id FROM c)) AS unmatched_customers,
       CAST((SELECT count(*) FROM c WHERE id IN (SELECT id FROM l)) AS DOUBLE) / nullif((SELECT count(*) FROM c), 0) AS match_rate
"""

TIER_COUNTS_SQL = f"""
SELECT trim(tier, ' ') AS tier, count(*) AS customers FROM ({CURRENT_CUSTOMERS_SQL}) GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated_at) > 86400000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(updated_at)) / 1e6) AS max_lateness_s
FROM phone_listings GROUP BY 1
"""
