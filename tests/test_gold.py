import pytest

from strata import jobs
from strata.plans import gold as g
from tests.oracle import assert_same, duck

CASES = [
    ("gold_listings", g.GOLD_SQL),
    ("gold_brand", g.GOLD_BRAND_SQL),
    ("coerce_listing_prices", g.COERCE_PRICES_SQL),
    ("filter_rating_above", g.FILTER_RATING_SQL),
    ("filter_memory_storage", g.FILTER_SPEC_SQL),
    ("top_products_by_profit", g.TOP_BY_PROFIT_SQL),
    ("top_sellers", g.TOP_SELLERS_SQL),
    ("top_products_dedup", g.TOP_DEDUP_SQL),
    ("dedup_brand_model_profit", g.FIRST_PER_TRIPLE_SQL),
    ("loss_making_by_brand", g.LOSS_MAKING_SQL),
    ("colors_by_brand", g.COLORS_BY_BRAND_SQL),
    ("listings_per_product", g.PRODUCT_PRICES_SQL),
    ("stringify_rows", g.STRINGIFY_SQL),
    ("approx_distinct_models_by_brand", g.DISTINCT_MODELS_SQL),
    ("gold_brand_daily", g.BRAND_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_gold_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


SHARED = [
    ("export_query_result", g.EXPORT_SQL),
    ("join_documents_labels", g.JOIN_DOCUMENTS_LABELS_SQL),
    ("dedup_events_by_key", g.DEDUP_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", SHARED, ids=[c[0] for c in SHARED])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_shared_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_csv_export_round_trip_keeps_text(spark):
    from strata.session import fresh_folder
    from strata.sources.files import scan_csv
    from strata.sources.sinks import export_csv

    # Made-up awkward text: padding, commas, quotes, newlines, empty and NULL.
    rows = [("1", "  padded  "), ("2", 'a,"b"'), ("3", "line\nbreak"), ("4", ""), ("5", None), ("6", "\ttab")]
    df = spark.createDataFrame(rows, "id string, text string")
    path = fresh_folder(spark, "csv-test")
    export_csv(df.repartition(3), path)
    back = {r["id"]: r["text"] for r in scan_csv(spark, path, multiLine="true").collect()}
    assert back == dict(rows)


def test_price_quantiles_within_rank_error(spark, sf):
    gold = jobs._gold(spark, sf)
    got = {r["brand"]: r for r in jobs.brand_price_quantiles(spark, sf).collect()}
    prices = {}
    for r in gold.filter("selling_price IS NOT NULL").select("brand", "selling_price").collect():
        prices.setdefault(r["brand"], []).append(r["selling_price"])
    assert set(got) == set(prices)
    for brand, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[brand]["priced"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[brand][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol, (brand, q, v)


def test_gold_with_a_hot_listing_equals_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    order = list(range(3000))
    rng.shuffle(order)
    # Made-up feed: listing 1 holds a third of all rows, plus NULL ids and copies.
    for i in range(3000):
        lid = 1 if i % 3 == 0 else (None if i % 50 == 1 else 100 + i % 400)
        ts = t0 + dt.timedelta(seconds=order[i])
        price = rng.choice(["799.00", " 5 ", "n/a", "", None, "1,299.00", str(rng.randrange(1, 3000))])
        rows.append((lid, rng.choice([" ORBITA", "orbita", "VESPERA "]), "M", "C", "8 GB", "256 GB",
                     price, str(rng.randrange(1, 3000)), rng.choice(["4.6", "", None, "9.99", "4.555"]), "d", ts, ts))
    rows += rows[:100]
    schema = ("listing_id bigint, brand string, model string, color string, memory string, storage string, "
              "original_price string, selling_price string, rating string, description string, "
              "updated_at timestamp, received_at timestamp")
    feed = spark.createDataFrame(rows, schema).repartition(7)
    got = {r["listing_id"]: r for r in g.build_gold(feed).collect()}
    latest = {}
    for r in rows:
        if r[0] is not None and (r[0] not in latest or r[10] > latest[r[0]][10]):
            latest[r[0]] = r
    assert set(got) == set(latest)
    for lid, r in latest.items():
        assert got[lid]["brand"] == r[1].strip(" ") and got[lid]["updated_at"] == r[10]


def test_only_space_trimmed_plain_numbers_convert(spark):
    from pyspark.sql import functions as F

    from strata.functions.text import PRICE, plain_decimal

    # Made-up price texts as feeds send them.
    cases = {" 799.00 ": "799.00", "799": "799.00", "-5.005": "-5.01", "+1.5": "1.50", "1,299.00": None,
             "n/a": None, "": None, "799.00\n": None, "\t799": None, "1e3": None, ".5": None, "5.": None,
             "12345678901.00": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (None if r["v"] is None else str(r["v"])) for r in df.select("t", plain_decimal(F.col("t"), PRICE).alias("v")).collect()}
    assert got == cases
