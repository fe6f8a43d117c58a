"""Physical plans: the shapes that keep the jobs cheap at scale."""

from strata import jobs
from strata.plans import gold as g


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_prunes_description_and_limits_before_the_shuffle(spark, sf):
    plan = _plan(jobs._gold(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "received_at" not in scan


def test_top_n_is_a_take_ordered(spark, sf):
    assert "TakeOrderedAndProject" in _plan(jobs.top_products_by_profit(spark, sf))


def test_filters_reach_the_written_gold_scan(spark, sf):
    gold = jobs.gold_listings(spark, sf)
    rated = _plan(g.filter_rating(gold))
    assert "PushedFilters" in rated and "GreaterThan(rating" in rated
    spec = _plan(g.filter_spec(gold))
    assert "EqualTo(memory,8 GB)" in spec and "EqualTo(storage,256 GB)" in spec


def test_brand_aggregates_combine_before_the_shuffle(spark, sf):
    plan = _plan(jobs.gold_brand(spark, sf)) + _plan(g.brand_summary(jobs._gold(spark, sf)))
    assert "partial_sum" in plan and "partial_count" in plan


def test_no_python_in_relational_jobs(spark, sf):
    for name in ("gold_brand", "listings_per_product", "validate_listings", "customer_current_state",
                 "spend_by_tier", "hash_embed_questions", "landing_manifest", "duplicate_profile"):
        plan = _plan(getattr(jobs, name)(spark, sf))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_days_are_utc_whatever_the_session_zone(spark, sf):
    from strata.operators import quality as qual
    from strata.plans import customers as cust
    from strata.sources import landing as land
    from tests.oracle import assert_same, duck

    cases = [("landing_intake_daily", land.INTAKE_DAILY_SQL), ("late_listing_arrivals", cust.LATE_ARRIVALS_SQL),
             ("gold_brand_daily", g.BRAND_DAILY_SQL), ("quarantine_summary", qual.QUARANTINE_SUMMARY_SQL)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name, sql in cases:
            assert_same(getattr(jobs, name)(spark, sf), duck(sf), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
