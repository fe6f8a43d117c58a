import pytest

from strata import jobs
from strata.operators import cleaning as c
from strata.operators import quality as qual
from strata.plans import medallion as med
from tests.oracle import assert_same, duck

CASES = [
    ("trim_contact_strings", c.TRIM_CONTACTS_SQL),
    ("drop_null_rows_contacts", c.DROP_NULL_ROWS_CONTACTS_SQL),
    ("drop_null_columns_contacts", c.NON_NULL_CONTACTS_SQL),
    ("infer_dedup_key", c.INFER_KEY_SQL),
    ("validate_listings", qual.VALIDATE_LISTINGS_SQL),
    ("quarantine_summary", qual.QUARANTINE_SUMMARY_SQL),
    ("listing_quality_profile", qual.LISTING_PROFILE_SQL),
    ("duplicate_profile", qual.DUPLICATE_PROFILE_SQL),
    ("silver_phone_listings", med.SILVER_LISTINGS_SQL),
    ("silver_crm_contacts", med.SILVER_CONTACTS_SQL),
    ("silver_customer_replica", med.SILVER_REPLICA_SQL),
    ("silver_spend_export", med.SILVER_SPEND_SQL),
    ("join_contacts_customers", med.JOINED_CONTACTS_SQL),
    ("bronze_to_silver", med.BRONZE_TO_SILVER_SQL),
    ("silver_keep_history", med.SILVER_HISTORY_SQL),
    ("run_medallion", med.RUN_MEDALLION_SQL),
    ("register_tables", med.REGISTER_TABLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
def test_cleaning_job_matches_sql(spark, sf, name, sql):
    assert_same(getattr(jobs, name)(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("name,sql", CASES[:12], ids=[x[0] for x in CASES[:12]])
def test_cleaning_job_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql)


def test_key_inference_by_name_only():
    cols = ["id", "ID", "_id", "crm_id", "paid", "customerId", "account_ref", "o_orderkey", "Order_ID"]
    assert c.key_columns(cols) == ["id", "ID", "_id", "crm_id", "Order_ID"]


def test_trim_is_idempotent(spark, sf):
    once = jobs.trim_contact_strings(spark, sf)
    assert once.exceptAll(c.trim_strings(once)).isEmpty()


def test_failed_joined_stage_is_logged_and_a_rerun_completes(spark, sf):
    m = jobs.medallion_config(spark, sf)
    broken = med.Medallion(m.sources, m.layout, {"crm_contacts": {"join_with": "customer_replica",
                                                                  "left_key": "crm_id", "right_key": "no_such_column"}})
    first = {(r["job_name"], r["table_name"], r["status"]) for r in med.run_medallion(spark, broken, jobs.RUN_DATE).collect()}
    assert ("joined", "crm_contacts_customer_replica", "FAILED") in first
    assert not any(job == "gold" for job, _, _ in first)
    second = med.run_medallion(spark, m, jobs.RUN_DATE)
    ok = {r["table_name"]: r["row_count"] for r in second.filter("status = 'SUCCEEDED'").collect()}
    con = duck(sf)
    for job, table, count_sql in med._SILVER_COUNTS:
        assert ok[table] == con.sql(f"SELECT {count_sql}").fetchall()[0][0]
        name = f"silver_{table}" if job == "silver" else table
        assert spark.table(name).count() == ok[table]
    log = spark.read.json(m.layout.log).select("job_run_id").distinct().count()
    assert log == 2
