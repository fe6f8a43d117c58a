import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import changes as chg
from strata.plans import customers as cust
from strata.plans import gold
from strata.plans import runlog as rl
from strata.session import fresh_folder
from strata.sources import landing as land
from strata.streaming.jobs import newest_listings
from strata.streaming.store import Kept, Store
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    ("customer_current_state", cust.CURRENT_CUSTOMERS_SQL),
    ("contacts_latest", cust.CONTACTS_LATEST_SQL),
    ("latest_listing_versions", cust.LISTINGS_LATEST_SQL),
    ("customer_tier_counts", cust.TIER_COUNTS_SQL),
    ("contact_match_rate", cust.MATCH_RATE_SQL),
    ("spend_by_region", cust.SPEND_BY_REGION_SQL),
    ("spend_by_tier", cust.SPEND_BY_TIER_SQL),
    ("late_listing_arrivals", cust.LATE_ARRIVALS_SQL),
    ("landing_manifest", land.MANIFEST_SQL),
    ("bronze_gate", land.BRONZE_GATE_SQL),
    ("landing_intake_daily", land.INTAKE_DAILY_SQL),
    ("run_latest_status", rl.RUN_LATEST_STATUS_SQL),
    ("stage_durations", rl.STAGE_DURATIONS_SQL),
    ("failed_stage_summary", rl.FAILED_STAGE_SUMMARY_SQL),
    ("customer_history", chg.CUSTOMER_HISTORY_SQL),
    ("listing_price_changes", gold.PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_state_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_newest_rows_of_any_batches_equal_one_pass(spark, sf):
    feed = spark.read.parquet(f"{sf}/phone_listings.parquet")
    month = F.month("received_at")
    # Three arrival batches, the last one holding the oldest rows (late arrivals).
    parts = [feed.filter(month >= 4), feed.filter(month.isin(2, 3)), feed.filter((month < 2) | month.isNull())]
    got = newest_listings(reduce(DataFrame.union, map(newest_listings, parts)))
    assert spark_rows(got) == spark_rows(newest_listings(feed))

    changes = spark.read.parquet(f"{sf}/customer_replica.parquet")
    parts = [chg.newest_changes(changes.filter(F.pmod("lsn", F.lit(3)) == k)) for k in (2, 0, 1)]
    assert spark_rows(chg.current_customers(reduce(DataFrame.union, parts))) == spark_rows(chg.current_customers(changes))


def _versions(spark, *rows):
    """Listing versions: (listing_id, day of the version, brand)."""
    return spark.createDataFrame([(k, dt.datetime(2026, 1, at), text) for k, at, text in rows], "listing_id long, updated_at timestamp, brand string")


def _store(spark, root):
    return Store(spark, root, {"rows": Kept("listing_id long, updated_at timestamp, brand string", newest_listings)})


def _brands(rows):
    return sorted((r["listing_id"], r["brand"]) for r in rows.collect())


def test_a_store_reads_alike_after_a_repeated_batch_and_compaction(spark):
    store = _store(spark, fresh_folder(spark, "store"))
    store.compact()
    assert _brands(store.read("rows")) == []
    store.take("feed", 0, {"rows": _versions(spark, (1, 1, "old"), (2, 1, "two"), (3, 1, "three"))})
    for _ in range(2):
        store.take("feed", 1, {"rows": _versions(spark, (1, 2, "new"))})
    assert store.stored_rows("rows") == 4
    store.take("feed", 1, {"rows": _versions(spark, (1, 5, "another batch of that number"))})
    assert _brands(store.read("rows")) == [(1, "new"), (2, "two"), (3, "three")]
    store.compact()
    assert store.stored_rows("rows") == 3
    again = _store(spark, store.root)
    again.take("other feed", 0, {"rows": _versions(spark, (2, 3, "last"), (1, 1, "late"))})
    assert _brands(store.read("rows")) == _brands(again.read("rows")) == [(1, "new"), (2, "last"), (3, "three")]


def test_a_store_stays_small_and_lets_readers_finish(spark):
    root = fresh_folder(spark, "many-batches")
    store = _store(spark, root)
    for i in range(10):
        store.take("feed", i, {"rows": _versions(spark, (i, 1, "first"), (0, i + 1, f"v{i}"))})
    with store.reading() as rows:
        held = rows("rows")
        for i in range(10, 20):
            store.take("feed", i, {"rows": _versions(spark, (i, 1, "first"), (0, i + 1, f"v{i}"))})
        store.compact()
        assert _brands(held) == [(0, "v9"), *((i, "first") for i in range(1, 10))]
    store.compact()
    assert store.stored_rows("rows") == store.read("rows").count() == 20
    assert len(store._names("rows")) <= 12


def test_a_store_merges_several_parts_at_once(spark):
    store, parts = _store(spark, fresh_folder(spark, "merges")), []
    for i in range(5):
        store.take("feed", i, {"rows": _versions(spark, (i, 1, "one"), (i + 10, 1, "two"))})
        parts.append([n for _, n in store.state()["parts"]["rows"]])
    assert parts == [[2], [2, 2], [2, 2, 2], [8], [8, 2]]


def test_a_stopped_batch_or_compaction_loses_nothing(spark, monkeypatch):
    store = _store(spark, fresh_folder(spark, "stopped"))
    store.take("feed", 0, {"rows": _versions(spark, (1, 1, "a"), (2, 1, "b"), (3, 1, "c"))})
    store.take("feed", 1, {"rows": _versions(spark, (2, 2, "new"))})

    def stop(*_):
        raise RuntimeError("stopped")

    for work in (store.compact, lambda: store.take("feed", 2, {"rows": _versions(spark, (3, 3, "d"))})):
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            m.setattr(store, "_commit", stop)
            work()
        assert _brands(_store(spark, store.root).read("rows")) == [(1, "a"), (2, "new"), (3, "c")]
    store.take("feed", 2, {"rows": _versions(spark, (3, 3, "d"))})
    # A state file cut off while it was written doesn't count.
    store._write("state/7.json", {})
    assert _brands(store.read("rows")) == [(1, "a"), (2, "new"), (3, "d")]
