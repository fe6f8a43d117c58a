"""Sources and sinks on small folders written by the tests themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import medallion as med
from strata.session import fresh_folder
from strata.sources import files, landing


def _write_text(spark, path, lines):
    """Write made-up text lines (test input) as one file."""
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_csv_is_not_taken_for_json_and_header_names_are_kept(spark):
    root = fresh_folder(spark, "csv-detect")
    _write_text(spark, f"{root}/a", ["region,Total Spend", "EU,10", "EU,10", "US,20"])
    fmt, df = files.scan_auto(spark, root)
    assert fmt == "csv"
    assert df.columns == ["region", "Total Spend"]
    assert df.count() == 3


def test_folder_without_rows_is_a_table_only_with_a_schema(spark):
    root = fresh_folder(spark, "no-rows")
    spark.createDataFrame([], "a int, b string").write.json(root)
    assert files.scan_auto(spark, root) == (None, None)
    fmt, df = files.scan_auto(spark, root, "a int, b string")
    assert (fmt, df.columns, df.count()) == ("json", ["a", "b"], 0)
    assert files.scan_auto(spark, f"{root}/missing", "a int") == (None, None)


def test_csv_header_mismatch_fails_the_read(spark):
    root = fresh_folder(spark, "csv-mismatch")
    _write_text(spark, f"{root}/a", ["region,total", "EU,1"])
    _write_text(spark, f"{root}/b", ["total,region", "2,US"])
    with pytest.raises(Exception):
        files.scan_csv(spark, root).collect()


def test_parquet_schemas_are_merged(spark):
    root = fresh_folder(spark, "merge")
    spark.createDataFrame([(1, "Ada")], "customer_id bigint, name string").write.parquet(f"{root}/x")
    spark.createDataFrame([(9, "Zed", "Oslo")], "customer_id bigint, name string, city string").write.parquet(f"{root}/y/z")
    rows = {r["customer_id"]: r["city"] for r in files.scan_parquet(spark, root).collect()}
    assert rows == {1: None, 9: "Oslo"}


def test_landing_listing_and_gate(spark):
    root = fresh_folder(spark, "landing-area")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/db/t1")
    listing = landing.list_landing(spark, root)
    keys = {r["object_key"]: r for r in listing.collect()}
    assert any(k.startswith("db/t1/") and k.endswith(".parquet") for k in keys)
    assert all(r["source"] == "db" for r in keys.values())
    manifest = {r["object_key"] for r in landing.landing_manifest(listing).collect()}
    assert all(not any(seg.startswith("_") for seg in k.split("/")) for k in manifest)
    assert landing.has_data(listing)


def test_gate_without_data_runs_nothing(spark):
    t = dt.datetime(2026, 1, 1)
    objects = spark.createDataFrame(
        [("db/", "db", 0, t, "e1"), ("crm/_SUCCESS", "crm", 0, t, "e2"), ("crm/_temporary/x.jsonl", "crm", 10, t, "e3"),
         ("warehouse/empty.csv", "warehouse", 0, t, "e4")],
        "object_key string, source string, size_bytes bigint, modified_at timestamp, etag string")
    assert not landing.has_data(objects)
    gate = {r["source"]: r for r in landing.bronze_gate(objects).collect()}
    assert {s: r["has_data"] for s, r in gate.items()} == {"db": False, "crm": False, "warehouse": False}
    m = med.Medallion([], med.Layout(fresh_folder(spark, "lake")))
    assert med.run_medallion(spark, m, "2026-07-01", landing=objects).count() == 0


def test_keep_history_replaces_only_its_date(spark):
    root = fresh_folder(spark, "hist")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    from strata.operators.cleaning import stamp_ingest_date
    from strata.sources.sinks import write_snapshot

    write_snapshot(stamp_ingest_date(df, "2026-07-01"), root, keep_history=True)
    write_snapshot(stamp_ingest_date(df.limit(1), "2026-07-02"), root, keep_history=True)
    write_snapshot(stamp_ingest_date(df, "2026-07-02"), root, keep_history=True)
    counts = {str(r[0]): r[1] for r in spark.read.parquet(root).groupBy("ingest_date").count().collect()}
    assert counts == {"2026-07-01": 2, "2026-07-02": 2}
    write_snapshot(stamp_ingest_date(df.limit(1), "2026-07-03"), root, keep_history=False)
    assert spark.read.parquet(root).select(F.col("ingest_date").cast("string")).distinct().collect()[0][0] == "2026-07-03"


def test_declared_schema_does_not_confuse_detection(spark):
    root = fresh_folder(spark, "csv-schema")
    _write_text(spark, f"{root}/a", ["region,total", "EU,1", "US,2"])
    fmt, df = files.scan_auto(spark, root, "region string, total string")
    assert fmt == "csv" and sorted(tuple(r) for r in df.collect()) == [("EU", "1"), ("US", "2")]
    jroot = fresh_folder(spark, "json-schema")
    _write_text(spark, f"{jroot}/a", ['{"region": "EU", "total": "1"}'])
    fmt, df = files.scan_auto(spark, jroot, "region string, total string")
    assert fmt == "json" and [tuple(r) for r in df.collect()] == [("EU", "1")]


def test_a_table_is_registered_again_behind_a_temporary_view(spark):
    from strata.sources.catalog import register_table

    for n in (2, 3):
        path = fresh_folder(spark, "registered")
        spark.range(n).write.parquet(path)
        assert register_table(spark, "seen_twice", path).count() == n
        spark.range(9).createOrReplaceTempView("seen_twice")
