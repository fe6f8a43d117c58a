"""Jobs that take in only what is new, against plain Python.  All rows are made up for the tests."""

import datetime as dt
import random
import threading
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.models import PerTask
from strata.operators.ordered import with_neighbour
from strata.plans import customers as cust
from strata.plans import runlog as rl
from strata.plans.embeddings import current_vectors
from strata.session import fresh_folder
from strata.sources import files
from strata.streaming import jobs as sj
from strata.streaming import refresh
from tests.oracle import spark_rows

FEED = ("listing_id long, brand string, model string, color string, memory string, storage string, original_price string, "
        "selling_price string, rating string, description string, updated_at timestamp, received_at timestamp")


def test_neighbours_across_stretches(spark):
    rng = random.Random(1)
    rows = [(k, i, rng.choice([None, i])) for k, n in (("hot", 400), ("b", 3), ("c", 1)) for i in rng.sample(range(1000), n)]
    frame = spark.createDataFrame(rows, "k string, at int, v int").repartition(7)
    of = defaultdict(list)
    for k, at, v in sorted(rows):
        of[k].append((at, v))
    for backwards in (False, True):
        got = with_neighbour(frame, "k", "at", F.floor(F.col("at") / 10), ["at", "v"], "near", backwards)
        assert got.columns == ["k", "at", "v", "near"]
        want = {(k, at): (seq[i + (-1 if backwards else 1)] if 0 <= i + (-1 if backwards else 1) < len(seq) else None)
                for k, seq in of.items() for i, (at, _) in enumerate(seq)}
        assert {(r["k"], r["at"]): r["near"] and tuple(r["near"]) for r in got.collect()} == want


def listing_batches():
    """Batches with repeats, late older versions, brands that change, and rows without an id."""
    rng, at = random.Random(3), lambda day: dt.datetime(2026, 1, 1) + dt.timedelta(days=day)
    batches, known = [], []
    for b in range(6):
        rows = []
        for _ in range(25):
            key, day = rng.choice([None, *range(12)]), rng.randrange(40)
            if any(r[0] == key and r[10] == at(day) for r in known):
                continue
            row = (key, rng.choice(["A", " A", "B", "b", None]), "m", None, "8GB", None, rng.choice(["10", "n/a", None]),
                   rng.choice(["12.50", "7", "1,000", ""]), rng.choice(["4.5", "n/a"]), None, at(day), at(b))
            rows.append(row)
            known.append(row)
        batches.append(rows + rng.sample(known, 5))
    # Listing 0 leaves brand "C", which then has no listing.
    batches.insert(1, [(0, "C", "m", None, None, None, "1", "1", "1", None, at(50), at(1))])
    batches.append([(0, "A", "m", None, None, None, "1", "1", "1", None, at(51), at(9))])
    return batches


def summary_by_hand(rows):
    def number(text):
        try:
            return Decimal(text.strip()) if text and "," not in text else None
        except ArithmeticError:
            return None

    latest = {}
    for r in rows:
        if r[0] is not None and (r[0] not in latest or r[10] > latest[r[0]][10]):
            latest[r[0]] = r
    brands = defaultdict(list)
    for r in latest.values():
        first, sold = number(r[6]), number(r[7])
        brands[r[1] and r[1].strip(" ")].append((sold, sold - first if None not in (first, sold) else None, number(r[8])))

    def mean(values):
        return float(sum(values)) / len(values) if values else None

    out = {}
    for brand, listings in brands.items():
        sold, profit, rating = ([v for v in column if v is not None] for column in zip(*listings, strict=True))
        out[brand] = (len(listings), sum(sold) if sold else None, mean(profit), mean(rating))
    return latest, out


def test_gold_and_totals_after_every_refresh(spark, monkeypatch):
    root, schema = fresh_folder(spark, "refresh-test"), spark.createDataFrame([], FEED).schema
    folders = [f"{root}/{x}" for x in ("landing", "lake", "checkpoint", "log")]

    def run():
        return refresh.refresh_gold(spark, folders[0], schema, *folders[1:], files_per_batch=1)

    seen = []
    for i, rows in enumerate(listing_batches()):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folders[0]}/{i}")
        seen += rows
        if i == 2:  # stopped when everything is written but not yet named
            with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
                m.setattr(refresh.Store, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                run()
        store = run()
        latest, want = summary_by_hand(seen)
        got = {r["brand"]: tuple(r)[1:] for r in refresh.brand_summary(store.read("brands")).collect()}
        assert {b: (n, s, pytest.approx(p), pytest.approx(q)) for b, (n, s, p, q) in want.items()} == got
        assert {r["listing_id"]: r["updated_at"] for r in store.read("gold").collect()} == {k: r[10] for k, r in latest.items()}
        assert {r["listing_id"]: r["color"] for r in store.read("silver").collect()} == {k: r[3] for k, r in latest.items()}
    before = spark_rows(store.read("gold"))
    assert spark_rows(run().read("gold")) == before
    statuses = [r["status"] for r in rl.read_log(spark, folders[3]).collect()]
    assert statuses.count("SUCCEEDED") == len(listing_batches()) and statuses.count("FAILED") == 1


def test_spend_totals_after_each_batch_and_restart(spark):
    root, columns = fresh_folder(spark, "spend-test"), ["region", "period", "account_ref", "total_spend", "currency"]
    rows = [("EU", "1", "7", "1.50", "USD"), (" EU ", "1", "7", "1.50", "USD"), ("", "1", None, "2", "USD"), (None, "1", None, "2", "USD"),
            (None, "1", "", "2", "USD"), ("eu", "1", "7", "N/A", "usd"), ("EU", "2", "7", "1,024.00", "USD"), ("EU", "2", "8", "4", "USD")]
    schema = ", ".join(f"{c} string" for c in columns)
    counted, totals = set(), []
    for i, batch in enumerate((rows[:3], rows[1:6], [], rows[3:], rows)):
        frame = spark.createDataFrame(batch, schema).coalesce(1)
        frame.write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{root}/landing/{i}")
        counted |= {tuple(v and v.strip(" ") for v in r) for r in batch}
        got = sj.stream_spend_by_region(spark, f"{root}/landing", schema, f"{root}/table", f"{root}/checkpoint", 1)
        want = defaultdict(list)
        for region, _, _, spend, currency in counted:
            want[region, currency].append(Decimal(spend) if spend.replace(".", "").isdigit() else None)
        totals.append({(r["region"], r["currency"]): tuple(r)[2:] for r in got.collect()})
        assert totals[-1] == {k: (len(v), len(s := [x for x in v if x is not None]), sum(s) if s else None) for k, v in want.items()}
    assert totals[0] != totals[1]


def test_people_and_spend_without_a_person(spark):
    contacts = spark.createDataFrame([(1, " Ann ", "a@x", "lead"), (2, "  ", None, "lead")], "crm_id long, name string, email string, lifecycle_stage string")
    customers = spark.createDataFrame([(2, "Bo", " gold", None), (3, None, "x", "y")], "customer_id long, name string, tier string, city string")
    spend = spark.createDataFrame([("1", "1.50", "USD"), ("1", "2", "USD"), ("1", "3", "usd"), ("2", "N/A", "USD"), ("01", "9", "USD"), (None, "8", "USD"), (None, "8", "USD"), ("4", "1", "EUR")],
                                  "account_ref string, total_spend string, currency string")
    root = fresh_folder(spark, "people")
    got = {r["person_id"]: tuple(r)[1:] for r in cust.customer_360(contacts, customers, spend, f"{root}/gold", f"{root}/aside").collect()}
    assert got == {
        1: (True, False, "Ann", "a@x", "lead", None, None, None, {"USD": Decimal("3.50"), "usd": Decimal("3.00")}),
        2: (True, True, "", None, "lead", "Bo", "gold", None, {}),
        3: (False, True, None, None, None, None, "x", "y", {})}
    aside = [tuple(r) for r in spark.read.parquet(f"{root}/aside").select(spend.columns).collect()]
    assert sorted(aside, key=str) == sorted([("01", "9", "USD"), (None, "8", "USD"), (None, "8", "USD"), ("4", "1", "EUR")], key=str)


class Client:
    """An encoder that can't be copied, fails on some texts, and notes what it was asked."""

    def __init__(self, folder, scale):
        self.lock, self.folder, self.scale = threading.Lock(), folder, scale

    def __call__(self, texts):
        with self.lock, open(f"{self.folder}/{uuid.uuid4().hex}", "w") as f:
            f.write("\n".join(texts))
        if "bad" in texts:
            raise ValueError("no vector for this")
        return [[len(t) * self.scale] for t in texts]


def test_vectors_are_made_once_per_encoder_and_text(spark, tmp_path):
    root = fresh_folder(spark, "vectors-test")

    def vectors(rows, version, scale=1.0):
        folder = tmp_path / uuid.uuid4().hex
        folder.mkdir()
        place = str(folder)
        texts = spark.createDataFrame(rows, "kind string, id long, text string")
        got = current_vectors(texts, root, PerTask(lambda: Client(place, scale)), version).collect()
        asked = {t for f in folder.iterdir() for t in f.read_text().split("\n")}
        return {(r["kind"], r["id"]): r["vector"] and r["vector"][0] for r in got}, asked

    rows = [("q", 1, "one"), ("e", 1, "seven"), ("q", 2, "bad"), ("q", 3, None)]
    found, asked = vectors(rows, "v1")
    assert found == {("q", 1): 3.0, ("e", 1): 5.0, ("q", 2): None, ("q", 3): 0.0} and asked == {"one", "seven", "bad", ""}
    found, asked = vectors([("q", 1, "other"), *rows[1:]], "v1")
    assert found[("q", 1)] == 5.0 and asked == {"other", "bad"}
    found, asked = vectors(rows, "v2", 2.0)
    assert found[("q", 1)] == 6.0 and "seven" in asked


def test_broken_records_are_set_aside_with_file_and_reason(spark):
    root = fresh_folder(spark, "broken")
    lines = ['{"a": 1, "b": "x"}', '{"a": 2', '{"a": "two"}', "[1]", "", "   ", '{"a": null}', '{"a": 3, "c": 4}', '{"a": 5} {"a": 6}', "12"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{root}/json")
    records = files.checked_json(spark, f"{root}/json", "a int, b string")
    assert files.load_checked(records, f"{root}/sound", f"{root}/aside") == 5
    assert sorted(map(str, (r["a"] for r in spark.read.parquet(f"{root}/sound").collect()))) == ["1", "3", "None"]
    aside = {r["broken_record"]: r["reason"] for r in spark.read.parquet(f"{root}/aside").filter("file like '%/json/%'").collect()}
    assert set(aside) == {'{"a": 2', '{"a": "two"}', "[1]", '{"a": 5} {"a": 6}', "12"}
    assert aside['{"a": "two"}'] == "a value does not fit its type" and aside["[1]"] == aside['{"a": 2'] == "not a complete JSON object"
    spark.createDataFrame([(x,) for x in ["a,b", "1,x", "2", '3,"y,z"', "4,x,y", ","]], "value string").coalesce(1).write.text(f"{root}/csv")
    records = files.checked_csv(spark, f"{root}/csv", "a string, b string")
    assert files.load_checked(records, f"{root}/sound-csv", f"{root}/aside-csv") == 2
    assert sorted(map(str, (r["b"] for r in spark.read.parquet(f"{root}/sound-csv").collect()))) == ["None", "x", "y,z"]
    assert {r["broken_record"] for r in spark.read.parquet(f"{root}/aside-csv").collect()} == {"2", "4,x,y"}
    assert files.load_checked(files.checked_csv(spark, f"{root}/csv", "a string, b string").filter("reason is null"), f"{root}/s2", f"{root}/a2") == 0
    assert spark.read.parquet(f"{root}/a2").count() == 0
