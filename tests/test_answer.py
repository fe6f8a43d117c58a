"""Question answering end to end on hand-made rows with canned model replies."""

import datetime as dt
import json

from strata.plans import gold as g
from strata.plans import questions as qa
from strata.session import fresh_folder

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up listing feed rows (phone catalogue examples).
LISTINGS = [
    (1, "APPLE", "IPHONE 13", "GREEN", "4 GB", "128 GB", "700", "760", "4.6"),
    (2, "APPLE", "IPHONE 13", "BLUE", "4 GB", "128 GB", "700", "760", "4.7"),
    (3, "APPLE", "IPHONE 13", "GREEN", "4 GB", "512 GB", "900", "1000", "4.5"),
    (4, "GOOGLE PIXEL", "3 XL", "JUST BLACK", "4 GB", "128 GB", "500", "450", "4.4"),
    (5, "GOOGLE PIXEL", "6", "WHITE", "8 GB", "256 GB", "600", "600", None),
    (6, "SAMSUNG", "GALAXY S23", "BLACK", "8 GB", "256 GB", "800", "950", "4.8"),
    (7, "SAMSUNG", "GALAXY A5", "BLACK", "8 GB", "128 GB", "n/a", "300", ""),
]


def _gold(spark):
    rows = [(*r, T0, T0) for r in LISTINGS]
    feed = spark.createDataFrame(rows, "listing_id bigint, brand string, model string, color string, memory string, "
                                       "storage string, original_price string, selling_price string, rating string, "
                                       "updated_at timestamp, received_at timestamp")
    gold = g.build_gold(feed)
    gold.createOrReplaceTempView("gold")
    return gold


def _reply(action, sql="", reply=""):
    return json.dumps({"action": action, "sql": sql, "reply": reply})


# Made-up requests and the replies a model might give to them.
REQUESTS = [
    (1, "query", "top sellers", _reply("query", "SELECT brand, model, selling_price FROM gold ORDER BY selling_price DESC, listing_id LIMIT 2", "top two")),
    (2, "query", "revenue per brand", _reply("query", "SELECT brand, sum(selling_price) AS revenue FROM gold GROUP BY brand ORDER BY brand")),
    (3, "query", "hello", "Hello! How can I help?"),
    (4, "query", "", None),
    (5, "query", "bad column", _reply("query", "SELECT no_such_column FROM gold")),
    (6, "query", "which colors", _reply("query", "SELECT DISTINCT color FROM gold ORDER BY color")),
    (7, "query", "drop it", _reply("query", "DROP TABLE gold")),
    (8, "etl", "run", None),
    (9, "QUERY", "top sellers", None),
    (10, "query", "top by profit", _reply("query", "SELECT brand, model, profit FROM gold ORDER BY profit DESC, listing_id LIMIT 4")),
    (11, "query", "no answer", None),
]


def test_answer_questions_end_to_end(spark):
    _gold(spark)
    req = spark.createDataFrame([(i, a, m, 7, T0) for i, a, m, _ in REQUESTS],
                                "request_id bigint, action string, user_message string, session_id bigint, received_at timestamp")
    rep = spark.createDataFrame([(100 + i, i, 1, out, None, T0) for i, _, _, out in REQUESTS if out is not None],
                                "reply_id bigint, request_id bigint, attempt int, output_text string, error_text string, replied_at timestamp")
    out = qa.answer(spark, req, rep, fresh_folder(spark, "answer-test")).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append(r)
    status = {k: v[0]["status"] for k, v in by.items()}
    assert 8 not in status
    assert status == {1: "ok", 2: "ok", 3: "chat", 4: "invalid", 5: "error", 6: "ok", 7: "rejected", 9: "invalid", 10: "ok", 11: "error"}
    top = sorted(by[1], key=lambda r: r["ordinal"])
    assert [r["row"]["selling_price"] for r in top] == ["1000.00", "950.00"]
    assert [r["ordinal"] for r in top] == [1, 2]
    assert len(by[2]) == 3
    assert sorted(r["row"]["color"] for r in by[6]) == ["BLACK", "BLUE", "GREEN", "JUST BLACK", "WHITE"]
    # Top four by profit repeat (APPLE, IPHONE 13, 60.00) once; the repeat is dropped after the limit.
    prof = sorted(by[10], key=lambda r: r["ordinal"])
    assert [(r["row"]["model"], r["row"]["profit"]) for r in prof] == [("GALAXY S23", "150.00"), ("IPHONE 13", "100.00"), ("IPHONE 13", "60.00")]
    assert [r["ordinal"] for r in prof] == [1, 2, 3]
    assert by[3][0]["reply"] == "Hello! How can I help?" and by[3][0]["ordinal"] is None
    assert by[11][0]["reply"] == ""
    assert spark.table("gold").count() == 7


def test_stringify_keeps_decimal_scale(spark):
    gold = _gold(spark)
    rows = {r["listing_id"]: r["row"] for r in g.stringify(gold).collect()}
    assert rows[5]["rating"] == "" and rows[5]["profit"] == "0.00"
    assert rows[4]["profit"] == "-50.00" and rows[1]["rating"] == "4.60"
    assert rows[7]["original_price"] == "" and rows[7]["profit"] == ""


def test_status_daily_equals_brute_force(spark, sf):
    from collections import Counter

    from strata import jobs

    answers = jobs.answer_questions(spark, sf).select("request_id", "status").distinct().collect()
    reqs = spark.read.parquet(f"{sf}/user_questions.parquet").collect()
    first = {}
    for r in reqs:
        if r["request_id"] not in first or r["received_at"] < first[r["request_id"]]:
            first[r["request_id"]] = r["received_at"]
    want = Counter((first[a["request_id"]].date(), a["status"]) for a in answers)
    got = {(r["day"], r["status"]): r["requests"] for r in qa.status_daily(spark.createDataFrame(answers), spark.read.parquet(f"{sf}/user_questions.parquet")).collect()}
    assert got == dict(want)
