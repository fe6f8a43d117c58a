"""Answering survives odd model output.  All replies and statements here are made up for the tests."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata import session
from strata.functions.replies import parse_reply_text
from strata.operators import models, retrieval
from strata.plans import questions
from strata.plans.sqlrun import RejectedStatement, judged, run_sql


def accepted(spark, statement):
    return judged(spark.createDataFrame([(statement,)], "statement string")).first()["accepted"]


def test_guard_takes_long_literals_and_aliases(spark):
    assert accepted(spark, "SELECT '" + "x" * 200_000 + "' AS t")
    assert accepted(spark, "SELECT brand AS set FROM gold")
    assert accepted(spark, "WITH a AS (SELECT 1 AS x) SELECT x FROM a")
    assert not accepted(spark, "WITH a AS (SELECT 1 AS x) INSERT INTO gold SELECT x FROM a")
    assert not accepted(spark, "DROP TABLE gold")


@pytest.mark.parametrize("statement,ok", [
    ("SELECT the best phones for me please", False),
    ("WITH a AS (SELECT 1 x) FROM a INSERT INTO t SELECT *", False),
    ("WITH a AS (SELECT 1 x) SELECT max(x) delete FROM a", True),
    ("SELECT 1 AS x WHERE 'reflect (x)' <> 'json.`a`'", True),
])
def test_every_way_to_run_sql_has_the_same_gate(spark, statement, ok):
    assert accepted(spark, statement) is ok
    requests = spark.createDataFrame([(1, "query", "q", dt.datetime(2026, 1, 1), None)],
                                     "request_id long, action string, user_message string, received_at timestamp, embedding array<float>")
    text = json.dumps({"action": "query", "sql": statement, "reply": ""})
    replies = spark.createDataFrame([(1, 1, 1, text, None)], "reply_id long, request_id long, attempt int, output_text string, error_text string")
    status = questions.answer(spark, requests, replies, session.fresh_folder(spark, "work")).first()["status"]
    assert status == ("ok" if ok else "rejected")
    if ok:
        assert run_sql(spark, statement).count() == 1
    else:
        with pytest.raises(RejectedStatement):
            run_sql(spark, statement)


def test_quoted_names_of_java_calls_and_files_are_refused(spark):
    for statement in ("SELECT `reflect`('java.lang.System', 'getenv', 'HOME')", "SELECT * FROM `json`.`/tmp`", "SELECT * FROM text./**/`/tmp`"):
        with pytest.raises(RejectedStatement):
            run_sql(spark, statement)


def test_half_surrogate_pair_is_replaced(spark):
    row = spark.createDataFrame([(r'{"action": "chat", "reply": "hi \ud83d"}',)], "t string").select(parse_reply_text("t").alias("r")).first()
    assert row["r"]["reply"] == "hi �"


def test_run_sql_returns_rows_and_refuses_java_calls(spark):
    assert [r[0] for r in run_sql(spark, "SELECT 1 + 1;").collect()] == [2]
    with pytest.raises(RejectedStatement):
        run_sql(spark, "SELECT reflect('java.lang.System', 'getenv', 'HOME')")


def test_no_statement_succeeds(spark):
    statements = spark.createDataFrame([(1, "SELECT 1 / 0 AS x"), (2, "SELECT (1 + "), (3, "SELECT * FROM no_such_table")], "stmt_id long, statement string")
    results, failed = questions.run_statements(spark, statements, session.fresh_folder(spark, "results"))
    assert results.count() == 0
    assert {r["stmt_id"]: r["failure"] for r in failed.collect()} == {1: "error", 2: "rejected", 3: "error"}


def test_cluster_needs_a_shared_folder():
    class Session:
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda name, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(Session)


def test_recall_holds_as_the_bank_grows(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((235, 32))
    for copies in (1, 10):
        bank = (np.repeat(centres, copies, axis=0) + 0.2 * rng.standard_normal((235 * copies, 32))).tolist()
        asked = (centres[:60] + 0.2 * rng.standard_normal((60, 32))).tolist()
        b, q = (spark.createDataFrame(list(enumerate(v)), f"{n} long, vec array<double>") for v, n in ((bank, "b"), (asked, "q")))
        exact, approx = (set(map(tuple, f(q, b, "q", "vec", "b", "vec").select("request_id", "example_id").collect())) for f in (retrieval.top_k, retrieval.approx_top_k))
        assert len(exact & approx) >= 0.95 * len(exact)


def test_model_made_once_per_task(spark):
    def make():
        import threading

        lock, calls = threading.Lock(), []  # a lock can't be shipped

        def model(prompt, temperature, max_tokens):
            with lock:
                calls.append(prompt)
                return str(len(calls))
        return model

    rows = models.complete_prompts(spark.range(5).repartition(1).withColumn("p", F.lit("x")), "p", models.PerTask(make), ["id"]).collect()
    assert sorted(r["output_text"] for r in rows) == ["1", "2", "3", "4", "5"]
