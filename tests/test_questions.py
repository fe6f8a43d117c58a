import numpy as np
import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.functions.replies import statement_of
from strata.operators import retrieval
from strata.plans import questions as qa
from strata.plans.sqlrun import judged
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    ("validate_requests", qa.VALIDATE_REQUESTS_SQL),
    ("dispatch_requests", qa.DISPATCH_SQL),
    ("parse_model_replies", qa.PARSE_REPLIES_SQL),
    ("final_reply_per_request", qa.FINAL_REPLY_SQL),
    ("sql_guard", qa.SQL_GUARD_SQL),
    ("hash_embed_questions", qa.HASH_EMBED_SQL),
    ("score_similarity", retrieval.SCORE_SQL),
    ("top_k_examples", retrieval.TOP_K_SQL),
    ("top_k_shared_embeddings", retrieval.TOP_K_SHARED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_question_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


# Made-up model outputs for the parser: each shape a model may return.
REPLIES = [
    ('{"action":"query","sql":"SELECT 1","reply":"ok"}', None, ("query", "SELECT 1", "ok", True)),
    ('{"action":"query"}', None, ("query", "", "", False)),
    ('{"action":"chat","sql":"SELECT 1","reply":"hi"}', None, ("chat", "SELECT 1", "hi", False)),
    ("hello", None, ("chat", "", "hello", False)),
    ('```json\n{"action":"query","sql":"SELECT 1"}\n```', None, ("chat", "", '```json\n{"action":"query","sql":"SELECT 1"}\n```', False)),
    ("{'action':'query','sql':'SELECT 1'}", None, ("chat", "", "{'action':'query','sql':'SELECT 1'}", False)),
    ("[1]", None, ("chat", "", "[1]", False)),
    ("42", None, ("chat", "", "42", False)),
    ('{"action":"query"} trailing', None, ("chat", "", '{"action":"query"} trailing', False)),
    ('{"a":1} {"b":2}', None, ("chat", "", '{"a":1} {"b":2}', False)),
    (' \n{"action": 7, "sql": "SELECT 2", "reply": null} ', None, ("chat", "SELECT 2", "", False)),
    (None, "ThrottlingException: slow down", ("chat", "", "ThrottlingException: slow down", False)),
    (None, None, ("chat", "", "", False)),
]


def test_reply_parsing_fixtures(spark):
    rows = [(i, 100 + i, 1, out, err) for i, (out, err, _) in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "reply_id bigint, request_id bigint, attempt int, output_text string, error_text string")
    got = {r["reply_id"]: (r["action"], r["sql"], r["reply"], r["runs_sql"]) for r in qa.parse_replies(df).collect()}
    for i, (_, _, want) in enumerate(REPLIES):
        assert got[i] == want, (i, REPLIES[i])


# Made-up statements a model might write, with whether the guard accepts them.
GUARD = [
    ("SELECT brand FROM gold", True),
    ("  select * from gold;  ", True),
    ("WITH t AS (SELECT * FROM gold) SELECT count(*) FROM t", True),
    ("VALUES (1), (2)", True),
    ("(SELECT 1) UNION ALL (SELECT 2)", True),
    ("SELECT ';' AS s, 'drop table' AS t FROM gold", True),
    ("SELECT 1 -- drop table gold", True),
    ("DROP TABLE gold", False),
    ("INSERT INTO gold SELECT * FROM gold", False),
    ("DELETE FROM gold", False),
    ("CREATE TABLE x AS SELECT 1", False),
    ("SET spark.sql.ansi.enabled=false", False),
    ("SELECT 1; DROP TABLE gold", False),
    ("SELECT 1;;", False),
    ("WITH t AS (SELECT 1) INSERT INTO gold SELECT * FROM t", False),
    ("UPDATE gold SET brand = 'x'", False),
    ("SHOW TABLES", False),
    (";", False),
]


@pytest.mark.parametrize("sql,ok", GUARD)
def test_sql_guard_fixtures(spark, sql, ok):
    row = judged(spark.range(1).select(statement_of(F.lit(sql)).alias("statement"))).first()
    assert row["accepted"] is ok


def test_rejected_statements_never_execute(spark):
    from strata.plans.sqlrun import RejectedStatement, run_sql

    spark.sql("CREATE OR REPLACE TEMP VIEW guard_probe AS SELECT 1 AS x")
    with pytest.raises(RejectedStatement):
        run_sql(spark, "DROP VIEW guard_probe")
    assert spark.table("guard_probe").count() == 1


def test_cosine_rules(spark):
    bank = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, [3.0])],
        "example_id bigint, embedding array<float>",
    )
    qs = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, 0.0]), (12, [-1.0, 0.0]), (13, [3.0, 4.0])],
                               "request_id bigint, embedding array<float>")
    scores = {(r[0], r[1]): r[2] for r in retrieval.score_all(qs, bank, "request_id", "embedding", "example_id", "embedding").collect()}
    assert scores[(10, 0)] == pytest.approx(1.0) and scores[(10, 3)] == 0.0
    assert scores[(13, 4)] == pytest.approx(0.6)
    top = retrieval.top_k(qs, bank, "request_id", "embedding", "example_id", "embedding", 2)
    ranked = {(r["request_id"], r["rank"]): r["example_id"] for r in top.collect()}
    assert [ranked[(10, 1)], ranked[(10, 2)]] == [0, 2]
    assert [ranked[(11, 1)], ranked[(11, 2)]] == [0, 1]
    assert [ranked[(12, 1)], ranked[(12, 2)]] == [1, 3]


def test_top_k_with_many_chunks_equals_one_chunk(spark, sf):
    qs = qa.merge_retries(spark.read.parquet(f"{sf}/user_questions.parquet"))
    bank = spark.read.parquet(f"{sf}/example_bank.parquet")
    one = retrieval.top_k(qs, bank, "request_id", "embedding", "example_id", "embedding", 2)
    many = retrieval.top_k(qs, bank, "request_id", "embedding", "example_id", "embedding", 2, question_block=50, bank_chunk=17)
    assert spark_rows(one) == spark_rows(many)


def test_approx_top_k_recall(spark, sf):
    exact = jobs.top_k_examples(spark, sf)
    approx = jobs.approx_top_k_examples(spark, sf)
    ex = {}
    for r in exact.collect():
        ex.setdefault(r["request_id"], set()).add(r["example_id"])
    got = {}
    for r in approx.collect():
        got.setdefault(r["request_id"], []).append(r["example_id"])
    assert set(got) == set(ex)
    assert all(len(v) == 2 and len(set(v)) == 2 for v in got.values())
    recall = sum(len(set(v) & ex[k]) / 2 for k, v in got.items()) / len(got)
    assert recall >= 0.95


def test_model_errors_stay_on_their_rows(spark):
    from strata.operators import models

    def flaky(prompt, temperature, max_tokens):
        assert temperature == 0.0 and max_tokens == 512
        if "boom" in prompt:
            raise RuntimeError("model unavailable")
        return '{"action":"chat","sql":"","reply":"ok"}'

    def encoder(texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("encoder down")
        return [[float(len(t)), 1.0] for t in texts]

    # Made-up prompts for the test.
    df = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, None)], "id bigint, prompt string")
    done = {r["id"]: r for r in models.complete_prompts(df, "prompt", flaky, ["id"]).collect()}
    assert done[1]["output_text"] and done[1]["error_text"] is None
    assert done[2]["output_text"] is None and "model unavailable" in done[2]["error_text"]
    emb = {r["id"]: r for r in models.embed_text(df.coalesce(1), "prompt", encoder, ["id"]).collect()}
    assert emb[1]["vector"] == [4.0, 1.0] and emb[3]["vector"] == [0.0, 1.0]
    assert emb[2]["vector"] is None and "encoder down" in emb[2]["error"]


def test_hashed_encoder_matches_spark_expression(spark, sf):
    from strata.operators import models

    rows = jobs.hash_embed_questions(spark, sf).collect()
    texts = {r["request_id"]: r["user_message"] for r in qa.merge_retries(spark.read.parquet(f"{sf}/user_questions.parquet")).collect()}
    enc = models.hashed_encoder()
    for r in rows[:200]:
        want = enc([texts[r["request_id"]] or ""])[0]
        assert r["vector"] == pytest.approx(want, abs=1e-6)


def test_hashed_embedding_hashes_each_word_once(spark):
    from strata.functions.vectors import hashed_embedding

    assert str(hashed_embedding(F.col("text"))).count("md5(") == 1


def test_prompts_hold_examples_in_rank_order_and_the_question_verbatim(spark, sf):
    prompts = {r["request_id"]: r for r in jobs.build_prompts(spark, sf).collect()}
    top = {}
    for r in jobs.top_k_examples(spark, sf).collect():
        top.setdefault(r["request_id"], {})[r["rank"]] = r["example_id"]
    bank = {r["example_id"]: r for r in spark.read.parquet(f"{sf}/example_bank.parquet").collect()}
    reqs = {r["request_id"]: r for r in qa.validate_requests(spark.read.parquet(f"{sf}/user_questions.parquet")).collect()}
    assert prompts
    for rid, p in prompts.items():
        assert reqs[rid]["kind"] == "question" and reqs[rid]["embedding"] is not None
        assert p["example_ids"] == [top[rid][1], top[rid][2]]
        text = p["prompt"]
        assert "gold" in text and all(c in text for c in ["brand", "model", "color", "memory", "storage", "rating",
                                                           "selling_price", "original_price", "profit"])
        assert "action" in text and "sql" in text and "reply" in text
        pos = [text.index(bank[e]["example_input_question"]) for e in p["example_ids"]]
        assert pos == sorted(pos)
        for e in p["example_ids"]:
            for f in ("brand", "model", "profit"):
                assert bank[e][f] in text
        assert text.endswith(reqs[rid]["user_message"])


@pytest.mark.parametrize("size", [600, 12_000])
def test_approximate_retrieval_compares_less_at_any_bank_size(spark, size):
    # Made-up vectors: questions lie near bank vectors, which gather around some topics.
    rng = np.random.default_rng(size)
    topics = rng.standard_normal((40, 24))
    bank = topics[rng.integers(0, 40, size)] + 0.5 * rng.standard_normal((size, 24))
    asked = bank[rng.choice(size, 300)] + 0.2 * rng.standard_normal((300, 24))
    q, b = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id long, vec array<float>") for m in (asked, bank))
    exact, approx = ({(r["request_id"], r["example_id"]) for r in f(q, b, "id", "vec", "id", "vec").collect()} for f in (retrieval.top_k, retrieval.approx_top_k))
    assert len(approx) == len(exact) == 600 and len(exact & approx) >= 0.95 * len(exact)
    lists = retrieval.bank_lists(q, b, 2, 0.98)
    sizes = retrieval.in_lists(b, lists, 1).groupBy("bkt").count()
    compared = retrieval.in_lists(q, lists, lists.probes).join(sizes, "bkt").agg({"count": "sum"}).first()[0] + 300 * len(lists.centres)
    assert compared < 300 * size / (2 if size < 1000 else 5)
