"""Question answering over gold: requests, prompts, replies, guarded SQL.

Requests arrive as a table.  Client retries are merged, questions get the
two most similar few-shot examples and a prompt, the model's replies are
parsed, read-only statements run on Spark against ``gold``, and result
rows come back as label-to-text maps with a per-request status.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.replies import parse_reply, reaches_outside, runs_sql, statement_of, wrap_query
from strata.functions.time import utc_date
from strata.operators import retrieval
from strata.plans.gold import SERVED_COLUMNS
from strata.plans.sqlrun import judged
from strata.session import cut_lineage

log = logging.getLogger(__name__)

# Reply sent to requests that are neither a question nor an ETL trigger.
REFUSAL = "Invalid action or missing user_message"
# Statements run concurrently from the Spark driver; each one is a distributed job.
STATEMENT_THREADS = 8


def merge_retries(requests: DataFrame) -> DataFrame:
    """One row per request_id from its earliest copy, with the copy count.

    Copies share request_id; the copy with the earliest received_at gives
    action, message and embedding (copies equal there are identical).  One
    combinable aggregate, so a request retried very often is reduced within
    each task before it is shuffled.
    """
    others = [c for c in requests.columns if c not in ("request_id", "received_at")]
    merged = requests.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct(*others), F.col("received_at")).alias("_first"),
    )
    return merged.select("request_id", "received_at", *[F.col(f"_first.{c}").alias(c) for c in others], "copies")


def kind_of(action, message):
    """etl, question or invalid; comparisons are exact and case-sensitive."""
    return (
        F.when(action == "etl", F.lit("etl"))
        .when((action == "query") & message.isNotNull() & (message != ""), F.lit("question"))
        .otherwise(F.lit("invalid"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Merged requests with their kind."""
    merged = merge_retries(requests)
    return merged.withColumn("kind", kind_of(F.col("action"), F.col("user_message")))


def dispatch_routes(requests: DataFrame) -> DataFrame:
    """Route and status code per request."""
    v = validate_requests(requests)
    route = F.when(F.col("kind") == "question", F.lit("query")).otherwise(F.col("kind"))
    return v.select(
        "request_id", route.alias("route"),
        F.when(F.col("kind") == "invalid", F.lit(400)).otherwise(F.lit(200)).cast("int").alias("status_code"),
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parsed action, sql and reply per reply_id, with runs_sql."""
    parsed = replies.withColumn("_p", parse_reply(F.col("output_text"), F.col("error_text")))
    return parsed.select(
        "reply_id", "request_id", "attempt", "_p.action", "_p.sql", "_p.reply",
    ).withColumn("runs_sql", runs_sql(F.col("action"), F.col("sql")))


def final_replies(parsed: DataFrame) -> DataFrame:
    """The answering reply per request: highest attempt, then greatest
    reply_id, with the number of replies (one combinable aggregate)."""
    others = [c for c in parsed.columns if c != "request_id"]
    agg = parsed.groupBy("request_id").agg(
        F.max_by(F.struct(*others), F.struct("attempt", "reply_id")).alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return agg.select("request_id", *[F.col(f"_last.{c}").alias(c) for c in others], "attempts")


def guard(parsed: DataFrame) -> DataFrame:
    """Statement and acceptance of every reply that runs SQL."""
    return judged(parsed.filter("runs_sql").select(
        "reply_id", "request_id", statement_of(F.col("sql")).alias("statement"),
    ))


def examples_for(requests: DataFrame, bank: DataFrame, k: int = 2) -> DataFrame:
    """Top ``k`` examples per request (non-NULL embeddings), with their fields."""
    top = retrieval.top_k(requests, bank, "request_id", "embedding", "example_id", "embedding", k)
    return top.join(
        bank.select("example_id", "example_input_question", "brand", "model", "profit"), "example_id"
    )


def prompt_text(message, examples) -> F.Column:
    """Prompt: instructions, the gold schema, the ranked examples (question,
    brand, model and profit, verbatim) and the question."""
    cols = ", ".join(SERVED_COLUMNS)
    head = (
        "You turn questions about phone listings into Spark SQL. "
        "Answer only with one JSON object with the fields action (chat or query), sql and reply. "
        f"The table is gold with the columns {cols}.\n"
        "Examples of questions and the rows they are about:\n"
    )
    lines = F.transform(examples, lambda e: F.concat(
        F.lit("- question: "), F.coalesce(e["question"], F.lit("")),
        F.lit(" | brand: "), F.coalesce(e["brand"], F.lit("")),
        F.lit(" | model: "), F.coalesce(e["model"], F.lit("")),
        F.lit(" | profit: "), F.coalesce(e["profit"], F.lit("")),
    ))
    return F.concat(
        F.lit(head),
        F.concat_ws("\n", F.coalesce(lines, F.array().cast("array<string>"))),
        F.lit("\nQuestion: "),
        F.coalesce(message, F.lit("")),
    )


def build_prompts(requests: DataFrame, bank: DataFrame, k: int = 2, questions_only: bool = True) -> DataFrame:
    """Prompt per question request with a non-NULL embedding.

    Each request has at most k examples, so collecting them per request is
    bounded.
    """
    v = validate_requests(requests)
    if questions_only:
        v = v.filter(F.col("kind") == "question")
    v = v.filter(F.col("embedding").isNotNull())
    ex = examples_for(v, bank, k)
    per_req = ex.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", "example_id", "example_input_question", "brand", "model", "profit"
        ))).alias("_ex")
    )
    joined = v.select("request_id", "user_message").join(per_req, "request_id", "left")
    shown = F.transform(F.col("_ex"), lambda e: F.struct(
        e["example_input_question"].alias("question"), e["brand"].alias("brand"),
        e["model"].alias("model"), e["profit"].alias("profit"),
    ))
    return joined.select(
        "request_id",
        F.coalesce(F.transform(F.col("_ex"), lambda e: e["example_id"]), F.array().cast("array<bigint>")).alias("example_ids"),
        prompt_text(F.col("user_message"), shown).alias("prompt"),
    )


# --- running statements ------------------------------------------------------------

RESULT_SCHEMA = "stmt_id bigint, pos bigint, row map<string,string>, triple string"
FAILURE_SCHEMA = "stmt_id bigint, failure string"
# Statements analysed separately, then executed together in one job.
STATEMENTS_PER_JOB = 16
# Statements whose plans the Spark driver holds at a time.
STATEMENTS_AT_ONCE = 256


def _result_frame(spark: SparkSession, stmt_id: int, statement: str) -> DataFrame | str:
    """The rows of one statement as (stmt_id, row map, dedup triple), or why
    there are none: "rejected" when it is no query that Spark can parse,
    "error" when it does not analyse (missing table or column)."""
    try:
        res = spark.sql(wrap_query(statement))
    except ParseException as exc:
        log.info("statement %s is no query: %s", stmt_id, exc)
        return "rejected"
    except Exception as exc:  # a failing statement is that request's error
        log.info("statement %s failed: %s", stmt_id, exc)
        return "error"
    labels = res.columns
    positional = res.toDF(*[f"c{i}" for i in range(len(labels))])
    last = {label: i for i, label in enumerate(labels)}
    pairs = []
    for label, i in last.items():
        pairs += [F.lit(label), F.coalesce(F.col(f"c{i}").cast("string"), F.lit(""))]
    row = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    triple = (
        F.to_json(F.array(*[F.coalesce(F.col(f"c{last[c]}").cast("string"), F.lit("")) for c in ("brand", "model", "profit")]))
        if all(c in last for c in ("brand", "model", "profit")) else F.lit(None).cast("string")
    )
    return positional.select(F.lit(stmt_id).cast("bigint").alias("stmt_id"), row.alias("row"), triple.alias("triple"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, as a balanced tree."""
    while len(frames) > 1:
        frames = [frames[i].union(frames[i + 1]) if i + 1 < len(frames) else frames[i] for i in range(0, len(frames), 2)]
    return frames[0]


def _write_rows(frames: list[DataFrame], path: str) -> None:
    """Run the statements of ``frames`` as one job.  ``pos`` numbers rows in
    each statement's result order (the union keeps every branch's partitions
    in order), and writing once fixes it for every later reader."""
    _union_all(frames).select("stmt_id", F.monotonically_increasing_id().alias("pos"), "row", "triple") \
        .write.mode("overwrite").parquet(path)


def run_statements(spark: SparkSession, statements: DataFrame, results_path: str) -> tuple[DataFrame, DataFrame]:
    """Run distinct accepted statements ``(stmt_id, statement)``.

    SQL text can only be planned on the Spark driver, so the distinct
    statements pass through there, ``STATEMENTS_AT_ONCE`` at a time.  Each is
    analysed on its own (a bad one fails alone); up to ``STATEMENTS_PER_JOB``
    analysed statements then run as one distributed job writing below
    ``results_path``.  When such a job fails at run time, it is split in
    halves until the failing statements are isolated.  Returns (results,
    failed), the latter with ``stmt_id`` and ``failure``.
    """
    failures = f"{results_path}-failures"
    spark.createDataFrame([], FAILURE_SCHEMA).write.mode("overwrite").parquet(f"{failures}/after=none")
    done = 0

    def run_batch(batch: list, name: str) -> list:
        """Run a batch; when it fails, run its halves (in parallel) to find
        the failing statements.  Returns their ids."""
        try:
            _write_rows([f for _, f in batch], f"{results_path}/job={name}")
            return []
        except Exception as exc:
            if len(batch) == 1:
                log.info("statement %s failed: %s", batch[0][0], exc)
                return [(batch[0][0], "error")]
            mid = len(batch) // 2
            with ThreadPoolExecutor(max_workers=2) as pool:
                halves = pool.map(lambda h: run_batch(*h), [(batch[:mid], f"{name}a"), (batch[mid:], f"{name}b")])
                return [one for bad in halves for one in bad]

    waiting = statements.toLocalIterator()
    while todo := [(r["stmt_id"], r["statement"]) for r in islice(waiting, STATEMENTS_AT_ONCE)]:
        with ThreadPoolExecutor(max_workers=STATEMENT_THREADS) as pool:
            frames = list(pool.map(lambda st: (st[0], _result_frame(spark, st[0], st[1])), todo))
        failed = [(sid, f) for sid, f in frames if isinstance(f, str)]
        ready = [(sid, f) for sid, f in frames if not isinstance(f, str)]
        batches = [ready[i:i + STATEMENTS_PER_JOB] for i in range(0, len(ready), STATEMENTS_PER_JOB)]
        with ThreadPoolExecutor(max_workers=4) as pool:
            for bad in pool.map(lambda nb: run_batch(nb[1], str(nb[0])), enumerate(batches, done)):
                failed += bad
        done += len(batches)
        if failed:
            spark.createDataFrame(failed, FAILURE_SCHEMA).write.mode("overwrite").parquet(f"{failures}/after={failed[0][0]}")
    # An empty part keeps the folder readable when no statement succeeded.
    spark.createDataFrame([], RESULT_SCHEMA).write.mode("overwrite").parquet(f"{results_path}/job=none")
    results = spark.read.schema(RESULT_SCHEMA).parquet(results_path).select("stmt_id", "pos", "row", "triple")
    return results, spark.read.schema(FAILURE_SCHEMA).option("recursiveFileLookup", "true").parquet(failures)


def run_new_statements(spark: SparkSession, statements: DataFrame, results_path: str, earlier: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """As ``run_statements``, but statements that were run into the folders
    ``earlier`` are not run again: their results and failures are taken from there."""
    if earlier:
        known = spark.read.parquet(*[f"{path}-statements" for path in earlier])
        fresh = cut_lineage(statements.join(known, "stmt_id", "left_anti"))
    else:
        fresh = statements
    run_statements(spark, fresh, results_path)
    fresh.select("stmt_id").write.mode("overwrite").parquet(f"{results_path}-statements")
    stored = [*earlier, results_path]

    def rows(schema: str, folders: list[str]) -> DataFrame:
        found = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
        return found.join(statements.select("stmt_id"), "stmt_id", "left_semi")

    return rows(RESULT_SCHEMA, stored), rows(FAILURE_SCHEMA, [f"{path}-failures" for path in stored])


def number_rows(results: DataFrame) -> DataFrame:
    """Drop rows repeating an earlier (brand, model, profit) of their statement
    and number the rest 1.. in statement order.

    Repeats are found with a min aggregate per triple (combinable, so a hot
    triple is cheap).  Numbering needs no single-task window: ``pos``
    carries the result partition in its upper bits, so per-partition counts
    give each partition its offset.
    """
    firsts = results.filter(F.col("triple").isNotNull()).groupBy("stmt_id", "triple").agg(F.min("pos").alias("pos"))
    dup = results.filter(F.col("triple").isNotNull()).join(firsts, ["stmt_id", "triple", "pos"], "left_anti")
    kept = results.join(dup.select("stmt_id", "pos"), ["stmt_id", "pos"], "left_anti")
    kept = kept.withColumn("_part", F.shiftright(F.col("pos"), 33))
    counts = kept.groupBy("stmt_id", "_part").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy("stmt_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wo), F.lit(0))).drop("_n")
    wi = Window.partitionBy("stmt_id", "_part").orderBy("pos")
    return (
        kept.withColumn("_idx", F.row_number().over(wi))
        .join(offsets, ["stmt_id", "_part"])
        .select("stmt_id", (F.col("_off") + F.col("_idx")).cast("bigint").alias("ordinal"), "row")
    )


def answer(spark: SparkSession, requests: DataFrame, replies: DataFrame, work_path: str,
           bank: DataFrame | None = None, earlier: Sequence[str] = ()) -> DataFrame:
    """Answer a table of requests with the model's replies.

    ``replies`` holds raw model output per request (reply_id, request_id,
    attempt, output_text, error_text).  When ``bank`` is given, the prompt
    for every question (with its two nearest examples) is recorded next to
    the reply in the exchange table below ``work_path``; statement results
    are written there too.  ``earlier`` names the work folders of calls over
    the same gold, whose statements need not run again.  Returns
    (request_id, status, reply, ordinal, row).
    """
    v = validate_requests(requests).filter(F.col("kind") != "etl")
    # Only replies to these requests are parsed (the reply table may hold far more).
    relevant = replies.join(v.filter(F.col("kind") == "question").select("request_id"), "request_id", "left_semi")
    final = final_replies(parse_replies(relevant)).select(
        "request_id", "action", "sql", "reply", "runs_sql"
    )
    handled = v.select("request_id", "kind").join(final, "request_id", "left")
    if bank is not None:
        prompts = cut_lineage(build_prompts(requests, bank).select("request_id", "prompt"))
        handled = handled.join(prompts, "request_id", "left")
    handled.write.mode("overwrite").parquet(f"{work_path}/exchange")
    handled = spark.read.parquet(f"{work_path}/exchange").drop("prompt")
    statement = statement_of(F.col("sql"))
    runs_one = F.coalesce("runs_sql", F.lit(False))
    staged = judged(handled.filter(runs_one).withColumn("statement", statement)).withColumn(
        "accepted", F.col("accepted") & ~reaches_outside(F.col("statement"))
    ).unionByName(handled.filter(~runs_one), allowMissingColumns=True)
    stmts = (
        staged.filter("kind = 'question' AND accepted").select("statement").distinct()
        .withColumn("stmt_id", F.xxhash64("statement"))
    )
    stmts = cut_lineage(stmts)
    results, failed = run_new_statements(spark, stmts, f"{work_path}/results", [f"{path}/results" for path in earlier])
    numbered = number_rows(results)
    # Requests without a statement to run take no part in the join on it.
    runs = F.coalesce(F.col("accepted") & (F.col("kind") == "question"), F.lit(False))
    with_ids = staged.filter(runs).join(stmts, "statement", "left").join(failed, "stmt_id", "left").unionByName(
        staged.filter(~runs), allowMissingColumns=True)
    status = (
        F.when(F.col("kind") == "invalid", F.lit("invalid"))
        .when(F.col("action").isNull(), F.lit("error"))
        .when(~F.col("runs_sql"), F.lit("chat"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("failure").isNotNull(), F.col("failure"))
        .otherwise(F.lit("ok"))
    )
    reply = (
        F.when(F.col("kind") == "invalid", F.lit(REFUSAL))
        .otherwise(F.coalesce(F.col("reply"), F.lit("")))
    )
    per_request = with_ids.select("request_id", status.alias("status"), reply.alias("reply"), "stmt_id")
    ok = per_request.filter("status = 'ok'")
    rows = ok.join(numbered, "stmt_id").select("request_id", "status", "reply", "ordinal", "row")
    has_rows = rows.select("request_id").distinct()
    empty = per_request.join(has_rows, "request_id", "left_anti").select(
        "request_id", "status", "reply",
        F.lit(None).cast("bigint").alias("ordinal"), F.lit(None).cast("map<string,string>").alias("row"),
    )
    return rows.unionByName(empty)


def status_daily(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests per (UTC day of first arrival, status)."""
    first = merge_retries(requests).select("request_id", "received_at")
    per_req = answers.select("request_id", "status").distinct().join(first, "request_id")
    return per_req.groupBy(utc_date(F.col("received_at")).alias("day"), "status").agg(
        F.count_distinct("request_id").alias("requests")
    )


# Expected results as SQL (DuckDB dialect) over the raw tables.
_FIRST = """(SELECT request_id, received_at, count(*) OVER (PARTITION BY request_id) AS copies,
  action, user_message, embedding FROM user_questions
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)"""
_KIND = ("CASE WHEN action = 'etl' THEN 'etl' WHEN action = 'query' AND user_message IS NOT NULL "
         "AND user_message <> '' THEN 'question' ELSE 'invalid' END")

VALIDATE_REQUESTS_SQL = f"SELECT request_id, received_at, copies, {_KIND} AS kind FROM {_FIRST}"

DISPATCH_SQL = f"""
SELECT request_id, CASE WHEN k = 'question' THEN 'query' ELSE k END AS route,
       CAST(CASE WHEN k = 'invalid' THEN 400 ELSE 200 END AS INTEGER) AS status_code
FROM (SELECT request_id, {_KIND} AS k FROM {_FIRST})
"""

_OBJ = "(output_text IS NOT NULL AND json_valid(output_text) AND json_type(output_text) = 'OBJECT')"


def _field(name: str, default: str) -> str:
    return (f"CASE WHEN json_type(output_text, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(output_text, '$.{name}') ELSE '{default}' END")


PARSED_REPLIES_SQL = f"""
SELECT reply_id, request_id, attempt,
  CASE WHEN error_text IS NOT NULL THEN 'chat' WHEN {_OBJ} THEN {_field('action', 'chat')} ELSE 'chat' END AS action,
  CASE WHEN error_text IS NOT NULL THEN '' WHEN {_OBJ} THEN {_field('sql', '')} ELSE '' END AS sql,
  CASE WHEN error_text IS NOT NULL THEN error_text WHEN {_OBJ} THEN {_field('reply', '')}
       ELSE coalesce(output_text, '') END AS reply
FROM model_replies
"""

PARSE_REPLIES_SQL = f"""
SELECT reply_id, request_id, action, sql, reply, action = 'query' AND sql <> '' AS runs_sql
FROM ({PARSED_REPLIES_SQL})
"""

FINAL_REPLY_SQL = f"""
SELECT request_id, reply_id, attempt, action, action = 'query' AND sql <> '' AS runs_sql,
       count(*) OVER (PARTITION BY request_id) AS attempts
FROM ({PARSED_REPLIES_SQL})
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, reply_id DESC) = 1
"""

_LITERALS_RE2 = r"""(?s)'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`(?:[^`]|``)*`|--[^\n]*|/\*.*?\*/"""
_COMMANDS_RE2 = r"(?is)^\s*WITH\b.*\)\s*(INSERT|UPDATE|DELETE|MERGE)\b"
SQL_GUARD_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_REPLIES_SQL}) WHERE action = 'query' AND sql <> ''),
s AS (SELECT reply_id, request_id,
             regexp_replace(regexp_replace(sql, '^\\s+|\\s+$', '', 'g'), ';$', '') AS statement FROM p),
b AS (SELECT *, regexp_replace(statement, '{_LITERALS_RE2.replace("'", "''")}', ' ', 'g') AS bare FROM s)
SELECT reply_id, request_id, statement,
       regexp_matches(bare, '(?is)^\\s*(\\(\\s*)*(SELECT|WITH|VALUES)\\b')
       AND NOT contains(bare, ';')
       AND NOT regexp_matches(bare, '{_COMMANDS_RE2}') AS accepted
FROM b
"""

HASH_EMBED_SQL = f"""
WITH r AS (SELECT request_id, list_transform(
             regexp_extract_all(lower(coalesce(user_message, '')), '[\\p{{L}}\\p{{N}}]+'),
             lambda t: ('0x' || substr(md5(t), 1, 8))::UBIGINT % 32) AS buckets FROM {_FIRST}),
c AS (SELECT request_id, list_transform(range(32),
        lambda i: CAST(len(list_filter(buckets, lambda b: b = i)) AS DOUBLE)) AS counts FROM r),
n AS (SELECT request_id, counts, sqrt(list_sum(list_transform(counts, lambda x: x * x))) AS nrm FROM c)
SELECT request_id, CAST(CASE WHEN nrm = 0 THEN counts ELSE list_transform(counts, lambda x: x / nrm) END AS FLOAT[]) AS vector
FROM n
"""
