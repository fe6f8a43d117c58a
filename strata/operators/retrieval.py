"""Similarity retrieval of few-shot examples for questions.

Exact retrieval has to compare every question with every bank vector.  The
work is cut into blocks: questions are hashed into blocks of at most
``QUESTION_BLOCK`` rows and bank vectors into chunks of at most
``BANK_CHUNK`` entries; each (question block, bank chunk) pair is one
cogroup whose scores are one matrix product in NumPy.  Only the best k per
question and chunk leave a group, so the shuffle after it carries k rows per
question and chunk, and no side is ever broadcast whole: the bank may grow
without limit.

Approximate retrieval sorts the bank into lists of similar vectors, more of
them the larger it is; a question is scored only against the lists nearest to
it, as many as a sample shows to be needed.  Scores of the returned pairs are
exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage

QUESTION_BLOCK = 4096
BANK_CHUNK = 2048
#: Vectors to which the lists of approximate retrieval are fitted, and the most lists there are.
SAMPLED_BANK, SAMPLED_QUESTIONS, MOST_LISTS = 20_000, 500, 4096

_PAIR_SCHEMA = "qid bigint, bid bigint, score double, rank int"


def _matrix(vectors: pd.Series, dim: int) -> np.ndarray:
    """Rows of float vectors as a float64 matrix, zero-padded to ``dim``."""
    m = np.zeros((len(vectors), dim), dtype=np.float64)
    for i, v in enumerate(vectors):
        arr = np.asarray(v, dtype=np.float64)
        m[i, : len(arr)] = arr
    return m


def _scores(qv: pd.Series, bv: pd.Series) -> np.ndarray:
    """Cosine of every question with every bank vector.

    Zero padding makes the dot product run over the shared positions; norms
    are over whole vectors; a zero norm gives 0.
    """
    dim = max([len(v) for v in qv] + [len(v) for v in bv] + [1])
    q = _matrix(qv, dim)
    b = _matrix(bv, dim)
    qn = np.linalg.norm(q, axis=1)
    bn = np.linalg.norm(b, axis=1)
    denom = np.outer(qn, bn)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(denom > 0, (q @ b.T) / np.where(denom > 0, denom, 1.0), 0.0)
    return s


def _best_k(k: int, places: int | None = None):
    def best(q: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if q.empty or b.empty:
            return pd.DataFrame({"qid": [], "bid": [], "score": [], "rank": []})
        s = _scores(q["vec"], b["vec"])
        if places is not None:
            s = np.copysign(np.floor(np.abs(s) * 10**places + 0.5) / 10**places, s)
        ids = b["id"].to_numpy()
        kk = min(k, len(ids))
        # Order each row by score descending, then bank id ascending.
        order = np.lexsort((np.broadcast_to(ids, s.shape), -s), axis=1)[:, :kk]
        rows = np.repeat(np.arange(len(q)), kk)
        cols = order.ravel()
        return pd.DataFrame({
            "qid": q["id"].to_numpy()[rows],
            "bid": ids[cols],
            "score": s[rows, cols],
            "rank": np.tile(np.arange(1, kk + 1), len(q)).astype("int32"),
        })
    return best


def _all_pairs(q: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    if q.empty or b.empty:
        return pd.DataFrame({"qid": [], "bid": [], "score": [], "rank": []})
    s = _scores(q["vec"], b["vec"])
    return pd.DataFrame({
        "qid": np.repeat(q["id"].to_numpy(), len(b)),
        "bid": np.tile(b["id"].to_numpy(), len(q)),
        "score": s.ravel(),
        "rank": np.zeros(s.size, dtype="int32"),
    })


def _blocked(questions: DataFrame, bank: DataFrame, q_id: str, q_vec: str, b_id: str, b_vec: str,
             fn, question_block: int, bank_chunk: int) -> DataFrame:
    """Apply ``fn(questions, bank)`` to every (question block, bank chunk)."""
    qs = questions.filter(F.col(q_vec).isNotNull()).select(F.col(q_id).alias("id"), F.col(q_vec).alias("vec"))
    bs = bank.filter(F.col(b_vec).isNotNull()).select(F.col(b_id).alias("id"), F.col(b_vec).alias("vec"))
    n_q, n_b = qs.count(), bs.count()
    q_blocks = max(1, math.ceil(n_q / question_block))
    b_chunks = max(1, math.ceil(n_b / bank_chunk))
    q_rows = qs.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(q_blocks))).withColumn(
        "bc", F.explode(F.sequence(F.lit(0), F.lit(b_chunks - 1)).cast("array<bigint>")))
    b_rows = bs.withColumn("bc", F.pmod(F.xxhash64("id"), F.lit(b_chunks))).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)).cast("array<bigint>")))
    return q_rows.groupBy("qb", "bc").cogroup(b_rows.groupBy("qb", "bc")).applyInPandas(fn, _PAIR_SCHEMA)


def score_all(questions: DataFrame, bank: DataFrame, q_id: str, q_vec: str, b_id: str, b_vec: str,
              out_q: str = "request_id", out_b: str = "example_id",
              question_block: int = QUESTION_BLOCK, bank_chunk: int = BANK_CHUNK) -> DataFrame:
    """Cosine score of every question with every bank vector (both non-NULL)."""
    pairs = _blocked(questions, bank, q_id, q_vec, b_id, b_vec, _all_pairs, question_block, bank_chunk)
    return pairs.select(F.col("qid").alias(out_q), F.col("bid").alias(out_b), "score")


def top_k(questions: DataFrame, bank: DataFrame, q_id: str, q_vec: str, b_id: str, b_vec: str, k: int = 2,
          out_q: str = "request_id", out_b: str = "example_id",
          question_block: int = QUESTION_BLOCK, bank_chunk: int = BANK_CHUNK, places: int | None = None) -> DataFrame:
    """Exact top ``k`` bank vectors per question: score descending, ties by
    bank id ascending.  With ``places``, scores are rounded half up before
    they are compared."""
    best = _blocked(questions, bank, q_id, q_vec, b_id, b_vec, _best_k(k, places), question_block, bank_chunk)
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("bid").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        F.col("qid").alias(out_q), F.col("rank").cast("int").alias("rank"), F.col("bid").alias(out_b), "score"
    )


# --- approximate retrieval ------------------------------------------------------

@dataclass(frozen=True)
class Lists:
    """Directions around which bank vectors are listed, and how many lists a
    question looks through (``probes``)."""

    centres: np.ndarray
    probes: int

    def nearest(self, vectors: pd.Series, n: int) -> np.ndarray:
        """The numbers of the ``n`` lists nearest to each vector, nearest first."""
        near = _matrix(vectors, self.centres.shape[1]) @ self.centres.T
        return np.argsort(-near, axis=1, kind="stable")[:, :n]


def fit_lists(bank: np.ndarray, questions: np.ndarray, size: int, k: int, recall: float, seed: int = 17) -> Lists:
    """Lists for a bank of ``size`` vectors, fitted to samples of bank and
    questions (rows without direction left out).  Probes are the fewest with
    which the sampled questions find ``recall`` of their ``k`` nearest."""
    bank, questions = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (bank, questions))
    rng, n = np.random.default_rng(seed), min(len(bank), MOST_LISTS, math.ceil(math.sqrt(size)))
    centres = bank[rng.choice(len(bank), n, replace=False)]
    for _ in range(10):
        own = (bank @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, bank)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1.0), centres)
    own = (bank @ centres.T).argmax(axis=1)
    best = np.argsort(-(questions @ bank.T), axis=1, kind="stable")[:, :k]
    # In which place of a question's sequence of lists each of its nearest vectors lies.
    place = np.argsort(np.argsort(-(questions @ centres.T), axis=1, kind="stable"), axis=1)
    needed = np.sort(np.take_along_axis(place, own[best], axis=1).ravel())
    probes = int(needed[math.ceil(recall * len(needed)) - 1]) + 1 if len(needed) else n
    return Lists(centres, probes)


def bank_lists(qs: DataFrame, bs: DataFrame, k: int, recall: float) -> Lists | None:
    """``fit_lists`` on samples of at most ``SAMPLED_BANK`` and
    ``SAMPLED_QUESTIONS`` vectors; None if one side has no direction at all."""
    def sampled(df: DataFrame, most: int) -> pd.Series:
        return df.orderBy(F.xxhash64("id"), "id").limit(most).select("vec").toPandas()["vec"]

    samples = [sampled(df, most) for df, most in ((bs, SAMPLED_BANK), (qs, SAMPLED_QUESTIONS))]
    if not all(map(len, samples)):
        return None
    dim = max(df.agg(F.max(F.size("vec"))).first()[0] for df in (qs, bs))
    bank, questions = (_matrix(v, dim) for v in samples)
    return fit_lists(bank, questions, bs.count(), k, recall)


def in_lists(df: DataFrame, lists: Lists, n: int) -> DataFrame:
    """Each vector once for each of its ``n`` nearest lists (``bkt``)."""
    nearest = F.pandas_udf(lambda v: pd.Series(list(lists.nearest(v, n))), "array<bigint>")
    return df.select("id", "vec", F.explode(nearest("vec")).alias("bkt"))


def approx_top_k(questions: DataFrame, bank: DataFrame, q_id: str, q_vec: str, b_id: str, b_vec: str, k: int = 2,
                 recall: float = 0.98, out_q: str = "request_id", out_b: str = "example_id") -> DataFrame:
    """Approximate top ``k`` by an inverted file.

    A question is scored (exactly, in NumPy) against the bank vectors in its
    nearest lists.  There are about as many lists as the root of the bank's
    size, up to ``MOST_LISTS``, so the share of the bank that a question meets
    falls as the bank grows.  Zero vectors, which score 0 against everything,
    and questions left with fewer than k candidates are answered exactly.
    """
    qs = questions.filter(F.col(q_vec).isNotNull()).select(F.col(q_id).alias("id"), F.col(q_vec).alias("vec"))
    bs = bank.filter(F.col(b_vec).isNotNull()).select(F.col(b_id).alias("id"), F.col(b_vec).alias("vec"))
    directed = [df.filter(F.exists("vec", lambda x: x != 0)) for df in (qs, bs)]
    lists = bank_lists(*directed, k, recall)
    if lists is None:
        return top_k(qs, bs, "id", "vec", "id", "vec", k, out_q, out_b)
    q_keys, b_keys = in_lists(directed[0], lists, lists.probes), in_lists(directed[1], lists, 1)
    # A crowded list is cut on both sides, into parts of about QUESTION_BLOCK
    # questions and BANK_CHUNK bank vectors; every part of one side meets
    # every part of the other, so no cogroup grows with the data.
    cuts = [df.groupBy("bkt").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).alias(name))
            for df, size, name in ((q_keys, QUESTION_BLOCK, "_qs"), (b_keys, BANK_CHUNK, "_bs"))]
    cuts = cuts[0].join(cuts[1], ["bkt"])

    def parts(df: DataFrame, own: str, other: str, own_part: str, other_part: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))
        return df.join(cuts, ["bkt"]).withColumn(own_part, F.pmod(F.xxhash64("id"), F.col(own))).withColumn(other_part, every).drop("_qs", "_bs")

    q_keys, b_keys = parts(q_keys, "_qs", "_bs", "qp", "bp"), parts(b_keys, "_bs", "_qs", "bp", "qp")
    part = ["bkt", "qp", "bp"]
    best = q_keys.groupBy(*part).cogroup(b_keys.groupBy(*part)).applyInPandas(_best_k(k), _PAIR_SCHEMA)
    cands = best.dropDuplicates(["qid", "bid"])
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("bid").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    ranked = cut_lineage(ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("qid"))))
    full = ranked.filter(F.col("_n") >= k).select(
        F.col("qid").alias(out_q), F.col("rank").cast("int").alias("rank"), F.col("bid").alias(out_b), "score")
    answered = full.select(F.col(out_q).alias("id")).distinct()
    rest = cut_lineage(qs.join(answered, "id", "left_anti"))
    if rest.isEmpty():
        return full
    return full.unionByName(top_k(rest, bs, "id", "vec", "id", "vec", k, out_q, out_b))


# Expected results as SQL (DuckDB dialect): exact cosine with zero padding and zero norms.
def _cos_sql(a: str, b: str) -> str:
    dot_ = f"coalesce(list_sum(list_transform(list_zip({a}, {b}), lambda p: coalesce(p[1]::DOUBLE * p[2]::DOUBLE, 0))), 0)"
    na = f"sqrt(coalesce(list_sum(list_transform({a}, lambda x: x::DOUBLE * x::DOUBLE)), 0))"
    nb = f"sqrt(coalesce(list_sum(list_transform({b}, lambda x: x::DOUBLE * x::DOUBLE)), 0))"
    return f"CASE WHEN {na} = 0 OR {nb} = 0 THEN 0.0 ELSE {dot_} / ({na} * {nb}) END"


_QUESTIONS = """(SELECT request_id, embedding FROM user_questions
                 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)"""

SCORE_SQL = f"""
SELECT q.request_id, b.example_id, {_cos_sql('q.embedding', 'b.embedding')} AS score
FROM {_QUESTIONS} q, example_bank b
WHERE q.embedding IS NOT NULL AND b.embedding IS NOT NULL
"""

TOP_K_SQL = f"""
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, example_id) AS INTEGER) AS rank,
       example_id, score
FROM ({SCORE_SQL})
QUALIFY rank <= 2
"""

TOP_K_SHARED_SQL = f"""
WITH s AS (
  SELECT q.vec_id AS query_id, b.vec_id AS bank_id, {_cos_sql('q.embedding', 'b.embedding')} AS score
  FROM embeddings q, embeddings b
  WHERE q.vec_id >= 50 AND b.vec_id < 50 AND q.embedding IS NOT NULL AND b.embedding IS NOT NULL
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, bank_id) AS INTEGER) AS rank,
       bank_id, score
FROM s QUALIFY rank <= 2
"""
