"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under a leaf.
A query walks the tree best bin first: a priority queue holds the branches
passed by, and the nearest one is opened next, leaf after leaf.  How many
leaves are visited is calibrated against exact neighbours of some queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from strata.llm.frames import column, written

#: Vectors that the tree is fitted on, queries that calibrate it, and the recall it is widened to.
FIT_VECTORS, FIT_QUERIES, RECALL = 20_000, 200, 0.97
BRANCHES, LEAF_VECTORS = 8, 60
#: Vectors, and queries, that are compared in one group at most (about).
BLOCK = 4096


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of equal length as rows of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


class Tree:
    """``children[i]`` lists the nodes below node i; a node without any is a leaf."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centres, self.children, waiting = [vectors.mean(0)], [[]], [(0, vectors)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= LEAF_VECTORS:
                continue
            centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                own = distances(rows, centres).argmin(1)
                centres = np.array([rows[own == c].mean(0) if (own == c).any() else centres[c] for c in range(BRANCHES)])
            own = distances(rows, centres).argmin(1)
            parts = [(c, rows[own == c]) for c in range(BRANCHES) if (own == c).any()]
            if len(parts) < 2:
                continue
            for c, part in parts:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), part))
                self.centres.append(centres[c])
                self.children.append([])
        self.centres = np.array(self.centres)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every node."""
        at, open_nodes = np.zeros(len(vectors), dtype=np.int32), [0]
        while open_nodes:
            node = open_nodes.pop()
            if below := self.children[node]:
                rows = np.flatnonzero(at == node)
                at[rows] = np.array(below)[distances(vectors[rows], self.centres[below]).argmin(1)] if len(rows) else 0
                open_nodes += below
        return at

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first walk."""
        queue = [(0.0, 0)]
        gaps = ((self.centres - query) ** 2).sum(1)
        while queue:
            node = heapq.heappop(queue)[1]
            while below := self.children[node]:
                near = min(below, key=gaps.__getitem__)
                for other in below:
                    if other != near:
                        heapq.heappush(queue, (gaps[other], other))
                node = near
            yield node


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number and its ``k`` nearest rows with their exact
    distances, ties to the smaller id."""
    norms = (vectors * vectors).sum(1)
    for start in range(0, len(queries), 256):
        for i, rough in enumerate(distances(queries[start:start + 256], vectors), start):
            near = np.arange(len(vectors))
            if len(vectors) > k:
                # The matrix product rounds; what might still be among the nearest is measured exactly.
                slack = 1e-9 * ((queries[i] ** 2).sum() + norms.max())
                near = np.flatnonzero(rough <= np.partition(rough, k - 1)[k - 1] + slack)
            exact = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(1))
            order = np.lexsort((ids[near], exact))[:k]
            yield i, near[order], exact[order]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``vectors`` that is a query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.  A row
    is no neighbour of itself, but another row with its id or vector may be.
    Rows without id take no part, nor do vectors that are NULL, empty, all
    zero or hold NULL or non-finite values, nor those of another length than
    most.  Equal vectors are compared once, with the ``k + 1`` smallest of
    their ids, which are all that any answer can hold.
    """
    rows = vectors.select(column(key).alias("id"), column(vector).alias("vec"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vec")))
    length = rows.groupBy(F.size("vec").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("vec") == length["length"])
    first = Window.partitionBy("vec").orderBy("id")
    distinct = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1).groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = written(distinct.withColumn("class", F.monotonically_increasing_id()), "vectors")
    asking = written(rows.filter("asks").select("id", "vec").join(distinct.select("vec", "class"), "vec"), "queries")
    questions = asking.select("class", "vec").dropDuplicates(["class"])

    def some(df: DataFrame, n: int) -> np.ndarray:
        return matrix(df.orderBy(F.xxhash64("class"), "class").limit(n).select("vec").toArrow()["vec"])

    tree = Tree(some(distinct, FIT_VECTORS))

    @F.arrow_udf(IntegerType())
    def leaf_of(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves(matrix(batch)))

    filed = written(distinct.withColumn("leaf", leaf_of("vec")), "leaves")
    filled = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    most = _visits_needed(filed, tree, some(questions, FIT_QUERIES), k, recall)

    @F.arrow_udf(ArrayType(IntegerType()))
    def leaves_for(batch: pa.Array) -> pa.Array:
        found = []
        for q in matrix(batch):
            visited, seen = [], 0
            for leaf in tree.visits(q):
                if len(visited) >= most and seen > k:
                    break
                visited.append(leaf)
                seen += filled.get(leaf, 0)
            found.append(visited)
        return pa.array(found, pa.list_(pa.int32()))

    # Each leaf is cut into blocks of vectors and its queries into parts; every part meets every block.
    asked = written(questions.select("class", "vec", F.explode(leaves_for("vec")).alias("leaf")), "visits")
    pieces = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "leaf")
    part, block = (F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)) for n in ("parts", "blocks"))
    here = filed.join(pieces, "leaf").withColumn("block", F.pmod("class", "blocks")).withColumn("part", part)
    there = asked.join(pieces, "leaf").withColumn("part", F.pmod("class", "parts")).withColumn("block", block)

    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = {"class": [], "score": [], "ids": []}
        if len(queries) and len(stored):
            asking, ids = queries["class"].to_pylist(), stored["ids"].to_pylist()
            for i, near, exact in _nearest(matrix(queries["vec"]), matrix(stored["vec"]), np.array([x[0] for x in ids]), k + 1):
                out["class"] += [asking[i]] * len(near)
                out["score"] += exact.tolist()
                out["ids"] += [ids[j] for j in near]
        return pa.table(out, pa.schema([("class", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))]))

    cut = ["leaf", "block", "part"]
    found = there.select("class", "vec", *cut).groupBy(*cut).cogroup(here.select("ids", "vec", *cut).groupBy(*cut)).applyInArrow(
        compare, "class bigint, score double, ids array<bigint>")
    best = Window.partitionBy("class").orderBy("score", "vec_id")
    found = found.select("class", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    listed = found.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    # A query's own row is the first with its id, if it is among them at all.
    answers = asking.select("id", "class").join(listed, "class").withColumn("own", F.array_position(F.col("near.vec_id"), F.col("id")))
    others = F.slice(F.filter("near", lambda x, i: i + 1 != F.col("own")), 1, k)
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("x.vec_id").alias("vec_id"), F.col("x.score").alias("score"))


def _visits_needed(filed: DataFrame, tree: Tree, queries: np.ndarray, k: int, recall: float) -> int:
    """How many leaves must be visited so that the exact neighbours of the
    sample queries are found to the share ``recall``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = batch["leaf"].to_numpy()
                for i, near, exact in _nearest(queries, matrix(batch["vec"]), np.arange(len(batch)), k):
                    yield pa.RecordBatch.from_pydict({"query": pa.array([i] * len(near), pa.int32()), "score": exact, "leaf": leaves[near]})

    best = Window.partitionBy("query").orderBy("score")
    found = filed.select("vec", "leaf").mapInArrow(scan, "query int, score double, leaf int")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k).collect()
    order = [{leaf: n for n, leaf in enumerate(tree.visits(q), 1)} for q in queries]
    needed = np.sort([order[r["query"]][r["leaf"]] for r in found])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1
