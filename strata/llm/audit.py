"""What each filter of a chain removes, for every order in which the chain could run.

A document is removed by the first filter of an order that it fails.  With
the orders in lexicographic sequence, all orders that begin alike lie side by
side, so the orders in which a set of failures is removed at a given step
form a few intervals of ranks.  Counts of documents are added where an
interval begins and taken off where it ends; sums along the ranks then give
the removals of every order at once, without running any of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import WORD, column, text_of, written
from strata.llm.rules import let

#: Texts with fewer words, a smaller percentage of distinct words or more capitals than these fail.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
SYMBOLS = "[#$%&*|]"


def text_failures(text: str = "text") -> list[Column]:
    """Whether a text is too short, too repetitive, has too many capitals, or
    holds symbols of markup.  NULL counts as empty."""
    t = text_of(text)
    words = F.regexp_extract_all(t, F.lit(WORD), F.lit(0))
    sizes = let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.regexp_count(t, F.lit("[A-Z]"))
    return [sizes["n"] < LEAST_WORDS, 100 * sizes["distinct"] < LEAST_DISTINCT * sizes["n"],
            100 * capitals > MOST_CAPITALS * F.length(t), t.rlike(SYMBOLS)]


def _bits(failures: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, [f.cast("int") * (1 << i) for i, f in enumerate(failures)], F.lit(0))


def failure_masks(docs: DataFrame, failures: Sequence[Column], part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which filters each document fails: ``doc_id``, ``part`` and ``mask``.

    Bit ``i`` of the mask stands for ``failures[i]``, and the bit after them
    for a last filter: the text is that of a document with a smaller key,
    anywhere in the table.  A NULL key is not smaller than another, nor is
    another smaller than it; NULL texts count as empty, and a NULL part as "".
    """
    rows = written(docs.select(
        column(key).alias("doc_id"), F.coalesce(column(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text_of(text), 256)).alias("digest"), _bits(failures).alias("mask")), "failures")
    # One row per text meets the rows again, under its own key: copies of a text never gather in one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + repeats.cast("int") * (1 << len(failures))).alias("mask"))


def removal_spans(filters: int) -> list[tuple[int, int, int, int]]:
    """For every mask, the intervals of order ranks that remove it at a step:
    ``(mask, step, first rank, end)``."""
    spans = []

    def extend(rank: int, passed: int, left: list[int]) -> None:
        for i, f in enumerate(left):
            begin = rank + i * factorial(len(left) - 1)
            spans.extend((mask, filters - len(left) + 1, begin, begin + factorial(len(left) - 1))
                         for mask in range(1 << filters) if mask >> f & 1 and not mask & passed)
            extend(begin, passed | 1 << f, left[:i] + left[i + 1:])

    extend(0, 0, list(range(filters)))
    return spans


def order_effects(masks: DataFrame, filters: str, outcomes: Sequence[str] = ()) -> DataFrame:
    """What every filter removes in every order, for each part.

    ``masks`` has ``part``, ``mask`` and a boolean column for each of
    ``outcomes``; ``filters`` names the filters, one letter each in the order
    of the mask's bits, sorted.  The result has one row per part, order
    (``filter_order``) and ``step``, from 1, with counts of documents:
    ``kept`` after the step and ``removed`` at it, ``redundant`` (failing the
    filter, but gone before), ``unique_fails`` (failing this filter alone),
    ``lost_<outcome>`` (removed here with that outcome) and ``shapley``, the
    filter's removals summed over all orders.  No documents, no rows.
    """
    spark, n = masks.sparkSession, len(filters)
    orders = ["".join(p) for p in permutations(filters)]
    measures = ["n", *outcomes]
    counts = written(masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(o)).alias(o) for o in outcomes]), "masks")
    spans = spark.createDataFrame(removal_spans(n), "mask int, step int, begin int, end int")
    ends = F.explode(F.array(F.struct(F.col("begin").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    steps = counts.join(spans, "mask").select("part", "step", ends.alias("at"), *measures).select(
        "part", "step", "at.rank", *[(F.col(m) * F.col("at.sign")).alias(m) for m in measures])
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(n)]).alias("fails"),
        F.array(*[F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(n)]).alias("alone"))
    # Every step and rank has a row, also where nothing begins or ends.
    grid = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(m) for m in measures])
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = steps.union(grid).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures]).select(
        "part", "step", "rank", *[F.sum(m).over(along).alias(m) for m in measures]).filter(F.col("rank") < len(orders))
    order = F.element_at(F.lit(orders), F.col("rank") + 1)
    place = F.element_at(F.lit([[filters.index(f) + 1 for f in o] for o in orders]), F.col("rank") + 1)
    rows = removed.join(totals, "part").withColumn("filter_order", order).withColumn("at", F.element_at(place, F.col("step")))
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return rows.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("n").alias("removed"),
        (F.element_at("fails", F.col("at")) - F.col("n")).alias("redundant"), F.element_at("alone", F.col("at")).alias("unique_fails"),
        *[F.col(o).alias(f"lost_{o}") for o in outcomes], F.sum("n").over(Window.partitionBy("part", "at")).alias("shapley"))
