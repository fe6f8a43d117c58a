"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target over its source's size.  The expected copies are summed up along the
source, one random offset is added, and a document is taken once for each
whole number that the sum crosses at it.  Documents are laid out from the
largest to the smallest.  Taking or leaving a very large one can miss the
target by much, so after each of these the expected copies of all that follow
are set anew to make up for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import WORD, column, numbered, packed, text_of, unpacked, written

WEIGHTS = (5, 2, 1)
#: Most copies that a document is taken, and so the most of its own size that a source gives.
MOST_COPIES = 3
#: A document with more than this share of its source's words is very large; a source has fewer than 1 / share of them.
LARGE_SHARE = 0.01
#: Expected copies are held in units of 2**-20, so that sums over any number of documents stay exact.
UNIT_BITS = 20


def word_count(text: str = "text") -> Column:
    """The number of words in a text; none for NULL."""
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """What each source is to give, from one row ``(source, source_size)`` each.

    Sources in order of their names (by code point, NULL last) have the
    weights in turn.  They share the sum of all sizes by weight, but none
    gives more than ``most`` times its size; what is cut off is shared again
    by weight among the others.  That fills the sources in the order of
    ``most * size / weight``, so running sums over that order tell which are
    full.  The frame has one row per source, and its windows run in one task.
    """
    ordered = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    rated = ordered.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy(F.lit(0))) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = rated.withColumn("level", left / F.sum("weight").over(onward))
    full = F.col("cap") <= F.col("level") * F.col("weight")
    level = level.withColumn("full", full)
    # Below the first source that is not full, all share at that source's level.
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(Window.partitionBy(F.lit(0)))
    return level.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        shared["level"] * F.col("weight")).alias("target"))


def _rate(target: Column, size: Column, most: int) -> Column:
    """Expected copies of each document, in units, for ``size`` words to give ``target``."""
    wanted = F.least(F.greatest(target / size, F.lit(0.0)), F.lit(float(most)))
    return F.when(size > 0, F.round(wanted * (1 << UNIT_BITS))).otherwise(0).cast("long")


def _decide_large(sizes: Column, target: Column, source_size: Column, offset: Column, most: int) -> Column:
    """Go through a source's very large documents: how often each is taken
    (``copies``), and the sum, target and size with which the rest begins."""
    state = F.struct(F.array().cast("array<long>").alias("copies"), offset.alias("sum"), target.alias("target"), source_size.alias("size"))

    def take(done: Column, size: Column) -> Column:
        reached = done["sum"] + _rate(done["target"], done["size"], most)
        copies = F.shiftright(reached, UNIT_BITS) - F.shiftright(done["sum"], UNIT_BITS)
        return F.struct(F.concat(done["copies"], F.array(copies)).alias("copies"), reached.alias("sum"),
                        (done["target"] - copies * size).alias("target"), (done["size"] - size).alias("size"))

    return F.aggregate(sizes, state, take)


def mixed(docs: DataFrame, size: Column | None = None, source: str = "source", weights: Sequence[float] = WEIGHTS,
          most: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """Decide how often each document enters the mix.

    Adds ``size`` (words, unless another measure is given), ``source_size``,
    ``target`` (of its source) and ``copies`` (0 to ``most``); they replace
    input columns of those names.  NULL is a source of its own.  A text
    without words has size 0 and adds nothing however often it is taken.
    Repeated rows are sampled each for itself.  The same rows and seed give
    the same mix.  An empty table gives an empty table.
    """
    size = word_count() if size is None else size
    rows = packed(docs, name=column(source), size=size)
    # A key that is never NULL, and an order among equal sizes that is random but fixed.
    rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("name")), F.lit("")))
    rows = rows.withColumn("tie", F.xxhash64(F.lit(seed), "row"))
    placed = numbered(rows.withColumn("less", -F.col("size")), "key", ["less", "tie"], "mix")
    sizes = placed.groupBy("key").agg(F.first("name").alias("source"), F.sum("size").alias("source_size"))
    # Written, a table tells the planner its size: a small one is broadcast, and the rows stay where they are.
    targets = written(source_targets(sizes, weights, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"), "source_size", "target"), "mix-targets")
    large = placed.select("key", "size").join(targets.select("key", "source_size"), "key").filter(F.col("size") > F.col("source_size") * LARGE_SHARE)
    large = large.groupBy("key").agg(F.sort_array(F.collect_list("size"), asc=False).alias("large"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "key"), F.lit(1 << UNIT_BITS))
    begun = _decide_large(F.coalesce("large", F.array().cast("array<long>")), F.col("target"), F.col("source_size"), offset, most)
    plans = targets.join(large, "key", "left").select("key", "source_size", "target", begun.alias("begun")).select(
        "key", "source_size", "target", F.col("begun.copies").alias("first"), F.col("begun.sum").alias("sum"),
        _rate(F.col("begun.target"), F.col("begun.size"), most).alias("rate"))
    before = (F.col("position") - F.size("first")) * F.col("rate") + F.col("sum")
    crossed = F.shiftright(before + F.col("rate"), UNIT_BITS) - F.shiftright(before, UNIT_BITS)
    copies = F.when(F.col("position") < F.size("first"), F.get("first", F.col("position").cast("int"))).otherwise(crossed)
    decided = placed.join(written(plans, "mix-plans"), "key").withColumn("copies", copies.cast("int"))
    return unpacked(decided, docs.columns, {n: F.col(n) for n in ("size", "source_size", "target", "copies")})


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as
    ``mixed`` decides (same ``options``)."""
    own = packed(docs, name=column(options.pop("source", "source")), size=options.pop("size", None) or word_count())
    decided = mixed(own, size=F.col("size"), source="name", **options)
    copies = decided.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unpacked(copies, docs.columns)
