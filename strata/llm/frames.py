"""Frames that carry foreign columns safely, and positions within ordered groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import fresh_folder

#: The characters that end a word: space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """The column of exactly this name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str = "text") -> Column:
    """A text column in which NULL counts as empty."""
    return F.coalesce(column(name), F.lit(""))


def packed(df: DataFrame, **own: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``row`` beside an operator's own
    columns, so that no name of the input can clash with them."""
    return df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), *[c.alias(n) for n, c in own.items()])


def unpacked(df: DataFrame, names: Sequence[str], results: Mapping[str, Column] | None = None) -> DataFrame:
    """The columns ``names`` of ``row`` and then ``results``; a result replaces
    an input column of its name (letter case aside)."""
    results = results or {}
    taken = {n.lower() for n in results}
    kept = [F.col("row")[n].alias(n) for n in names if n.lower() not in taken]
    return df.select(*kept, *[c.alias(n) for n, c in results.items()])


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and still there
    when an executor is lost."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, group: str, order: Sequence[str], label: str = "numbered") -> DataFrame:
    """Add ``position``: the place of a row in its group, from 0, in ``order``.

    Rows are range-partitioned and sorted over group and order together, so a
    group of any size spreads over many tasks; a row's position is its place
    in its partition plus the rows of its group in earlier partitions, and
    only those counts (one row per group and partition) meet again.  They are
    written, so that the planner knows their size and can broadcast them
    instead of shuffling the rows a second time.  Rows equal in ``order`` take adjoining positions.  ``group`` may not be NULL.
    """
    keys = [group, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = written(placed.withColumn("at", F.monotonically_increasing_id()), label)
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy(group, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(written(runs, label + "-runs"), [group, "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")
