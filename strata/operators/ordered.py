"""Rows beside their neighbours in an order, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, order: str, stretch: Column, values: Sequence[str], name: str,
                   backwards: bool = False) -> DataFrame:
    """Add ``name``: ``values`` of the key's next row by ``order`` (of the one
    before it if ``backwards``) as a struct, NULL where there is none.

    ``stretch`` maps ``order`` to numbers that never fall as it rises, such as
    a week's number.  Rows are compared within a key's stretches, and only the
    first row of each stretch meets those of the others, so the rows of a key
    of any size spread over many tasks.  ``order`` has to be distinct within a key.
    """
    def turned(c: str) -> Column:
        return F.col(c).desc() if backwards else F.col(c).asc()

    value, first = F.struct(*values), F.max_by if backwards else F.min_by
    cut = rows.withColumn("_stretch", stretch)
    inside = cut.withColumn("_near", F.lead(value).over(Window.partitionBy(key, "_stretch").orderBy(turned(order))))
    edges = cut.groupBy(key, "_stretch").agg(first(value, F.col(order)).alias("_edge"))
    beyond = F.lead("_edge").over(Window.partitionBy(key).orderBy(turned("_stretch")))
    found = inside.join(edges.select(key, "_stretch", beyond.alias("_beyond")), [key, "_stretch"])
    return found.withColumn(name, F.coalesce("_near", "_beyond")).select(*rows.columns, name)
