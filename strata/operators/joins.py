"""The join-map step: left outer equi-joins configured per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import q


def join_left(left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_name: str, drop_right: tuple[str, ...] = ("ingest_date",)) -> DataFrame:
    """Left outer join on one key pair, keeping both keys.

    Every left row appears once per matching right row, or once with NULL
    right columns; NULL keys never match.  Right columns named like a left
    column are renamed ``<right_name>_<column>``; ``drop_right`` columns of
    the right side (its run date) are dropped.  Spark picks the strategy: a
    broadcast when the right side is measured small, a shuffle otherwise,
    with adaptive skew splitting for hot keys.
    """
    right = right.select(*[q(c) for c in right.columns if c not in drop_right])
    renamed = {c: (f"{right_name}_{c}" if c in left.columns else c) for c in right.columns}
    r = right.select(*[q(c).alias(renamed[c]) for c in right.columns])
    l = left.alias("l")
    cond = q(left_key) == r[f"`{renamed[right_key]}`"]
    return l.join(r, cond, "left").select(*[F.col(f"l.`{c}`") for c in left.columns], *[r[f"`{renamed[c]}`"] for c in right.columns])


def join_by_map(tables: dict[str, DataFrame], join_map: dict[str, dict[str, str]]) -> dict[str, DataFrame]:
    """Apply a join map ``{left: {join_with, left_key, right_key}}``.

    Returns ``{"<left>_<right>": joined}`` for every mapped source whose
    partner exists.
    """
    out = {}
    for left_name, spec in join_map.items():
        right_name = spec["join_with"]
        if left_name not in tables or right_name not in tables:
            continue
        out[f"{left_name}_{right_name}"] = join_left(
            tables[left_name], tables[right_name], spec["left_key"], spec["right_key"], right_name
        )
    return out
