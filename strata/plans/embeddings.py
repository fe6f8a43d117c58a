"""Stored vectors of texts, one table for each version of the encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.operators.models import Encoder, PerTask, embed_text
from strata.streaming.store import Kept, Store

VECTOR_SCHEMA = "kind string, id bigint, digest string, vector array<float>, error string, turn bigint"


def _last(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["kind", "id"], [F.col("turn").desc()])


def current_vectors(texts: DataFrame, root: str, encoder: Encoder | PerTask, version: str) -> DataFrame:
    """The vectors of ``texts`` (``kind``, ``id``, ``text``) under one version of the encoder.

    Vectors are stored below ``root``, a table for each version.  Only texts
    that are new or changed under this version are embedded, so the first
    call after a change of encoder embeds all of them and a repeated call
    none.  A text that the encoder fails on keeps its error and a NULL vector,
    and is tried again the next time.
    """
    store = Store(texts.sparkSession, f"{root}/encoder={version}", {"vectors": Kept(VECTOR_SCHEMA, _last)})
    wanted = texts.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    known = store.read("vectors").filter("vector is not null").select("kind", "id", "digest")
    turn = store.state()["turn"]
    made = embed_text(wanted.join(known, ["kind", "id", "digest"], "left_anti"), "text", encoder, ["kind", "id", "digest"])
    store.take("texts", turn, {"vectors": made.withColumn("turn", F.lit(turn).cast("bigint"))})
    return store.read("vectors").join(wanted.select("kind", "id", "digest"), ["kind", "id", "digest"]).select("kind", "id", "vector", "error")
