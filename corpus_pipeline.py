"""From raw documents to token ids for training, stage by stage.

Documents of low quality go, one of each group of similar ones stays, secrets
are masked, sources are mixed to their target weights, and what is left is
encoded.  Every stage takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last keep the columns of ``docs``.  ``data_dir`` holds
the table ``labels``, on which the quality model is fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, mixing, overlap, pieces, quality, secrets
from strata.llm.frames import column, written
from strata.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model gives less than an even chance."""
    labels = read_table(spark, data_dir, "labels").filter(~jobs.held_out() & F.col("doc_id").isNotNull())
    model = quality.fit_rules(quality.labelled_sample(docs.select("doc_id", "text"), labels, "quality"))
    return docs.filter(model.score() >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return overlap.without_similar(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the new length."""
    return secrets.masked(docs).withColumn("n_chars", F.length("text").cast("bigint")).select([column(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixing.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    coded = docs.select("doc_id", "lang", "source", pieces.verified(jobs.vocabulary(jobs.PIECE_MODEL)).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), "coded.ids", F.col("coded.exact").alias("decodes"))


STAGES = [
    ("quality", good_documents),
    ("similar documents", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source mix", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
