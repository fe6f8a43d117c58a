"""The operators of this package, each applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over whole
tables.  Vocabulary files come from the folder named by the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm import audit, licences, mixing, neighbours, overlap, pieces, quality, rules, secrets, sharding, tokens, urls
from strata.llm.frames import text_of
from strata.session import fresh_folder, read_table

PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"
#: A text is over the limit with more tokens.
TOKEN_LIMIT = 512
SHARDS = 40
#: Hosts whose pages are blocked or allowed as a whole, or below a path.
SITE_RULES = (urls.UrlRule("||net/", "block"), urls.UrlRule("||example.net/en/", "allow"),
              urls.UrlRule("||example.com/de/", "block"), urls.UrlRule("||org/fr/", "allow"))


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out(key: str = "doc_id") -> Column:
    """Every third document or so, by a hash of its key, is kept from fitting; none without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> quality.RuleModel:
    """The rule model fitted to the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out() & F.col("doc_id").isNotNull())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.fit_rules(quality.labelled_sample(docs, labels, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document from 0 to 1; ``predicted`` is 1 from 0.5 on."""
    score = quality_model(spark, data_dir).score()
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("words"))
    return mixing.mixed(docs, size=F.col("words")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence or carry a known licence notice."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards with level row counts, and list
    what the shards hold: each document's shard, slot, size and checksum."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_folder(spark, "shards")
    size = F.octet_length(text_of()).cast("long") + sharding.ROW_BYTES
    sharding.write_shards(docs, folder, SHARDS, row_bytes=size, number=sharding.row_number_in_files())
    schema = StructType([docs.schema["doc_id"], docs.schema["text"]]).add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(folder).select(
        "doc_id", size.alias("size"), F.crc32(text_of()).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of similar ones that it belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return overlap.similar_groups(docs).select("doc_id", "n_shingles", "component_id")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans().alias("found"))
    kinds = ("assign", "access", "hex")
    counts = [(F.size("found") - F.size(F.array_remove("found.kind", kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("found")).alias("spans"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), tokens.token_counts(vocabulary(TOKENIZER)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1")
    return rules.judged(read_table(spark, data_dir, "documents"), good)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return piece_summary(read_table(spark, data_dir, "documents"))


def piece_summary(docs: DataFrame) -> DataFrame:
    """Encode the texts, decode them again, and give ``doc_id`` with counts and digests."""
    coded = docs.select("doc_id", pieces.round_trip(vocabulary(PIECE_MODEL)).alias("coded")).select("doc_id", "coded.ids", "coded.decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is blocked for its URL, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judged(pages, SITE_RULES + urls.DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source in each of their 120 orders:
    A few words, B repetition, C capitals, D symbols, E text seen before."""
    masks = audit.failure_masks(read_table(spark, data_dir, "documents"), audit.text_failures())
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    effects = audit.order_effects(masks.join(labels, "doc_id", "left"), "ABCDE", ["good", "toxic"])
    return effects.withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})
