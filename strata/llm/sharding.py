"""A full shuffle of a table into shards of equal row counts, in two passes.

The first pass scatters the rows by a seeded hash into buckets small enough
for memory; the second shuffles each bucket (Fisher-Yates, which is what
Spark's ``shuffle`` of an array does) and cuts the shuffled sequence of all
buckets into shards.  A bucket falls into one shard or two neighbours, so its
task writes the shards' files without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import packed, unpacked, written

#: What a row weighs beside its text, in bytes.
ROW_BYTES = 16
#: Bytes of rows that one bucket holds on average.
BUCKET_BYTES = 32 << 20


def row_number_in_files() -> Column:
    """A number for each row of a table read from Parquet files, the same
    whenever and wherever it is read."""
    return F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))


def shuffled(docs: DataFrame, shards: int, row_bytes: Column | int = ROW_BYTES, bucket_bytes: int = BUCKET_BYTES,
             seed: int = 5, number: Column | None = None) -> DataFrame:
    """Put every row into a shard and a slot, at random.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in its
    shard, from 0 without gaps), which replace input columns of those names.
    Row counts of shards differ by one at most; with fewer rows than shards,
    some stay empty.  ``row_bytes`` estimates a row's size and sets how many
    buckets there are, never which rows take part.  Equal rows are spread like
    any others, since they are told apart by ``number``.  That has to be the
    same whenever a task is repeated (``row_number_in_files``); without it
    the rows are written and numbered first.
    """
    weight = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    rows = packed(docs, weight=weight.cast("long"), number=F.monotonically_increasing_id() if number is None else number)
    if number is None:
        rows = written(rows, "shuffle")
    total, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(buckets)).cast("int"))
    # Bucket sizes come from the row numbers alone.
    fill = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = fill.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # One bucket to a task, where its rows are gathered; sorted, so a repeated task shuffles alike.
    held = (scattered.repartitionById(int(buckets), "bucket").groupBy("bucket")
            .agg(F.sort_array(F.collect_list(F.struct("number", "row"))).alias("rows")).sortWithinPartitions("bucket"))
    mixed = held.select("bucket", F.shuffle("rows", seed).alias("rows")).join(F.broadcast(starts) if buckets < 10_000 else starts, "bucket")
    placed = mixed.select("start", F.posexplode("rows").alias("at", "item")).select(
        F.col("item.row").alias("row"), (F.col("start") + F.col("at")).alias("place"))
    # Whole-number division: shard s holds the places from s * total div shards on.
    placed = placed.withColumn("shard", F.expr(f"({shards} * (place + 1) - 1) div {max(total, 1)}").cast("int"))
    slot = F.col("place") - F.expr(f"(shard * {total}L) div {shards}")
    return unpacked(placed, docs.columns, {"shard": F.col("shard"), "slot": slot.cast("long")})


def write_shards(docs: DataFrame, folder: str, shards: int, **options) -> None:
    """Write the shuffled rows to ``folder``, one subfolder ``shard=N`` each;
    ``slot`` is a row's place in its shard.  ``options`` as for ``shuffled``."""
    shuffled(docs, shards, **options).write.partitionBy("shard").parquet(folder)
