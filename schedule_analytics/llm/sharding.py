"""Shuffled training shards by a two-pass external shuffle, in DataFrame operations only.

The first pass scatters the rows by seeded hashes into buckets that fit in
memory. The second pass draws a Fisher-Yates permutation of each bucket and
writes it. A row's shard depends on its key and the number of shards alone: each
shard draws a number for the key, and the highest number wins. One more shard
therefore takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20
MOST_TASKS = 20_000


def shard_of(key: str, n_shards: int, seed: int = 0) -> Column:
    """Number of the shard, from 0, that the key belongs to."""
    draws = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(s)), F.lit(s).alias("shard")) for s in range(n_shards)]
    return (F.greatest(*draws) if n_shards > 1 else draws[0])["shard"]


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Write (id, text) of all rows in random order to ``path``, one folder ``shard=N`` per shard.

    A file holds whole buckets; ``bucket`` and ``place`` give the order within a
    shard. A task permutes its buckets in turn. A null text is written as null. The key ``id_col`` should be unique:
    rows that share it share a bucket. The permutation follows from the seed and
    the number of shuffle partitions, so a task that runs again repeats it.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64))).first()[0] or 0
    per_shard = -(-total // (n_shards * bucket_bytes)) or 1

    scattered = rows.select(
        shard_of("id", n_shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(per_shard)).alias("bucket"),
        F.struct("id", "text").alias("row"),
    ).repartition(
        max(min(n_shards * per_shard // 2, MOST_TASKS), spark.sparkContext.defaultParallelism), "shard", "bucket"
    )
    buckets = scattered.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    permuted = buckets.sortWithinPartitions("shard", "bucket").select(
        "shard", "bucket", F.posexplode(F.shuffle("rows", seed + 2)).alias("place", "row")
    )
    permuted.select("shard", "bucket", "place", "row.id", "row.text").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Rows of the written shards: (bucket, place, id, text, shard)."""
    return spark.read.schema(f"bucket bigint, place int, id {id_type}, text string, shard int").parquet(path)


def number_slots(rows: DataFrame) -> DataFrame:
    """Replace ``bucket`` and ``place`` by ``slot``, which counts from 0 without gaps in each shard.

    ``rows`` are all rows of the shards; columns that are not needed, such as
    the text, are best left out before.
    """
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = rows.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place"))
    return numbered.drop("bucket", "place", "start")
