"""Exact deduplication through an extendible-hash index, in DataFrame operations only.

Each text has a 64-bit hash key. The directory leads from the leading bits of a
key to a bucket; a bucket that holds too many bytes is split by one more bit, up
to the directory's greatest depth. What cannot be split further, such as the
copies of one text, continues on overflow pages. One task owns a page: it
compares the texts with equal keys byte by byte and writes narrow index entries
to the shared folder. Entries of one text from several pages are then merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedule_analytics.session import fresh_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PAGE_BYTES = 4 << 20
GREATEST_DEPTH = 14


def build_directory(keys: DataFrame, page_bytes: int, greatest_depth: int) -> DataFrame:
    """Directory over (slot, n_bytes), where slot is the leading ``greatest_depth`` bits of a key.

    Returns (slot, depth, bucket, pages) with one row per slot in use, so at
    most ``2 ** greatest_depth`` rows. A slot belongs to the shallowest bucket
    around it that fits one page.
    """
    slots = keys.groupBy("slot").agg(F.sum("n_bytes").alias("n_bytes"))
    nodes = slots.select(
        "slot", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(greatest_depth))).alias("depth")
    ).withColumn("bucket", F.expr(f"shiftright(slot, {greatest_depth} - depth)"))
    load = nodes.groupBy("depth", "bucket").agg(
        F.sum("n_bytes").alias("n_bytes"), F.collect_list("slot").alias("slots")
    )
    fits = load.where((F.col("n_bytes") <= page_bytes) | (F.col("depth") == greatest_depth))
    return (
        fits.select(F.explode("slots").alias("slot"), F.struct("depth", "bucket", "n_bytes").alias("node"))
        .groupBy("slot")
        .agg(F.min("node").alias("node"))
        .select("slot", "node.depth", "node.bucket", F.ceil(F.col("node.n_bytes") / page_bytes).alias("pages"))
    )


def find_copies(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    page_bytes: int = PAGE_BYTES,
    greatest_depth: int = GREATEST_DEPTH,
    key_bits: int = 64,
) -> DataFrame:
    """Group the rows with equal text: (id_col, keep_id, group_size, text_sha256), one row per input row.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; null counts as empty. ``keep_id`` is the smallest id of
    the group. Repeated rows count as copies of each other. Other columns are
    left out. ``key_bits`` shortens the hash keys, so that different texts share
    a key more often; the result stays the same.
    """
    text = F.coalesce(F.regexp_replace(text_col, WHITE_SPACE, " "), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("key", F.shiftleft(F.xxhash64("text"), 64 - key_bits))
    slot = F.shiftrightunsigned("key", 64 - greatest_depth).alias("slot")
    directory = build_directory(
        rows.select(slot, (F.octet_length("text") + 16).cast("long").alias("n_bytes")), page_bytes, greatest_depth
    )

    # At most 2 ** greatest_depth narrow rows, whatever the size of the corpus.
    placed = rows.withColumn("slot", slot).join(F.broadcast(directory), "slot")
    page = F.pmod(F.xxhash64("id"), F.col("pages")).alias("page")
    owned = placed.select("depth", "bucket", page, "key", "text", "id").repartition("depth", "bucket", "page")
    same_text = Window.partitionBy("depth", "bucket", "page", "key", "text")
    entries = owned.select(
        "id",
        "key",
        F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(same_text.orderBy("id")).alias("place"),
        F.count("*").over(same_text).alias("on_page"),
    )
    index = fresh_folder(df.sparkSession, "exact-dedup")
    entries.write.parquet(index)

    entries = df.sparkSession.read.parquet(index)
    groups = (
        entries.where("place = 1")
        .groupBy("key", "text_sha256")
        .agg(F.min("id").alias("keep_id"), F.sum("on_page").alias("group_size"))
    )
    return entries.join(groups, ["key", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "text_sha256"
    )


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` without later copies: of equal texts, the row with the smallest id stays.

    ``id_col`` must be unique and not null; all columns are kept.
    """
    kept = find_copies(df, id_col, text_col).where(F.col(id_col) == F.col("keep_id")).select(id_col)
    return df.join(kept, id_col, "left_semi")
