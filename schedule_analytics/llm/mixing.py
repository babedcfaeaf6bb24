"""Mix sources to target weights with exact quotas of blocks and a splitting tree.

Each source's documents are dealt into blocks by a seeded hash. A source's quota
is the number of blocks that brings its words to the target; a quota above all
its blocks starts another pass over them. A tree of multivariate hypergeometric
draws then parts the quotas among the output shards, as cutting one shuffled row
of all blocks would. Every shard takes the next blocks of each source and is
shuffled on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedule_analytics.session import fresh_folder, ship_package

WORD = r"[^\x20\x09-\x0D]+"
GREATEST_SHARE = 3.0
BLOCK_WORDS = 1_000_000
LEAST_BLOCKS = 1024
# Shards where no number is given: of SHARD_WORDS each, and of fewer words while there are under FEW_SHARDS.
SHARD_WORDS = 50_000_000
LEAST_SHARD_WORDS = 250_000
FEW_SHARDS = 64


def target_words(sizes: Sequence[int], weights: Sequence[float], greatest: float = GREATEST_SHARE) -> list[float]:
    """Share all words by weight; a source stops at ``greatest`` times its size and the rest is shared anew."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit > greatest * sizes[i]]
        for i in full or open_sources:
            targets[i] = greatest * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> Iterator[np.ndarray]:
    """Part block quotas among shards whose numbers of blocks differ by one at most."""
    if shards == 1:
        yield quotas
        return
    half = shards // 2
    first = draw.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    yield from split_quotas(first, half, draw)
    yield from split_quotas(quotas - first, shards - half, draw)


def shards_for(words: int) -> int:
    """Number of shards that suits a mix of so many words."""
    return max(1, min(FEW_SHARDS, words // LEAST_SHARD_WORDS), words // SHARD_WORDS)


@dataclass(frozen=True)
class Mixture:
    """``sizes`` (id, source, size), ``sources`` (source, source_size, target, blocks), ``plan`` (source, block, copies)."""

    sizes: DataFrame
    sources: DataFrame
    plan: DataFrame
    shards: int
    seed: int

    def place(self, df: DataFrame, id_col: str, source_col: str) -> DataFrame:
        """Add ``__copies``, the (pass, shard) of each time the mix takes the row; null if never."""
        named = F.col(source_col).eqNullSafe(F.col("__s.source"))
        # One row per source, all of which the driver has held already.
        dealt = df.join(F.broadcast(self.sources.select(F.struct("source", "blocks").alias("__s"))), named)
        dealt = dealt.withColumn("__b", _block(id_col, F.col("__s.blocks"), self.seed))
        plan = self.plan.select(F.struct("source", "block").alias("__p"), F.col("copies").alias("__copies"))
        fits = (F.coalesce(F.col(source_col), F.lit("")) == F.coalesce(F.col("__p.source"), F.lit(""))) & (
            F.col(source_col).isNull() == F.col("__p.source").isNull()
        )
        return dealt.join(plan, fits & (F.col("__b") == F.col("__p.block")), "left").drop("__s", "__b", "__p")


def _block(id_col: str, blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), blocks)


def plan_mixture(
    df: DataFrame,
    weights: Sequence[float],
    shards: int | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 0,
) -> Mixture:
    """Choose the blocks of each source and their shards.

    Sources take the ``weights`` in turn, in code-point order with null last.
    The mix has as many words as the input; a null text has none. Passed through
    the driver: one row per source.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "mixing")
    sizes = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words_in(text_col).alias("size"))
    sizes.write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("size")).collect()
    totals = sorted(((r[0], int(r[1] or 0)) for r in totals), key=lambda r: (r[0] is None, r[0] or ""))
    shards = shards or shards_for(sum(n for _, n in totals))
    targets = target_words([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))])
    rows = [
        (i, name, size, target, max(LEAST_BLOCKS, size // BLOCK_WORDS))
        for i, ((name, size), target) in enumerate(zip(totals, targets))
    ]
    sources = spark.createDataFrame(rows, "number int, source string, source_size long, target double, blocks long")

    dealt = sizes.withColumnRenamed("source", "name").join(F.broadcast(sources), F.col("name").eqNullSafe(F.col("source")))
    blocks = dealt.groupBy("number", _block("id", F.col("blocks"), seed).alias("block")).agg(F.sum("size").alias("size"))
    order = Window.partitionBy("number").orderBy("block")
    running = blocks.select(
        "number", "block", "size", F.row_number().over(order).alias("place"), F.sum("size").over(order).alias("upto")
    )
    running.write.parquet(f"{folder}/blocks")
    running = spark.read.parquet(f"{folder}/blocks")

    # Whole passes, and what the last one still has to bring.
    passes = [int(t // n) if n else 0 for (_, n), t in zip(totals, targets)]
    gaps = [t - p * n for (_, n), t, p in zip(totals, targets, passes)]
    goals = spark.createDataFrame(
        list(zip(range(len(totals)), gaps, passes)) or [(0, 0.0, 0)], "number int, gap double, passes long"
    )
    ends = running.join(goals, "number").groupBy("number", "gap", "passes").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("upto") <= F.col("gap"), 1).otherwise(0)).alias("prefix"),
        F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto")).otherwise(0)).alias("words"),
    )
    ends.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")
    behind = running.join(ends, "number").where("place > prefix and size > 0 and size <= gap - words")
    behind = behind.selectExpr("number", "place", "size", "gap - words as room", "passes * n + prefix as turn")
    filled = behind.groupBy("number").applyInArrow(_fill, "number int, place int, turn long")
    filled.write.parquet(f"{folder}/filled")
    filled = spark.read.parquet(f"{folder}/filled")

    extra = dict(map(tuple, filled.groupBy("number").count().collect()))
    counts = {r.number: r.passes * r.n + r.prefix for r in ends.collect()}
    quotas = np.array([counts.get(i, 0) + extra.get(i, 0) for i in range(len(totals))], dtype=np.int64)
    draw, taken, ranges = np.random.default_rng(seed), np.zeros(len(totals), dtype=np.int64), []
    for shard, quota in enumerate(split_quotas(quotas, shards, draw) if len(totals) else ()):
        ranges += [(i, shard, int(taken[i]), int(taken[i] + n - 1)) for i, n in enumerate(quota.tolist()) if n]
        taken += quota
    drawn = spark.createDataFrame(ranges, "number int, shard int, first long, last long")
    drawn = drawn.select("number", "shard", F.explode(F.sequence("first", "last")).alias("turn"))
    turns = drawn.join(ends, "number").join(filled, ["number", "turn"], "left")
    turns = turns.select(
        "number", "shard", F.expr("int(turn div n)").alias("pass"),
        F.coalesce("place", F.expr("int(turn % n) + 1")).alias("place"),
    )
    plan = running.join(turns, ["number", "place"]).groupBy("number", "block")
    plan = plan.agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("copies"))
    plan.join(sources, "number").select("source", "block", "copies").write.parquet(f"{folder}/plan")
    return Mixture(sizes, sources, spark.read.parquet(f"{folder}/plan"), shards, seed)


def _fill(behind: pa.Table) -> pa.Table:
    """Blocks behind a source's quota that still fit its target, taken in order, and their turns."""
    number, room, turn = (behind[name][0].as_py() for name in ("number", "room", "turn"))
    places = []
    for place, size in sorted(zip(behind["place"].to_pylist(), behind["size"].to_pylist())):
        if size <= room:
            room -= size
            places.append(place)
    return pa.table(
        {
            "number": pa.array([number] * len(places), pa.int32()),
            "place": pa.array(places, pa.int32()),
            "turn": pa.array(range(turn, turn + len(places)), pa.int64()),
        }
    )


def words_in(text_col: str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def mix(
    df: DataFrame,
    weights: Sequence[float],
    shards: int | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """The mixed rows with the columns of ``df``, dealt to ``shards`` partitions in random order.

    Without ``shards``, their number follows from the size of the mix. A row appears once for each time that the mix takes it, at most three times.
    """
    mixture = plan_mixture(df, weights, shards, id_col, source_col, text_col, seed)
    placed = mixture.place(df, id_col, source_col).withColumn("__copy", F.explode("__copies"))
    order = F.xxhash64(F.lit(seed + 1), id_col, "__copy.pass")
    spread = placed.repartitionById(mixture.shards, F.col("__copy.shard")).sortWithinPartitions(order)
    return spread.select(*[F.col(f"`{c}`") for c in df.columns])
