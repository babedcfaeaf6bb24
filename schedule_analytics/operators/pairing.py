"""Deal the rows of large groups over cells, so that no task compares a whole group with itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_cells(df: DataFrame, keys: list[str], row: list[str], rows_per_block: int = 1000) -> DataFrame:
    """Add ``block``, ``low`` and ``high``: any two rows of a group meet in one cell (keys, low, high).

    A group of up to ``rows_per_block`` rows is one cell. A larger one is cut into
    blocks by a hash of the columns ``row``, and each pair of blocks is a cell. Two
    rows of one block also share the cells of that block with others; they count
    only where low = high (see ``meet``). Rows with a NULL key are dropped.
    """
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_block)
    large = large.select(*keys, F.ceil(F.col("_n") / rows_per_block).alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    placed = df.where(F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda x: x)).join(large, keys, "left")
    placed = placed.select(*df.columns, F.pmod(F.xxhash64(*row), blocks).cast("int").alias("block"), "_blocks")
    other = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("_other")
    return placed.select(*df.columns, "block", other).select(
        *df.columns, "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")
    )


def meet(block: Column, other_block: Column) -> Column:
    """True for two rows of a cell (low, high) that is theirs to compare."""
    return (F.col("low") == F.col("high")) | (block != other_block)
