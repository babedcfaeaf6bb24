"""Near-duplicate detection with MinHash, banding and exact confirmation of every link.

A document's set holds its distinct word shingles. Many universal hash functions
each keep their minimum over the set; groups of minima form bands, and documents
that agree on a band share a bucket. Documents with equal sets are one class
with one representative, so exact copies cost no comparisons.

Each document first looks at the one member it shares most buckets with. Where
set sizes and a sketch of the signatures allow a link, the two are of one family.
Families are cut into tiles; for each pair of tiles a matrix product gives all
intersections of the full sets, and only as many links as hold the groups together
go on. What remains are buckets that hold members of several families. Their
members are compared with a few hubs at a time: a hub leaves the bucket once it
has met all others, and more follow until no two members are left that are neither
of one family nor of one component. So no link within a bucket is missed, although
the pairs of a large group are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedule_analytics.llm.components import connected_components
from schedule_analytics.session import fresh_folder, ship_package

BANDS = 32
ROWS_PER_BAND = 5
BLOCK_BYTES = 1_000_000
# Hubs per bucket in the first full round; later rounds take more. In a bucket no larger, all are hubs.
FIRST_HUBS = 4096

# Members of a family that are compared with each other at once.
TILE_DOCS = 128

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every input bit reaches every output bit (splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    raw = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)]
    space = _SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    # A word's polynomial is a difference of running sums, divided by the power at its start.
    power, inverse = (np.cumprod(np.full(len(raw), base, dtype=_U)) for base in (_BASE, _INVERSE))
    total = np.concatenate((np.zeros(1, dtype=_U), np.cumsum((raw.astype(_U) + _U(1)) * power)))
    word = _mix((total[ends] - total[starts]) * inverse[starts])
    firsts = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))

    rolled = np.zeros(max(0, len(word) - words + 1), dtype=_U)
    for i in range(words):
        rolled = _mix(rolled + word[i : i + len(rolled)] + _U(i + 1))
    sets = []
    for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        else:
            whole = np.zeros(min(1, b - a), dtype=_U)
            for w in word[a:b]:
                whole = _mix(whole * _BASE + w)
            sets.append(whole)
    return sets


class MinHash:
    """``bands * rows`` hash functions a * x + b (mod 2**64), of which the upper half counts."""

    def __init__(self, bands: int, rows: int):
        draw = np.random.default_rng(20)
        self.bands, self.rows = bands, rows
        self.a, self.b = draw.integers(0, 2**64, size=(2, bands * rows, 1), dtype=_U)
        self.a |= _U(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.a), 2**64 - 1, dtype=_U)
        for start in range(0, len(shingles), 512):
            values = self.a * shingles[None, start : start + 512]
            values += self.b
            np.minimum(least, values.min(axis=1), out=least)
        return (least >> _U(32)).astype(np.uint32)

    def sketch(self, minima: np.ndarray) -> np.ndarray:
        """The two lowest bits of each minimum, 32 pairs of bits to a number."""
        pairs = (minima & 3).astype(_U).reshape(-1, 32) << np.arange(0, 64, 2, dtype=_U)
        return pairs.sum(axis=1, dtype=_U).view(np.int64)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        key = np.arange(self.bands, dtype=_U)
        for column in minima.reshape(self.bands, self.rows).T:
            key = _mix(key * _BASE + column)
        return key.view(np.int64)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their column ``text`` as bytes, about BLOCK_BYTES each."""
    for batch in batches:
        texts = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= BLOCK_BYTES or end == len(texts):
                yield batch.slice(start, end - start), texts[start:end]
                start, size = end, 0


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), kind))


def _sign(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_key, sketch, buckets) of every document; both lists are empty without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = MinHash(BANDS, ROWS_PER_BAND)
        for batch, texts in _text_blocks(batches):
            sets = shingle_sets(texts, words)
            minima = [hashes.minima(s) if len(s) else s.astype(np.uint32) for s in sets]
            keys = [
                [int(_mix(s * _BASE).sum(dtype=_U).view(np.int64)), int(_mix(s).sum(dtype=_U).view(np.int64))]
                for s in sets
            ]
            columns = [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
                _lists([hashes.sketch(m) if len(m) else m.astype(np.int64) for m in minima], pa.int64()),
                _lists([hashes.buckets(m) if len(m) else m.astype(np.int64) for m in minima], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_key", "sketch", "buckets"])

    schema = "id long, n_shingles long, set_key array<long>, sketch array<long>, buckets array<long>"
    return docs.mapInArrow(run, schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _text_blocks(batches):
            sets = _lists([s.view(np.int64) for s in shingle_sets(texts, words)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _may_link(percent: int) -> Column:
    """Whether the sizes and sketches of a member and its ``hub`` allow a link.

    Unequal minima differ in their two bits three times out of four. A pair at
    the threshold fails this test with a chance under one in a million.
    """
    n, hub_n, sketch, hub_sketch = (F.col(c) for c in ("n", "hub.n", "sketch", "hub.sketch"))
    unequal = 0.75 * (1 - percent / 100)
    allowed = BANDS * ROWS_PER_BAND * unequal + 5 * (BANDS * ROWS_PER_BAND * unequal * (1 - unequal)) ** 0.5
    differing = F.lit(0)
    for i in range(BANDS * ROWS_PER_BAND // 32):
        bits = sketch[i].bitwiseXOR(hub_sketch[i])
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing += F.bit_count(either)
    return (n * 100 >= hub_n * percent) & (hub_n * 100 >= n * percent) & (differing <= allowed)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, b, set_a, set_b in zip(*batch.columns):
                both = np.concatenate((set_a.values.to_numpy(), set_b.values.to_numpy()))
                union = len(np.unique(both))
                if 100 * (len(both) - union) >= percent * union:
                    links.append((a.as_py(), b.as_py()))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    one, other = (sets.select(F.col("id").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
    return joined.mapInArrow(run, "a long, b long")


def _spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(place, place of the first member of its group) for all sets that links connect."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several sets matter; they become the columns of 0-1 matrices.
    shared = count > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = column.argsort(kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        both += holds @ holds.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(axis=1)
        if (least == first).all():
            return [(i, f) for i, f in enumerate(first.tolist()) if i != f]
        first = least


def _links_in_families(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all near copies within each family (node, root)."""
    counts = families.groupBy("root").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("tile")
    placed = families.join(counts, "root").select("root", F.col("node").alias("id"), "tiles", tile)
    met = placed.select("root", "id", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    pair = [F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]
    tiles = met.select("root", *pair, "id").join(sets, "id").repartition("root", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, members = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            found = _spanning_links(members, percent) if len(ids) > 1 else []
            if found:
                columns = [pa.array([ids[place[end]] for place in found], pa.int64()) for end in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("root", "low", "high")))
            for new, doc_id, shingles in zip(keys, batch.column("id").to_pylist(), batch.column("shingles")):
                if new != key:
                    yield from links()
                    key, ids, members = new, [], []
                ids.append(doc_id)
                members.append(shingles.values.to_numpy())
        yield from links()

    return tiles.sortWithinPartitions("root", "low", "high", "id").mapInArrow(run, "a long, b long")


def near_copies(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents by near-duplicate links: (id_col, n_shingles, component_id), one row per document.

    Two documents are linked when 100 * intersection >= percent * union of their
    sets of ``words``-word shingles. Words are runs without ASCII white space, A-Z
    in lower case; a text with fewer words is one shingle. A null or blank text
    has an empty set and stands alone. ``component_id`` is the smallest id that
    links lead to. Ids are unique whole numbers; other columns are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "near-dedup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_sign(docs, words), "signed")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("node"))
    members = signed.select("id", F.explode("buckets").alias("bucket"), "set_key")
    members = members.join(classes.select(F.col("node").alias("id")), "id", "left_semi").select("bucket", "id")
    shared = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    active = stored(members.join(shared.select("bucket", "hub"), "bucket"), "buckets")

    sets = stored(_full_sets(docs.join(active.select("id").distinct(), "id", "left_semi"), words), "sets")
    sketches = signed.select("id", F.col("n_shingles").alias("n"), "sketch")

    shared = active.where("id > hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    nearest = shared.groupBy("id").agg(F.max_by("hub", "n").alias("hub_id")).join(sketches, "id")
    hubs = sketches.select(F.col("id").alias("hub_id"), F.struct("n", "sketch").alias("hub"))
    related = nearest.join(hubs, "hub_id").where(_may_link(percent))
    families = connected_components(related.select(F.col("id").alias("a"), F.col("hub_id").alias("b")))
    links = stored(_links_in_families(families, sets, percent), "links-0")

    families = families.select(F.col("node").alias("id"), F.col("root").alias("family"))
    active = active.select("bucket", "id").join(families, "id", "left")
    active = active.select("bucket", "id", F.coalesce("family", "id").alias("family"))
    checked, hubs, turn = None, FIRST_HUBS, 0
    while True:
        turn += 1
        roots = connected_components(links)
        placed = active.join(roots.withColumnRenamed("node", "id"), "id", "left")
        placed = placed.select("bucket", "id", "family", F.coalesce("root", "id").alias("root"))
        unsettled = placed.groupBy("bucket").agg(
            *[f(c).alias(f"{c}_{f.__name__}") for c in ("root", "family") for f in (F.min, F.max)],
            F.count("*").alias("members"),
        )
        unsettled = unsettled.where("root_min < root_max and family_min < family_max").select("bucket", "members")
        active = stored(placed.join(unsettled, "bucket").join(sketches, "id"), f"open-{turn}")
        if active.isEmpty():
            break
        slot = F.when(F.col("members") <= hubs, F.col("id")).otherwise(F.pmod(F.xxhash64("id"), F.lit(hubs)))
        chosen = active.groupBy("bucket", slot.alias("slot")).agg(
            F.min(F.struct("id", "root", "family", "n", "sketch")).alias("hub")
        )
        apart = (F.col("root") != F.col("hub.root")) & (F.col("family") != F.col("hub.family"))
        pairs = (
            active.join(chosen, "bucket")
            .where(apart & _may_link(percent))
            .select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b"))
            .distinct()
        )
        pairs = stored(pairs if checked is None else pairs.join(checked, ["a", "b"], "left_anti"), f"pairs-{turn}")
        checked = pairs if checked is None else checked.unionByName(pairs)
        links = links.unionByName(stored(_confirm(pairs, sets, percent), f"links-{turn}"))
        active = active.join(chosen.select("bucket", F.col("hub.id").alias("id")), ["bucket", "id"], "left_anti")
        active = active.select("bucket", "id", "family")
        hubs *= 8

    owner = classes.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("root"))
    return (
        signed.select("id", "n_shingles", "set_key")
        .join(owner, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
    )


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` with one document, the smallest id, of each group of near copies; all columns stay."""
    kept = near_copies(df, id_col, text_col).where(F.col(id_col) == F.col("component_id")).select(id_col)
    return df.join(kept, id_col, "left_semi")
