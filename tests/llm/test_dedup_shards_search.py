"""Exact deduplication, sharding and vector search against plain Python versions on small odd tables."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from schedule_analytics.llm import exact_dedup, sharding, vector_search
from schedule_analytics.session import fresh_folder


def _texts():
    """Texts made up for the test: copies, spacing variants, blanks, nulls and a long one."""
    rnd = random.Random(5)
    base = ["", None, " ", "a b", "a  b", "a\tb ", "A b", "é", "x" * 300_000] + ["same text\n again"] * 60
    return base + [" ".join(rnd.choice(["u", "v", "w"]) for _ in range(rnd.randint(0, 4))) for _ in range(150)]


@pytest.mark.parametrize("page_bytes, depth, key_bits", [(1 << 20, 4, 64), (300, 6, 64), (300, 5, 3)])
def test_equal_texts_share_a_group(spark, page_bytes, depth, key_bits):
    texts = _texts()
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, bucket int").repartition(5)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    want = {
        (i, plain.index(t), plain.count(t), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)
    }
    got = exact_dedup.find_copies(df, page_bytes=page_bytes, greatest_depth=depth, key_bits=key_bits).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == want


def test_dropping_copies_keeps_all_columns(spark):
    df = spark.createDataFrame([(2, "b a", 1), (1, "b  a", 2), (3, None, 3)], "doc_id long, text string, keep_id int")
    assert sorted(map(tuple, exact_dedup.drop_copies(df).collect())) == [(1, "b  a", 2), (3, None, 3)]
    assert exact_dedup.drop_copies(df.where("false")).collect() == []


def test_shards_hold_every_row_once_in_random_order(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    read = {}
    for seed in (1, 2):
        path = fresh_folder(spark, "test-shards")
        sharding.write_shards(df, path, 3, seed=seed, bucket_bytes=1000)
        read[seed] = sharding.number_slots(sharding.read_shards(spark, path)).collect()
        assert sorted((r.id, r.text or "") for r in read[seed]) == [(i, t or "") for i, t in enumerate(texts)]
        slots = Counter(r.shard for r in read[seed])
        assert len(slots) == 3
        assert {(r.shard, r.slot) for r in read[seed]} == {(s, i) for s, n in slots.items() for i in range(n)}
        first = [r.id for r in sorted(read[seed], key=lambda r: r.slot) if r.shard == 0]
        assert first != sorted(first)
    assert {r.id: r.slot for r in read[1]} != {r.id: r.slot for r in read[2]}


def test_another_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(5000)
    rows = ids.select(sharding.shard_of("id", 7).alias("old"), sharding.shard_of("id", 8).alias("new")).collect()
    assert {r.new for r in rows if r.new != r.old} == {7}
    assert all(500 < n < 750 for n in Counter(r.new for r in rows).values())


def test_an_empty_table_has_empty_shards(spark):
    path = fresh_folder(spark, "test-shards")
    sharding.write_shards(spark.createDataFrame([], "doc_id long, text string"), path, 4)
    assert sharding.number_slots(sharding.read_shards(spark, path)).collect() == []


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_search_equals_all_products(spark, tile_rows):
    rnd = random.Random(9)
    vectors = [[rnd.uniform(-1, 1) for _ in range(6)] for _ in range(90)] + [[0.5] * 6] * 30 + [[1e9] * 6, [0.1] * 4]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors)}
    want = set()
    for q in range(0, len(vectors), 10):
        near = [
            (-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])
        ]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(near)[:5], 1)}
    got = vector_search.top_k(df, df.where("vec_id % 10 = 0"), 5, tile_rows=tile_rows).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_without_queries(spark):
    df = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert vector_search.top_k(df, df.where("false"), 5).collect() == []
    assert vector_search.top_k(df, df, 5).collect() == []
