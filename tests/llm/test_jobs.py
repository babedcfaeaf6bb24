"""Every corpus job on small odd tables: column types, and one value for each row that it promises."""

import zlib

import pytest

from schedule_analytics.llm import jobs
from schedule_analytics.session import fresh_folder


@pytest.fixture(scope="module")
def tables(spark):
    """Tables made up for the test: nulls, empty values, copies, one long text and a canonical link."""
    folder = fresh_folder(spark, "test-corpus")
    texts = ["the dog and the cat", "the dog  and the cat", None, "", " 12 ", "der Hund und die Katze", "word " * 20_000]
    texts += [f"the {i} dogs saw the cat number {i * 7}" for i in range(30)]
    docs = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, size string").write.parquet(
        f"{folder}/documents.parquet"
    )
    vectors = [[float(i), 1.0, -0.5 * i * i] for i in range(49)] + [[], None, [None] * 3, [], [0.1] * 3]
    spark.createDataFrame([(i + 1, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    block = '<link rel="canonical" href="http://x.com/de/1">'
    pages = [
        (1, "http://x.net/p?id=1", block),
        (2, "http://x.net/p?id=2", "<p>text</p>"),
        (3, "http://x.net/go", '<link rel="canonical" href="/a?to=http://x.com/de/1">'),
        (4, "http://x.com/de/1", None),
        (5, None, ""),
        (6, "http://y.net", '<meta http-equiv="refresh" content="0;url=http://z.net/">'),
        (7, "http://z.net", block),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts


BY_DOCUMENT = {
    jobs.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.token_positions: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.training_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    jobs.piece_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.mark.parametrize("job", BY_DOCUMENT, ids=lambda job: job.__name__)
def test_jobs_by_document(spark, tables, job):
    folder, texts = tables
    out = job(spark, folder)
    rows = out.collect()
    types = [f"{name} {kind}" for name, kind in out.dtypes]
    assert types[: BY_DOCUMENT[job].count(",") + 1] == BY_DOCUMENT[job].split(", ")
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    if job is jobs.training_shards:
        assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_no_document_is_taken_less_than_never(spark, tables, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert all(0 <= r.taken <= 3 * r["size"] for r in jobs.source_mix(spark, tables[0]).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_only_named_links_join_addresses(spark, tables):
    out = jobs.url_verdicts(spark, tables[0])
    assert out.dtypes == [("page_id", "bigint"), *[(c, "string") for c in ("host", "path", "rule", "verdict")]]
    verdicts = {r.page_id: r.verdict for r in out.collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow", 6: "block", 7: "block"}


def test_page_texts(spark, tables):
    out = jobs.page_texts(spark, tables[0])
    assert out.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    assert {r.page_id: r.text for r in out.collect()} == {i: "text" if i == 2 else "" for i in range(1, 8)}


def test_an_empty_vector_as_query(spark, tables):
    out = jobs.nearest_vectors(spark, tables[0])
    assert out.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert [tuple(r) for r in out.collect()] == [(50, 1, 53, 0)]


def test_whitened_vectors(spark, tables):
    out = jobs.whitened_vectors(spark, tables[0])
    kinds = ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert out.dtypes == list(zip(names, kinds))
    rows = out.collect()
    assert len(rows) == 50 * 3 and {r.n for r in rows} == {50} and rows[0].identity_error < 1e-4
    assert sum(r.explained for r in rows if r.vec_id == 1) == pytest.approx(1)
