"""Corpus jobs: each reads a table folder, applies one operator and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedule_analytics.llm import (
    bpe,
    exact_dedup,
    html_text,
    language,
    mixing,
    near_dedup,
    pieces,
    sharding,
    token_files,
    url_filter,
    vector_search,
    whitening,
)
from schedule_analytics.session import fresh_folder

URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)
SOURCE_WEIGHTS = (5, 2, 1)
END_OF_TEXT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both show whether a codec changed."""
    docs = _table(spark, tables_dir, "documents")
    coded = bpe.encode(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be used, by URL_RULES and by what its aliases lead to."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages), URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and which one of each stays."""
    found = near_dedup.near_copies(_table(spark, tables_dir, "documents"), words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which one of each stays."""
    found = exact_dedup.find_copies(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    texts = html_text.extract_text(pages, html_text.site_templates(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by SOURCE_WEIGHTS takes."""
    mixture = mixing.plan_mixture(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, shards=16)
    totals = mixture.sources.select(F.col("source").alias("name"), "source_size", "target")
    placed = mixture.place(mixture.sizes, "id", "source")
    return placed.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.when(F.col("__copies").isNull(), 0).otherwise(F.col("size") * F.size("__copies")).alias("taken"),
        "source",
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the rest can measure accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and read back where each document lies."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    path = fresh_folder(spark, "tokens")
    docs = _table(spark, tables_dir, "documents")
    token_files.write_tokens(docs, path, lambda: token_files.library_tokenizer(definition.value), END_OF_TEXT)
    return token_files.read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as 16 shuffled shards and read back where each one went.

    ``grown_shard`` is where a document would be with a 17th shard.
    """
    path = fresh_folder(spark, "shards")
    sharding.write_shards(_table(spark, tables_dir, "documents"), path, 16)
    text = F.coalesce("text", F.lit(""))
    rows = sharding.read_shards(spark, path).select(
        F.col("id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "bucket",
        "place",
        sharding.shard_of("id", 17).cast("int").alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return sharding.number_slots(rows).select(*columns)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a piece model and decode it again; digests of both show whether a codec changed."""
    docs = _table(spark, tables_dir, "documents")
    coded = pieces.encode(docs, _tokenizer("piece_bpe_32k.model"), decoded=True)
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight principal directions of all vectors, each scaled to unit variance.

    A row is one vector and component; ``identity_error`` shows how far the result is from white.
    """
    vectors = whitening.fixed_point(_table(spark, tables_dir, "embeddings"), scale=1024, offset=100_000)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    model = whitening.fit(vectors, components=8)
    if model is None:
        return spark.createDataFrame([], schema)
    rows = whitening.whiten(vectors, model)
    error = whitening.identity_error(rows)
    shares = (model.variances / model.total_variance).tolist() if model.total_variance else []
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares)), F.col("place") + 1).cast("double").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
