"""From raw documents to token ids of a training mix.

Every stage is a function of (spark, docs, tables_dir). It works on all rows
that the stage before kept, and its result is written before the next one
starts, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedule_analytics.llm import bpe, exact_dedup, language, mixing, near_dedup
from schedule_analytics.session import fresh_folder

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language; those without text or letters go.

    A document without a label gets the predicted one; labels stay as they are.
    Where no document has a label, none can be predicted, and all texts with letters stay.
    """
    model = language.fit(docs)
    if not model.samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    found = found.select("doc_id", F.col("lang_pred").alias("__found")).distinct()
    kept = docs.join(found, "doc_id").withColumn("lang", F.coalesce("lang", "__found"))
    return kept.select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many words as before, shared among the sources by weight; a row repeats as often as the mix takes it."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, token_ids) of every row of the mix, in its order."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language", keep_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
