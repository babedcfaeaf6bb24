"""Stages of the corpus pipeline on small odd tables."""

import corpus_pipeline


def test_columns_of_the_input_may_have_any_name(spark):
    """The extra columns are named like those that the language stage works with."""
    rows = [(i, t, lang, "a", "x", 1.0) for i, (t, lang) in enumerate([("the dog", "en"), ("der Hund", "de"), ("a dog", None), ("", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, lang_pred string, score double")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang, r.lang_pred) for r in kept.collect()) == [(0, "en", "x"), (1, "de", "x"), (2, "en", "x")]


def test_texts_without_any_label_stay(spark):
    texts = ["the dog", None, "", " 12 !?", "漢字", "der Hund"]
    rows = [(i, t, None, "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[4], rows[5]]


def test_all_stages(spark, scratch):
    """Texts made up for the test: a copy, a near copy, texts without words, and extra columns named like a stage's own."""
    numbers = [f"{w}{i}" for i in range(40) for w in ("the house number ", "and a garden ")]
    texts = [" ".join(numbers[i : i + 30]) for i in range(0, 50, 10)]
    texts += [texts[0].replace(" ", "  "), texts[1] + " end", "12 34", "", None]
    rows = [(i, t, "en" if i % 2 else None, ("a", "b", None)[i % 3], "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component_id string, size int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    coded = corpus_pipeline.run(spark, scratch)
    taken = {r.doc_id for r in coded.collect()}
    assert taken and taken <= {0, 1, 2, 3, 4}
    assert all(len(r.token_ids) > 100 for r in coded.collect())
    docs.where("false").write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
