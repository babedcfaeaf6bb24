"""Piece encoding and decoding against the sentencepiece library."""

import os
import random

from sentencepiece import SentencePieceProcessor

from schedule_analytics.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_odd_texts_get_the_librarys_ids(spark):
    rnd = random.Random(3)
    letters = "aaaabcdeAB    \n\t\r'sltre.,!?0123 éßñ▁\x1c\x85́漢字Σ😀thing"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * n for n in range(60)] + [" " * n + "x" for n in range(60)]
    texts += ["</s><s> <0x0A>", "\0", "the " * 50_000, "thethe" * 3000, "▁", " "]
    rows = [(i, t, "clash", [1]) for i, t in enumerate(texts)] + [(-1, None, None, None), (5, texts[5], "again", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string, piece_ids array<int>")
    library = SentencePieceProcessor(model_file=MODEL)
    out = pieces.encode(df, MODEL, decoded=True).collect()
    assert len(out) == len(rows)
    for row in out:
        ids = library.encode(texts[row.doc_id] if row.doc_id >= 0 else "", add_eos=True)
        assert row.piece_ids == ids and row.decoded == library.decode(ids)


def test_any_ids_decode_as_in_the_library(spark):
    rnd = random.Random(5)
    lists = [[rnd.choice([rnd.randint(3, 260), rnd.randint(0, 31_999)]) for _ in range(rnd.randint(0, 8))] for _ in range(2000)]
    lists = [[i for i in ids if i not in (1, 2)] for ids in lists] + [[2], [1, 300, 2]]
    df = spark.createDataFrame([*enumerate(lists), (-1, None)], "doc_id long, piece_ids array<int>")
    library = SentencePieceProcessor(model_file=MODEL)
    for row in pieces.decode(df, MODEL).collect():
        assert row.decoded == (library.decode(lists[row.doc_id]) if row.doc_id >= 0 else "")


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode(df, MODEL, decoded=True).collect() == []


def test_the_encoder_steps_back_from_dead_ends():
    table = pieces.PieceTable(open(MODEL, "rb").read())
    rnd = random.Random(7)
    words = ["".join(rnd.choice("etaoinshr") for _ in range(rnd.randint(1, 40))) for _ in range(3000)]
    assert all(table.encode_known(w) == table.merge(w) for w in words)
