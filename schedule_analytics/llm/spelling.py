"""Groups of spelling variants: words one edit apart, and the frequent form that each rare word stands for.

Two words are one edit apart exactly if the common prefix and the common suffix together reach the
longer word's length minus one. Words are laid as rows of padded code-point matrices, from the left for
prefixes and from the right for suffixes, and blocks of rows are compared whole.

Only words that can match share a block: the longer length is cut in three parts, and one edit leaves
two of them equal. The first difference tells the part, so each pair is found in one block only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedule_analytics.operators.pairing import pair_cells
from schedule_analytics.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]"
PARTS = 3
BLOCK_ROWS = 1000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): maximal runs of Latin letters with A-Z in lower case, if long and frequent enough.

    Whole texts count; a null text has no words.
    """
    text = F.translate(F.col(text_col), _UPPER, _UPPER.lower())
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return words.where(F.col("n") >= min_count)


def _candidates(words: DataFrame) -> DataFrame:
    """(key, longer, part, word, n): words with one key agree outside one part of the longer length."""
    length = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    start = F.floor(F.col("longer") * F.col("part") / PARTS).cast("int")
    end = F.floor(F.col("longer") * (F.col("part") + 1) / PARTS).cast("int")
    head = F.substring("word", F.lit(1), start)
    tail = F.substring("word", length - (F.col("longer") - end) + 1, F.col("longer") - end)
    key = F.xxhash64("longer", "part", head, tail)
    return rows.where(start < end).select(key.alias("key"), "longer", "part", "word", "n")


def single_edits(words: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(word, near, near_n) for every two words that are one inserted, deleted or replaced code point apart.

    ``words`` has distinct words with their counts ``n``. Each pair appears in both directions.
    """
    cells = pair_cells(_candidates(words), ["key"], ["word"], block_rows)
    blocks = cells.groupBy("key", "low", "high").agg(
        F.first("longer").alias("longer"),
        F.first("part").alias("part"),
        F.collect_list("word").alias("words"),
        F.collect_list("n").alias("counts"),
        F.collect_list("block").alias("blocks"),
    )
    blocks = blocks.where(F.size("words") > 1).select("longer", "part", F.col("low") < F.col("high"), "words", "counts", "blocks")
    parts, nothing, pairs_at_once = PARTS, 0xFFFFFFFF, 4_000_000

    def matrices(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of each word as a row, padded behind and in front, and the words' lengths."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        left, right = (np.full((len(words), width), nothing, dtype="<u4") for _ in range(2))
        column = np.arange(width)
        left[column < sizes[:, None]] = points
        right[column >= width - sizes[:, None]] = points
        return left, right, sizes

    def compare(longer: int, groups: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of near words among all words of some blocks with one ``longer``."""
        left, right, sizes = matrices([w for g in groups for w in g[2]], longer)
        blocks = np.concatenate([np.asarray(g[4]) for g in groups])
        first, second, part, mixed, at = [], [], [], [], 0
        for g in groups:
            a, b = np.triu_indices(len(g[2]), 1)
            first.append(a + at)
            second.append(b + at)
            part.append(np.full(len(a), g[0]))
            mixed.append(np.full(len(a), g[1]))
            at += len(g[2])
        first, second, part, mixed = (np.concatenate(x) for x in (first, second, part, mixed))
        step = max(1, pairs_at_once // longer)
        for start in range(0, len(first), step):
            a, b, p = (x[start : start + step] for x in (first, second, part))
            prefix = (left[a] == left[b]).argmin(axis=1)
            suffix = (right[a] == right[b])[:, ::-1].argmin(axis=1)
            near = (prefix + suffix >= longer - 1) & (np.maximum(sizes[a], sizes[b]) == longer)
            near &= (prefix >= longer * p // parts) & (prefix < longer * (p + 1) // parts)
            near &= ~mixed[start : start + step] | (blocks[a] != blocks[b])
            yield a[near], b[near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple]] = {}
            for longer, *group in zip(*[c.to_pylist() for c in batch.columns]):
                by_length.setdefault(longer, []).append(group)
            for longer, groups in by_length.items():
                start = pairs = 0
                for end, group in enumerate(groups, start=1):
                    pairs += len(group[2]) ** 2
                    if pairs < pairs_at_once and end < len(groups):
                        continue
                    some = groups[start:end]
                    words = [w for g in some for w in g[2]]
                    counts = [n for g in some for n in g[3]]
                    for a, b in compare(longer, some):
                        x, y = np.concatenate((a, b)).tolist(), np.concatenate((b, a)).tolist()
                        columns = [[words[i] for i in x], [words[i] for i in y], [counts[i] for i in y]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                            names=["word", "near", "near_n"],
                        )
                    start, pairs = end, 0

    return blocks.mapInArrow(run, "word string, near string, near_n long")


def spelling_groups(words: DataFrame, ratio: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for distinct words with their counts ``n``.

    ``form`` is the most frequent near word, of equal ones the first in code-point order, if it is at
    least ``ratio`` times as frequent as the word. ``root`` is the last word on the way from form to form, the
    word itself if it has no form. Words without near words have ``n_near`` 0.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = cut_lineage(words.select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = single_edits(words, block_rows).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    form_n = -F.col("best.order")
    found = cut_lineage(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.form"), form_n.alias("form_n"))).alias("best"),
        ).select("word", "n", "n_near", "best.*")
    )
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    least, most = found.agg(F.min("n"), F.max("n")).first()
    # Each form is ``ratio`` times as frequent as its word, which bounds the way; every round doubles the reach.
    steps = math.floor(math.log(most / least, ratio) + 1e-9) if least else 0
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
