"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of
labelled text. A text is cut into phrases, each the longest match that the
sample offers; the language that needs the fewest phrases, weighed by the bits
that name a place in its sample, wins. All automata advance together over many
stretches of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedule_analytics.session import ship_package

UNDETERMINED = "und"
SAMPLE_DOCS = 100
SAMPLE_CHARS = 40_000
STRETCH = 256
BLOCK_BYTES = 2_000_000

_LETTER = regex.compile(r"\p{L}")


def _is_gap() -> np.ndarray:
    """ASCII bytes that are no letters: between words they all count alike."""
    return np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


_GAP = _is_gap()


def word_bytes(text: str) -> np.ndarray:
    """Lower-case UTF-8 bytes with every run of ASCII non-letters as one space."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    gap = _GAP[raw]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return np.where(gap, np.uint8(32), raw)[keep]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the sample's substrings; state 0 starts."""
    step: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for byte in sample:
        new = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in step[at]:
            step[at][byte] = new
            at = link[at]
        if at >= 0:
            to = step[at][byte]
            if longest[to] == longest[at] + 1:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                while at >= 0 and step[at].get(byte) == to:
                    step[at][byte] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return step


@dataclass(frozen=True)
class LanguageModel:
    """A bounded sample of labelled text per language."""

    samples: dict[str, bytes]


class Parser:
    """All languages' automata as one table: row for a state, column for a byte."""

    def __init__(self, model: LanguageModel):
        self.languages = sorted(model.samples)
        if not self.languages:
            return
        texts = [model.samples[lang] for lang in self.languages]
        seen = sorted(set(b"".join(texts)))
        # Column 0: bytes in no sample; last column: behind the end of a text.
        self.column = np.zeros(256, dtype=np.int32)
        self.column[seen] = np.arange(1, len(seen) + 1)
        self.width = len(seen) + 2
        self.bits = np.log2([len(t) + 2 for t in texts])
        self.starts, tables, offset = [], [], 0
        for text in texts:
            step = suffix_automaton(text)
            table = np.full((len(step), self.width), -1, dtype=np.int64)
            for state, to in enumerate(step):
                if to:
                    table[state, self.column[list(to)]] = list(to.values())
            # Where no match goes on, a phrase ends and the next one begins with this byte.
            ends = table < 0
            table = np.where(ends, np.maximum(table[0], 0), table)
            table[:, -1], ends[:, -1] = np.arange(len(step)), False
            tables.append((offset + table) * self.width * 2 + ends)
            self.starts.append(offset * self.width)
            offset += len(step)
        self.table = np.concatenate(tables).astype(np.int32).ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each text (row) in each language (column)."""
        stretches = np.array([-(-len(t) // STRETCH) for t in texts])
        lanes = np.full(stretches.sum() * STRETCH, self.width - 1, dtype=np.int32)
        firsts = np.concatenate(([0], np.cumsum(stretches)))
        for text, first in zip(texts, firsts.tolist()):
            lanes[first * STRETCH : first * STRETCH + len(text)] = self.column[text]
        lanes = np.ascontiguousarray(lanes.reshape(-1, STRETCH).T)
        counts = np.empty((len(texts), len(self.languages)), dtype=np.int64)
        for column, start in enumerate(self.starts):
            state = np.full(lanes.shape[1], start, dtype=np.int32)
            ended = np.ones(lanes.shape[1], dtype=np.int32)
            for line in lanes:
                state += line
                state = self.table.take(state)
                ended += state & 1
                state >>= 1
            counts[:, column] = np.diff(np.concatenate(([0], np.cumsum(ended)))[firsts])
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            cost = self.phrases([word_bytes(texts[i]) for i in known]) * self.bits
            best = cost.argmin(axis=1)
            least = cost.min(axis=1)
            cost[np.arange(len(cost)), best] = np.inf
            second = cost.min(axis=1)
            for i, lang, score in zip(known, best.tolist(), (1 - least / second).tolist()):
                languages[i], scores[i] = self.languages[lang], score
        return languages, scores


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Sample up to ``sample_docs`` labelled texts per language, ``sample_chars`` bytes of each language in all.

    Different texts are picked by a hash of their id. They share the room equally, and what short ones leave
    goes to the longer ones, each of which gives a slice from a place drawn by its hash. Rows without label or
    text are left out; only the sample reaches the driver.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"),
        F.xxhash64(id_col).alias("draw"),
    )
    different = usable.groupBy("lang", "mark").agg(F.min("draw").alias("draw"), F.max(F.char_length("text")).alias("size"))
    order = Window.partitionBy("lang").orderBy("draw", "mark")
    chosen = different.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs)
    found: dict[str, list[tuple[int, int]]] = {}
    for lang, mark, size in chosen.select("lang", "mark", "size").collect():
        found.setdefault(lang, []).append((mark, size))
    slices = [
        (lang, mark, 1 + mark % (size - width + 1), width)
        for lang, texts in found.items()
        for (mark, size), width in zip(texts, _shares([size for _, size in texts], sample_chars))
    ]
    slices = labelled.sparkSession.createDataFrame(slices, "lang string, mark long, first int, width int")
    taken = usable.join(F.broadcast(slices), ["lang", "mark"])
    taken = taken.select("lang", "mark", F.expr("substring(text, first, width)").alias("text")).distinct().collect()
    parts: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(map(tuple, taken)):
        parts.setdefault(lang, []).append(word_bytes(f"{text} ").tobytes())
    # A character can take several bytes, so the room is shared once more.
    return LanguageModel(
        {
            lang: b"".join(p[:width] for p, width in zip(texts, _shares(list(map(len, texts)), sample_chars)))
            for lang, texts in parts.items()
        }
    )


def _shares(sizes: list[int], room: int) -> list[int]:
    """Equal shares of the room, where what small sizes leave goes to the others."""
    shares = [0] * len(sizes)
    for done, i in enumerate(sorted(range(len(sizes)), key=sizes.__getitem__)):
        shares[i] = min(sizes[i], room // (len(sizes) - done))
        room -= shares[i]
    return shares


_PARSERS: dict[int, Parser] = {}


def identify(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: (id_col, lang_pred, score).

    A null text or one without a letter is ``und`` with score 0. The score is
    the share of phrase bits that the best language saves against the second
    best: 0 for a tie, 1 where the model knows one language only. Rows that
    repeat are judged each; other columns are left out.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model.samples)
    kept = df.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(sorted(shared.value.items())))
        if key not in _PARSERS:
            _PARSERS.clear()
            _PARSERS[key] = Parser(LanguageModel(shared.value))
        parser = _PARSERS[key]
        for batch in batches:
            languages, scores, waiting, size = [], [], [], 0
            for text in batch.column(1).to_pylist():
                waiting.append(text)
                size += len(text or "")
                if size >= BLOCK_BYTES:
                    found = parser.predict(waiting)
                    languages, scores, waiting, size = languages + found[0], scores + found[1], [], 0
            found = parser.predict(waiting)
            columns = [batch.column(0), pa.array(languages + found[0]), pa.array(scores + found[1], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score"])

    return kept.mapInArrow(run, f"`{id_col}` {kept.dtypes[0][1]}, lang_pred string, score double")
