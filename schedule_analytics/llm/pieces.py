"""Encoding and decoding with a SentencePiece model of the merge type, by backtracking over whole pieces.

A row of pieces is what the merges give exactly if every two neighbours are: when
their joined text is merged anew, the same two pieces must come out. So the
encoder takes the longest piece at each place (Aho-Corasick), checks it against the
piece before, tries shorter ones, and steps back where none fits. A bitfield
remembers places from which no way led on, so no place is tried twice.
"""

from __future__ import annotations

import codecs
import re
import string
from array import array
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from schedule_analytics.llm.bpe import _blocks, _lists
from schedule_analytics.llm.word_cache import WordCache
from schedule_analytics.session import ship_package

SPACE = "▁"
# Texts fall into words where no piece can reach across: before a run of spaces and at line ends.
WORDS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
BLOCK_CHARS = 4_000_000
CACHED_WORDS = 300_000
ENDS = string.punctuation


def _each_byte_replaced(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte-replaced", _each_byte_replaced)


class PieceTable:
    """Pieces of a model with the order in which they merge."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        self.end_id = library.eos_id()
        self.unknown_id = library.unk_id()
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self.bytes_of: list[bytes] = []
        self.of_byte: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        scores = []
        for i, name in enumerate(names):
            scores.append(library.get_score(i))
            if library.is_byte(i):
                self.of_byte[int(name[3:5], 16)] = i
                self.bytes_of.append(bytes([int(name[3:5], 16)]))
            elif library.is_control(i) or library.is_unused(i):
                self.bytes_of.append(b"")
            elif i == self.unknown_id:
                self.bytes_of.append(" ⁇ ".encode())
            else:
                self.ids[name] = i
                self.bytes_of.append(name.replace(SPACE, " ").encode())
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of this model reaches across words")
        self.pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.rank = {piece: -scores[i] for piece, i in self.ids.items()}
        # Pieces of equal score merge by place, which no check of neighbours can see.
        shared = Counter(self.rank[p] for p in self.ids if len(p) > 1)
        tied = sorted(p for p in self.ids if len(p) > 1 and shared[self.rank[p]] > 1)
        self.tied = re.compile("|".join(map(re.escape, tied)) or r"(?!)")
        self.automaton = ahocorasick.Automaton()
        made = {piece for piece in self.ids if self.merge(piece) == [piece]}
        for piece in made:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in made), "") for p in made}
        self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbours, those of the best piece first and from the left, until none is left to join."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        rank = self.rank
        queue = [(rank[text[i : i + 2]], i, text[i : i + 2]) for i in range(len(text) - 1) if text[i : i + 2] in rank]
        heapify(queue)
        while queue:
            _, left, joined = heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < len(parts) and (pair := parts[a] + parts[b]) in rank:
                    heappush(queue, (rank[pair], a, pair))
        return [p for p in parts if p is not None]

    def fit(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces again."""
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        fits = self.fits[left, right] = self.merge(left + right) == [left, right]
        return fits

    def encode_known(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces."""
        if self.tied.search(text):
            return self.merge(text)
        longest, fits, shorter = self.automaton.iter_long, self.fits, self.shorter
        dead = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        at, last = 0, ""
        # While every longest piece fits, one search yields them all.
        matches = longest(text)
        piece = greedy = next(matches)[1]
        while True:
            while piece:
                end = at + len(piece)
                if not dead[end >> 3] >> (end & 7) & 1:
                    fit = fits.get((last, piece)) if last else True
                    if self.fit(last, piece) if fit is None else fit:
                        break
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                if end == len(text):
                    return pieces
                if piece is not greedy:
                    matches = longest(text, end)
                at, last = end, piece
                piece = greedy = next(matches)[1]
            else:
                dead[at >> 3] |= 1 << (at & 7)
                tried = pieces.pop()
                at -= len(tried)
                last = pieces[-1] if pieces else ""
                piece, greedy = shorter[tried], None

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; a character that is no piece becomes its bytes and joins with nothing."""
        if self.ids.keys() >= set(word):
            return [self.ids[p] for p in self.encode_known(word)]
        ids: list[int] = []
        for known, part in groupby(word, self.ids.__contains__):
            if known:
                ids += [self.ids[p] for p in self.encode_known("".join(part))]
            elif self.of_byte:
                ids += [self.of_byte[b] for b in "".join(part).encode()]
            else:
                ids.append(self.unknown_id)
        return ids


class Encoder:
    """Encodes texts; each new word once, while it stays in use."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.known = WordCache(CACHED_WORDS, self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """Ids of a word; punctuation behind it is looked up apart where no piece can hold both."""
        stem = word.rstrip(ENDS)
        if 0 < len(stem) < len(word) and word[len(stem) - 1 : len(stem) + 1] not in self.table.pairs:
            return self.known.look_up(stem) + self.known.look_up(word[len(stem) :])
        return array("I", self.table.encode_word(word)).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, the end id last."""
        marked = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.known.make_room()
        self.known.fill(marked)
        ids, end = self.known.words.__getitem__, self.table.end_id.to_bytes(4, "little")
        return [np.frombuffer(b"".join(map(ids, words)) + end, dtype="<u4") for words in marked]


def decode_ids(table: PieceTable, ids: list[int]) -> str:
    """The text of some ids, without the space that encoding puts in front; broken bytes become U+FFFD."""
    text = b"".join(map(table.bytes_of.__getitem__, ids)).decode("utf-8", "each-byte-replaced")
    first = next((i for i in ids if table.bytes_of[i]), None)
    return text[1:] if first in table.spaced else text


_ENCODERS: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One table and encoder for all tasks of a Python worker."""
    key = hash(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(PieceTable(shared.value))
    return _ENCODERS[key]


def _share(df: DataFrame, model_file: str):
    """The model's bytes for the workers; a vocabulary's size does not depend on the corpus."""
    ship_package(df.sparkSession)
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(
    df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Piece ids of every whole text, the end id last: (id_col, piece_ids array<int>).

    The model must be of the merge type, keep all spaces and change no characters.
    A null or empty text has only the end id. Rows that repeat are encoded each;
    other columns are left out. With ``decoded``, a third column holds the text
    that the ids decode to, made in the same pass.
    """
    shared = _share(df, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for start, end in _blocks(batch.column(1), BLOCK_CHARS):
                part = batch.slice(start, end - start)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                columns = [part.column(0), _lists(ids)]
                if decoded:
                    columns.append(pa.array([decode_ids(encoder.table, i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kept = df.select(id_col, text_col)
    names = [id_col, "piece_ids"] + ["decoded"] * decoded
    schema = f"`{id_col}` {kept.dtypes[0][1]}, piece_ids array<int>" + ", decoded string" * decoded
    return kept.mapInArrow(run, schema)


def decode(df: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """The text that each row's ids stand for: (id_col, decoded); null ids give an empty text.

    An id outside the vocabulary, or a null id, is an error.
    """
    shared = _share(df, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _encoder(shared).table
        for batch in batches:
            texts = [decode_ids(table, ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "decoded"])

    kept = df.select(id_col, ids_col)
    return kept.mapInArrow(run, f"`{id_col}` {kept.dtypes[0][1]}, decoded string")
