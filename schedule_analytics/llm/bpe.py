"""Byte-level BPE encoding and decoding by replaying the merges over a block of words.

A text is split into words by the vocabulary's split pattern. The distinct new
words of a block are laid end to end; an inverted index leads from each token
pair to its positions in all these words. Merges then run once over the whole
block in rank order, and each merge touches only its neighbours. Memory is
bounded by the block, not by the corpus, and no data is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from schedule_analytics.session import ship_package

# White space as Unicode defines it; Python's own \s also takes the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# The same boundaries at white space only: no word of SPLIT crosses one of these runs.
RUNS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

BLOCK_CHARS = 4_000_000
CACHED_RUNS = 500_000

_YES = np.array([True])


class MergeTable:
    """The vocabulary: bytes of each id, and the id that a pair of neighbours merges into."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.merged: dict[int, int] = {}

    def merge(self, left: int, right: int) -> int:
        """Id of the two tokens' joined bytes, or -1."""
        pair = left << 32 | right
        rank = self.merged.get(pair)
        if rank is None:
            rank = self.merged[pair] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def encode_word(self, word: bytes) -> list[int]:
        """One word on its own: merge the leftmost pair of lowest rank until none is left."""
        ids = self.of_byte[list(word)].tolist()
        while len(ids) > 1:
            ranks = [self.merge(a, b) for a, b in zip(ids, ids[1:])]
            best = min((r for r in ranks if r >= 0), default=-1)
            if best < 0:
                break
            at = ranks.index(best)
            ids[at : at + 2] = [best]
        return ids


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Ids of every word, packed as little-endian unsigned 32-bit integers.

    ``token[i]`` is the id of the token that starts at byte i, or -1 between
    words and inside tokens; ``length[i]`` is its length, and ``back[j]`` the
    length of the token that ends at byte j (0 between words). ``index`` leads
    from a rank to the pairs that merge into it and their positions.
    """
    gap = b"\0"
    laid = np.frombuffer(gap + gap.join(words) + gap, dtype=np.uint8)
    gaps = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)))
    token = table.of_byte[laid].astype(np.int64)
    token[gaps] = -1
    length = np.ones(len(token), dtype=np.int64)
    back = (token >= 0).astype(np.int64)

    index: dict[int, list[tuple[np.ndarray, int, int]]] = {}
    queue: list[int] = []
    overtaken: list[np.ndarray] = []

    def note(at: np.ndarray, lefts: np.ndarray, rights: np.ndarray, after: int) -> None:
        """Add the positions of these pairs to the index."""
        pairs = lefts << 32 | rights
        order = pairs.argsort(kind="stable")
        at, pairs = at[order], pairs[order]
        cuts = np.flatnonzero(np.concatenate((_YES, pairs[1:] != pairs[:-1])))
        bounds = [*cuts.tolist(), len(at)]
        for pair, start, end in zip(pairs[cuts].tolist(), bounds, bounds[1:]):
            rank = table.merged.get(pair)
            if rank is None:
                rank = table.merge(pair >> 32, pair & 0xFFFFFFFF)
            if rank < 0:
                continue
            if rank <= after:
                overtaken.append(at[start:end])
            if rank not in index:
                index[rank] = []
                heappush(queue, rank)
            index[rank].append((at[start:end], pair >> 32, pair & 0xFFFFFFFF))

    starts = np.flatnonzero((token[:-1] >= 0) & (token[1:] >= 0))
    note(starts, token[starts], token[starts + 1], -1)
    while queue:
        rank = heappop(queue)
        live = []
        for at, left, right in index.pop(rank):
            at = at[token[at] == left]
            live.append(at[token[at + length[at]] == right])
        at = live[0] if len(live) == 1 else np.concatenate(live)
        if not len(at):
            continue
        at.sort()
        at = at[np.concatenate((_YES, at[1:] != at[:-1]))]
        follow = at + length[at]
        if len(at) > 1 and (chained := at[1:] == follow[:-1]).any():
            # Neighbouring pairs share a token, as in "aaa": merge every other one, from the left.
            place = np.arange(len(at))
            head = np.maximum.accumulate(np.where(np.concatenate(([False], chained)), 0, place))
            at, follow = at[(place - head) % 2 == 0], follow[(place - head) % 2 == 0]
        size = length[at] + length[follow]
        end = at + size
        token[follow], token[at], length[at], back[end - 1] = -1, rank, size, size
        before = at - back[at - 1]
        after, ahead = token[end] >= 0, before < at
        note(
            np.concatenate((at[after], before[ahead])),
            np.concatenate((token[at[after]], token[before[ahead]])),
            np.concatenate((token[end[after]], token[at[ahead]])),
            rank,
        )

    kept = token >= 0
    cuts = (np.cumsum(kept)[gaps] * 4).tolist()
    packed = token[kept].astype("<u4").tobytes()
    ids = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
    # A merge that enables one of lower rank may come late for its own word: such words go one by one.
    for w in set((np.searchsorted(gaps, np.concatenate(overtaken)) - 1).tolist()) if overtaken else ():
        ids[w] = np.array(table.encode_word(words[w]), dtype="<u4").tobytes()
    return ids


class Encoder:
    """Encodes texts block by block; keeps the ids of the runs seen so far, up to a bound."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, bytes] = {}

    def learn(self, runs: set[str]) -> None:
        known, ranks = self.known, self.table.ranks
        split = {r: SPLIT.findall(r) for r in runs if not (r.isalpha() or r[0] == " " and r[1:].isalpha())}
        words = list(runs.difference(split).union(*split.values()).difference(known))
        encoded = [w.encode() for w in words]
        known.update((w, ranks[b].to_bytes(4, "little")) for w, b in zip(words, encoded) if b in ranks)
        rest = [b for b in encoded if b not in ranks]
        if rest:
            known.update(zip([w for w in words if w not in known], replay_merges(rest, self.table)))
        known.update((run, b"".join([known[w] for w in parts])) for run, parts in split.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        runs = [RUNS.findall(t) for t in texts]
        if len(self.known) > CACHED_RUNS:
            self.known.clear()
        new = set().union(*runs).difference(self.known)
        if new:
            self.learn(new)
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, r)), dtype="<u4") for r in runs]


class Decoder:
    def __init__(self, table: MergeTable):
        self.tokens = table.tokens

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_TABLES: dict[int, tuple[MergeTable, Encoder]] = {}


def _codec(shared) -> tuple[MergeTable, Encoder]:
    """One table and encoder for all tasks of a Python worker."""
    if hash(shared.value) not in _TABLES:
        _TABLES.clear()
        table = MergeTable(shared.value)
        _TABLES[hash(shared.value)] = table, Encoder(table)
    return _TABLES[hash(shared.value)]


def _blocks(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` characters; a longer text is a range of its own."""
    start = size = 0
    for row, n in enumerate(pc.binary_length(column).to_pylist()):
        if size and size + (n or 0) > limit:
            yield start, row
            start, size = row, 0
        size += n or 0
    if start < len(column):
        yield start, len(column)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts).astype(np.int32))


def _share(df: DataFrame, rank_file: str):
    """The rank file's bytes for the workers; a vocabulary's size does not depend on the corpus."""
    ship_package(df.sparkSession)
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(
    df: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every whole text: (id_col, token_ids array<int>).

    ``rank_file`` holds one base64 token and its rank per line. A null or empty
    text has no tokens. Rows that repeat are encoded each; other columns are
    left out. With ``decoded``, a third column holds the bytes that the ids
    decode to, made in the same pass.
    """
    shared = _share(df, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, encoder = _codec(shared)
        decoder = Decoder(table)
        for batch in batches:
            for start, end in _blocks(batch.column(1), BLOCK_CHARS):
                part = batch.slice(start, end - start)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                columns = [part.column(0), _lists(ids)]
                if decoded:
                    columns.append(pa.array([decoder.decode(i) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kept = df.select(id_col, text_col)
    names = [id_col, "token_ids"] + ["decoded"] * decoded
    schema = f"`{id_col}` {kept.dtypes[0][1]}, token_ids array<int>" + ", decoded binary" * decoded
    return kept.mapInArrow(run, schema)


def decode(df: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Bytes that each row's token ids stand for: (id_col, decoded binary); null ids give no bytes.

    An id outside the vocabulary, or a null id, is an error.
    """
    shared = _share(df, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _codec(shared)[0].tokens
        for batch in batches:
            texts = [b"".join([tokens[i] for i in ids or ()]) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=[id_col, "decoded"])

    kept = df.select(id_col, ids_col)
    return kept.mapInArrow(run, f"`{id_col}` {kept.dtypes[0][1]}, decoded binary")
