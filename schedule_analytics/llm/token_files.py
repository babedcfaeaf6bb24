"""Token files: ids of a corpus in id order, compressed with an asymmetric numeral system (Duda, 2013).

A segment holds the tokens of consecutive documents and one frequency table,
shared by its blocks. Every block deals its tokens in turn to interleaved lanes
and can be decoded alone; it carries a checksum, and checkpoints of all lanes
from which decoding can start in parallel. Segments are rows of Parquet files,
so any store that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedule_analytics.llm.bpe import _blocks
from schedule_analytics.llm.word_cache import WordCache
from schedule_analytics.session import ship_package

LANES = 32
STEPS = 1024
CHECKPOINT_STEPS = 256
SEGMENT_TOKENS = 2_000_000
BLOCK_CHARS = 8_000_000
PRECISION = 20

_U = np.uint64
_LEAST = _U(1 << 31)
_WORD = _U(32)
_SLOT = _U((1 << PRECISION) - 1)

SEGMENT_SCHEMA = (
    "part int, segment int, doc_ids array<bigint>, lengths array<int>, symbols binary, frequencies binary, "
    "states binary, offsets binary, words binary, checksums array<bigint>"
)


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in use and their frequencies, scaled to a sum of 2 ** PRECISION with none at 0."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    scaled = np.maximum(1, counts[symbols] * (1 << PRECISION) // len(tokens))
    excess = int(scaled.sum()) - (1 << PRECISION)
    while excess > 0:
        # Rounding up rare symbols took too much: the frequent ones give it back.
        spare = scaled - 1
        take = np.minimum(spare, -(-spare * excess // spare.sum()))
        take -= np.maximum(0, np.cumsum(take) - excess).clip(max=take)
        scaled -= take
        excess = int(scaled.sum()) - (1 << PRECISION)
    scaled[scaled.argmax()] -= excess
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_segment(tokens: np.ndarray) -> dict[str, object]:
    """Compress a non-empty array of ids; one column of the working arrays is one lane of one block."""
    symbols, frequencies = frequency_table(tokens)
    starts = np.concatenate(([0], np.cumsum(frequencies)[:-1])).astype(_U)
    size = LANES * STEPS
    blocks = -(-len(tokens) // size)
    padded = np.full(blocks * size, symbols[frequencies.argmax()], dtype=np.int32)
    padded[: len(tokens)] = tokens
    place = np.zeros(int(symbols[-1]) + 1, dtype=np.int32)
    place[symbols] = np.arange(len(symbols))
    places = place[padded].reshape(blocks, STEPS, LANES).transpose(1, 0, 2).reshape(STEPS, -1)

    state = np.full(blocks * LANES, _LEAST, dtype=_U)
    words = np.zeros((STEPS, blocks * LANES), dtype="<u4")
    used = np.zeros((STEPS, blocks * LANES), dtype=bool)
    saved = []
    wide = frequencies.astype(_U)
    for step in range(STEPS - 1, -1, -1):
        f, start = wide[places[step]], starts[places[step]]
        full = state >= f << _U(63 - PRECISION)
        words[step] = state & _U(0xFFFFFFFF)
        used[step] = full
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << _U(PRECISION)) + (state - whole * f) + start
        if step % CHECKPOINT_STEPS == 0:
            saved.append(state)
    # A lane reads its words forwards; each checkpoint knows the first word it needs.
    by_lane = used.T
    needed = by_lane.reshape(-1, STEPS // CHECKPOINT_STEPS, CHECKPOINT_STEPS).sum(axis=2)
    offsets = np.concatenate(([0], np.cumsum(needed)[:-1]))
    return {
        "symbols": symbols.tobytes(),
        "frequencies": frequencies.tobytes(),
        "states": np.stack(saved[::-1], axis=1).astype("<u8").tobytes(),
        "offsets": offsets.astype("<u4").tobytes(),
        "words": words.T[by_lane].tobytes(),
        "checksums": [zlib.crc32(tokens[i : i + size].astype("<u4").tobytes()) for i in range(0, len(tokens), size)],
    }


def decode_segment(segment: dict[str, object], n_tokens: int) -> np.ndarray:
    """Ids of a segment; all checkpoints of all lanes advance together. A wrong checksum is an error."""
    symbols = np.frombuffer(segment["symbols"], dtype="<u4")
    frequencies = np.frombuffer(segment["frequencies"], dtype="<u4").astype(_U)
    starts = np.concatenate((np.zeros(1, dtype=_U), np.cumsum(frequencies)[:-1]))
    of_slot = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies.astype(np.int64))
    state = np.frombuffer(segment["states"], dtype="<u8").astype(_U)
    at = np.frombuffer(segment["offsets"], dtype="<u4").astype(np.int64)
    words = np.concatenate((np.frombuffer(segment["words"], dtype="<u4"), [0])).astype(_U)
    out = np.empty((CHECKPOINT_STEPS, len(state)), dtype=np.int32)
    for step in range(CHECKPOINT_STEPS):
        slot = state & _SLOT
        place = of_slot[slot]
        out[step] = place
        state = frequencies[place] * (state >> _U(PRECISION)) + slot - starts[place]
        low = state < _LEAST
        state = np.where(low, state << _WORD | words[at], state)
        at += low
    places = out.reshape(CHECKPOINT_STEPS, -1, LANES, STEPS // CHECKPOINT_STEPS).transpose(1, 3, 0, 2).ravel()
    tokens = symbols[places[:n_tokens]]
    size = LANES * STEPS
    for block, checksum in enumerate(segment["checksums"]):
        if zlib.crc32(tokens[block * size : (block + 1) * size].tobytes()) != checksum:
            raise ValueError(f"block {block} of a token segment is damaged")
    return tokens


def write_tokens(
    df: DataFrame,
    path: str,
    tokenizer: Callable[[], Callable[[pa.Array], list[np.ndarray]]],
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of all texts to ``path`` in ascending order of ``id_col``, ``end_id`` behind each text.

    ``tokenizer`` makes, on a worker, the function from an Arrow array of texts to arrays of ids.
    A null text counts as empty. Rows with equal ids stand next to each other.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, segment = tokenizer(), None, 0
        ids: list[int] = []
        parts: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "doc_ids": ids, "lengths": [len(p) for p in parts]}
            return pa.RecordBatch.from_pylist([row | encode_segment(np.concatenate(parts))], schema=schema)

        for batch in batches:
            for start, end in _blocks(batch.column(1), BLOCK_CHARS):
                rows = batch.slice(start, end - start)
                part = rows.column(2)[0].as_py()
                tokens = encode(rows.column(1).fill_null(""))
                for doc_id, found in zip(rows.column(0).to_pylist(), tokens):
                    ids.append(doc_id)
                    parts.append(np.append(found, end_id).astype(np.int32))
                    size += len(parts[-1])
                    if size >= SEGMENT_TOKENS:
                        yield flush()
                        segment, ids, parts, size = segment + 1, [], [], 0
        if ids:
            yield flush()

    strings, numbers = pa.binary(), pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", numbers), ("lengths", pa.list_(pa.int32()))]
        + [(n, strings) for n in ("symbols", "frequencies", "states", "offsets", "words")]
        + [("checksums", numbers)]
    )
    ordered = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, "id").sortWithinPartitions("id")
    ordered.select("id", "text", F.spark_partition_id()).mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: (doc_id, start, ids).

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included;
    ``start`` counts the ids of all documents before.
    """
    ship_package(spark)
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = segments.select(
        "part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the written order, whatever the number of documents.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("segment")), F.lit(0))
    starts = sizes.select("part", "segment", inside.alias("inside")).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("inside") + F.col("part_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ends = np.cumsum(row["lengths"])
                tokens = decode_segment(row, int(ends[-1]))
                firsts = ends - row["lengths"]
                for a in range(0, len(ends), 2000):
                    cuts = zip(firsts[a : a + 2000].tolist(), ends[a : a + 2000].tolist())
                    columns = [
                        pa.array(row["doc_ids"][a : a + 2000], pa.int64()),
                        pa.array(firsts[a : a + 2000] + row["start"], pa.int64()),
                        pa.array([tokens[x:y].tobytes() for x, y in cuts], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    return segments.join(starts, ["part", "segment"]).mapInArrow(run, "doc_id long, start long, ids binary")


_WORD_IDS: dict[str, WordCache] = {}
CACHED_WORDS = 300_000
_ENDS = string.punctuation.replace("'", "")
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write bytes that are no visible Latin-1 characters as characters from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def library_tokenizer(definition: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """Encoder of a tokenizers-library definition (its JSON text) that drops white space between words.

    Arrow finds the different words of a block; each new one is encoded once.
    """
    # Spark runs a task per core already; more threads would only take turns.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    model = library.model

    def encode_word(word: str) -> bytes:
        """Ids of a word; letters and the punctuation behind them are looked up apart."""
        plain = _LETTERS.match(word)
        stem = plain[0] if plain else ""
        if stem == word:
            # Words of Western letters need no more than lower case before the merges.
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_SIGNS)
            return array("I", [t.id for t in model.tokenize(word)]).tobytes()
        if stem and not word[len(stem) :].strip(_ENDS):
            return cache.look_up(stem) + cache.look_up(word[len(stem) :])
        return array("I", library.encode(word, add_special_tokens=False).ids).tobytes()

    if definition not in _WORD_IDS:
        _WORD_IDS[definition] = WordCache(CACHED_WORDS, encode_word)
    cache = _WORD_IDS[definition]

    def encode(texts: pa.Array) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        words, places = found.dictionary.to_numpy(zero_copy_only=False), found.indices.to_numpy()
        cache.make_room()
        ids = list(map(cache.words.get, words))
        for i, known in enumerate(ids):
            if known is None:
                ids[i] = cache.look_up(words[i])
        sizes = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids)) // 4
        # Every word's ids lie end to end once; the texts pick them from there.
        first, laid = np.cumsum(sizes, dtype=np.int32) - sizes, np.frombuffer(b"".join(ids), dtype="<u4")
        used = sizes[places]
        ends = np.cumsum(used, dtype=np.int32)
        tokens = np.repeat(first[places] - ends + used, used)
        tokens += np.arange(len(tokens), dtype=np.int32)
        tokens = laid[tokens]
        bounds = np.concatenate(([0], ends))[np.cumsum(np.concatenate(([0], pc.list_value_length(split))))]
        return [tokens[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    return encode
