"""Write documents as entropy-coded token ids, and read them back.

Token ids are packed with a range asymmetric numeral system (rANS).  One frequency table, counted
over all documents, serves all blocks.  A block holds whole documents, about a million ids, and
decodes on its own, so blocks are read in parallel.  Within a block, many coders are interleaved
(id i belongs to coder i modulo the number of coders), and a checkpoint of their states every few
hundred steps lets a reader start in the middle.  A checksum guards each block.

A token file is a folder with two Parquet tables: ``table`` (id, frequency) and ``blocks`` (one
row per block: part, start in its part, ids of its documents, their lengths, and the packed data).
Documents are in ascending ``doc_id`` order across parts and blocks.

Defined results: null and empty texts hold the end id only.  Repeated rows are kept, side by side.
An empty table gives an empty file.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.llm.token_counts import byte_symbols
from scoreflow.session import fresh_dir

BLOCK_IDS = 1 << 20
LANES = 1024
STEPS_PER_CHECKPOINT = 256
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
MAX_CACHED = 1_000_000
HEADER = "<4sIIIQ"  # mark, coders, steps per checkpoint, crc32 of the ids, ids
MARK = b"rANS"
DAMAGED = "a block of token ids is damaged: its content does not match its checksum"
# Latin letters, then perhaps marks other than an apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]+)?").fullmatch


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**SCALE_BITS, with at least 1 for every id that occurs."""
    total, room = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    seen = counts > 0
    freq = np.where(seen, np.maximum(1, counts * (room / total)), 0).astype(np.int64)
    excess = int(freq.sum()) - room
    # Settle the rounding on the largest frequencies, where it costs least.
    for i in np.argsort(-freq, kind="stable"):
        if excess <= 0:
            break
        cut = min(excess, int(freq[i]) // 2)
        freq[i] -= cut
        excess -= cut
    freq[np.argmax(freq)] -= min(excess, 0)
    return freq


def pack(ids: np.ndarray, freq: np.ndarray) -> bytes:
    """One block: header, checkpoints (place in the stream, coder states), stream of 32-bit words."""
    n = len(ids)
    lanes = max(1, min(LANES, n // 64))
    steps = -(-n // lanes)
    filled = np.full(steps * lanes, np.argmax(freq), np.int64)
    filled[:n] = ids
    symbols = filled.reshape(steps, lanes)
    first = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    freq = freq.astype(np.uint64)
    bits, half = np.uint64(SCALE_BITS), np.uint64(32)
    state = np.full(lanes, LOW, np.uint64)
    words, written, checkpoints = [], 0, []
    for t in range(steps - 1, -1, -1):  # last id first, as decoding runs the other way
        f = freq[symbols[t]]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        if full.any():
            out = (state[full] & np.uint64(0xFFFFFFFF)).astype("<u4")
            words.append(out)
            written += len(out)
            state = np.where(full, state >> half, state)
        over = state // f
        state = (over << bits) + (state - over * f) + first[symbols[t]]
        if t % STEPS_PER_CHECKPOINT == 0:
            checkpoints.append((written, state))
    head = struct.pack(HEADER, MARK, lanes, STEPS_PER_CHECKPOINT, zlib.crc32(ids.astype("<u4").tobytes()), n)
    saved = b"".join(struct.pack("<Q", written - at) + s.astype("<u8").tobytes() for at, s in reversed(checkpoints))
    return head + saved + b"".join(w.tobytes() for w in reversed(words))


class Unpacker:
    """Decodes blocks that were packed with one frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq)), freq)

    def ids(self, data: bytes, checkpoint: int = 0) -> np.ndarray:
        """All ids from the given checkpoint on; the whole block is checked against its checksum."""
        mark, lanes, every, crc, n = struct.unpack_from(HEADER, data)
        if mark != MARK:
            raise ValueError("not a block of token ids")
        steps = -(-n // lanes)
        size, saved = 8 + 8 * lanes, -(-steps // every)
        at = struct.calcsize(HEADER) + checkpoint * size
        place = struct.unpack_from("<Q", data, at)[0]
        state = np.frombuffer(data, "<u8", lanes, at + 8).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=struct.calcsize(HEADER) + saved * size).astype(np.uint64)
        out = np.empty((steps - checkpoint * every, lanes), np.int64)
        bits, slots = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for t in range(len(out)):
            slot = state & slots
            s = out[t] = self.symbol[slot]
            state = self.freq[s] * (state >> bits) + slot - self.first[s]
            low = np.flatnonzero(state < LOW)
            if place + len(low) > len(words):
                raise ValueError(DAMAGED)
            if len(low):
                state[low] = state[low] << np.uint64(32) | words[place : place + len(low)]
                place += len(low)
        ids = out.reshape(-1)[: n - checkpoint * every * lanes]
        if checkpoint == 0 and zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError(DAMAGED)
        return ids


class WordIds(dict):
    """Ids of words as bytes, each worked out when it is first looked up.

    Plain words go straight to the tokenizer's model, without the marks that follow them.
    """

    def __init__(self, encode: Callable[[str], bytes], model, shortcut: bool):
        self.encode, self.model, self.shortcut = encode, model, shortcut
        self.symbols, self.marks = byte_symbols(), {}

    def stem(self, word: bytes) -> bytes:
        """Ids of a word in lower case that has letters only."""
        text = word.decode()
        tokens = self.model.tokenize(text if text.isascii() else "".join([self.symbols[b] for b in word]))
        return array("I", [t.id for t in tokens]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if self.shortcut and word.isalpha():  # ASCII letters
            lower = word.lower()
            ids = self.stem(word) if lower == word else self[lower]
        elif self.shortcut and (match := PLAIN_WORD(text := word.decode("utf-8", "surrogatepass"))):
            letters, tail = match[1].lower().encode(), match[2]
            if tail and tail not in self.marks:
                self.marks[tail] = self.encode(tail)
            ids = (self.stem(letters) if letters == word else self[letters]) + (self.marks[tail] if tail else b"")
        else:
            ids = self.encode(word.decode("utf-8", "surrogatepass"))
        self[word] = ids
        return ids


def text_encoder(spec: str, end_id: int):
    """Function from a list of texts to the ids of each, as little-endian 32-bit integers.

    When the tokenizer drops white space, a text's ids are those of its words one after another,
    and each word is encoded once.  When it also splits words from marks and ignores case, plain
    words go straight to its model.  Both are tried out on a few words first.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    end = np.array([end_id], "<u4").tobytes()
    whole, *words = encode(["one Two,\n\t 3 's", "one", "Two,", "3", "'s"])
    if whole != b"".join(words):
        return lambda texts: [ids + end for ids in encode([t or "" for t in texts])]

    def known_words(shortcut: bool) -> WordIds:
        return WordIds(lambda word: encode([word])[0], tokenizer.model, shortcut)

    probes = ["Éducation,", "words***", "THAT!!", "größer.", "token"]
    tried = known_words(True)
    known = known_words(sys.byteorder == "little" and [tried[w.encode()] for w in probes] == encode(probes))

    def by_word(texts: list[str | None]) -> list[bytes]:
        if len(known) > MAX_CACHED:
            known.clear()
        return [b"".join(map(known.__getitem__, (t or "").encode("utf-8", "surrogatepass").split())) + end for t in texts]

    return by_word


def _tokenize(docs: DataFrame, spec, end_id: int) -> DataFrame:
    """Blocks of plain ids in ascending doc_id order: part, start in the part, doc_ids, lengths, ids."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, start = text_encoder(spec.value, end_id), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pd.DataFrame:
            lengths = [len(b) // 4 for b in held]
            return pd.DataFrame({"part": [part], "start": [start], "doc_ids": [doc_ids], "lengths": [lengths], "ids": [b"".join(held)]})

        for frame in frames:
            for at in range(0, len(frame), 500):
                some = frame.iloc[at : at + 500]
                for doc_id, ids in zip(some["doc_id"].tolist(), encode(some["text"].tolist())):
                    doc_ids.append(doc_id)
                    held.append(ids)
                    size += len(ids) // 4
                    if size >= BLOCK_IDS:
                        yield block()
                        start, doc_ids, held, size = start + size, [], [], 0
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInPandas(run, "part int, start long, doc_ids array<long>, lengths array<long>, ids binary")


def id_counts(blocks: DataFrame) -> DataFrame:
    """(id, n) over all blocks of plain ids; one row per id and task is shuffled."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            for data in frame["ids"]:
                n = np.bincount(np.frombuffer(data, "<u4"), minlength=len(total))
                n[: len(total)] += total
                total = n
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    return blocks.select("ids").mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` to each document, and write a token file to ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    plain = fresh_dir(spark, "plain-ids")
    _tokenize(docs, spec, end_id).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.parquet(plain)
    counted = id_counts(blocks).toPandas()  # at most one row per id of the vocabulary
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    freq = scaled_frequencies(counts)
    table = pd.DataFrame({"id": np.arange(len(freq)), "frequency": freq})
    spark.createDataFrame(table, "id long, frequency long").coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(freq)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(len(frame)):
                row = frame.iloc[i : i + 1]
                data = pack(np.frombuffer(row["ids"].iloc[0], "<u4"), shared.value)
                yield row.drop(columns="ids").assign(data=[data])

    schema = "part int, start long, doc_ids array<long>, lengths array<long>, data binary"
    blocks.mapInPandas(run, schema).write.parquet(f"{path}/blocks")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{path}/table").toPandas().sort_values("id")
    freq = spark.sparkContext.broadcast(table["frequency"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per part: the ids in all parts before it.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = Unpacker(freq.value)
        for frame in frames:
            for row in frame.itertuples():
                ids = unpacker.ids(row.data).astype("<u4").tobytes()
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                for at in range(0, len(lengths), 500):
                    to = slice(at, at + 500)
                    yield pd.DataFrame({
                        "doc_id": np.asarray(row.doc_ids, np.int64)[to],
                        "start": (row.start + row.offset + ends - lengths)[to],
                        "n_tokens": lengths[to],
                        "ids": [ids[4 * (e - n) : 4 * e] for e, n in zip(ends[to], lengths[to])],
                    })

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return blocks.join(offsets, "part").mapInPandas(run, schema)
