"""Count the tokens that a byte-level byte-pair vocabulary gives, without producing token ids.

The count of a pre-token is its number of bytes less the number of merges.  Merges run on a
linked list of symbols with a heap of adjacent pairs: the pair of lowest rank is popped, joined,
and its two new neighbours are pushed.  A word's count is worked out once per task and then
looked up.

The merge table has one entry per merge of the vocabulary (tens of thousands), so it is small
enough to send to every executor.

Defined results: null and empty texts have 0 tokens.  A special token written out in a text
counts as one token, as the tokenizers library reads it by default.  Other columns pass through.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CACHED = 1_000_000
# The split pattern of byte-level vocabularies, as their public tokenizer files define it.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def read_merges(path: str) -> dict:
    """Merge table of a tokenizer file: symbol of each byte, pair -> rank, rank -> joined symbol."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab = spec["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return {
        "bytes": [vocab[c] for c in byte_symbols()],
        "ranks": {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)},
        "joined": [vocab[a + b] for a, b in merges],
        "special": [t["content"] for t in spec.get("added_tokens", [])],
    }


def count_symbols(data: bytes, merges: dict) -> int:
    """Symbols left of ``data`` after all merges."""
    first, rank_of, joined = merges["bytes"], merges["ranks"].get, merges["joined"]
    symbol = [first[b] for b in data]
    n = count = len(symbol)
    heap = [
        rank << 32 | i
        for i, rank in enumerate(map(rank_of, [a << 32 | b for a, b in zip(symbol, symbol[1:])]))
        if rank is not None
    ]
    heapq.heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        top = heapq.heappop(heap)
        i, rank = top & 0xFFFFFFFF, top >> 32
        j = after[i]
        # A pair is stale when one of its symbols has been joined since it was pushed.
        if j >= n or symbol[i] < 0 or rank_of(symbol[i] << 32 | symbol[j]) != rank:
            continue
        new = symbol[i] = joined[rank]
        symbol[j] = -1
        count -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := rank_of(new << 32 | symbol[k])) is not None:
                heapq.heappush(heap, r << 32 | i)
        if (h := before[i]) >= 0 and (r := rank_of(symbol[h] << 32 | new)) is not None:
            heapq.heappush(heap, r << 32 | h)
    return count


class PieceCounts(dict):
    """Token count of each pre-token seen; emptied when full."""

    def __init__(self, merges: dict):
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        n = self[piece] = count_symbols(piece.encode("utf-8", "surrogatepass"), self.merges)
        return n


def text_counter(merges: dict):
    """Function that counts the tokens of one text."""
    pieces = regex.compile(SPLIT).findall
    special = merges["special"]
    cut = re.compile("|".join(map(re.escape, special))).split if special else None
    count_of = PieceCounts(merges).__getitem__

    def count(text: str | None) -> int:
        if not text:
            return 0
        if cut and any(s in text for s in special):
            parts = cut(text)
            return len(parts) - 1 + sum(sum(map(count_of, pieces(p))) for p in parts)
        return sum(map(count_of, pieces(text)))

    return count


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text`` under the byte-level vocabulary in ``tokenizer_path``."""
    merges = spark.sparkContext.broadcast(read_merges(tokenizer_path))

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(merges.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counts(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)."""
    counted = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = counted.withColumn("n_tokens", token_count(docs.sparkSession, F.col("text"), tokenizer_path))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
