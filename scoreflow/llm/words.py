"""Word tables for tasks that compute something per distinct word and look it up per occurrence.

Natural text repeats its words, so a task that keeps one row per distinct word does the costly
work (merging, hashing, scoring) once and then only indexes arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1_000_000
SLICE_CHARS = 2_000_000


class WordRows(dict):
    """Numbers words in order of first sight and keeps one array row for each.

    ``values`` turns a list of new words into an array with one row per word.  The table is
    emptied between batches once it holds ``limit`` words, so a task's memory stays bounded.
    """

    def __init__(self, values: Callable[[list], np.ndarray], limit: int = MAX_WORDS):
        super().__init__()
        self.values, self.limit = values, limit
        self.new: list = []
        self.rows: np.ndarray | None = None
        self.filled = 0

    def __missing__(self, word):
        n = self[word] = len(self)
        self.new.append(word)
        return n

    def look_up(self, documents: Iterable) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all words of the documents, one after another, and where each one starts.

        A document is any sized collection of words.  Starts have one entry more than there are
        documents.
        """
        if len(self) >= self.limit:
            self.clear()
            self.filled = 0
        parts, ends = [], [0]
        for words in documents:
            parts.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            ends.append(ends[-1] + len(words))
        if self.new or self.rows is None:
            fresh = self.values(self.new)
            need = self.filled + len(fresh)
            if self.rows is None or need > len(self.rows):
                grown = np.empty((max(need * 2, 1024), *fresh.shape[1:]), fresh.dtype)
                if self.filled:
                    grown[: self.filled] = self.rows[: self.filled]
                self.rows = grown
            self.rows[self.filled : need] = fresh
            self.filled, self.new = need, []
        index = np.concatenate(parts) if parts else np.empty(0, np.int64)
        return self.rows[index], np.array(ends)


def slices(texts: Iterable[str | None], size: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of at most ``size`` characters; a longer text stands alone.

    A batch holds a fixed number of rows of any length.  Splitting it by length bounds what a task
    holds for all words of a list.
    """
    part, held = [], 0
    for text in texts:
        length = len(text or "")
        if part and held + length > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += length
    if part:
        yield part


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each document; 0 for documents without words."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def char_ngrams(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters within each word, and the number of its word.

    Every word is wrapped in a start and an end mark; no run crosses a word's end.
    """
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    m = len(codes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.full(m, n, np.uint64)
    for k in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + m]
    inside = owner[:m] == owner[n - 1 :]
    return mix(h[inside]), owner[:m][inside]


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of ``doc_id``, so reruns choose the same.

    Only ids are ranked; the few chosen ones are then looked up where the texts are.
    """
    ids = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).distinct()
    return rows.join(F.broadcast(ids), "doc_id", "left_semi").limit(size)
