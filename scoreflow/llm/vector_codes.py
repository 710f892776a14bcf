"""Compress vectors to one byte per part with learned codebooks.

A vector's components are scaled to integers and cut into equal parts.  Every part position has a
codebook of typical parts, and a vector is kept as the numbers of its nearest entries.  Codebooks
start as the parts of the first vectors.  Each round assigns all parts and moves every entry to the
mean of its parts, rounded down; an entry without parts stays.  Sums are made per task, so a round
brings one number per codebook component to the driver, however many vectors there are.

The nearest entry is found by equal-average search.  Entries are sorted by the sum of their
components.  From a part's own sum the search goes outward on both sides, and a side ends where the
squared gap between the sums, divided by the part's length, exceeds the best distance so far: no
entry from there on can be nearer.  All arithmetic is on integers, so results never depend on how
rows are dealt.  Equal distances go to the entry with the lower number.

Defined results: vectors that are null, or hold a null, infinite or undefined component, are dropped,
and so are those that do not have the most common length (the longest of these, if several are
equally common).  A length that the parts do not divide is filled up with zeros.  Scaled components
are held within ``LARGEST``, which keeps distances exact for up to 1,024 components.  Repeated rows
are kept; vectors without an id come last in order.  An empty table gives empty codebooks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.session import fresh_dir

SCALE = 256
LARGEST = 1 << 24


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Usable vectors of one length, written once: vec_id, label, components (integers).

    ``vectors`` has vec_id, embedding and label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            present = np.asarray(column.is_valid())
            length = np.where(present, np.asarray(column.value_lengths().fill_null(0)), 0)
            # Flattening leaves null vectors out; null components become NaN.
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(length)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            whole = present & (bad[ends] == bad[ends - length])
            scaled = np.floor(values[np.repeat(whole, length)] * scale).clip(-LARGEST, LARGEST).astype(np.int32)
            starts = np.concatenate([[0], np.cumsum(length[whole])]).astype(np.int32)
            kept = batch.filter(pa.array(whole))
            components = pa.ListArray.from_arrays(pa.array(starts), pa.array(scaled))
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), components], ["vec_id", "label", "components"])

    columns = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, components array<int>"
    folder = fresh_dir(vectors.sparkSession, "vectors")
    columns.mapInArrow(run, schema).write.parquet(folder)
    usable = vectors.sparkSession.read.parquet(folder)
    lengths = usable.groupBy(F.size("components").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("components") == common["length"]) if common else usable


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry, by equal-average search."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, width = sums[order], parts.shape[1]
    own = parts.sum(axis=1)
    start = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max // max(width, 1))
    number = np.full(len(parts), len(entries))
    # Rows still searching upward and downward, with the place they look at next.
    sides = [(np.arange(len(parts)), start, 1), (np.arange(len(parts)), start - 1, -1)]
    while any(len(rows) for rows, _, _ in sides):
        for i, (rows, place, step) in enumerate(sides):
            inside = (place >= 0) & (place < len(entries))
            rows, place = rows[inside], place[inside]
            gap = sums[place] - own[rows]
            near = gap * gap <= best[rows] * width
            rows, place = rows[near], place[near]
            entry = order[place]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], entry[better]
            sides[i] = rows, place + step, step
    return number, best


def in_parts(components: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as an array of vector, part, component, filled up with zeros."""
    flat = np.asarray(components.flatten()).astype(np.int64).reshape(len(components), -1)
    width = max(1, -(-flat.shape[1] // parts))
    filled = np.zeros((len(flat), parts * width), np.int64)
    filled[:, : flat.shape[1]] = flat
    return filled.reshape(len(flat), parts, width)


def train(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, component) learned from all rows of ``integer_vectors``."""
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = in_parts(pa.array([r.components for r in first], pa.list_(pa.int32())), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last one counts
            for batch in batches:
                own = in_parts(batch.column(0), parts)
                for p in range(parts):
                    number, _ = nearest(own[:, p], books[p])
                    np.add.at(total[p], number, np.pad(own[:, p], ((0, 0), (0, 1)), constant_values=1))
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.reshape(-1)[slot])], ["slot", "total"])

        sums = vectors.select("components").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total.reshape(-1)[sums["slot"]] = sums["total"]
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, codes (one byte per part) and error (squared distance over all parts)."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            own = in_parts(batch.column("components"), len(books))
            found = [nearest(own[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, codes binary, error long"
    return vectors.mapInArrow(run, schema)


def decoder(books: np.ndarray, scale: int = SCALE) -> Callable[[bytes], np.ndarray]:
    """Function from codes to the approximate vector."""
    return lambda codes: np.concatenate([book[n] for book, n in zip(books, codes)]) / scale
