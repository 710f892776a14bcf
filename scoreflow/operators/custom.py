"""Caller-written logic: row maps, flat maps, mergeable aggregates and associative reduces.

Spark has no Python aggregate with partial merging, so ``combine`` runs in two phases:

1. ``mapInArrow`` folds each partition's rows into one accumulator per key (flushing early when
   a partition holds very many keys, so memory stays bounded);
2. the partial rows are hash-partitioned and sorted by key, and a second ``mapInArrow`` merges the
   accumulators of one key after the other and extracts the results.

Integers keep all their 64 bits, also beside nulls, which reach the caller as None.

A key therefore reaches phase 2 with at most one accumulator per input partition (or per flush),
however many rows it has, so a hot key does not load one task with its raw rows.  Results do not
depend on partitioning or row order as long as ``merge`` is associative and commutative.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType, _parse_datatype_string


# States over which a stream's keys are spread.
STATE_BUCKETS = 256


class Aggregator:
    """A mergeable aggregate written by the caller.

    Subclasses set ``accumulator_schema`` (DDL of the accumulator's fields) and
    ``result_type`` (DDL of the result) and implement the four parts.  ``add_all`` may be
    overridden with a vectorised version; by default it folds ``add`` over the values.
    """

    accumulator_schema: str = ""
    result_type: str = ""

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, value: Any) -> tuple:
        raise NotImplementedError

    def merge(self, accs: Iterable[tuple]) -> tuple:
        raise NotImplementedError

    def extract(self, acc: tuple) -> Any:
        raise NotImplementedError

    def add_all(self, acc: tuple, values: np.ndarray) -> tuple:
        for v in values:
            acc = self.add(acc, v)
        return acc

    # Optional vectorised partials: given rows with the key columns and the value column, none of whose values is null,
    # return one row per key with the accumulator fields (named as in accumulator_schema).  Nulls go to add_all.
    add_frame = None


def _fields(ddl: str) -> StructType:
    dt = _parse_datatype_string(ddl)
    if not isinstance(dt, StructType):
        raise ValueError(f"accumulator schema must be a struct DDL, got {ddl!r}")
    return dt


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _partials(df: DataFrame, keys: list[str], value_col: str, agg: Aggregator, flush_keys: int) -> DataFrame:
    """One accumulator per key and partition (or flush): the keys, then the accumulator's fields."""
    acc_schema = _fields(agg.accumulator_schema)
    acc_names = acc_schema.fieldNames()
    schema = StructType([df.schema[k] for k in keys] + acc_schema.fields)
    arrow = to_arrow_schema(schema)

    def clean(key: tuple) -> tuple:
        return tuple(None if isinstance(x, float) and np.isnan(x) else x for x in key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            pdf = batch.to_pandas(integer_object_nulls=True)
            if agg.add_frame is not None:
                known = pdf[value_col].notna()
                whole = pdf if known.all() else pdf[known].infer_objects()
                part = agg.add_frame(whole, keys, value_col)[keys + acc_names] if len(whole) else whole[:0]
                for row in part.itertuples(index=False, name=None):
                    k, acc = clean(row[: len(keys)]), row[len(keys):]
                    accs[k] = agg.merge([accs[k], acc]) if k in accs else acc
                pdf = pdf[~known]
            for k, g in pdf.groupby(keys, dropna=False, sort=False) if len(pdf) else ():
                k = clean(k)
                acc = accs[k] if k in accs else agg.create()
                accs[k] = agg.add_all(acc, g[value_col].to_numpy())
            if len(accs) >= flush_keys:
                yield _to_batch([k + tuple(a) for k, a in accs.items()], arrow)
                accs = {}
        if accs:
            yield _to_batch([k + tuple(a) for k, a in accs.items()], arrow)

    return df.select(*keys, value_col).mapInArrow(run, schema)


def combine(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    agg: Aggregator,
    result_col: str = "result",
    flush_keys: int = 100_000,
) -> DataFrame:
    """Per-key result of a caller-written mergeable aggregate (see module docstring)."""
    keys = list(keys)
    result_schema = _fields(", ".join([*_key_fields(df, keys), f"{result_col} {agg.result_type}"]))
    result_arrow = to_arrow_schema(result_schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = acc = None
        for batch in batches:
            done = []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                k, part = row[: len(keys)], row[len(keys):]
                if k == key:
                    acc = agg.merge([acc, part])
                else:
                    if key is not None:
                        done.append(key + (agg.extract(acc),))
                    key, acc = k, part
            if done:
                yield _to_batch(done, result_arrow)
        if key is not None:
            yield _to_batch([key + (agg.extract(acc),)], result_arrow)

    partial = _partials(df, keys, value_col, agg, flush_keys)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(finish, result_schema)


def combine_stream(
    df: DataFrame, keys: Sequence[str], value_col: str, agg: Aggregator, result_col: str = "result", flush_keys: int = 100_000
) -> DataFrame:
    """The same over a stream: the results of all keys that a micro-batch changes.  Update mode.

    State holds one accumulator per key.  A micro-batch folds its rows into partials first, so a hot
    key reaches its state with one accumulator per task.  Keys are spread over ``STATE_BUCKETS``
    states, so that a micro-batch makes one call per bucket and not one per key.
    """
    keys = list(keys)
    accumulators = to_arrow_schema(StructType([df.schema[k] for k in keys] + _fields(agg.accumulator_schema).fields))
    result_schema = _fields(", ".join([*_key_fields(df, keys), f"{result_col} {agg.result_type}"]))
    result_arrow = to_arrow_schema(result_schema)

    def packed(rows: pa.RecordBatch) -> bytes:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, rows.schema) as writer:
            writer.write(rows)
        return out.getvalue().to_pybytes()

    def unpacked(data: bytes) -> Iterator[tuple]:
        with pa.ipc.open_stream(data) as reader:
            for batch in reader:
                yield from zip(*[c.to_pylist() for c in batch.columns])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, *columns = batch.columns
            numbers = bucket.to_numpy()
            rows = pa.RecordBatch.from_arrays(columns, schema=accumulators)
            found = np.unique(numbers)
            parts = [packed(rows.take(pa.array(np.flatnonzero(numbers == n)))) for n in found]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(parts, pa.binary())], names=["bucket", "rows"])

    def merge(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = {row[: len(keys)]: row[len(keys):] for row in unpacked(state.get[0])} if state.exists else {}
        new: dict = {}
        for frame in frames:
            for data in frame["rows"]:
                for row in unpacked(data):
                    new.setdefault(row[: len(keys)], []).append(row[len(keys):])
        for key, parts in new.items():
            held[key] = tuple(agg.merge([held[key], *parts] if key in held else parts))
        state.update((packed(_to_batch([k + acc for k, acc in held.items()], accumulators)),))
        changed = [k + (agg.extract(held[k]),) for k in new]
        yield pd.DataFrame({"rows": [packed(_to_batch(changed, result_arrow))]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                with pa.ipc.open_stream(data) as reader:
                    yield from reader

    bucket = F.pmod(F.xxhash64(*keys), F.lit(STATE_BUCKETS)).alias("_bucket")
    partial = _partials(df, keys, value_col, agg, flush_keys).select(bucket, "*").mapInArrow(pack, "bucket long, rows binary")
    changed = partial.groupBy("bucket").applyInPandasWithState(merge, "rows binary", "rows binary", "update", GroupStateTimeout.NoTimeout)
    return changed.mapInArrow(unpack, result_schema)


# NumPy ufuncs whose reduce has a vectorised pandas group-by equivalent.
_GROUPED_REDUCERS = {np.maximum: "max", np.minimum: "min", np.add: "sum"}


class _Reduce(Aggregator):
    """Aggregator built from an associative binary function; nulls are skipped."""

    def __init__(self, fn: Callable[[Any, Any], Any], value_type: str):
        self.fn = fn
        self.accumulator_schema = f"has boolean, value {value_type}"
        self.result_type = value_type
        if fn in _GROUPED_REDUCERS:
            self.add_frame = self._add_frame

    def _add_frame(self, pdf: pd.DataFrame, keys: list, value_col: str) -> pd.DataFrame:
        vals = pdf.dropna(subset=[value_col])
        out = vals.groupby(keys, dropna=False, sort=False)[value_col].agg(
            _GROUPED_REDUCERS[self.fn]
        ).reset_index()
        return out.rename(columns={value_col: "value"}).assign(has=True)

    def create(self) -> tuple:
        return (False, None)

    def add(self, acc: tuple, value: Any) -> tuple:
        if value is None or (isinstance(value, float) and np.isnan(value)):
            return acc
        return (True, self.fn(acc[1], value) if acc[0] else value)

    def add_all(self, acc: tuple, values: np.ndarray) -> tuple:
        vals = pd.Series(values).dropna()
        if vals.empty:
            return acc
        if isinstance(self.fn, np.ufunc):
            part = self.fn.reduce(vals.to_numpy())
        else:
            part = functools.reduce(self.fn, vals.tolist())
        part = part.item() if hasattr(part, "item") else part
        return (True, self.fn(acc[1], part) if acc[0] else part)

    def merge(self, accs: Iterable[tuple]) -> tuple:
        out = self.create()
        for has, value in accs:
            if has:
                out = (True, self.fn(out[1], value) if out[0] else value)
        return out

    def extract(self, acc: tuple) -> Any:
        return acc[1] if acc[0] else None


def reduce_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fn: Callable[[Any, Any], Any],
    result_col: str = "result",
) -> DataFrame:
    """Per-key result of an associative, commutative binary function over the non-null values.

    A NumPy ufunc such as ``np.maximum`` is applied vectorised within each batch.
    """
    value_type = df.schema[value_col].dataType.simpleString()
    return combine(df, keys, value_col, _Reduce(fn, value_type), result_col)


def map_rows(
    df: DataFrame,
    fn: Callable[[pd.Series], pd.Series],
    return_type: str,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` = ``fn(input_col)``, with ``fn`` applied to Arrow batches as Series."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output_col, udf(F.col(input_col)))


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[dict], Iterable[dict]],
    schema: str,
    setup: Callable[[], Any] | None = None,
    flush: Callable[[Any], Iterable[dict]] | None = None,
) -> DataFrame:
    """Zero or more output rows per input row, with optional per-partition setup and flush.

    ``fn(row)`` receives a dict (and the setup state as ``state`` when ``setup`` is given);
    ``flush(state)`` may emit final rows once the partition is done.  Tagged outputs are
    expressed as a tag column in ``schema``.
    """
    out_names = _fields(schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for pdf in batches:
            rows: list[dict] = []
            for rec in pdf.to_dict("records"):
                produced = fn(rec, state) if setup else fn(rec)
                rows.extend(produced)
            if rows:
                yield pd.DataFrame.from_records(rows, columns=out_names)
        if flush:
            rows = list(flush(state))
            if rows:
                yield pd.DataFrame.from_records(rows, columns=out_names)

    return df.mapInPandas(run, schema)


def flat_map_batches(
    df: DataFrame,
    fn: Callable[..., dict[str, Sequence]],
    schema: str,
    setup: Callable[[], Any] | None = None,
    flush: Callable[[Any], dict[str, Sequence]] | None = None,
) -> DataFrame:
    """Any number of output rows from whole Arrow batches, without a call per row.

    ``fn(batch)`` receives a ``pyarrow.RecordBatch`` and returns the output columns by name.  With
    ``setup``, which runs once per partition, it receives its result as well, and ``flush`` may give
    more rows from it at the end.
    """
    arrow = to_arrow_schema(_fields(schema))

    def output(columns: dict[str, Sequence]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = [setup()] if setup else []
        for batch in batches:
            yield output(fn(batch, *state))
        if flush:
            yield output(flush(*state))

    return df.mapInArrow(run, schema)


class MeanOfInts(Aggregator):
    """Mean as a mergeable aggregate: accumulator (sum, count), result sum / count."""

    accumulator_schema = "sum long, count long"
    result_type = "double"

    def create(self) -> tuple:
        return (0, 0)

    def add(self, acc: tuple, value: Any) -> tuple:
        if value is None or (isinstance(value, float) and np.isnan(value)):
            return acc
        return (acc[0] + int(value), acc[1] + 1)

    def add_all(self, acc: tuple, values: np.ndarray) -> tuple:
        vals = pd.Series(values).dropna()
        return (acc[0] + int(vals.astype("int64").sum()), acc[1] + int(len(vals)))

    def add_frame(self, pdf: pd.DataFrame, keys: list, value_col: str) -> pd.DataFrame:
        vals = pdf.dropna(subset=[value_col]).astype({value_col: "int64"})
        g = vals.groupby(keys, dropna=False, sort=False)[value_col]
        return g.agg(sum="sum", count="count").reset_index()

    def merge(self, accs: Iterable[tuple]) -> tuple:
        s = c = 0
        for a in accs:
            s += int(a[0])
            c += int(a[1])
        return (s, c)

    def extract(self, acc: tuple) -> Any:
        return acc[0] / acc[1] if acc[1] else None


class ScoreProfile(Aggregator):
    """Number, mean, spread and best of integer scores, exact until the last division."""

    accumulator_schema = "n long, total decimal(38,0), squares decimal(38,0), best int"
    result_type = "struct<scored_actions: long, mean_score: double, score_deviation: double, best_score: int>"

    def create(self) -> tuple:
        return (0, Decimal(0), Decimal(0), None)

    def add(self, acc: tuple, value: Any) -> tuple:
        return acc if pd.isna(value) else self.merge([acc, (1, Decimal(int(value)), Decimal(int(value) ** 2), int(value))])

    def add_all(self, acc: tuple, values: np.ndarray) -> tuple:
        scores = [int(v) for v in values if not pd.isna(v)]
        return self.merge([acc, (len(scores), Decimal(sum(scores)), Decimal(sum(v * v for v in scores)), max(scores, default=None))])

    def add_frame(self, pdf: pd.DataFrame, keys: list, value_col: str) -> pd.DataFrame:
        scores = pdf[value_col].astype("int64")
        # Squares that could exceed 64 bits together are added as Python integers.
        wide = max(abs(int(scores.min())), abs(int(scores.max()))) ** 2 * len(scores) >= 1 << 63
        squares = (scores.astype(object) if wide else scores) ** 2
        rows = pdf[keys].assign(_score=scores, _square=squares)
        out = rows.groupby(keys, dropna=False, sort=False).agg(
            n=("_score", "count"), total=("_score", "sum"), squares=("_square", "sum"), best=("_score", "max")
        ).reset_index()
        return out.assign(total=[Decimal(int(v)) for v in out["total"]], squares=[Decimal(int(v)) for v in out["squares"]])

    def merge(self, accs: Iterable[tuple]) -> tuple:
        n, total, squares, best = zip(*accs)
        return (int(sum(n)), sum(total), sum(squares), max((int(b) for b in best if b is not None), default=None))

    def extract(self, acc: tuple) -> dict | None:
        n, total, squares = int(acc[0]), int(acc[1]), int(acc[2])
        if not n:
            return None
        deviation = math.sqrt((n * squares - total * total) / (n * n))
        return {"scored_actions": n, "mean_score": total / n, "score_deviation": deviation, "best_score": acc[3]}
