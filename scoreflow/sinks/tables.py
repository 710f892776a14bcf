"""Warehouse tables: create-if-missing appends, per-batch update logs and keyed upserts.

A table that a stream upserts is a folder with three parts:

- ``updates/batch_id=N``: the rows that micro-batch N changed, with their new values;
- ``base/<id>``: one row per key, compacted from everything up to some batch;
- ``versions/<n>``: small files, numbered without gaps; each names a base and the last batch in it.

Readers take the newest version's base and the finished updates after it.  A writer of a new base
starts from the newest version and publishes its own under the next number.  The storage lets only
one writer take a number; another one starts again from the version that won.  So a correction that
is merged while a stream compacts its table is never lost, and neither is a batch that is still
being written.

Nothing that a reader may see is ever replaced by something else, so a stop at any moment leaves the
table whole.  Updates hold absolute values, not increments, so a batch that is run again changes
nothing.  Bases that a newer one follows, and the updates they hold, can be removed by the storage's
retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def append_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append ``df`` to ``table`` by column name, creating it (at ``path`` when given) if missing."""
    writer = df.write.mode("append").format("parquet")
    if path and not df.sparkSession.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_update_log(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of updates to ``path/batch_id=N`` (idempotent on retry)."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def update_log_sink(
    df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
    trigger: dict | None = None, query_name: str | None = None,
) -> StreamingQuery:
    """Stream updates into a per-batch update log under ``path``."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda b, i: write_update_log(b, i, path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across an update log (by batch id)."""
    return _latest(spark.read.parquet(path), keys)


# Micro-batches between two compactions of an upserted table.
COMPACT_EVERY = 50


class _Versions:
    """The version files and finished batches of an upserted table, on the storage that Spark uses."""

    def __init__(self, spark: SparkSession, path: str):
        self.hadoop, self.path = spark.sparkContext._jvm.org.apache.hadoop.fs, path
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.store = self.hadoop.Path(path).getFileSystem(self.conf)
        self.no_options = spark.sparkContext._gateway.new_array(self.hadoop.Options.Rename, 0)

    def _names(self, pattern: str) -> list[str]:
        found = self.store.globStatus(self.hadoop.Path(f"{self.path}/{pattern}")) or []
        return [status.getPath().toString() for status in found]

    def last_batch(self) -> int:
        """The newest batch that is written to its end."""
        done = self._names("updates/batch_id=*/_SUCCESS")
        return max((int(name.split("/")[-2].removeprefix("batch_id=")) for name in done), default=-1)

    def newest(self) -> tuple[int, int, str | None]:
        """Number of the newest version, the last batch in its base, and the base; 0, -1, None if there is none."""
        number = max((int(name.rsplit("/", 1)[-1]) for name in self._names("versions/[0-9]*")), default=0)
        if not number:
            return 0, -1, None
        file = self.store.open(self.hadoop.Path(f"{self.path}/versions/{number}"))
        through, base = file.readUTF().split()
        file.close()
        return number, int(through), base

    def publish(self, number: int, through: int, base: str) -> bool:
        """Whether the version got its number; False if another writer has it."""
        own, place = (self.hadoop.Path(f"{self.path}/{name}") for name in (f"versions/.{base}", f"versions/{number}"))
        file = self.store.create(own, False)
        file.writeUTF(f"{through} {base}")
        file.close()
        try:
            # Without options, renaming never replaces a file.
            self.hadoop.FileContext.getFileContext(self.store.getUri(), self.conf).rename(own, place, self.no_options)
        except Py4JJavaError:
            if self.store.exists(place):
                return False
            raise
        return True


def _rows_at(spark: SparkSession, path: str, keys: Sequence[str], through: int, base: str | None, last: int) -> DataFrame:
    """The row of every key in a base and the updates after it, up to batch ``last``."""
    # The partition filter keeps compacted updates from being read.
    rows = spark.read.parquet(f"{path}/updates").where(F.col("batch_id").between(through + 1, last))
    if base:
        rows = spark.read.parquet(f"{path}/base/{base}").withColumn("batch_id", F.lit(through)).unionByName(rows)
    return _latest(rows, keys)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key of an upserted table."""
    versions = _Versions(spark, path)
    _, through, base = versions.newest()
    return _rows_at(spark, path, keys, through, base, versions.last_batch())


def rewrite(spark: SparkSession, path: str, keys: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> None:
    """Publish ``change`` of the current rows as the table's new base, from whatever is newest then."""
    versions = _Versions(spark, path)
    while True:
        (number, through, base), last = versions.newest(), versions.last_batch()
        new = uuid.uuid4().hex
        change(_rows_at(spark, path, keys, through, base, last)).write.parquet(f"{path}/base/{new}")
        if versions.publish(number + 1, last, new):
            return


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write a new base that holds all finished updates."""
    rewrite(spark, path, keys, lambda rows: rows)


def merge_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace the rows of an upserted table that share a key with ``rows``, and add the new keys.

    Updates that a stream writes later still win, so merge rows that the stream no longer changes.
    """

    def merged(current: DataFrame) -> DataFrame:
        return _latest(current.withColumn("batch_id", F.lit(0)).unionByName(rows.withColumn("batch_id", F.lit(1))), keys)

    rewrite(rows.sparkSession, path, keys, merged)


def upsert_sink(
    df: DataFrame, path: str, keys: Sequence[str], checkpoint: str, trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Stream updates (one row per changed key and micro-batch) into an upserted table."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_update_log(batch, batch_id, f"{path}/updates")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, keys)

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
