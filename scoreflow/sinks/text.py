"""Text-line output for batch results and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write one UTF-8 text line per row into sharded files under ``path``."""
    df.select(line if isinstance(line, Column) else df[line]).write.mode(mode).text(path)


def write_lines_partitioned(
    df: DataFrame, line: Column, partition_col: str, path: str, mode: str = "errorifexists"
) -> None:
    """One pass over ``df`` writing each value of ``partition_col`` to its own sub-folder."""
    df.select(partition_col, line.alias("value")).write.mode(mode).partitionBy(
        partition_col
    ).text(path)


def write_lines_stream(
    df: DataFrame, line: Column, path: str, checkpoint: str, output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream's results as text lines.

    Append mode uses the file sink, whose commit log makes output exactly-once.  Update and
    complete modes write each micro-batch to its own folder ``batch_id=N`` (overwritten on a
    retry, so a replayed batch never duplicates lines); rows there are cumulative, so readers
    take the latest per key rather than adding them up.
    """
    lines = df.select(line.alias("value"))
    writer = lines.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if trigger:
        writer = writer.trigger(**trigger)
    if output_mode == "append":
        return writer.format("text").option("path", path).start()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").text(f"{path}/batch_id={batch_id}")

    return writer.foreachBatch(per_batch).start()
