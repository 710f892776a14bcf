"""Helpers shared by the job modules."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from scoreflow.session import fresh_dir
from scoreflow.sinks.text import write_lines


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, name)


def fresh_table(prefix: str) -> str:
    """A new table name for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: lineage is cut and nothing runs twice."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def result_with_lines(df: DataFrame, line: Column, out: str) -> DataFrame:
    """Write the typed result to ``out/result`` and its text lines to ``out/lines``."""
    result = materialize(df, f"{out}/result")
    write_lines(result, line, f"{out}/lines")
    return result


def save_metrics(spark: SparkSession, metrics: dict, path: str) -> None:
    """Write job metrics as one JSON row."""
    spark.createDataFrame([metrics]).coalesce(1).write.mode("overwrite").json(path)
