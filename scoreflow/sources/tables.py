"""Batch readers with declared schemas.

Nothing is inferred from the data: each reader names the schema it expects, checks the files'
own schema against it (a footer read, no data scan) and fails on a mismatch instead of silently
filling nulls.  Column selection and filters written after these readers are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One game action: who, for which team, how many points, and when (event time).
EVENT_COLUMNS = ["user_name", "team", "score", "ts"]

GAME_EVENT_SCHEMA = StructType(
    [
        StructField("user_name", StringType()),
        StructField("team", StringType()),
        StructField("score", IntegerType()),
        StructField("ts", TimestampType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

BOUNDED_EVENT_SCHEMA = StructType(GAME_EVENT_SCHEMA.fields[:4])

# A text file stored as rows: relative path, 1-based line number, raw line without newline.
LINE_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# A message-topic record as a broker hands it out.
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-file-per-table inputs."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # missing or empty
            raise
        return None


def _check_schema(found: StructType, declared: StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{path} does not fit the declared schema: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", every_file: bool = False
) -> DataFrame:
    """Read files with a declared schema; columns of another type, in any file, fail the read.

    Spark reads the footers in parallel.  A column must be present in one file at least, or in each
    of them with ``every_file``.
    """
    if fmt == "parquet":
        _check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, schema, path)
    declared = spark.read.format(fmt).schema(schema).load(path)
    if every_file:
        files = [unquote(f) for f in declared.inputFiles()]
        with ThreadPoolExecutor(16) as pool:
            for file, found in zip(files, pool.map(lambda f: spark.read.format(fmt).load(f).schema, files)):
                _check_schema(found, schema, file)
    return declared


def read_game_events(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(EVENT_COLUMNS)
) -> DataFrame:
    """Bounded game events with event time ``ts``, projected to ``columns``."""
    return read_declared(spark, path, GAME_EVENT_SCHEMA).select(*columns)


def read_bounded_events(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, BOUNDED_EVENT_SCHEMA).select(*EVENT_COLUMNS)


def read_line_table(
    spark: SparkSession, path: str, prefixes: str | Iterable[str] | None = None
) -> DataFrame:
    """Lines stored as (file_path, line_no, line), optionally only files under ``prefixes``.

    The prefix test is a ``startswith`` filter, which Parquet receives as a pushed filter.
    """
    df = read_declared(spark, path, LINE_SCHEMA)
    if prefixes is None:
        return df
    if isinstance(prefixes, str):
        prefixes = [prefixes]
    cond = None
    for prefix in prefixes:
        c = F.col("file_path").startswith(prefix)
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files in a folder tree: file_path (within the folder), part, row, line.

    A line ends at a line feed, a carriage return, or both in this order.  Large files are read in
    parts: ``part`` is where a line's part begins in its file, and ``row`` grows by one from line to
    line of a part.  ``operators.text.number_lines`` turns them into line numbers.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    # Spark gives locations as URLs, but leaves a plus sign as it is.
    location = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    return files.select(
        F.substring(location, len(root) + 2, 2**31 - 1).alias("file_path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def from_values(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    """A small table of literal rows with an explicit schema."""
    return spark.createDataFrame(list(rows), schema=schema)
