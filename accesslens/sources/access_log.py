"""Scanning shipped access-log lines.

The log arrives as a table of raw lines ``(line_id, file_name, line_no, value: binary)`` with a
manifest of files ``(file_name, server, opened_at, shipped_at)``. Plain text logs can be read
too; they get a ``line_id`` that follows file and position order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.text import clean_utf8
from accesslens.operators.ranking import global_rank

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("opened_at", T.TimestampNTZType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it with another type."""


def require_columns(df: DataFrame, required: dict[str, T.DataType], what: str) -> DataFrame:
    """Fail unless ``df`` has every column of ``required`` with exactly that type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in required.items():
        if name not in have:
            raise SchemaMismatch(f"{what}: missing column {name!r}")
        if have[name] != dtype:
            raise SchemaMismatch(f"{what}: column {name!r} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    return df


def read_log_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The stored lines of a log table, bytes unchanged, one row per line.

    Fails if ``line_id`` or ``value`` is missing or has another type.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    require_columns(df, {"line_id": T.LongType(), "value": T.BinaryType()}, "access log")
    return df


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The file manifest, checked against its schema."""
    df = spark.read.parquet(path)
    require_columns(df, {f.name: f.dataType for f in FILE_SCHEMA.fields}, "log file manifest")
    return df


def read_text_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Plain text log files as a log table with raw bytes, in the order of ``paths``.

    A line ends at a line feed, a carriage return or both. ``line_id`` numbers all lines from 1, by the order of
    the paths and then by position; ``line_no`` starts anew in each file. A path may be a folder, whose files
    come in the order of their names. A path that can't be read is an error.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = [file for path in paths for file in sorted(spark.read.text(path).inputFiles())]
    # Spark writes a local path with one slash in rows and with three in lists.
    order = spark.createDataFrame([(file.replace("file:///", "file:/"), i) for i, file in enumerate(files)], "_path string, _file int")
    raw = spark.read.text(list(dict.fromkeys(paths))).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").cast("binary").alias("value"),
    )
    # One row for each file, however long it is.
    placed = raw.join(F.broadcast(order), "_path")
    ranked = global_rank(placed, ["_file", "_start"], "_at", rank_col="line_id", consecutive=True, group_rank_col="line_no")
    return ranked.select("line_id", F.col("_path").alias("file_name"), "line_no", "value")


def read_any_log(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """A log table where ``path`` ends in ``.parquet``, else plain text files, one path or several in order."""
    if isinstance(path, str) and path.rstrip("/").endswith(".parquet"):
        return read_log_lines(spark, path)
    return read_text_log(spark, path)


def clean_encoding(lines: DataFrame) -> DataFrame:
    """Add ``text``: ``value`` decoded as UTF-8 with every invalid byte removed.

    Valid lines are unchanged; cleaning twice equals cleaning once.
    """
    return lines.withColumn("text", clean_utf8(F.col("value")))


def read_ordered_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Number lines by the order a reader receives them: ``seq`` = 1..N without gaps.

    Files are taken by ``shipped_at``, then ``file_name``; lines by ``line_no``. Lines of files
    missing from the manifest come last, by ``file_name`` and ``line_no``.
    """
    shipped = files.groupBy("file_name").agg(F.min("shipped_at").alias("_shipped_at"))
    joined = lines.select("line_id", "file_name", "line_no", "value").join(shipped, "file_name", "left")
    ranked = global_rank(joined, ["_shipped_at", "file_name"], "line_no", ["line_id"], rank_col="seq")
    return ranked.select("seq", "line_id", "file_name", "line_no", "value")
