"""Data-quality reports on the raw log, its manifest and the collector rows.

Ordered passes ("the greatest earlier value") are split into fixed-size chunks: a running
maximum inside each chunk runs in parallel, and one small row per chunk carries the maximum
of all earlier chunks. No file or time range is ever handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.logline import classify_lines
from accesslens.functions.text import clean_utf8
from accesslens.functions.timefmt import seconds_of_ntz
from accesslens.operators.overtaking import overtaking_sums
from accesslens.operators.ranking import global_rank
from accesslens.session import stored

EXPECTED_OFFSET = "-0400"


def offset_anomalies(events: DataFrame, expected: str = EXPECTED_OFFSET) -> DataFrame:
    """``(line_id, file_name, ts_raw, offset_text)`` for valid events whose offset text (the
    time text after its first 20 characters, spaces trimmed) is not ``expected``."""
    offset_text = F.trim(F.substring(F.col("ts_raw"), 21, 1 << 30))
    return events.select("line_id", "file_name", "ts_raw", offset_text.alias("offset_text")).where(
        F.col("offset_text") != expected
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, prev_line_id, file_name, line_no)`` for lines whose bytes equal those of the
    line just before them in the same file. An equi-join on file, position and a 128-bit hash
    of the bytes keeps the work spread however large one file is, and long lines unshuffled."""
    hashed = F.struct(F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b"), F.octet_length("value").alias("n"))
    digest = F.when(F.col("value").isNotNull(), hashed)
    cur = lines.select("line_id", "file_name", "line_no", digest.alias("value"))
    prev = lines.select(
        F.col("line_id").alias("prev_line_id"),
        F.col("file_name").alias("_pf"),
        (F.col("line_no") + 1).alias("_pn"),
        digest.alias("_pv"),
    )
    cond = (cur["file_name"] == prev["_pf"]) & (cur["line_no"] == prev["_pn"]) & (cur["value"] == prev["_pv"])
    return cur.join(prev, cond).select("line_id", "prev_line_id", "file_name", "line_no")


def chunked_prior_max(
    df: DataFrame, group: list[str], order_col: str, value_col: str, chunk_size: int, out_col: str = "prior_max"
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows of the same ``group`` with a
    strictly smaller ``order_col`` (null when there is none).

    ``order_col`` must be integral. Rows are cut into chunks of ``chunk_size`` order units;
    each chunk computes its own running maximum, and the chunks' totals give the maximum of
    everything before each chunk.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / chunk_size))
    inside = Window.partitionBy(*group, "_chunk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    with_inside = chunked.withColumn("_in_chunk", F.max(value_col).over(inside))
    totals = chunked.groupBy(*group, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    # One row per chunk and group: the running maximum over chunks is a small pass.
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*group, "_chunk", F.max("_chunk_max").over(before).alias("_before"))
    joined = with_inside.join(carried, [*group, "_chunk"], "left")
    return joined.withColumn(out_col, F.greatest(F.col("_in_chunk"), F.col("_before"))).drop(
        "_chunk", "_in_chunk", "_before"
    )


def late_lines(events: DataFrame, chunk_lines: int = 65536) -> DataFrame:
    """``(line_id, file_name, line_no, sec, behind_s)`` for events whose time is earlier than
    the latest time of an earlier valid line of the same file."""
    marked = chunked_prior_max(
        events.select("line_id", "file_name", "line_no", "sec"), ["file_name"], "line_no", "sec", chunk_lines, "_prior"
    )
    return marked.where(F.col("sec") < F.col("_prior")).select(
        "line_id", "file_name", "line_no", "sec", (F.col("_prior") - F.col("sec")).alias("behind_s")
    )


def late_edge_rows(edge: DataFrame, watermark_s: int = 3600, chunk_s: int = 3600) -> DataFrame:
    """``(request_id, logged_at, received_at, behind_s)`` for collector rows that a watermark
    of ``watermark_s`` behind the latest event time would reject. The mark of a row is the
    greatest ``logged_at`` among rows received strictly earlier; copies are judged apart."""
    rows = edge.where(F.col("logged_at").isNotNull()).select(
        "request_id",
        "logged_at",
        "received_at",
        F.unix_micros("received_at").alias("_rx"),
        F.unix_seconds("received_at").alias("_second"),
        seconds_of_ntz(F.col("logged_at")).alias("_lsec"),
    )
    # Tasks hold the rows of single seconds; only the maximum of each second takes part in the ordered pass.
    inside = Window.partitionBy("_second").orderBy("_rx").rangeBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("_second").agg(F.max("_lsec").alias("_latest"))
    before = chunked_prior_max(seconds, [], "_second", "_latest", chunk_s, "_earlier").select("_second", "_earlier")
    marked = rows.withColumn("_inside", F.max("_lsec").over(inside)).join(before, "_second")
    marked = marked.withColumn("_mark", F.greatest("_inside", "_earlier"))
    return marked.where(F.col("_lsec") < F.col("_mark") - watermark_s).select(
        "request_id", "logged_at", "received_at", (F.col("_mark") - F.col("_lsec")).alias("behind_s")
    )


def late_log_files(files: DataFrame) -> DataFrame:
    """``(file_name, server, opened_at, shipped_at, overtaken)`` for files overtaken by files
    opened later but shipped earlier; ``overtaken`` counts those files.

    Files are ranked by both times, and the pairs that the two orders put the other way round are counted
    without forming them. Of equal times in one order the other decides, so that such files don't overtake each other.
    """
    opened = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("opened_at"))
    timed = files.where("opened_at is not null and shipped_at is not null").select(
        "file_name", "server", "opened_at", opened.alias("_opened"), F.unix_micros("shipped_at").alias("_shipped"), F.lit(1).cast("bigint").alias("weight")
    )
    hour = 3600 * 1_000_000
    ranked = global_rank(timed, [], "_shipped", ("_opened", "file_name"), chunk=hour, rank_col="x")
    ranked = stored(global_rank(ranked, [], "_opened", ("_shipped", "file_name"), chunk=hour, rank_col="y"), "ranked-files")
    counted = overtaking_sums(ranked, ranked.count(), "overtaken").where("overtaken > 0")
    return counted.select("file_name", "server", "opened_at", F.timestamp_micros("_shipped").alias("shipped_at"), F.col("overtaken").cast("bigint").alias("overtaken"))


def host_case_variants(events: DataFrame) -> DataFrame:
    """``(folded, variants, requests)`` for lower-cased host names shared by several distinct
    host texts; ``variants`` is sorted in UTF-8 byte order."""
    per_host = events.groupBy("host").agg(F.count(F.lit(1)).alias("_n")).withColumn("folded", F.lower("host"))
    grouped = per_host.groupBy("folded").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sort_array(F.collect_list("host")).alias("variants"),
        F.sum("_n").cast("bigint").alias("requests"),
    )
    return grouped.where(F.col("_variants") >= 2).select("folded", "variants", "requests")


def malformed_lines_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_name, server, lines, malformed)`` for every file of the log."""
    with_text = lines if "text" in lines.columns else lines.withColumn("text", clean_utf8(F.col("value")))
    bad = ~F.col("valid")
    per_file = classify_lines(with_text).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("malformed")
    )
    servers = files.groupBy("file_name").agg(F.first("server").alias("server"))
    return per_file.join(servers, "file_name", "left").select("file_name", "server", "lines", "malformed")


def log_file_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_name, problem, lines)`` for names in only one of the log and the manifest:
    ``no_manifest`` (lines without a manifest row) or ``no_lines`` (a listed file without lines)."""
    shipped = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    listed = files.select("file_name").distinct().withColumn("_listed", F.lit(True))
    both = shipped.join(listed, "file_name", "full_outer")
    return both.where(F.col("lines").isNull() | F.col("_listed").isNull()).select(
        "file_name",
        F.when(F.col("_listed").isNull(), F.lit("no_manifest")).otherwise(F.lit("no_lines")).alias("problem"),
        F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
    )
