"""Text sinks round-trip in order; the bounded-memory summary stays within its error bound."""

from collections import Counter

from pyspark.sql import functions as F

from accesslens.operators.sketches import approx_top_hosts, heavy_hitters
from accesslens.session import stored


def test_heavy_hitters_error_bound(spark):
    # Made-up skewed keys: one key holds a third of the rows, the rest a long tail.
    keys = ["hot"] * 3000 + [f"k{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "host string").repartition(4)
    true = Counter(keys)
    est = {r.host: r.estimate for r in heavy_hitters(df, "host", capacity=50).collect()}
    bound = len(keys) / 51
    for k, v in est.items():
        assert true[k] - bound <= v <= true[k]
    for k, v in true.items():
        if v > bound:
            assert k in est
    top = approx_top_hosts(df, 1, capacity=50).first()
    assert top.host == "hot"


def test_text_log_source(spark, tmp_path):
    from accesslens.operators.parse import parse_access_log
    from accesslens.sources.access_log import read_text_log

    # Made-up log lines, written as a plain text file.
    lines = [f'h{i % 3} - - [01/Jul/1995:00:00:{i:02d} -0400] "GET /p{i} HTTP/1.0" 200 {i}' for i in range(50)]
    path = tmp_path / "access.log"
    path.write_text("\n".join(lines) + "\n")
    events = parse_access_log(read_text_log(spark, str(path)), on_error="fail")
    got = [r.resource for r in events.orderBy("line_id").collect()]
    assert got == [f"/p{i}" for i in range(50)]


def test_text_lines_are_numbered_without_moving_them(spark, tmp_path):
    from accesslens.session import with_settings
    from accesslens.sources.access_log import read_text_log

    # Made-up lines of several lengths; an empty file, blank lines and every kind of line end.
    files = {"c.log": [f"c{i}" * (i % 9) for i in range(400)], "a.log": [], "b.log": ["", "x", "", "\u00e9"]}
    for (name, lines), end in zip(files.items(), ("\n", "\n", "\r\n")):
        (tmp_path / name).write_bytes("".join(line + end for line in lines).encode())
    parts = with_settings(spark, {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "1"})
    found = read_text_log(parts, [str(tmp_path / name) for name in files])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 2 and "value" not in "".join(x for x in plan.splitlines() if "Exchange" in x or "Sort" in x)
    want = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    rows = found.orderBy("line_id").collect()
    assert found.rdd.getNumPartitions() > 3
    assert [r.line_id for r in rows] == list(range(1, len(want) + 1))
    assert [(r.file_name.rsplit("/", 1)[1], r.line_no, bytes(r.value).decode()) for r in rows] == want


def test_stored_rows_are_read_in_small_parts(spark):
    # Made-up rows that don't compress, written by one task: 13 MB in one file.
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x")).coalesce(1)
    found = stored(rows, "parts", 1 << 20)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 40_000
    assert found.sparkSession.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
