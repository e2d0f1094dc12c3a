import os

import pytest
from pyspark.sql import SparkSession

from accesslens.sources.access_log import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("accesslens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def lines_frame(spark, texts, file_name="test/access.log"):
    """A log table from text lines (bytes lines are taken as they are)."""
    rows = []
    for i, t in enumerate(texts, start=1):
        raw = t if isinstance(t, (bytes, bytearray)) else t.encode("utf-8")
        rows.append((i, file_name, i, bytearray(raw)))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def event_line(host, second, status=200, method="GET", path="/", nbytes="100", day="01/Jul/1995"):
    hh, rest = divmod(second, 3600)
    mm, ss = divmod(rest, 60)
    return f'{host} - - [{day}:{hh:02d}:{mm:02d}:{ss:02d} -0400] "{method} {path} HTTP/1.0" {status} {nbytes}'
