"""Pseudonyms for client hosts, so that a log can be passed on without telling who the clients are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.logline import render_line

_BLOCK = 64  # bytes in a block of SHA-256


def keyed_hash(text: str | Column, secret: str) -> Column:
    """The HMAC-SHA256 of ``text`` under ``secret``, in hex: nobody can compute or test it without the secret."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = (F.col(text) if isinstance(text, str) else text).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymise(events: DataFrame, secret: str) -> DataFrame:
    """``(line_id, pseudonym, sec, request, status, bytes, line)``: the events with each host replaced.

    Equal hosts have equal pseudonyms in every run with the same ``secret``. ``line`` is a valid log line, so
    reports on these lines show the same counts, windows and lockouts. Requests stay as they are.
    """
    named = events.withColumn("pseudonym", keyed_hash("host", secret))
    line = render_line(F.col("pseudonym"), F.col("ts_raw"), F.col("request"), F.col("status"), F.col("bytes"))
    return named.select("line_id", "pseudonym", "sec", "request", "status", "bytes", line.alias("line"))
