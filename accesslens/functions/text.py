"""Byte-level text cleaning that stays inside the JVM.

A log line is stored as raw bytes. Most lines are valid UTF-8 and pass through a plain cast.
For the rest, every byte that is not part of a well-formed UTF-8 sequence is removed and the
remaining bytes are decoded. The removal works on the hexadecimal form of the bytes with one
regular expression, so it runs as a built-in expression rather than a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 byte sequences (Unicode Standard, Table 3-7), written over upper-case hex
# digits. A match of the first group is a whole character and is kept; the second alternative
# consumes one stray byte, which is dropped. Every alternative consumes whole bytes, so the scan
# stays aligned on byte boundaries.
UTF8_SEQUENCE_HEX = (
    "("
    "[0-7][0-9A-F]"  # 00..7F
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"  # C2..DF 80..BF
    "|E0[AB][0-9A-F][89AB][0-9A-F]"  # E0 A0..BF 80..BF
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"  # E1..EC, EE..EF 80..BF 80..BF
    "|ED[89][0-9A-F][89AB][0-9A-F]"  # ED 80..9F 80..BF
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"  # F0 90..BF 80..BF 80..BF
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"  # F1..F3 80..BF 80..BF 80..BF
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"  # F4 80..8F 80..BF 80..BF
    ")"
    "|[0-9A-F]{2}"
)


def clean_utf8(raw: Column) -> Column:
    """Decode binary ``raw`` as UTF-8, dropping every byte outside a well-formed sequence.

    Valid input is returned unchanged (including any U+FFFD it really contains); null stays null.
    """
    as_text = raw.cast("string")
    repaired = F.unhex(F.regexp_replace(F.hex(raw), UTF8_SEQUENCE_HEX, "$1")).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(repaired)
