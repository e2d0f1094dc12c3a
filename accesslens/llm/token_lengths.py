"""Token totals for every context limit, from one histogram of encoded lengths.

Documents are counted by their number of tokens. What a context limit keeps or cuts depends on these
counts alone, so sums over the longer lengths answer every limit at once, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.bpe import encode_texts
from accesslens.session import stored

#: Lengths whose sums run in one task; the sums of whole ranges are added afterwards.
RANGE = 4096


def token_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row for each number of tokens ``length`` that a whole text of ``docs`` has.

    ``documents`` have this length and ``longer`` more; ``tokens`` is the total of documents up to this
    length; ``kept_tokens`` is what remains of the table if each text is cut after ``length`` tokens, and
    ``share`` the fraction of documents up to this length, from which quantiles are read. Null and blank
    texts have length 0; an empty table gives no rows.
    """
    lengths = encode_texts(docs.select(text), tokenizer, text).select(F.size("ids").cast("long").alias("length"))
    # The sums read the histogram twice; written first, it takes one encoding of the texts.
    return length_sums(stored(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths"))


def length_sums(histogram: DataFrame) -> DataFrame:
    """The sums of ``token_lengths`` from rows (``length``, ``documents``) with distinct lengths."""
    held = F.col("length") * F.col("documents")
    histogram = histogram.withColumn("range", F.floor(F.col("length") / RANGE))
    ranges = histogram.groupBy("range").agg(F.sum("documents").alias("n"), F.sum(held).alias("t"))
    # One row for each 4,096 lengths: a table of a thousand rows where texts have up to four million tokens.
    upward, whole = Window.partitionBy(F.lit(0)).orderBy("range"), Window.partitionBy(F.lit(0))
    ranges = ranges.select(
        "range", (F.sum("n").over(upward) - F.col("n")).alias("n"), (F.sum("t").over(upward) - F.col("t")).alias("t"), F.sum("n").over(whole).alias("all")
    )
    within = Window.partitionBy("range").orderBy("length")
    up_to, tokens = F.sum("documents").over(within), F.sum(held).over(within)
    summed = histogram.select("range", "length", "documents", up_to.alias("up_to"), tokens.alias("tokens")).join(ranges, "range")
    up_to, tokens = F.col("up_to") + F.col("n"), F.col("tokens") + F.col("t")
    longer = F.col("all") - up_to
    return summed.select(
        "length", "documents", longer.alias("longer"), tokens.alias("tokens"), (tokens + longer * F.col("length")).alias("kept_tokens"), (up_to / F.col("all")).alias("share")
    )
