"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole texts of up to ``per_class`` documents of each label 0 and 1: ``text``, ``label``, ``weight``.

    Which ones depends on a hash of the id alone. Weights restore the classes' shares of all labels. Rows
    with null or other labels, or null ids, are left out.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    taken = [
        known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class).withColumn("weight", F.lit(n / min(n, per_class)))
        for k, n in sorted(counts.items())
    ]
    if not taken:
        taken = [known.withColumn("weight", F.lit(1.0))]
    rows = F.broadcast(reduce(DataFrame.union, taken))  # at most 2 * per_class rows of three numbers
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return stored(texts.join(rows, "id").select("text", "label", "weight"), "sample")
