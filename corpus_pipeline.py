"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

Each stage is a function of ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last returns token ids in place of the texts. ``tables_dir`` also holds the
``labels`` that the quality classifier learns from and the ``benchmark`` items to keep out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import quality_classifier
from accesslens.llm.bpe import encode_texts
from accesslens.llm.decontaminate import is_contaminated, mark_contamination
from accesslens.llm.near_duplicates import one_of_each_group
from accesslens.llm.queries import LIKELY, table, word_tokenizer
from accesslens.llm.repetition import apply_quality_rules
from accesslens.session import stored


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns packed into one, so that none clashes with what a stage adds."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("c"), *others).alias("_rest"))


def _rows(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``kept`` rows of ``_texts`` with the columns of ``docs``."""
    return kept.select(*(F.col(c if c in ("doc_id", "text") else f"_rest.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier finds likely to be of good quality."""
    model = quality_classifier.train(docs, table(spark, tables_dir, "labels"), "quality")
    return _rows(quality_classifier.score_texts(_texts(docs), model).where(F.col("score") >= LIKELY), docs)


def keep_varied(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return _rows(apply_quality_rules(_texts(docs)).where("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by shingles of five words."""
    return _rows(one_of_each_group(_texts(docs)), docs)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return _rows(mark_contamination(_texts(docs), table(spark, tables_dir, "benchmark")).where(~is_contaminated()), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, with their other columns."""
    return encode_texts(docs, word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_varied),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_clean),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written before the next reads them."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
