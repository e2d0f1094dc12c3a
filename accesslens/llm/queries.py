"""The operators of this package over a folder of tables, each a function of ``(spark, tables_dir)``.

``documents`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id, quality, toxic``; ``benchmark`` has
``item_id, text``; ``pages`` has ``page_id, url, html``. Where rows must be altered first, to have something to
repair or to detect, the function takes the DataFrame instead. The functions that learn from labels leave out a fixed
part of the ids, marked ``held_out`` in their result, on which the scores can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import language_model, page_language, quality_classifier, toxicity
from accesslens.llm.bpe import decode_ids, encode_texts
from accesslens.llm.conversation_repair import conversation_digests, parse_conversations, repair_turns
from accesslens.llm.decontaminate import is_contaminated, mark_contamination
from accesslens.llm.manifest import fold_proof, merkle_manifest, proof_digest, record_digest
from accesslens.llm.near_duplicates import near_duplicates
from accesslens.llm.packing import cut_documents, pack_pieces
from accesslens.llm.repetition import apply_quality_rules
from accesslens.llm.sharding import shard_documents
from accesslens.llm.token_lengths import token_lengths
from accesslens.session import stored

#: A score from which a label is predicted.
LIKELY = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_tokenizer() -> str:
    """The path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """The path of the lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _in_part(part: int, parts: int) -> Column:
    """Whether an id falls into one of ``parts`` equal parts of all ids; a null id does not."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(remainder == part, F.lit(False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by pairs of words, and whether it is the one to keep."""
    found = near_duplicates(table(spark, tables_dir, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all texts under a model learned from six sevenths of them."""
    return language_model.score_texts(table(spark, tables_dir, "documents"), _in_part(2, 7))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page by its text, markup, host name and host."""
    model = page_language.train(table(spark, tables_dir, "documents"))
    return page_language.identify_languages(table(spark, tables_dir, "pages"), model)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), _in_part(0, 5)
    model = quality_classifier.train(docs, table(spark, tables_dir, "labels").where(~held_out), "quality")
    return _predictions(quality_classifier.score_texts(docs, model), held_out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), _in_part(2, 4)
    grammar = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out), "toxic")
    return _predictions(toxicity.score_texts(docs, grammar), held_out)


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, alike texts together."""
    placed = shard_documents(table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit keeps and cuts of all documents."""
    return token_lengths(table(spark, tables_dir, "documents"), word_tokenizer())


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to compare runs and libraries."""
    ids = encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), word_tokenizer())
    coded = decode_ids(ids, word_tokenizer())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2("plain", 256).alias("plain_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and from how many items."""
    marked = mark_contamination(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the rules on length and repetition, with the counts behind them."""
    judged = apply_quality_rules(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, its cheapest repair and a digest of the repaired turns."""
    parsed = stored(parse_conversations(turns), "parsed-conversations")
    digests = conversation_digests(repair_turns(turns, parsed)).withColumnRenamed("sha256", "repaired_sha256")
    nothing_left = F.sha2(F.lit(""), 256)
    return parsed.drop("repair").join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing_left))


def document_digest(text: str | Column = "text") -> Column:
    """The digest of a row of ``documents``, with ``text`` in place of its text."""
    return record_digest("doc_id", "source", "lang", "n_chars", text)


def verified_documents(docs: DataFrame, presented: Column) -> DataFrame:
    """The Merkle manifest of ``docs``, and whether the row whose digest is ``presented`` is the one it lists."""
    manifest = merkle_manifest(docs.withColumn("_presented", presented), document_digest(), keep=("_presented",))
    folded = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), fold_proof("_presented").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 1,024."""
    pieces = cut_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), byte_tokenizer())
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
