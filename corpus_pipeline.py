"""A text corpus made ready for training, stage by stage.

Toxic documents go, passages that recur are cut out, one document of each group
of near copies stays, the sources are mixed by weight, and the mix is encoded.
Each stage takes the documents that its predecessor kept.  All but the last
return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import bpe, line_chunks, mixing, queries, simhash, toxicity
from lodgelens.session import saved
from lodgelens.llm.words import word_count
from lodgelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit; null and empty texts stay."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < queries.TOXIC_SCORE).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones; a document that
    consists of nothing else goes, one without text before stays."""
    cut = line_chunks.remove_repeated_passages(docs)
    left = cut.where((F.col("removed_lines") == 0) | (word_count("text") > 0))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies; rows that
    share an id are told apart by their texts."""
    known = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = simhash.near_duplicate_groups(
        known, "_document", "text", queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_DISTANCE)
    first = groups.where(F.col("_document") == F.col("component_id")).select("_document")
    return known.join(first, "_document", "left_semi").dropDuplicates(["_document"]).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, "source", word_count("text"), ["doc_id", "text"], queries.MIX_WEIGHTS,
                               queries.MIX_SHARE, queries.MIX_EPOCHS)
    return mixing.repeat_documents(mixed).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether decoding gives back the text."""
    path = bpe.vocabulary_path(queries.MULTILINGUAL_VOCABULARY)
    encoded = bpe.encode_and_check(docs, path, ["doc_id", "lang", "source"])
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "offsets", "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_weight),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
