"""Corpus jobs by name: each reads the tables of a folder and returns its result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import (
    bpe, filter_audit, half_index, licenses, line_chunks, metric_search, mixing, quality, sharding, simhash, toxicity,
    turn_repair,
)
from lodgelens.llm.words import word_count
from lodgelens.sources.tables import read_table

SHARDS = 40
# Bytes that a stored document takes besides its text.
ROW_BYTES = 16
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
# Vectors with an id divisible by this are queries; components are multiplied and rounded down.
QUERY_STEP = 100
VECTOR_SCALE = 1024
SEARCH_RANKS = 10
TOXIC_SCORE = 0.5
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The least words of a document, and the most of 100 words that may lie in repeats.
LEAST_WORDS = 50
MOST_REPEAT_PERCENT = 50


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of SHARDS contiguous shards of nearly equal
    bytes, and its place there.  ``grown_shard`` is null, as shards are cut by
    size and not by key."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("bigint").alias("text_crc32"))
    return sharding.shard_by_bytes(docs, "size", ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is
    kept: not too short or repetitive, also without the lines that many
    documents of its source share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    counts = docs.withColumn("counts", quality.text_counts("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = quality.judge_by_line_frequency(counts).select("*", *[F.col("counts")[n].alias(n) for n in names])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(MOST_REPEAT_PERCENT) * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"), "boilerplate_words")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies, named by
    its least document id."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SIMHASH_SHINGLE_WORDS, distance=SIMHASH_DISTANCE)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again: the
    number of ids, and digests of the ids and of the decoded bytes."""
    path = bpe.vocabulary_path(MULTILINGUAL_VOCABULARY)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, path).select("doc_id", "ids"), path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of sources by weight takes of every document.

    The sources weigh MIX_WEIGHTS in turn and share MIX_SHARE times all words;
    no source is repeated more than MIX_EPOCHS times."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(
        docs, "source", word_count("text"), ["doc_id", "text"], MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an
    earlier part of it, holds too."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_passages(docs)


def most_similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The SEARCH_RANKS best matches by inner product, among all other
    vectors, of each vector whose id is divisible by QUERY_STEP.  Components
    are turned into integers first, so that scores are exact."""
    embeddings = read_table(spark, tables, "embeddings")
    real = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(real, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = embeddings.where(finite).select(
        "vec_id", F.transform(real, lambda x: F.floor(x * VECTOR_SCALE)).alias("vector"))
    return metric_search.top_by_inner_product(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), SEARCH_RANKS)


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """A model fitted to the labelled documents outside the held-out fifth."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return toxicity.fit_on_sample(documents, labels.where(~held_out(labels["doc_id"])), "doc_id", "text", "toxic")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is only for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, and where its toxic words stand."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_spans")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in the documents: its name, how much of it is
    there, and where."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", F.inline("licenses"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five cleaning filters remove from each source, at each step of
    every order in which they can be applied, with the labelled documents lost."""
    failed = filter_audit.failed_filters(read_table(spark, tables, "documents"))
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(failed.join(labels, "doc_id", "left"))


def damaged_turns(turns: DataFrame) -> DataFrame:
    """Turns with faults put in by a hash of their place: of twenty, one each is
    dropped, emptied, left without sentence ends, repeated, or given to the user."""
    conv, turn, role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn", "role", "text"))
    hit = F.crc32(F.concat(conv, F.lit(":"), turn).cast("binary")) % 20
    copies = F.when(hit == 0, 0).when(hit == 3, 2).otherwise(1)
    damaged = F.when(hit == 1, "").when(hit == 2, F.regexp_replace(text, "[.!?]", "")).otherwise(text)
    rows = turns.select("conv_id", "turn", F.when(hit == 4, "user").otherwise(role).alias("role"), damaged.alias("text"),
                        F.explode(F.array_repeat(F.lit(0), copies)))
    return rows.select("conv_id", "turn", "role", "text")


def _lines_digest(turns: DataFrame) -> DataFrame:
    """``conv_id`` (as text) and the SHA-256 of its ``role:text`` lines in order of ``position``.

    A digest depends on all earlier lines, so a conversation is read in one
    task; its lines pass through one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conversation", pa.string()), ("repaired_sha256", pa.string())])
        current, state = None, None
        for batch in batches:
            done = []
            for key, new, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if new:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = key, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (zip(*done) if done else ([], []))], schema=schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"conversation": current, "repaired_sha256": state.hexdigest()}], schema)

    lines = turns.select(F.col("conv_id").cast("string").alias("conversation"), "position",
                         F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "position")
    return ordered.select("conversation", F.col("position") == 0, "line").mapInArrow(
        digest, "conversation string, repaired_sha256 string")


def repaired_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation, damaged on purpose: its faults, the cheapest repair
    and a digest of the repaired text."""
    turns = read_table(spark, tables, "conversations")
    audits, repaired = turn_repair.repair_conversations(damaged_turns(turns))
    key = F.col("conv_id").cast("string")
    rows = turns.select("conv_id").distinct().join(
        audits.withColumnRenamed("conv_id", "known"), F.col("conv_id").eqNullSafe(F.col("known")), "left").join(
        _lines_digest(repaired), key.eqNullSafe(F.col("conversation")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return rows.select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The SEARCH_RANKS nearest other vectors found for each vector whose id is divisible by QUERY_STEP."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return half_index.nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), SEARCH_RANKS)
