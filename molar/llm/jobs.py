"""Corpus jobs: each reads its tables from a folder of Parquet tables and returns one result.

Every function has the signature ``job(spark, source) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.llm import (bpe, decontaminate, fingerprints, html_text, jaccard_join, language, language_model, licences,
                       packing, sharding, toxicity, vector_codes, whitening)
from molar.llm.common import keep


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_copy_classes(spark: SparkSession, source: str) -> DataFrame:
    """Class of near copies of every document, by 4-word shingles at a similarity of 0.85."""
    return jaccard_join.similarity_classes(_table(spark, source, "documents"), size=4, percent=85)


def fingerprint_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    return fingerprints.edit_sensitivity(_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Words of every document that lie in 10-word windows of benchmark items, and those items."""
    return decontaminate.contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards with row counts at most one apart."""
    dealt = sharding.shuffle_into_shards(_table(spark, source, "documents"), shards=24)
    return dealt.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, source, "documents")
    held_out = _held_out(4, 2)
    found = language.predict(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs, held_out = _table(spark, source, "documents"), _held_out(3, 1)
    found = toxicity.predict(docs, toxicity.learn(labelled(docs, _table(spark, source, "labels").where(~held_out))))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _held_out(parts: int, rest: int):
    """Documents kept out of training: those whose id, as text, has this crc32 remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and mark of a bounded number of labelled documents of each mark."""
    marks = [labels.where(F.col("toxic") == mark).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"))
             .limit(toxicity.SAMPLE // 2) for mark in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(marks[0].union(marks[1])), "doc_id")


def vocabulary() -> str:
    """Path of the tokenizer file, in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents as tokens, packed into as few 4096-token sequences as possible."""
    packed = packing.pack(packing.pieces(_table(spark, source, "documents"), vocabulary(), 4096), tokens=4096)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, source, "pages"))


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Log10-probability of every document under a recurrent model and under word frequencies."""
    docs, held_out = _table(spark, source, "documents"), _held_out(5, 1)
    return language_model.score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    """Every licence notice and whole licence text in every document, with its place."""
    return licences.scan(_table(spark, source, "documents"))


def encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    done = bpe.encode(_table(spark, source, "documents"), vocabulary(), decoded=True)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def compress_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings of its label."""
    coded = keep(vector_codes.compress(_table(spark, source, "embeddings")), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = F.array_join(F.flatten(F.flatten("codebooks")).cast("array<string>"), ",")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(numbers, 256).alias("codebooks_sha256"))


def whiten_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, source, "embeddings"))
