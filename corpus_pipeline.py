"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source)``, where ``source`` is the folder of the corpus's tables, and returns a
DataFrame.  ``run`` writes every stage's result and hands the reread table to the next one.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.llm import decontaminate, jaccard_join, jobs, language, packing, toxicity
from molar.llm.common import keep


def identify_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents in no language: null texts and those without letters.  The others' ``lang`` stays as it is."""
    found = language.predict(docs, language.learn(docs))
    unknown = found.where("lang_pred = 'und'").select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity, learned from the labelled documents."""
    labels = spark.read.parquet(f"{source}/labels.parquet")
    toxic = toxicity.predict(docs, toxicity.learn(jobs.labelled(docs, labels))).where("score >= 0.7").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = jaccard_join.similarity_classes(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut benchmark passages out of the documents."""
    return decontaminate.remove_passages(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packing.pack(packing.pieces(docs, jobs.vocabulary(), 4096), tokens=4096)


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmarks", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source), name.replace(" ", "_"))
    return docs
