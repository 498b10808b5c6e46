"""Turn raw documents into packed training windows.

Each stage takes the documents that the one before it kept, is written to the
run's folder and read back, so that a lost executor never repeats more than one
stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm import decontaminate, jaccard, packing, passages, quality
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import materialize, run_dir
from ledgerfold.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, fitted on the labelled ones, takes for good; all when no labels can be learned."""
    net = quality.fit_quality(docs.select("doc_id", "text"), read_table(spark, folder, "labels"), F.lit(True))
    return quality.keep_good(docs, net)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents keep the one with the smallest id; a row stored several times stays once."""
    docs = stored_once(docs)
    groups = jaccard.similarity_groups(docs, size=5, percent=80)
    copies = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(jaccard.small_side(copies), "doc_id", "left_anti").select(docs.columns)


def stored_once(docs: DataFrame) -> DataFrame:
    """``docs`` without further rows of the same id and text. Only rows of repeated ids are compared."""
    repeated = cut_lineage(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that nothing is left of."""
    left = passages.without_passages(docs, passages.repeated_passages(docs))
    return with_length(docs, left)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what stands in benchmark items; drop documents that nothing is left of."""
    return with_length(docs, decontaminate.without_benchmark(docs, read_table(spark, folder, "benchmark")))


def with_length(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` without the texts that became empty; those of ``docs`` that were empty before stay."""
    filled = F.coalesce(F.length(F.trim("text")) > 0, F.lit(False))
    changed = changed.where(filled).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns).unionAll(docs.where(~filled))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows with their ids, ready for training."""
    return packing.pack_documents(docs, "byte_bpe_50k.json", end_id=50256)


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    target = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{target}/{number}")
    return docs
