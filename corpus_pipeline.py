"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage has the signature `(spark, docs, sf_dir)`, and all but the last preserve the input
columns. Null text is treated as an empty string, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm.jobs import MAX_EPOCHS, SOURCE_WEIGHTS, packing_plan
from tapeline.llm.mixing import Mixture
from tapeline.llm.near_duplicates import deduplicate_documents
from tapeline.llm.quality import filter_quality_documents
from tapeline.llm.staging import Scratch, stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single copy of the row with the lowest id in each near-duplicate group."""
    return deduplicate_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the source weights. Repeated rows keep their id."""
    return Mixture(docs, SOURCE_WEIGHTS, MAX_EPOCHS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 1024-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet`, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_transform) = STAGES
    with Scratch(spark) as scratch:
        for _, transform in upstream_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
