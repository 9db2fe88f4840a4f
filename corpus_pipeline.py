"""From raw documents to training batches, one written table per stage.

Quality rules drop junk, exact and near duplicates leave one document per group, the
mix repeats or thins sources to their weights, and packing forms padded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbook.llm import exact_dedup, mixing, packing, quality, simhash
from marketbook.session import materialize, read_table, run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for every text, looked up in a digest index of this run."""
    with exact_dedup.temporary_index(spark) as index:
        return exact_dedup.drop_duplicates(docs, **index)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for every group of close fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.mixed_rows(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents assigned to padded batches."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the batches."""
    path = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{path}/stage-{k}")
    return docs
