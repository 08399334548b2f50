"""From raw documents to a sharded training mix: filter, deduplicate, decontaminate, mix, shard.

Every stage reads what the stage before it stored and keeps clean documents whole. The stages take
``(spark, docs, root)``; ``root`` holds the tables that a stage needs beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.decontamination import drop_contaminated
from apptrail.llm.mixing import mix_documents
from apptrail.llm.near_duplicates import drop_near_duplicates
from apptrail.llm.quality_rules import filter_documents
from apptrail.llm.sharding import assign_shards
from apptrail.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop all but one document of every group of near duplicates."""
    return drop_near_duplicates(docs, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target share."""
    return mix_documents(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next begins."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
