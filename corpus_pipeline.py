"""From raw documents to the shards of a training mix.

Each stage takes (spark, documents, folder), works on all that the stage before
it kept, and is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonbook.llm.decontamination import remove_contaminated
from seasonbook.llm.languages import keep_identified
from seasonbook.llm.mixing import mix_documents
from seasonbook.llm.shards import shard_documents
from seasonbook.llm.simhash import keep_one_of_each_group
from seasonbook.llm.tables import read_table
from seasonbook.workspace import fresh_folder

SHARDS = 8


def identify_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that no language fits."""
    return keep_identified(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark table."""
    return remove_contaminated(documents, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's share of the mix asks for."""
    return mix_documents(documents, SHARDS)


def shard(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Give every document of the mix its shard and slot."""
    return shard_documents(documents, SHARDS)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    documents = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_folder(spark, "corpus")
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
