"""From raw documents to training shards.

Each stage takes all documents that the stage before it kept. They are written
to the shared folder between stages, so a lost executor costs one stage's work
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm import curve_shards, decontaminate, language_id, near_duplicates, source_mix
from fleetgrid.llm.corpus import read_corpus
from fleetgrid.sources.tables import stored

MOST_SURPRISE = 2.0  # nats per letter
NEAR_PERCENT = 80
SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labels teach."""
    found = language_id.predict(spark, F.col("text"), language_id.learn_from_documents(docs))
    return docs.filter((found["lang_pred"] != language_id.UNKNOWN) & (found["surprise"] <= MOST_SURPRISE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose shingle sets overlap by ``NEAR_PERCENT``."""
    return near_duplicates.without_near_duplicates(docs, NEAR_PERCENT)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_passages(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources meet their target weights."""
    return source_mix.mix_documents(spark, docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard and slot of each document."""
    return curve_shards.shard_rows(docs, SHARDS)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
