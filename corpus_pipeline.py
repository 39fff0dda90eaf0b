"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns what is left of ``docs``;
``root`` holds the other tables. ``run`` writes every result as Parquet and reads it back for the next stage, so a
lost executor costs at most one stage, and texts are not computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontaminate, language, mixing, sharding, simhash
from shelfwise.llm.queries import MIX_WEIGHTS, SHARD_BYTES
from shelfwise.session import new_run_dir
from shelfwise.sources.storage import materialize
from shelfwise.sources.tables import read_table

#: The languages of the training corpus, named as in the ``lang`` column.
LANGUAGES = ["en"]


def identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose text is in one of ``LANGUAGES``, so that the later stages
    compare, mix and shard only these, and fill in missing labels."""
    return language.keep_identified(docs, language.fit_language_model(docs), languages=LANGUAGES)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs, MIX_WEIGHTS)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("language", identified_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the shard of every document kept."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, root), f"{folder}/{i}")
    return docs
