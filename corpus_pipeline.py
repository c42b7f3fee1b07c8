"""From raw documents to training shards: quality filter, near-duplicate removal, benchmark
decontamination, mixing to target weights and sharding.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``. :func:`run` writes the result of
each stage to the shared checkpoint folder and reads it back for the next one, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.contamination import find_benchmark_items
from starloom.llm.mixture import mix_sources
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.quality import THRESHOLD_SCORE, learn_quality, score_quality
from starloom.llm.queries import MIXTURE_WEIGHTS, SHARDS, mixture_levels
from starloom.llm.sharding import assign_shards
from starloom.session import scratch_path
from starloom.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches the threshold learnt from ``labels``."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= THRESHOLD_SCORE).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Crawl and curated sources at their target weights; scarce ones are repeated."""
    return mix_sources(docs, mixture_levels(), MIXTURE_WEIGHTS).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_documents),
    ("mixture", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
