"""The operators applied to the tables of one folder: ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels``. Each function takes a session and the folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.clustering import cluster_vectors
from starloom.llm.contamination import find_benchmark_items
from starloom.llm.language_model import score_held_out
from starloom.llm.languages import identify_languages, learn_languages
from starloom.llm.main_text import extract_main_text
from starloom.llm.mixture import mix_sources
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.nearest import integer_vectors, top_inner_products
from starloom.llm.net_bounds import floor_components
from starloom.llm.quality import THRESHOLD_SCORE, learn_quality, score_quality
from starloom.llm.repeated_lines import remove_repeated_lines
from starloom.llm.sharding import assign_shards
from starloom.llm.token_counts import count_tokens_after_masking
from starloom.llm.vector_codes import compress_vectors
from starloom.session import cut_lineage
from starloom.sources.tables import read_table

SHARDS = 40
#: Labels up to this number are sent to every task.
BROADCAST_LABELS = 1_000_000
MIXTURE_WEIGHTS = {"domain": {"web": 0.3, "curated": 0.7}}
#: Mail addresses and numbers of five or more digits. An address begins where its run of letters does or
#: where the match before it ended, so a long word is read once.
PERSONAL_DATA = r"(?:\G|(?<![\w.+-]))[\w.+-]++@[\w-]+(?:\.[\w-]+)+|\d(?:[ -]?\d){4,}"


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source. ``src0`` is the crawl, the other sources are curated."""
    domain = F.when(F.col("source") == "src0", "web").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Documents mixed to 30% crawl and 70% curated tokens; every document occurs at least once."""
    return mix_sources(read_table(spark, tables, "documents"), mixture_levels(), MIXTURE_WEIGHTS)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model that has not seen a tenth of them, and
    under unigram frequencies."""
    return score_held_out(read_table(spark, tables, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document before and after masking mail addresses and long numbers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks:
        return count_tokens_after_masking(read_table(spark, tables, "documents"), ranks.read(), PERSONAL_DATA, "[masked]")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark items, also with other numbers, names or units."""
    return find_benchmark_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return (extract_main_text(read_table(spark, tables, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For each fiftieth vector the five others with the highest inner product."""
    vectors = integer_vectors(read_table(spark, tables, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and its place there; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    slim = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(slim, SHARDS, keys=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document from 0 to 1, learnt from the labels of four fifths of the ids."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs, labels.where(~held_out))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= THRESHOLD_SCORE).cast("int").alias("predicted")))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many lines recur in ten or more documents, and a hash of the text left."""
    return remove_repeated_lines(read_table(spark, tables, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _sha256_of(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as four codes of a byte, with its error, that of all vectors of its label, and a
    hash of the codebooks."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", "label", floor_components(F.col("embedding"), 1024).alias("vector"))
    codes, codebooks = compress_vectors(vectors, parts=4, entries=256, rounds=4)
    of_label = cut_lineage(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    if of_label.count() <= BROADCAST_LABELS:
        of_label = F.broadcast(of_label)
    code = F.concat_ws("", F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))))
    return (codes.join(of_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(_sha256_of(codebooks)).alias("codebooks_sha256")))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector of 64 components with its cluster of eight, its distance, and the clusters' inertia."""
    embeddings = read_table(spark, tables, "embeddings").where(F.size("embedding") == 64)
    found, centroids = cluster_vectors(
        embeddings.select("vec_id", floor_components(F.col("embedding"), 1024).alias("vector")), clusters=8, rounds=10)
    of_cluster = found.groupBy("cluster").agg(F.sum("distance")).collect()  # a row for each centroid
    total = sum(inertia for _, inertia in of_cluster)
    facts = spark.createDataFrame(
        [(number, inertia, total, _sha256_of(centroids[number])) for number, inertia in of_cluster],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; ``und`` for texts without
    letters. Texts unlike any learnt language are not ``accepted``."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"),
        F.col("similarity").alias("score"), "accepted")
