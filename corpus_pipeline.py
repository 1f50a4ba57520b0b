"""Turn a folder of documents into a training mix.

Documents of poor quality go first, then lines that many documents repeat, near
duplicates but one of each group, and documents that hold benchmark passages.
What is left is mixed by source.  ``STAGES`` lists the steps; each works on all
documents that the one before has kept and returns the same columns, and the
last adds ``copies``, how often the mix holds the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.llm.classifier import classify
from voltspan.llm.decontaminate import find_benchmark_passages, is_contaminated
from voltspan.llm.line_dedup import LineIndex
from voltspan.llm.minhash import near_duplicates
from voltspan.llm.mixing import mix_sources
from voltspan.session import materialize


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(materialize(spark, rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(spark, docs, classify(docs, labels, F.col("source"), F.col("lang")).where("not kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents hold; ``n_chars`` follows the text."""
    kept = LineIndex(spark).add(docs).drop_common_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(spark, docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(spark, docs, find_benchmark_passages(docs, benchmark).where(is_contaminated()))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with ``copies``; a column of that name is replaced."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.drop("copies").join(taken, "doc_id")


STAGES = [
    ("quality", keep_good_quality),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
