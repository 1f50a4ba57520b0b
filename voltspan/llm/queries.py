"""Reports over a folder of corpus tables, one for each operator of this package.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``embeddings``, and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.llm.classifier import classify
from voltspan.llm.decontaminate import find_benchmark_passages, is_contaminated
from voltspan.llm.embeddings import near_duplicate_vectors
from voltspan.llm.language_model import BigramModel, is_held_out
from voltspan.llm.line_dedup import LineIndex
from voltspan.llm.minhash import near_duplicates
from voltspan.llm.mixing import mix_sources
from voltspan.llm.packing import pack_documents
from voltspan.llm.pseudonyms import pseudonymize
from voltspan.llm.secrets import secret_spans
from voltspan.llm.whitening import whiten

#: The session setting that holds the secret key of pseudonyms.  Without it, anyone can trace them back.
PSEUDONYM_KEY = "voltspan.pseudonym.key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because ten or more documents hold them."""
    docs = _table(spark, folder, "documents")
    return LineIndex(spark).add(docs).line_report(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal data replaced by pseudonyms."""
    return pseudonymize(_table(spark, folder, "documents").select("doc_id", "text"),
                        spark.conf.get(PSEUDONYM_KEY, "report"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; sources are the sites, and their languages the paths."""
    return classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                    F.col("source"), F.col("lang"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text under a model that has not seen one in seven of them."""
    docs = _table(spark, folder, "documents")
    model = BigramModel(docs.where(~is_held_out()))
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of benchmark items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each basic kind, and where all of them are."""
    basic = ["assign", "access", "hex"]
    found = secret_spans(_table(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, basic), F.sha2(text(F.filter("spans", lambda s: s["kind"].isin(basic))), 256)
                        .alias("base_sha256"), text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most."""
    return whiten(_table(spark, folder, "embeddings"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the token sequences; ``TOKENIZER_DIR`` names the tokenizers' folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
