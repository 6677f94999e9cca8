"""Corpus jobs: each takes ``(spark, source_folder)`` and returns a DataFrame.

They apply this package's operators to the whole ``documents`` or ``embeddings`` table and
reduce what the operators find to one comparable row per document, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.inner_products import largest_products
from tidemark.llm.language import identify_language, learn_profiles
from tidemark.llm.lexical_search import rank_documents
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.secrets import scan_secrets, span_list
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.toxicity import learn_toxicity, score_toxicity
from tidemark.session import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items concerned."""
    found = find_benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near"
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those found by pattern, and the places of all."""
    found = scan_secrets(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds 4096 tokens."""
    return count_tokens(_table(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the kept ones."""
    return remove_repeated_passages(_table(spark, source_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, by profiles that leave a quarter of the documents out to test on."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = identify_language(documents, learn_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its license notices, and the licenses they name."""
    found = scan_licenses(_table(spark, source_dir, "documents"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(names, ",").alias("licenses"), "notices")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that leaves a third of the documents out to test on."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = learn_toxicity(documents.where(~held_out), _table(spark, source_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def largest_embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 largest inner products with other vectors, in steps of 1/64, for every vector whose id is divisible by 20."""
    embeddings = _table(spark, source_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return largest_products(embeddings.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)


def documents_for_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
