"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, source_folder)`` and returns what the next one works on. All
but the last keep the columns of ``documents``. :func:`run` writes every stage's result to the
shared folder and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.jobs import tokenizer_path
from tidemark.llm.language import keep_identified, learn_profiles
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.secrets import mask_secrets
from tidemark.llm.tables import stored
from tidemark.session import run_folder, table_path


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs, learn_profiles(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat a kept id, any one stays. Documents without an id are kept.
    """
    groups = near_duplicate_groups(docs).where(F.col("kept") & F.col("doc_id").isNotNull())
    kept = stored(groups.groupBy(F.col("doc_id").alias("id")).agg((F.count("*") > 1).alias("repeated")), run_folder(spark, "kept"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    joined = rows.join(kept, "id")
    once = joined.where(~F.col("repeated")).unionByName(joined.where("repeated").dropDuplicates(["id"]))
    return once.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    key = F.xxhash64("doc_id", "text").alias("key")
    found = find_benchmark_passages(docs.select(key, "text"), spark.read.parquet(table_path(source_dir, "benchmark")), id_column="key")
    leaks = found.where(F.col("n_hit") > 0).select(F.col("doc_id").alias("key")).distinct()
    return docs.select(key, F.struct("*").alias("row")).join(leaks, "key", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return mask_secrets(docs).withColumn("n_chars", length)


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
