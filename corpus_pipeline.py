"""From delivered documents to packed training sequences.

Five stages, each over all that the one before kept: quality rules, removal of
repeated lines, near-duplicates, benchmark passages, and packing. All but the
last return documents with the columns they came with. Each result is written
as Parquet and read again, so a stage that fails can start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import without_benchmark
from encore.llm.near_duplicates import without_near_duplicates
from encore.llm.packing import default_tokenizer, pack_documents
from encore.llm.quality import without_low_quality
from encore.llm.repeated_lines import without_repeated_lines
from encore.session import scratch_path, table_path

#: Words that a shortened document must keep, as many as the quality rules ask of a delivered one.
LEAST_WORDS = 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules; null and empty texts do not."""
    return without_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat earlier text, and documents of which too little else remains to pass the quality rules.

    A copy of an earlier document thus goes as a whole, and leaves no fragments of the lines in which it differs.
    """
    removed = "_" + max(docs.columns, key=len)
    left = without_repeated_lines(docs, removed)
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    left = left.where((F.col(removed) == 0) | (words >= LEAST_WORDS))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words are in no group and stay."""
    return without_near_duplicates(docs).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir`, with intermediate results in the shared scratch folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, "-".join(name.split()))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
