"""Turn raw documents into packed training sequences.

Five stages, each over all that the one before it kept: quality rules, near-duplicate
removal, removal of strings that an earlier document holds, removal of documents
with benchmark passages, and packing.  Every stage takes ``(spark, docs, sf_dir)`` and returns a
table, which is written as Parquet and read again as the next stage's ``docs``, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.decontamination import find_benchmark_items
from farelane.llm.near_duplicates import near_duplicate_classes
from farelane.llm.packing import pack_documents
from farelane.llm.quality import apply_quality_rules
from farelane.llm.suffix_dedup import remove_earlier_strings
from farelane.session import checkpointed, scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class; repeated rows count once."""
    # Rows with one id may hold different texts, so both name a row.
    key = "row_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    classes = near_duplicate_classes(keyed, key)
    rows = keyed.groupBy(F.col(key).alias("row_key")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "n")).alias("first")
    kept = checkpointed(classes.distinct().join(rows, F.col("id") == F.col("row_key")).groupBy("class_id").agg(first).select(F.col("first.row_key").alias(key), "first.n"))
    single = keyed.join(kept.where("n = 1"), key, "left_semi")
    repeated = keyed.join(kept.where("n > 1"), key, "left_semi").dropDuplicates([key])
    return single.union(repeated).select(docs.columns)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings that an earlier one holds; those with nothing left go.

    A cut inside a character removes what is left of it.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    left = remove_earlier_strings(docs, carry=others)
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.translate(F.make_valid_utf8(text), "�", ""))
    cleaned = left.select("row.*", whole.alias("text")).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return find_benchmark_items(docs, items).where(F.size("hits") == 0).select("row.*", "text").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("repeated_strings", remove_repeated_strings),
    ("benchmark_passages", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
