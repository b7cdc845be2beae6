"""Table-level jobs over documents, pages and benchmark items.

Each takes ``(spark, data_dir)`` and reads whole tables from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.decontamination import find_benchmark_items
from farelane.llm.language_model import score_texts
from farelane.llm.licenses import scan_licenses
from farelane.llm.main_text import extract_main_text
from farelane.llm.near_duplicates import near_duplicate_classes
from farelane.llm.packing import pack_documents
from farelane.llm.quality import apply_quality_rules
from farelane.llm.substring_dedup import remove_repeated_passages
from farelane.llm.suffix_dedup import remove_earlier_strings
from farelane.llm.urls import UrlRule, judge_urls, page_links
from farelane.llm.vector_duplicates import near_duplicate_vectors

#: Sites and sections that the crawl takes or leaves.
URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _units_in(runs: str) -> F.Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])


def earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that an earlier one already holds, and a digest of the rest."""
    left = remove_earlier_strings(_table(spark, data_dir, "documents"))
    return left.select(
        F.col("id").alias("doc_id"),
        F.col("n_units").alias("n_bytes"),
        _units_in("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside passages that stand more than once, and a digest of the rest."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select(
        F.col("id").alias("doc_id"),
        F.col("n_units").alias("n_words"),
        _units_in("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark items, and which items those are."""
    found = find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        _units_in("hits").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(_table(spark, data_dir, "documents"))
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    base = F.transform("named", lambda x: x["label"])
    starts = F.transform("named", lambda x: x["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.transform("quoted", lambda x: x["label"]))), ",").alias("labels"),
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    judged = apply_quality_rules(_table(spark, data_dir, "documents"))
    failed = F.expr("measures.n_words < 50 OR 100 * measures.n_repeat_words > 50 * measures.n_words")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *[f"measures.{n}" for n in names], failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules, or those of a page's aliases, allow or block each page."""
    pages = _table(spark, data_dir, "pages")
    return judge_urls(pages, URL_RULES, page_links(pages)).withColumnRenamed("id", "page_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_duplicate_classes(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model that a seventh of them is held out from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: embeddings with a cosine of 0.9 or more, one kept of each group."""
    found = near_duplicate_vectors(_table(spark, data_dir, "embeddings"), similarity=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
