"""Jobs over a segmented customer table (``customer_profiles`` in a data folder).

Each job takes ``(spark, data_dir)`` and returns a DataFrame: outlier fences,
scaling, k-means segments, per-segment profiles and the chart tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.columns import CUSTOMERS_TO_EXPORT, NUMERIC_CUSTOMER_COLUMNS
from farelane.operators import customers as cust
from farelane.operators import profiles as prof
from farelane.operators import segments as seg
from farelane.plans import stages
from farelane.session import scratch_path
from farelane.sources import path_exists, read_customer_profiles, read_segment_names, read_table, table_path


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customer_profiles(spark, data_dir)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.iqr_outliers(profiles(spark, data_dir))


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.iqr_outliers(profiles(spark, data_dir), approx=True)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.robust_scale(profiles(spark, data_dir))


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten numeric columns (exporter names) with non-finite values as 0."""
    clean = seg.sanitize_features(profiles(spark, data_dir))
    return clean.select("customer", *[F.col(c).alias(CUSTOMERS_TO_EXPORT[c]) for c in NUMERIC_CUSTOMER_COLUMNS])


def count_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "customer_profiles")
    return seg.count_non_finite(raw, [CUSTOMERS_TO_EXPORT[c] for c in NUMERIC_CUSTOMER_COLUMNS])


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, segment``; the fences, scaling and cluster means are saved for later customers."""
    segmentation = seg.kmeans_segments(profiles(spark, data_dir))
    segmentation.save(scratch_path(spark, "segmentation"))
    return segmentation.segments


def repurchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = cust.repurchase_flags(profiles(spark, data_dir).select("customer", "recency", "frequency"))
    return flagged.select("customer", "recency", "frequency", "buy_7d", "buy_30d")


def segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.segment_medians(profiles(spark, data_dir)).drop("n_customers").orderBy("pos")


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_segment_medians(profiles(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    named = prof.name_segments(prof.segment_medians(profiles(spark, data_dir)))
    return named.select("segment", "median_frequency", "median_mean_ticket", "segment_name")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage four: writes the profile, each customer's segment names and the chart tables, and returns the profile."""
    if not path_exists(spark, table_path(data_dir, "customer_profiles")):
        raise FileNotFoundError(f"There is no customer_profiles table in {data_dir}")
    layout = stages.RunLayout(scratch_path(spark, "profile"))
    stages.profile_stage(spark, layout, profiles(spark, data_dir))
    return spark.read.parquet(layout.path("profile"))


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = profiles(spark, data_dir)
    rule_names = prof.name_segments(prof.segment_medians(customers))
    return prof.label_segments(customers, rule_names, read_segment_names(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.segment_sizes(profiles(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per segment, features named by the table's columns."""
    return prof.display_features(prof.segment_box_stats(profiles(spark, data_dir)), CUSTOMERS_TO_EXPORT, "feature")


def segment_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts per segment, features named by the table's columns."""
    return prof.display_features(prof.segment_pair_bins(profiles(spark, data_dir)), CUSTOMERS_TO_EXPORT, "x", "y")


def segment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities per segment, features named by the table's columns."""
    return prof.display_features(prof.segment_density(profiles(spark, data_dir)), CUSTOMERS_TO_EXPORT, "feature")


def sample_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sample_inliers(read_table(spark, data_dir, "customer_profiles"))


def segment_repurchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.segment_repurchase_summary(profiles(spark, data_dir))
