"""Customer segmentation: interquartile fences, robust scaling and k-means.

Customers with any clustering feature outside ``[q1 - k iqr, q3 + k iqr]``
form the ``outliers`` segment.  The others are scaled by median and IQR
(fitted on the inliers only) and clustered by k-means, keeping the best of
several starts.  Quartiles are exact by default (distributed ranking); the
``approx`` variants use mergeable sketches for very large customer tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.columns import CLUSTER_FEATURES, NUMERIC_CUSTOMER_COLUMNS, UNKNOWN_CUSTOMER
from farelane.functions import finite_or_zero
from farelane.operators.ranking import approx_quantiles_wide, exact_quantiles_wide
from farelane.session import checkpointed, partitions_for

FENCE_K = 1.5
N_CLUSTERS = 4
N_STARTS = 10
SEED = 42
OUTLIER_SEGMENT = "outliers"


def _clean(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def quartile_table(
    customers: DataFrame, features: Sequence[str], approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """``feature, q1, median, q3`` of each feature's non-null values (one row per feature)."""
    probs = [0.25, 0.5, 0.75]
    if approx:
        long = approx_quantiles_wide(customers, features, probs, accuracy=accuracy)
    else:
        long = exact_quantiles_wide(customers, features, probs)
    return long.groupBy("feature").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )


def _fences_row(quartiles: DataFrame, features: Sequence[str], k: float) -> DataFrame:
    """One row holding every feature's lower and upper fence as columns."""
    aggs = []
    for f in features:
        sel = F.col("feature") == f
        iqr = F.col("q3") - F.col("q1")
        aggs.append(F.max(F.when(sel, F.col("q1") - k * iqr)).alias(f"_lo_{f}"))
        aggs.append(F.max(F.when(sel, F.col("q3") + k * iqr)).alias(f"_hi_{f}"))
    return quartiles.agg(*aggs)


def fit_fences(
    customers: DataFrame, features: Sequence[str] = CLUSTER_FEATURES, k: float = FENCE_K, approx: bool = False
) -> dict[str, tuple[float | None, float | None]]:
    """Lower and upper fence of each feature (one row of 2 x len(features) numbers)."""
    row = _fences_row(quartile_table(customers, features, approx), features, k).first()
    return {f: (row[f"_lo_{f}"], row[f"_hi_{f}"]) for f in features}


def apply_fences(customers: DataFrame, fences: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Add ``is_outlier``: any feature strictly outside its fences (NULL and NaN never flag)."""
    flag = F.lit(False)
    for f, (lo, hi) in fences.items():
        if lo is None or hi is None:
            continue
        v = _clean(f)
        flag = flag | F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    return customers.withColumn("is_outlier", flag)


def flag_outliers(
    customers: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
    k: float = FENCE_K,
    approx: bool = False,
) -> DataFrame:
    """Add ``is_outlier``: any feature strictly outside its fences (NULL and NaN never flag)."""
    return apply_fences(customers, fit_fences(customers, features, k, approx))


def iqr_outliers(
    customers: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
    k: float = FENCE_K,
    approx: bool = False,
) -> DataFrame:
    """``customer, is_outlier`` for every customer."""
    return flag_outliers(customers, features, k, approx).select("customer", "is_outlier")


@dataclass
class ScalingStats:
    """Median and interquartile range per feature, fitted on the inliers."""

    median: dict[str, float]
    iqr: dict[str, float]

    def scale(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        cols = []
        for f in features:
            med = self.median.get(f)
            iqr = self.iqr.get(f)
            if med is None:
                cols.append(F.lit(0.0).alias(f))
                continue
            divisor = iqr if iqr not in (None, 0.0) else 1.0
            cols.append(finite_or_zero((_clean(f) - F.lit(med)) / F.lit(divisor)).alias(f))
        return df.select("customer", *cols)


def fit_robust_scaling(inliers: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> ScalingStats:
    """Median and IQR of each feature over ``inliers`` (one small result per feature)."""
    rows = quartile_table(inliers, features).collect()
    median = {r["feature"]: r["median"] for r in rows}
    iqr = {
        r["feature"]: (r["q3"] - r["q1"]) if r["q3"] is not None and r["q1"] is not None else None
        for r in rows
    }
    return ScalingStats(median, iqr)


def robust_scale(
    customers: DataFrame, features: Sequence[str] = CLUSTER_FEATURES, k: float = FENCE_K
) -> DataFrame:
    """Scaled clustering features of the inlier customers: ``(x - median) / iqr``.

    The statistics come from the inliers only; an IQR of 0 divides by 1, and
    NULL inputs or non-finite results become 0.
    """
    inliers = flag_outliers(customers, features, k).where(~F.col("is_outlier"))
    stats = fit_robust_scaling(inliers, features)
    return stats.scale(inliers, features)


@dataclass
class Segmentation:
    """The outcome of ``kmeans_segments``: labels plus what is needed to reuse the fit.

    ``fences``, ``scaling`` and ``centers`` label new customers the same way
    (``assign``); ``save`` and ``load`` keep them as small Parquet tables.
    """

    segments: DataFrame
    model: KMeansModel | None
    scaling: ScalingStats | None
    cost: float | None
    centers: list[list[float]] = field(default_factory=list)
    fences: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    features: list[str] = field(default_factory=lambda: list(CLUSTER_FEATURES))

    def assign(self, customers: DataFrame) -> DataFrame:
        """``customer, segment`` for any customers, with the stored fences, scaling and centres."""
        flagged = apply_fences(customers, self.fences)
        outliers = flagged.where(F.col("is_outlier")).select("customer", F.lit(OUTLIER_SEGMENT).alias("segment"))
        inliers = flagged.where(~F.col("is_outlier"))
        if not self.centers or self.scaling is None:
            return outliers
        scaled = self.scaling.scale(inliers, self.features)
        labelled = scaled.select(
            "customer",
            F.concat(F.lit("cluster_"), (_assign(scaled, self.centers, self.features) + 1).cast("string")).alias("segment"),
        )
        return labelled.unionByName(outliers)

    def save(self, path: str) -> None:
        """Save the k-means model, centres, fences and scaling statistics under ``path``."""
        spark = self.segments.sparkSession
        if self.model is not None:
            self.model.write().overwrite().save(f"{path}/kmeans")
        rows = [
            (
                i,
                f,
                (self.scaling.median.get(f) if self.scaling else None),
                (self.scaling.iqr.get(f) if self.scaling else None),
                self.fences.get(f, (None, None))[0],
                self.fences.get(f, (None, None))[1],
            )
            for i, f in enumerate(self.features)
        ]
        schema = "position int, feature string, median double, iqr double, lower double, upper double"
        spark.createDataFrame(rows, schema).write.mode(
            "overwrite"
        ).parquet(f"{path}/scaling")
        centers = [(i, [float(x) for x in c]) for i, c in enumerate(self.centers)]
        spark.createDataFrame(centers, "cluster int, center array<double>").write.mode("overwrite").parquet(
            f"{path}/centers"
        )

    @classmethod
    def load(cls, spark, path: str) -> Segmentation:
        """A segmentation saved by ``save`` (its labels are not stored; use ``assign``)."""
        stats = spark.read.parquet(f"{path}/scaling").orderBy("position").collect()
        features = [r["feature"] for r in stats]
        scaling = ScalingStats({r["feature"]: r["median"] for r in stats}, {r["feature"]: r["iqr"] for r in stats})
        fences = {r["feature"]: (r["lower"], r["upper"]) for r in stats}
        centers = [list(r["center"]) for r in spark.read.parquet(f"{path}/centers").orderBy("cluster").collect()]
        empty = spark.createDataFrame([], "customer string, segment string")
        return cls(empty, None, scaling, None, centers, fences, features)


def _nearest(centers: list[list[float]], features: Sequence[str]) -> Column:
    """The nearest center as ``d`` (squared Euclidean distance) and ``i`` (index; the lower one on ties)."""
    dists = []
    for i, c in enumerate(centers):
        d = sum((F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(features))
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.least(*dists) if len(dists) > 1 else dists[0]


def _assign(points: DataFrame, centers: list[list[float]], features: Sequence[str]) -> Column:
    return _nearest(centers, features).getField("i")


def _polish(points: DataFrame, centers: list[list[float]], features: Sequence[str]) -> list[list[float]]:
    """The centres after Lloyd steps until assignments stop changing, so each point is nearest its own mean.

    Every step that moves a point lowers the total distance, so the steps end.  One
    that moves points without lowering it only swaps ties that rounding makes.
    """
    total = float("inf")
    while True:
        old = _assign(points, centers, features)
        means = points.groupBy(old.alias("_k")).agg(*[F.avg(f).alias(f) for f in features]).collect()
        moved = [list(c) for c in centers]
        for r in means:
            moved[r["_k"]] = [r[f] for f in features]
        new = _nearest(moved, features)
        step = points.agg(F.count_if(new["i"] != old).alias("n"), F.sum(new["d"]).alias("total")).first()
        centers = moved
        if not step["n"] or step["total"] >= total:
            return centers
        total = step["total"]


def kmeans_segments(
    customers: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
    k: int = N_CLUSTERS,
    starts: int = N_STARTS,
    seed: int = SEED,
    fence_k: float = FENCE_K,
    max_iter: int = 300,
    parallelism: int = N_STARTS,
    checkpoint_input: bool = True,
) -> Segmentation:
    """Segment customers: ``outliers`` for fenced ones, ``cluster_1..k`` for the rest.

    K-means runs ``starts`` times (seeds ``seed .. seed + starts - 1``, fitted
    concurrently on the cached scaled inliers) and the lowest total squared
    distance wins.  A few final Lloyd steps make every inlier nearest to the
    mean of its own cluster.  Returns the labels with the model and scaling
    statistics for reuse.
    """
    # Fences, scaling and the fits each read the customers; cut the lineage once
    # (callers passing an already materialised table can skip this).
    if checkpoint_input:
        customers = customers.transform(checkpointed)
    fences = fit_fences(customers, features, fence_k)
    flagged = apply_fences(customers, fences)
    inliers = flagged.where(~F.col("is_outlier"))
    outliers = flagged.where(F.col("is_outlier")).select(
        "customer", F.lit(OUTLIER_SEGMENT).alias("segment")
    )
    stats = fit_robust_scaling(inliers, features)
    scaled = stats.scale(inliers, features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    n_points = scaled.count()
    points = assembler.transform(scaled).repartition(partitions_for(n_points)).cache()
    if n_points == 0:
        points.unpersist()
        return Segmentation(outliers, None, stats, None, [], fences, list(features))

    def fit(s: int) -> KMeansModel:
        return KMeans(k=k, seed=s, maxIter=max_iter, featuresCol="features").fit(points)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(fit, [seed + i for i in range(starts)]))
    best = min(models, key=lambda m: m.summary.trainingCost)
    centers = [list(map(float, c)) for c in best.clusterCenters()]
    centers = _polish(points, centers, features)
    cluster = _assign(scaled, centers, features)
    labelled = scaled.select("customer", F.concat(F.lit("cluster_"), (cluster + 1).cast("string")).alias("segment"))
    points.unpersist()
    return Segmentation(
        labelled.unionByName(outliers), best, stats, best.summary.trainingCost, centers, fences, list(features)
    )


def segment_moves(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """``customer, old_segment, new_segment`` of every customer in either ``customer, segment`` table."""
    old, new = (df.select("customer", F.col("segment").alias(name)) for df, name in ((earlier, "old_segment"), (current, "new_segment")))
    return old.join(new, "customer", "full")


def attach_segment(rows: DataFrame, segments: DataFrame | None) -> DataFrame:
    """``rows`` with their customer's ``segment``; null for customers without one, or if there are no segments.

    The anonymous customer can hold a large share of the rows.  These take the segment from
    that customer's own entry, so no task has to pair them all.
    """
    if segments is None:
        return rows.withColumn("segment", F.lit(None).cast("string"))
    anonymous = F.col("customer") == UNKNOWN_CUSTOMER
    # One customer's entry: a single row, as customers are unique in a segmented table.
    entry = F.broadcast(segments.where(anonymous))
    others = rows.where(~F.coalesce(anonymous, F.lit(False)))
    return others.join(segments.where(~anonymous), "customer", "left").unionByName(rows.where(anonymous).join(entry, "customer", "left"))


def sanitize_features(customers: DataFrame, columns: Sequence[str] = NUMERIC_CUSTOMER_COLUMNS) -> DataFrame:
    """The numeric columns as doubles with NULL, NaN and +/-infinity replaced by 0."""
    return customers.select("customer", *[finite_or_zero(c).alias(c) for c in columns])


def count_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, n_null, n_nan, n_infinite`` for each column, from one aggregation pass."""
    aggs = []
    for c in columns:
        v = F.col(c)
        is_float = dict(df.dtypes)[c] in ("double", "float")
        aggs.append(F.count_if(v.isNull()).alias(f"{c}__null"))
        aggs.append((F.count_if(F.isnan(v)) if is_float else F.lit(0).cast("long")).alias(f"{c}__nan"))
        aggs.append(
            (F.count_if(F.abs(v) == F.lit(float("inf"))) if is_float else F.lit(0).cast("long")).alias(
                f"{c}__inf"
            )
        )
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"{c}__null").cast("long").alias("n_null"),
                    F.col(f"{c}__nan").cast("long").alias("n_nan"),
                    F.col(f"{c}__inf").cast("long").alias("n_infinite"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def require_finite(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise when any of ``columns`` holds a NULL, NaN or infinite value."""
    counts = count_non_finite(df, columns).where(
        (F.col("n_null") + F.col("n_nan") + F.col("n_infinite")) > 0
    ).collect()
    if counts:
        bad = ", ".join(f"{r['feature']} ({r['n_null']} null, {r['n_nan']} NaN, {r['n_infinite']} inf)" for r in counts)
        raise ValueError(f"Model features are not all finite: {bad}")
